"""Jobs that rekey the gold records (the largest table) and validate them before and after a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfold.functions.times import format_timestamp
from shardfold.game import FLEET_MERGE
from shardfold.jobs.tables import read_table, read_tables, move_shard_column_first
from shardfold.merge import SHARD, Merge
from shardfold.operators.checks import count_rows
from shardfold.operators.combine import sum_by_key
from shardfold.operators.keys import (
    OLD_ID,
    ROW_POSITION,
    find_rekey_collisions,
    rekey_sequential,
)
from shardfold.plans.publish import stage_and_publish
from shardfold.sources.database import FolderDatabase
from shardfold.sources.releases import LiveDatabase, StoredTable
from shardfold.sources.shards import shard_databases

WEALTH = "wealth"


def rekey_wealth_and_swap(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Rekey the gold records with server-prefixed sequential ids, and swap the table in if the row counts match.

    If `target` lacks the table, it is first initialized with a pointer to the source's immutable unioned table,
    or with a copy of the per-server databases' records. An existing table stays in place until the swap.
    """
    live_db = LiveDatabase.at_or_fresh(spark, target, "wealth")
    wealth_df = read_table(spark, source, WEALTH)
    if shard_databases(spark, source):
        live_db.ensure({WEALTH: wealth_df})
    elif WEALTH not in (release := live_db.current()).tables:
        live_db.publish(
            release.replacing(
                {WEALTH: StoredTable.of(FolderDatabase(spark, source), WEALTH)}
            )
        )
    rekeyed_df = rekey_sequential(wealth_df, "id").drop(ROW_POSITION)
    stage_and_publish(
        live_db, {WEALTH: rekeyed_df}, expected=count_rows({WEALTH: wealth_df})
    )
    return move_shard_column_first(live_db.current().read(WEALTH))


def rekey_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find records whose ids would collide after rekeying, such as row 101 of server 1 and row 1 of server 101."""
    collisions_df = find_rekey_collisions(
        read_table(spark, source, WEALTH).select(SHARD, "id"), "id"
    )
    return collisions_df.select(
        SHARD, OLD_ID, F.col("id").alias("new_id"), ROW_POSITION, "copies"
    )


def screen_key_conflicts(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Return the other servers' records whose id may collide with the primary's, with no false negatives.

    The primary side of the join is an eight-byte hash per row. Unlike a Bloom filter, it doesn't have to fit
    on one machine, and false positives are as rare as 64-bit hash collisions.
    """
    wealth_df = merge.select(read_table(spark, source, WEALTH)).select(
        SHARD, "id", "player_id"
    )
    id_hash = F.xxhash64(merge.collation.key("id")).alias("id_hash")
    primary_hashes_df = wealth_df.filter(merge.from_primary()).select(id_hash)
    non_primary_df = wealth_df.filter(~merge.from_primary()).select("*", id_hash)
    return non_primary_df.join(primary_hashes_df, "id_hash", "left_semi").drop(
        "id_hash"
    )


def wealth_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Checksum each server's records by day. The result is unaffected by row order and rekeying."""
    row_text = F.concat_ws(
        "|",
        "player_id",
        "wealth_id",
        "gold",
        "time_id",
        format_timestamp("create_time"),
    )
    daily_groups = read_table(spark, source, WEALTH).groupBy(
        SHARD, F.col("create_time").cast("date").alias("event_day")
    )
    return daily_groups.agg(
        F.count("*").alias("row_count"), F.sum(F.crc32(row_text)).alias("checksum")
    )


def player_balance_check(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Check whether combining the servers would give a character gold or mail from another server."""
    tables = read_tables(spark, source, ["player", WEALTH, "letters_player"], merge)
    owner_id = F.col("player_id").alias("id")
    shard_totals_df = sum_by_key(
        [SHARD, "id"],
        tables["player"].select(SHARD, "id", F.lit(1).alias("players")),
        tables[WEALTH].select(SHARD, owner_id, "gold"),
        tables["letters_player"].select(SHARD, owner_id, F.lit(1).alias("deliveries")),
    )
    cross_shard_window = Window.partitionBy("id")
    comparison_df = shard_totals_df.select(
        SHARD,
        "id",
        "players",
        F.col("gold").alias("gold_before"),
        F.sum("gold").over(cross_shard_window).alias("gold_after"),
        F.col("deliveries").alias("deliveries_before"),
        F.sum("deliveries").over(cross_shard_window).alias("deliveries_after"),
    )
    has_changed = F.expr(
        "gold_after <> gold_before OR deliveries_after <> deliveries_before"
    )
    return (
        comparison_df.filter("players > 0")
        .drop("players")
        .withColumn("changed", has_changed)
    )
