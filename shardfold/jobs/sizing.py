"""Merge planning jobs: overlap between servers, table sizes, key skew, and sampling for trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.jobs.tables import (
    SOURCE_COLUMN,
    union_column_values,
    read_table,
    read_tables,
)
from shardfold.merge import SHARD, TABLE
from shardfold.operators.combine import sum_by_key
from shardfold.operators.orphans import drop_orphans
from shardfold.operators.pairs import PAIR, build_shard_pairs, count_shared_values
from shardfold.operators.sketches import distinct_sketches, heavy_hitters, quantile_cuts
from shardfold.runtime import union_all
from shardfold.sources.database import ROW_COUNT, FolderDatabase
from shardfold.sources.shards import open_fleet


def table_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Discover the source's tables and count rows per shard and table, omitting zero counts."""
    labelled_dfs = open_fleet(spark, source).labelled()
    combined_df = union_all(df.select(SHARD, TABLE) for df in labelled_dfs)
    return combined_df.groupBy(SHARD, TABLE).agg(F.count("*").alias(ROW_COUNT))


def shard_pair_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the total players and the shared names and logins for each pair of servers."""
    metrics = {
        "player.name": "shared_player_names",
        "tong.name": "shared_guild_names",
        "user_account.username": "shared_usernames",
    }
    shared_counts_df = count_shared_values(
        union_column_values(spark, source, metrics, "string"), "value", by=SOURCE_COLUMN
    )
    overlaps_df = (
        shared_counts_df.groupBy(*PAIR)
        .pivot(SOURCE_COLUMN, list(metrics))
        .sum("shared")
        .toDF(*PAIR, *metrics.values())
    )
    sizes_df = build_shard_pairs(
        read_table(spark, source, "player").groupBy(SHARD).count(), "count"
    )
    pairs_df = sizes_df.select(
        *PAIR, (F.col("low_count") + F.col("high_count")).alias("players")
    )
    return pairs_df.join(overlaps_df, list(PAIR), "left").fillna(0)


def estimate_name_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many character names each pair of servers shares, using one HyperLogLog sketch per server."""
    sketches_df = distinct_sketches(
        read_table(spark, source, "player"), "name", by=SHARD
    )
    pairs_df = build_shard_pairs(
        sketches_df.withColumn("names", F.hll_sketch_estimate("sketch")),
        "names",
        "sketch",
    )
    union_estimate = F.hll_sketch_estimate(F.hll_union("low_sketch", "high_sketch"))
    sizes_df = pairs_df.select(
        *PAIR, "low_names", "high_names", union_estimate.alias("union_names")
    )
    return sizes_df.withColumn(
        "shared_names", F.expr("greatest(low_names + high_names - union_names, 0)")
    )


def estimate_hot_keys(
    spark: SparkSession, source: str, *, share: float = 0.005
) -> DataFrame:
    """Find the player ids, letter ids and names that account for at least `share` of their table's rows."""
    values_df = union_column_values(
        spark,
        source,
        ["wealth.player_id", "letters_player.letter_id", "player.name"],
        "string",
    )
    return heavy_hitters(
        values_df, "value", by=SOURCE_COLUMN, share=share
    ).withColumnRenamed("value", "key_value")


def estimate_copy_ranges(
    spark: SparkSession, source: str, *, chunks: int = 16
) -> DataFrame:
    """Split each server's sparse ids into ranges with roughly equal row counts, for copying a table in chunks."""
    columns = [
        "master_relation.id",
        "master_daily_target.rid",
        "letters_player.letter_id",
    ]
    return quantile_cuts(
        union_column_values(spark, source, columns, "bigint"),
        "value",
        [SOURCE_COLUMN, SHARD],
        chunks,
    )


def rehearsal_sample(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a representative sample database for trial runs, and return its characters with their child row counts.

    Sampling is by name, so characters that share a name are selected together and their collisions are preserved.
    It uses a hash of the name, which makes the sample deterministic across runs.
    """
    tables = read_tables(spark, source, ["player", "wealth", "tong"])
    sample_hash = F.when(
        F.isnull("name"), F.xxhash64(F.lit(seed), SHARD, "id")
    ).otherwise(F.xxhash64(F.lit(seed), "name"))
    # The top 53 bits of the hash give a double that is uniformly distributed in [0, 1).
    is_sampled = F.shiftrightunsigned(sample_hash, 11) / 2**53 < fraction
    database = FolderDatabase.at_or_fresh(spark, target, "rehearsal")
    sampled_players_df = database.write("player", tables["player"].filter(is_sampled))

    def filter_to_sampled_players(name: str, owner_column: str) -> DataFrame:
        return drop_orphans(
            tables[name].filter(F.isnotnull(owner_column)),
            owner_column,
            sampled_players_df,
            "id",
        )

    owner_columns = {"wealth": "player_id", "tong": "owner_id"}
    child_tables = database.write_all(
        {
            name: filter_to_sampled_players(name, owner_column)
            for name, owner_column in owner_columns.items()
        }
    )
    counts_df = sum_by_key(
        [SHARD, "id"],
        child_tables["wealth"].select(
            SHARD, F.col("player_id").alias("id"), F.lit(1).alias("wealth_rows")
        ),
        child_tables["tong"].select(
            SHARD, F.col("owner_id").alias("id"), F.lit(1).alias("guilds")
        ),
    )
    return (
        sampled_players_df.select(SHARD, "id", "name")
        .join(counts_df, [SHARD, "id"], "left")
        .fillna(0)
    )
