"""Jobs that remove blank-key, bot and orphan rows before servers are merged."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.game import FLEET_MERGE, FOREIGN_KEYS, POLICY, ROBOT_PREFIX
from shardfold.jobs.tables import read_table, read_tables, move_shard_column_first
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators.combine import sum_by_key
from shardfold.operators.filters import drop_key_prefix
from shardfold.operators.orphans import (
    ORPHAN,
    PARENT_REMOVED,
    audit_foreign_keys,
    drop_orphans,
    flag_orphans,
    purge_orphans,
)
from shardfold.runtime import run_concurrently
from shardfold.sources.database import FolderDatabase
from shardfold.sources.quarantine import KEPT, VERDICT, SiftedTables
from shardfold.sources.shards import PACKED

# Packed tables from which the merge policy drops rows with a blank player id.
PER_PLAYER_TABLES = ("letters_last_check", "player_newbie", "guaji")


def merge_title_fight(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
) -> DataFrame:
    """Merge title contest standings across servers, dropping bots because their ids collide."""
    standings_df = merge.select(read_table(spark, source, "title_fight"))
    non_bot_df = drop_key_prefix(
        standings_df, "player_id", ROBOT_PREFIX, merge.collation
    )
    return move_shard_column_first(
        FolderDatabase.at_or_fresh(spark, target, "standings").write(
            "title_fight", non_bot_df
        )
    )


def merge_fashion_without_orphans(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
) -> DataFrame:
    """Merge `player_fashion` across servers, dropping rows with no matching player on the same server."""
    tables = read_tables(spark, source, ["player_fashion", "player"], merge)
    valid_df = drop_orphans(
        tables["player_fashion"], "player_id", tables["player"], "id", merge.collation
    )
    return move_shard_column_first(
        FolderDatabase.at_or_fresh(spark, target, "wardrobes").write(
            "player_fashion", valid_df
        )
    )


def clean_and_reconcile(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
) -> DataFrame:
    """Split six tables into clean and quarantined rows, then reconcile input row counts with the written output."""
    full_tables = ["letters_player", "title_fight", "player_fashion"]
    tables = read_tables(spark, source, [*full_tables, PACKED, "player"], merge)
    tables[PACKED] = tables[PACKED].filter(F.col(TABLE).isin(*PER_PLAYER_TABLES))
    classified_tables = _classify_rows(tables, merge)
    output_tables = SiftedTables.create(
        FolderDatabase.at_or_fresh(spark, target, "clean")
    )
    run_concurrently(
        spark,
        partial(
            output_tables.write_packed, PER_PLAYER_TABLES, classified_tables[PACKED]
        ),
        *(
            partial(output_tables.write, name, classified_tables[name])
            for name in full_tables
        ),
    )
    input_dfs = [
        tables[PACKED],
        *(tables[name].withColumn(TABLE, F.lit(name)) for name in full_tables),
    ]
    is_valid = (F.col(VERDICT) == KEPT).cast("int")
    counts_df = sum_by_key(
        [SHARD, TABLE],
        *(df.select(SHARD, TABLE, F.lit(1).alias("rows_before")) for df in input_dfs),
        output_tables.verdicts().select(
            SHARD,
            TABLE,
            is_valid.alias("rows_after"),
            (1 - is_valid).alias("rows_removed"),
        ),
    )
    return counts_df.withColumn(
        "counts_match", F.expr("rows_before = rows_after + rows_removed")
    )


def _classify_rows(
    tables: Mapping[str, DataFrame], merge: Merge
) -> dict[str, DataFrame]:
    """Add a validation status column to each table. The merge policy defines blank-key and bot rows."""

    def build_status(name: str, reason: str) -> Column:
        return F.when(POLICY.rule_for(name).keeps(merge), KEPT).otherwise(reason)

    packed_status = F.coalesce(
        *(
            F.when(F.col(TABLE) == name, build_status(name, "blank"))
            for name in PER_PLAYER_TABLES
        )
    )
    return {
        "letters_player": tables["letters_player"].withColumn(
            VERDICT, build_status("letters_player", "blank")
        ),
        "title_fight": tables["title_fight"].withColumn(
            VERDICT, build_status("title_fight", "robot")
        ),
        "player_fashion": flag_orphans(
            tables["player_fashion"],
            "player_id",
            tables["player"],
            "id",
            merge.collation,
        ),
        PACKED: tables[PACKED].withColumn(VERDICT, packed_status),
    }


def purge_orphans_cascade(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Quarantine each server's orphan rows, cascading to dependent rows until all foreign keys are satisfied."""
    output_tables = SiftedTables.create(
        FolderDatabase.at_or_fresh(spark, target, "purged")
    )
    purge_orphans(_read_foreign_key_tables(spark, source), FOREIGN_KEYS, output_tables)
    status_by_metric = {
        "removed_directly": ORPHAN,
        "removed_later": PARENT_REMOVED,
        "rows_after": KEPT,
    }
    count_exprs = (
        F.count_if(F.col(VERDICT) == status).alias(name)
        for name, status in status_by_metric.items()
    )
    return (
        output_tables.verdicts()
        .groupBy(SHARD, TABLE)
        .agg(F.count("*").alias("rows_before"), *count_exprs)
    )


def orphan_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count rows whose parent is missing or exists only on another server, per server and foreign key."""
    return audit_foreign_keys(_read_foreign_key_tables(spark, source), FOREIGN_KEYS)


def _read_foreign_key_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return read_tables(
        spark,
        source,
        (name for key in FOREIGN_KEYS for name in (key.table, key.parent)),
    )
