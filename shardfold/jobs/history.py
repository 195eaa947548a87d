"""Point-in-time recovery of server dumps, and opening dates derived from merge history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.times import wall_clock
from shardfold.game import PAIR_MERGE
from shardfold.merge import SHARD, TABLE
from shardfold.operators.chains import resolve_chain_roots
from shardfold.operators.combine import sum_by_key
from shardfold.operators.replay import (
    find_failing_changes,
    replay_changes,
    count_row_copies,
)
from shardfold.runtime import unused_column_name
from shardfold.sources.change_log import SEQ, get_table_changes
from shardfold.sources.database import FolderDatabase
from shardfold.sources.shards import CHANGE_LOG, Fleet, open_fleet
from shardfold.sources.workspace import materialize_by


def restore_to_point_in_time(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    log: str | None = None,
    until: datetime = datetime(2024, 1, 31, 8),
) -> DataFrame:
    """Replay each server's change log onto its dump up to `until`, and report shards whose replay fails earlier.

    Replay stops for all of a shard's tables before the first change that was committed after `until` or that
    references a missing row; the latter is reported as `broken_seq`. The restored tables are written in the
    stacked layout, so `target` can be used as a merge source. `log` defaults to the source's own change log.
    """
    fleet = open_fleet(spark, source)
    changes = (
        spark.read.parquet(log)
        if log
        else FolderDatabase(spark, source).read(CHANGE_LOG)
    )
    cutoff_seq = _min_seq_per_shard(
        changes.filter(F.col("committed_at") > wall_clock(until))
    )
    eligible_changes, partition_col = changes.filter(
        _is_before_seq(cutoff_seq)
    ).dropDuplicates([SHARD, SEQ]), unused_column_name("place", changes)
    # Deduplication and the write both sort. Rebalancing runs them in separate tasks, and `seq` mitigates table skew.
    rebalanced = eligible_changes.withColumn(
        partition_col, _storage_table_index(F.col(TABLE), fleet)
    ).hint("rebalance", partition_col, SEQ)
    eligible_changes = materialize_by(rebalanced, partition_col, "changes")
    if fleet.packed is None and (
        unmatched_change := eligible_changes.filter(
            ~F.col(TABLE).isin(*fleet.tables)
        ).first()
    ):
        raise FileNotFoundError(
            f"the log changes the table {unmatched_change[TABLE]}, whose columns no dump has"
        )
    table_logs = [
        get_table_changes(
            eligible_changes.filter(
                F.col(partition_col) == _storage_table_index(F.lit(name), fleet)
            ),
            fleet,
            name,
        )
        for name in fleet.stored
    ]
    row_counts = count_row_copies(fleet.labelled(), table_logs)
    broken_seq = _min_seq_per_shard(find_failing_changes(row_counts, table_logs))
    applied_changes = eligible_changes.filter(_is_before_seq(broken_seq))
    restored = FolderDatabase.at_or_fresh(spark, target, "restored").write_all(
        {
            name: replay_changes(df, table_log.filter(_is_before_seq(broken_seq)))
            for (name, df), table_log in zip(fleet.stored.items(), table_logs)
        }
    )

    has_before = F.isnotnull("before_row")
    has_after = F.isnotnull("after_row")
    change_types = {
        "inserts": has_after & ~has_before,
        "updates": has_after & has_before,
        "deletes": has_before & ~has_after,
    }
    change_counts = applied_changes.select(
        SHARD,
        TABLE,
        *(
            condition.cast("int").alias(change_type)
            for change_type, condition in change_types.items()
        ),
    )
    dump_counts = row_counts.select(SHARD, TABLE, F.col("copies").alias("dump_rows"))
    restored_counts = (
        df.select(SHARD, TABLE, F.lit(1).alias("restored_rows"))
        for df in Fleet.of(restored).labelled()
    )
    return sum_by_key(
        [SHARD, TABLE], dump_counts, change_counts, *restored_counts
    ).withColumn("broken_seq", broken_seq)


def _storage_table_index(table: Column, fleet: Fleet) -> Column:
    """Return the index of the storage table that holds a table's rows, or 0 for the packed table."""
    table_names = F.array(*map(F.lit, fleet.tables)).cast("array<string>")
    return F.coalesce(F.array_position(table_names, table), F.lit(0))


def _min_seq_per_shard(changes: DataFrame) -> Column:
    """Return an expression for the minimum `seq` in `changes` for a row's shard, or null if the shard has none."""
    min_seq_rows = changes.groupBy(SHARD).agg(F.min(SEQ)).collect()
    min_seq_by_shard = F.create_map(
        *(F.lit(value) for row in min_seq_rows for value in row)
    ).cast("map<int, bigint>")
    return F.try_element_at(min_seq_by_shard, SHARD)


def _is_before_seq(cutoff_seq: Column) -> Column:
    return F.coalesce(F.col(SEQ) < cutoff_seq, F.lit(True))


def merged_opening_date(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    day: date = PAIR_MERGE.at.date(),
    level_days: int = 7,
) -> DataFrame:
    """Assign each surviving server the earliest opening date in its merge group, and derive its world level.

    The level starts at 1 and increases for every full `level_days` up to the merge `day`, so no absorbed server's
    level decreases. Writes and returns `server_settings`. Also writes `unplaced_servers`, the servers whose
    merge chain contains a cycle or references an unknown server.
    """
    if level_days < 1:
        raise ValueError("a level must last at least one day")
    servers = FolderDatabase(spark, source).read("game_server")
    servers_with_root = servers.join(
        resolve_chain_roots(servers, "server_id", "merged_into"), "server_id"
    )
    opening_date = F.col("opened_at").cast("date")
    grouped_by_root = servers_with_root.filter(F.isnotnull("end")).groupBy(
        F.col("end").alias("server_id")
    )
    opening_dates = grouped_by_root.agg(
        F.count("*").alias("servers"),
        F.min(F.when(F.isnull("merged_into"), opening_date)).alias("old_opening_date"),
        F.min(opening_date).alias("opening_date"),
    )
    age_days = F.datediff(F.lit(day), "opening_date")
    level = (
        F.when(age_days < 0, 1)
        .otherwise(1 + F.floor(age_days / level_days))
        .cast("int")
    )
    tables = {
        "server_settings": opening_dates.withColumn("world_level", level),
        "unplaced_servers": servers_with_root.filter(F.isnull("end")).drop("end"),
    }
    return FolderDatabase.at_or_fresh(spark, target, "settings").write_all(tables)[
        "server_settings"
    ]
