"""Express a merge as a row-level change log that can be applied to live tables or rolled back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.merge import SHARD
from shardfold.operators.changes import (
    BEFORE,
    apply_changes,
    invert_changes,
    drop_noop_changes,
)
from shardfold.operators.checks import Keys
from shardfold.plans.engine import MergePlan
from shardfold.runtime import map_concurrently
from shardfold.sources.database import Database
from shardfold.sources.releases import LiveDatabase, Release
from shardfold.sources.shards import Fleet


def primary_changes(plan: MergePlan, name: str) -> DataFrame:
    """Return the changes that turn the primary's table into the merged table."""
    in_primary = F.col(BEFORE)[SHARD] == plan.merge.primary
    return drop_noop_changes(
        plan.trace(name).withColumn(BEFORE, F.when(in_primary, F.col(BEFORE)))
    )


def undo_log(plan: MergePlan, name: str) -> DataFrame:
    """Return a log of the rows that the merge updates, deletes or inserts in any shard, omitting unchanged rows."""
    return drop_noop_changes(plan.trace(name))


def apply_logs(
    live_db: LiveDatabase, change_logs: Mapping[str, DataFrame], keys: Keys
) -> Release:
    """Apply deletes and upserts to the live tables in a single release, matching on source shard and key."""
    base_release = live_db.current()
    updated_tables = {
        name: apply_changes(base_release.read(name), changes_df, [SHARD, *keys[name]])
        for name, changes_df in change_logs.items()
    }
    return live_db.publish(base_release.replacing(live_db.stage(updated_tables)))


def restore(merged_db: Database, undo_logs: Database, keys: Keys) -> Fleet:
    """Reconstruct the pre-merge shards using only the stored merged tables and undo logs."""

    def restore_table(name: str) -> DataFrame:
        return apply_changes(
            merged_db.read(name),
            invert_changes(undo_logs.read(name)),
            [SHARD, *keys[name]],
        )

    return Fleet(map_concurrently(merged_db.spark, restore_table, undo_logs.names()))
