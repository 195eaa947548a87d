"""Preview how a merge would affect each shard's rows without writing the merged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.merge import SHARD, TABLE
from shardfold.operators.changes import AFTER, BEFORE
from shardfold.plans.engine import MergePlan
from shardfold.runtime import map_concurrently, union_all
from shardfold.sources.shards import Fleet

CHANGE_TYPES = ("unchanged", "changed", "dropped", "added")


def count_change_types(plan: MergePlan) -> DataFrame:
    """Count `unchanged_rows`, `changed_rows`, `dropped_rows` and `added_rows` per `table_name` and `shard`.

    Only the columns that the rules declare in `needs` are read, so an appended table needs only a row count.
    Rows are counted after any repairs in the policy have been applied.
    """
    pruned_tables = {
        name: plan.source(name).select(SHARD, *plan.rules[name].needs())
        for name in plan.separate_tables
    }
    pruned_plan = plan.over(Fleet(pruned_tables))
    classified_dfs = [
        *map_concurrently(
            plan.spark, lambda name: _classify_rows(pruned_plan, name), pruned_tables
        ).values()
    ]
    if plan.packed_tables:
        classified_dfs.append(_classify_packed_rows(plan))
    counts = (
        F.count_if(F.col("fate") == change_type).alias(f"{change_type}_rows")
        for change_type in CHANGE_TYPES
    )
    return union_all(classified_dfs).groupBy(TABLE, SHARD).agg(*counts)


def _classify_rows(plan: MergePlan, name: str) -> DataFrame:
    change_type = (
        F.when(F.isnull(BEFORE), "added")
        .when(F.isnull(AFTER), "dropped")
        .when(F.col(BEFORE).eqNullSafe(F.col(AFTER)), "unchanged")
        .otherwise("changed")
    )
    return (
        plan.trace(name)
        .select(F.lit(name), F.coalesce(BEFORE, AFTER)[SHARD], change_type)
        .toDF(TABLE, SHARD, "fate")
    )


def _classify_packed_rows(plan: MergePlan) -> DataFrame:
    change_type = F.when(~plan.packed_keeps(), "dropped")
    for column, new_value in plan.packed_changes().items():
        change_type = change_type.when(~new_value.eqNullSafe(F.col(column)), "changed")
    return plan.packed_source().select(
        TABLE, SHARD, change_type.otherwise("unchanged").alias("fate")
    )
