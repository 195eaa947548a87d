"""Detect and remove orphans: rows whose parent is missing from their own shard.

Orphans must be detected per shard: once shards are combined, a row with the same key from another
shard would be mistaken for the parent. A row with a null foreign key is never an orphan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation
from shardfold.merge import SHARD
from shardfold.operators.lookup import Lookup, attach
from shardfold.runtime import (
    map_concurrently,
    require_unused_columns,
    unused_column_name,
    union_all,
)
from shardfold.sources.quarantine import KEPT, VERDICT, SiftedTables

ORPHAN = "orphan"
PARENT_REMOVED = "parent_removed"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `table.column` to `parent.parent_key`."""

    table: str
    column: str
    parent: str
    parent_key: str


def parent_lookup(
    parent_df: DataFrame,
    parent_key: str,
    column: str,
    found: str,
    collation: Collation = Collation.EXACT,
) -> Lookup:
    """Build a lookup that sets the flag column `found` on rows whose `column` matches a parent in the same shard."""
    keys_df = collation.select_keys(parent_df, SHARD, parent_key).distinct()
    return Lookup(
        keys_df.withColumn(found, F.lit(True)),
        {SHARD: SHARD, parent_key: column},
        collation,
    )


def is_orphan(column: str, found: str) -> Column:
    """Return a condition that is true when `column` is non-null and `parent_lookup` found no match."""
    return F.isnotnull(column) & F.isnull(found)


def flag_orphans(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_key: str,
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Add a verdict column that labels each row as `orphan` or `kept`."""
    require_unused_columns(child_df, VERDICT)
    joined_df = attach(
        child_df, parent_lookup(parent_df, parent_key, column, "_found", collation)
    )
    return joined_df.withColumn(
        VERDICT, F.when(is_orphan(column, "_found"), ORPHAN).otherwise(KEPT)
    ).drop("_found")


def drop_orphans(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_key: str,
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Drop rows whose non-null `column` matches no `parent_key` in the same shard."""
    found = unused_column_name("_found", child_df)
    joined_df = attach(
        child_df, parent_lookup(parent_df, parent_key, column, found, collation)
    )
    return joined_df.filter(~is_orphan(column, found)).drop(found)


def find_cross_shard_references(
    parent_df: DataFrame,
    parent_key: str,
    reference_dfs: Sequence[DataFrame],
    collation: Collation = Collation.EXACT,
) -> DataFrame:
    """Return the (`shard`, `value`) rows of `reference_dfs` whose value is a parent key only in other shards."""
    key_type = parent_df.schema[parent_key].dataType

    def normalize_keys(df: DataFrame, is_parent: bool) -> DataFrame:
        typed_df = (
            df.toDF(SHARD, "value")
            .withColumn("value", F.col("value").try_cast(key_type))
            .dropna()
        )
        return collation.select_keys(typed_df, SHARD, "value").withColumn(
            "is_parent", F.lit(is_parent)
        )

    keys_df = union_all(
        [
            normalize_keys(parent_df.select(SHARD, parent_key), True),
            *(normalize_keys(df, False) for df in reference_dfs),
        ]
    )
    parent_shards = F.collect_set(F.when(F.col("is_parent"), F.col(SHARD)))
    by_value_df = keys_df.groupBy("value").agg(
        parent_shards.alias("holders"), F.collect_set(SHARD).alias("shards")
    )
    unmatched_shards = F.explode(F.array_except("shards", "holders")).alias(SHARD)
    return by_value_df.filter(F.size("holders") > 0).select(unmatched_shards, "value")


def purge_orphans(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
    output: SiftedTables,
) -> None:
    """Remove orphans and cascade the removal to their descendants, so that every foreign key holds.

    Tables are written in topological order, and children read their parents' stored verdicts. Each table
    is therefore processed once, with no fixed-point iteration. The foreign keys must not form a cycle.
    """
    fks_by_table = defaultdict(list)
    for fk in foreign_keys:
        fks_by_table[fk.table].append(fk)
    sorter = TopologicalSorter(
        {table: {fk.parent for fk in fks} for table, fks in fks_by_table.items()}
    )
    sorter.prepare()
    classified_tables = {}

    def process_table(name: str) -> DataFrame:
        if name not in fks_by_table:
            return tables[name].withColumn(VERDICT, F.lit(KEPT))
        return output.write(
            name,
            _classify_by_parents(tables[name], fks_by_table[name], classified_tables),
        )

    while sorter.is_active():
        ready_tables = sorter.get_ready()
        classified_tables.update(
            map_concurrently(output.database.spark, process_table, ready_tables)
        )
        sorter.done(*ready_tables)


def _classify_by_parents(
    child_df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    classified_tables: Mapping[str, DataFrame],
) -> DataFrame:
    lookups = []
    parent_missing = F.lit(False)
    parent_removed = F.lit(False)
    for index, fk in enumerate(foreign_keys):
        kept_col = f"_parent_kept{index}"
        parent_df = (
            classified_tables[fk.parent]
            .groupBy(SHARD, fk.parent_key)
            .agg(F.bool_or(F.col(VERDICT) == KEPT).alias(kept_col))
        )
        lookups.append(Lookup(parent_df, {SHARD: SHARD, fk.parent_key: fk.column}))
        parent_missing |= is_orphan(fk.column, kept_col)
        parent_removed |= ~F.col(kept_col)
    verdict = (
        F.when(parent_missing, ORPHAN)
        .when(parent_removed, PARENT_REMOVED)
        .otherwise(KEPT)
    )
    return attach(child_df, *lookups).select(*child_df.columns, verdict.alias(VERDICT))


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count rows by foreign key match status for each shard and `child_column`.

    `null_rows` have a null foreign key, `matched_rows` have a parent in the same shard, `foreign_rows`
    have one only in other shards, and `missing_rows` have none in any shard.
    """
    fks_by_parent = defaultdict(list)
    for fk in foreign_keys:
        fks_by_parent[fk.parent, fk.parent_key].append(fk)
    outcomes_df = union_all(
        _locate_parents(tables, fks) for fks in fks_by_parent.values()
    )
    totals = [
        F.sum(F.when(F.col("outcome") == outcome, F.col("rows")).otherwise(0)).alias(
            f"{outcome}_rows"
        )
        for outcome in ("null", "matched", "foreign", "missing")
    ]
    return outcomes_df.filter("rows > 0").groupBy(SHARD, "child_column").agg(*totals)


def _locate_parents(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the match `outcome` and number of `rows` for each value of foreign keys that share a parent.

    The parent and all its children are aggregated together to one row per shard and value. This avoids
    a join, so hot keys cause no skew.
    """
    labels = [f"{fk.table}.{fk.column}" for fk in foreign_keys]
    key_dfs = [
        tables[foreign_keys[0].parent].select(
            SHARD, F.col(foreign_keys[0].parent_key).alias("value")
        )
    ]
    for index, fk in enumerate(foreign_keys):
        key_dfs.append(
            tables[fk.table].select(
                SHARD, F.col(fk.column).alias("value"), F.lit(index).alias("child")
            )
        )
    counts = F.array(
        *(F.count_if(F.col("child") == index) for index in range(len(foreign_keys)))
    )
    value_counts_df = (
        union_all(key_dfs, fill_missing=True)
        .groupBy(SHARD, "value")
        .agg(F.bool_or(F.isnull("child")).alias("has_parent"), counts.alias("counts"))
    )
    outcome = (
        F.when(F.isnull("value"), "null")
        .when(F.col("has_parent"), "matched")
        .when(F.bool_or("has_parent").over(Window.partitionBy("value")), "foreign")
        .otherwise("missing")
    )
    return (
        value_counts_df.withColumn("outcome", outcome)
        .select(SHARD, "outcome", F.posexplode("counts").alias("child", "rows"))
        .withColumn("child_column", F.get(F.lit(labels), "child"))
    )
