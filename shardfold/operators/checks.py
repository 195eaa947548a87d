"""Data quality checks that a SQL database enforces but Spark does not: key uniqueness and row completeness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators.combine import sum_by_key
from shardfold.runtime import union_all
from shardfold.sources.database import ROW_COUNT

COPIES = "copies"

# Maps each table name to its unique key columns.
Keys = Mapping[str, Sequence[str]]


class CountMismatch(RuntimeError):
    """Raised when a written table's row count differs from the expected count."""


class DuplicateKeys(RuntimeError):
    """Raised when a unique key constraint is violated."""


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the duplicated non-null values with their count (`copies`) and any extra aggregates."""
    counts_df = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias(COPIES), *extra_aggs)
    )
    return counts_df.filter(F.col(COPIES) > 1)


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise `DuplicateKeys`, with an example, if two rows share a key."""
    if example := find_duplicate_values(df, key_cols).first():
        raise DuplicateKeys(
            f"the key {tuple(key_cols)} is not unique, for example: {example.asDict()}"
        )


def key_values(
    tables: Mapping[str, DataFrame], keys: Keys, collation: Collation = Collation.EXACT
) -> DataFrame:
    """Return `table_name`, `shard` and `key_value` for every row with a non-null key.

    Keys are cast to strings, and composite keys to JSON arrays, so that one aggregation can check all tables.
    """

    def extract_keys(name: str) -> DataFrame:
        non_null_df = collation.select_keys(
            tables[name].dropna(subset=list(keys[name])), SHARD, *keys[name]
        )
        key_parts = [F.col(column).cast("string") for column in keys[name]]
        key_value = (
            key_parts[0] if len(key_parts) == 1 else F.to_json(F.array(*key_parts))
        )
        return non_null_df.select(
            F.lit(name).alias(TABLE), SHARD, key_value.alias("key_value")
        )

    return union_all(map(extract_keys, keys))


def key_conflicts(
    tables: Mapping[str, DataFrame], keys: Keys, merge: Merge
) -> DataFrame:
    """Return `table_name`, `key_value`, `primary_rows` and `other_rows` for each duplicate key."""
    primary_count = F.count_if(merge.from_primary()).alias("primary_rows")
    dupes_df = find_duplicate_values(
        key_values(tables, keys, merge.collation), [TABLE, "key_value"], primary_count
    )
    return dupes_df.withColumn(
        "other_rows", F.col(COPIES) - F.col("primary_rows")
    ).drop(COPIES)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table."""
    return union_all(
        df.agg(F.lit(name).alias(TABLE), F.count("*").alias(ROW_COUNT))
        for name, df in tables.items()
    )


def reconcile_counts(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare row counts per table, returning `table_name`, `expected_rows`, `stored_rows` and `counts_match`."""
    totals_df = sum_by_key(
        [TABLE],
        expected_df.withColumnRenamed(ROW_COUNT, "expected_rows"),
        stored_df.withColumnRenamed(ROW_COUNT, "stored_rows"),
    )
    return totals_df.withColumn(
        "counts_match", F.col("expected_rows") == F.col("stored_rows")
    )


def require_matching_counts(df: DataFrame) -> None:
    """Raise `CountMismatch` if any table's `expected_rows` and `stored_rows` differ."""
    mismatches = (
        df.filter("expected_rows <> stored_rows")
        .select(TABLE, "stored_rows", "expected_rows")
        .collect()
    )
    if mismatches:
        raise CountMismatch(
            "; ".join(
                "{} has {} rows instead of {}".format(*row)
                for row in sorted(set(mismatches))
            )
        )
