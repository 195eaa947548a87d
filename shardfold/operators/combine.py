"""Multiset operations on DataFrames: append, sum, subtract and diff."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardfold.runtime import has_small_inputs, quoted, union_all

_COPIES_PER_CHUNK = 10_000


class SchemaMismatch(ValueError):
    """Raised when appending tables with incompatible schemas. The message lists the mismatched columns."""


def schema_differences(
    target: StructType, source: StructType, by_position: bool = False
) -> list[str]:
    """Return a message for each column that is missing, unexpected or of the wrong type."""

    def index_fields(schema: StructType) -> dict:
        return {
            index if by_position else field.name: field
            for index, field in enumerate(schema)
        }

    expected = index_fields(target)
    actual = index_fields(source)
    differences = []
    for key, field in expected.items():
        if key not in actual:
            differences.append(f"{field.name} is missing")
        elif (
            actual_type := actual[key].dataType.simpleString()
        ) != field.dataType.simpleString():
            differences.append(
                f"{field.name} is {actual_type} instead of {field.dataType.simpleString()}"
            )
    return differences + [
        f"{field.name} is unexpected"
        for key, field in actual.items()
        if key not in expected
    ]


def append_rows(
    target_df: DataFrame, *source_dfs: DataFrame, by_position: bool = False
) -> DataFrame:
    """Union the DataFrames using the target's column names, keeping duplicates.

    A plain union coerces types and can turn `'007'` into 7. This validates the schemas and raises
    `SchemaMismatch` instead, before any data is read.
    """
    for df in source_dfs:
        if differences := schema_differences(target_df.schema, df.schema, by_position):
            raise SchemaMismatch("; ".join(differences))
    return union_all(
        [
            target_df,
            *(df.toDF(*target_df.columns) if by_position else df for df in source_dfs),
        ]
    )


def sum_by_key(key_cols: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum the non-key columns of several DataFrames by key. A DataFrame with no rows for a key contributes 0.

    This replaces a join of per-table aggregates. It needs one shuffle, and partial aggregation
    means each task emits a single row per key.
    """
    union_df = union_all(dfs, fill_missing=True)
    measures = [name for name in union_df.columns if name not in key_cols]
    return union_df.groupBy(*key_cols).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, retract_col: str) -> DataFrame:
    """Return the inserts and deletes that turn `old_df` into `new_df`. `retract_col` is true for deletes.

    `exceptAll` replicates all duplicates of a row in one task's memory, so this distributes them in chunks.
    """
    columns = new_df.columns
    delta_df = sum_by_key(
        columns,
        new_df.withColumn("_surplus", F.lit(1)),
        old_df.withColumn("_surplus", F.lit(-1)),
    )
    num_copies = F.abs("_surplus")
    chunks_df = (
        delta_df.filter("_surplus <> 0")
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(*columns, "_first")
    )
    chunk_size = F.least(num_copies - F.col("_first"), F.lit(_COPIES_PER_CHUNK)).cast(
        "int"
    )
    return chunks_df.select(
        *columns,
        F.explode(F.array_repeat(F.col("_surplus") < 0, chunk_size)).alias(retract_col),
    )


def row_hash(df: DataFrame) -> Column:
    """Return a null-aware 64-bit row hash. Spark's built-in hash skips nulls, so it can't tell which column is null."""
    columns = [F.col(quoted(name)) for name in df.columns]
    return F.xxhash64(*columns, *map(F.isnull, columns))


def subtract_rows(df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Remove one matching row from `df` per row in `deletes_df`. Small deletes avoid shuffling a large table."""

    def apply_deletes(target_df: DataFrame) -> DataFrame:
        return (
            diff_rows(deletes_df, target_df, "_lacking")
            .filter("NOT _lacking")
            .drop("_lacking")
        )

    if has_small_inputs(df) or not has_small_inputs(deletes_df):
        return apply_deletes(df)
    digest = row_hash(df).alias("_digest")
    unaffected_df, candidates_df = (
        df.select("*", digest)
        .join(deletes_df.select(digest), "_digest", how)
        .drop("_digest")
        for how in ("left_anti", "left_semi")
    )
    return unaffected_df.union(apply_deletes(candidates_df))


def align_to_schema(source_cols: Collection[str], schema: StructType) -> list[Column]:
    """Return select expressions that cast `source_cols` to `schema`, filling missing columns with null."""
    exprs = (
        F.col(quoted(field.name)) if field.name in source_cols else F.lit(None)
        for field in schema
    )
    return [
        expr.cast(field.dataType).alias(field.name)
        for expr, field in zip(exprs, schema)
    ]
