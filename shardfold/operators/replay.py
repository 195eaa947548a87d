"""Replay row changes in commit order without processing them sequentially.

Each change has a `shard`, a `seq` that is unique within the shard, and `before` and `after` row images. It
deletes one copy of `before` from its table and inserts `after`. Rows match on all columns with null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardfold.merge import SHARD, TABLE
from shardfold.operators.changes import AFTER, BEFORE
from shardfold.operators.combine import subtract_rows, sum_by_key
from shardfold.runtime import quoted, unused_column_name, union_all
from shardfold.sources.workspace import materialize

# A row can change any number of times, so its history is aggregated in buckets of this many commits.
_SEQ_BUCKET_SIZE = 2**16
_MIN_SEQ = -(2**63)


def count_row_copies(
    tables: Sequence[DataFrame], change_logs: Sequence[DataFrame]
) -> DataFrame:
    """Count `copies` by `shard`, `table_name` and `row`, scanning each table once. Expects one change log per table.

    Only rows that a change might delete are counted individually. All others are counted under a null `row`.
    """
    return materialize(
        _union_row_types(
            [
                _count_table_copies(*pair)
                for pair in zip(tables, change_logs, strict=True)
            ]
        ),
        "stock",
    )


def find_failing_changes(
    row_counts_df: DataFrame, change_logs: Sequence[DataFrame]
) -> DataFrame:
    """Return the `shard` and `seq` of changes with no copy of `before` left once all earlier changes are applied.

    `row_counts_df` is the result of `count_row_copies` for the same `change_logs`. All tables are checked in one pass.
    """
    deltas_df = materialize(
        _union_row_types([_to_row_deltas(changes_df) for changes_df in change_logs]),
        "moves",
    )
    deltas_df = deltas_df.withColumn("stretch", F.expr(f"seq div {_SEQ_BUCKET_SIZE}"))

    initial_df = row_counts_df.filter(F.isnotnull("row")).select(
        "row", F.lit(_MIN_SEQ).alias("stretch"), "copies"
    )
    log_counts_df = deltas_df.select(
        "row", "stretch", "copies", (F.col("copies") < 0).cast("int").alias("removals")
    )
    totals_df = sum_by_key(["row", "stretch"], initial_df, log_counts_df)
    # With a hash as the leading key, the sorts rarely need to compare entire rows.
    history_window = Window.partitionBy(F.xxhash64("row"), "row").orderBy("stretch")
    totals_df = totals_df.withColumn(
        "earlier", F.sum("copies").over(history_window) - F.col("copies")
    )

    # Skip buckets that start with at least as many copies as deletes: they can't fail in any order.
    candidates_df = deltas_df.join(
        totals_df.filter("earlier < removals").select("stretch", "row", "earlier"),
        ["stretch", "row"],
    )
    remaining_copies = F.col("earlier") + F.sum("copies").over(
        Window.partitionBy("stretch", "row").orderBy("seq", "copies")
    )
    return (
        candidates_df.withColumn("left", remaining_copies)
        .filter("left < 0 AND copies < 0")
        .select(SHARD, "seq")
    )


def replay_changes(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply changes to a table. Assumes that none of them fails, in which case their order doesn't matter."""
    deletes_df, inserts_df = (
        changes_df.filter(F.isnotnull(image)).select(f"{image}.*")
        for image in (BEFORE, AFTER)
    )
    return subtract_rows(df.unionByName(inserts_df), deletes_df)


def _count_table_copies(df: DataFrame, changes_df: DataFrame) -> DataFrame:
    row = F.struct(*map(quoted, changes_df.schema[BEFORE].dataType.names))
    hash_col = unused_column_name("digest", df)
    before_hashes_df = changes_df.select(F.xxhash64(BEFORE).alias(hash_col)).distinct()
    joined_df = df.join(before_hashes_df, F.xxhash64(row) == F.col(hash_col), "left")
    images_df = joined_df.select(
        SHARD, TABLE, F.when(F.isnotnull(hash_col), row).alias("row")
    )
    return images_df.groupBy(SHARD, TABLE, "row").agg(F.count("*").alias("copies"))


def _to_row_deltas(changes_df: DataFrame) -> DataFrame:
    deltas_df = changes_df.select(
        SHARD,
        "seq",
        F.stack(F.lit(2), F.col(BEFORE), F.lit(-1), F.col(AFTER), F.lit(1)),
    )
    return deltas_df.toDF(SHARD, "seq", "row", "copies").filter(F.isnotnull("row"))


def _union_row_types(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables with different `row` schemas. A non-null row gets one field per table, with only its own populated."""
    field_names = [f"table{index}" for index in range(len(tables))]
    tagged_dfs = (
        df.withColumns({name: F.col("row"), "known": F.isnotnull("row")})
        for name, df in zip(field_names, tables)
    )
    union_df = union_all((df.drop("row") for df in tagged_dfs), fill_missing=True)
    return union_df.withColumn(
        "row", F.when(F.col("known"), F.struct(*field_names))
    ).drop("known", *field_names)
