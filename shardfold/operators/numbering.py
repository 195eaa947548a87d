"""Assign consecutive row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardfold.runtime import quoted, require_unused_columns
from shardfold.sources.workspace import materialize


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group, without shuffling a whole group to one task.

    Rows are range partitioned and sorted, so a large group spans many partitions, each numbered locally.
    Adding the group's row count from earlier partitions gives the final row number. The sorted rows are
    materialized before being reused, so the numbering is stable if an executor is lost.
    """
    sort_keys = {f"_order{index}": key for index, key in enumerate(order_by)}
    require_unused_columns(
        df, output_col, *sort_keys, "_slice", "_counter", "_group", "_shift"
    )
    ranked_df = materialize(
        df.withColumns(sort_keys)
        .repartitionByRange(*group_cols, *sort_keys)
        .sortWithinPartitions(*group_cols, *sort_keys)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_counter": F.monotonically_increasing_id(),
            }
        )
        .drop(*sort_keys),
        "ranked",
    ).withColumn("_group", F.struct(*group_cols))
    stats_df = ranked_df.groupBy("_group", "_slice").agg(
        F.min("_counter").alias("_first"), F.count("*").alias("_size")
    )
    prior_count = F.sum("_size").over(
        Window.partitionBy("_group").orderBy("_slice")
    ) - F.col("_size")
    # Materializing gives this table a known size, so Spark broadcasts it when there are few groups.
    offsets_df = materialize(
        stats_df.select(
            "_group", "_slice", (prior_count - F.col("_first")).alias("_shift")
        ),
        "shifts",
    )
    row_num = F.col("_counter") + F.col("_shift") + 1
    return ranked_df.join(offsets_df, ["_group", "_slice"]).select(
        *map(quoted, df.columns), row_num.alias(output_col)
    )
