"""Single-pass approximate aggregations. Each task shuffles a fixed-size sketch instead of its rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 64
# Gives a quantile rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# A sketch of 2 ** 14 registers takes 16 KB and estimates distinct counts to within about 1%.
_DISTINCT_SKETCH_BITS = 14


def heavy_hitters(df: DataFrame, value_col: str, by: str, share: float) -> DataFrame:
    """Return the frequent values in each `by` group, with their `estimated_rows`.

    Every value with at least `share` of the group's non-null rows is returned, and none with less
    than half of that. The estimation error is less than a quarter of `share`.
    """
    # A sketch that tracks k values has a count error below 6 / k of the rows, even for values it omits.
    max_items_tracked = F.lit(math.ceil(24 / share))
    partial_df = (
        _group_with_salt(df.filter(F.isnotnull(value_col)), by)
        .agg(
            F.count("*").alias("seen"),
            F.call_function(
                "approx_top_k", value_col, max_items_tracked, max_items_tracked
            ).alias("top"),
        )
        .withColumn("total", F.sum("seen").over(Window.partitionBy(by)))
    )
    return (
        partial_df.select(by, "total", F.inline("top"))
        .groupBy(by, "total", F.col("item").alias(value_col))
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("total") * (0.75 * share))
        .drop("total")
    )


def quantile_cuts(
    df: DataFrame, value_col: str, by: Sequence[str], num_chunks: int
) -> DataFrame:
    """Return the `boundary` of each `cut` that splits a group's integers into chunks of roughly equal size.

    The sketch stores 64-bit integers. `percentile_approx` uses doubles and would lose precision on large ids.
    """
    boundaries = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([cut / num_chunks for cut in range(1, num_chunks)])
    )
    return (
        _group_with_salt(df.filter(F.isnotnull(value_col)), *by)
        .agg(F.kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*by)
        .agg(F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(*by, F.posexplode(boundaries).alias("cut", "boundary"))
        .withColumn("cut", F.col("cut") + 1)
    )


def distinct_sketches(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Build a HyperLogLog `sketch` of the non-null values in each `by` group."""
    # Hash the values first, because the sketch ignores empty strings.
    value_hash = F.when(F.isnotnull(value_col), F.xxhash64(value_col))
    partial_df = _group_with_salt(df, by).agg(
        F.hll_sketch_agg(value_hash, _DISTINCT_SKETCH_BITS).alias("sketch")
    )
    return partial_df.groupBy(by).agg(F.hll_union_agg("sketch").alias("sketch"))


def _group_with_salt(df: DataFrame, *by: str) -> GroupedData:
    """Salt each group by input partition id, so that no single task has to merge all of a group's sketches."""
    return df.groupBy(*by, (F.spark_partition_id() % _SALT_BUCKETS).alias("lane"))
