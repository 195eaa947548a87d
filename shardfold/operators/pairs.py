"""Pairwise shard comparisons. Pairs are formed between shards, never between their rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.merge import SHARD
from shardfold.sources.workspace import materialize

PAIR = ("low_shard", "high_shard")
_BLOCK_SHARDS = 24


def build_shard_pairs(per_shard_df: DataFrame, *metric_cols: str) -> DataFrame:
    """Expand one row per shard into one row per shard pair, with `low_<metric>` and `high_<metric>` columns.

    Shards are hashed into small blocks, and each pair of blocks forms a tile. Tiles are distributed across
    the cluster, so a shard's metrics are shuffled once per block instead of once per pair.
    """
    shards_df = materialize(per_shard_df.select(SHARD, *metric_cols), "shards")
    num_blocks = max(1, math.ceil(shards_df.count() / _BLOCK_SHARDS))
    replicated_df = shards_df.select(
        F.struct("*").alias("member"),
        F.pmod(F.xxhash64(SHARD), F.lit(num_blocks)).alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("other"),
    ).withColumn(
        "tile", F.least("own", "other") * num_blocks + F.greatest("own", "other")
    )
    # Repartition explicitly: Spark would size tasks by their small input, not by the pairs they generate.
    tiles = replicated_df.repartition(2 * num_blocks - 1, "tile").groupBy(
        "tile", (F.col("own") == F.col("other")).alias("alone")
    )
    pairs_df = _explode_pairs(
        tiles.agg(
            F.sort_array(F.collect_list(F.struct("member", "own"))).alias("members")
        )
    )
    select_exprs = (
        f"{side}.member.{name} AS {side}_{name}"
        for name in shards_df.columns
        for side in ("low", "high")
    )
    return pairs_df.filter("alone OR low.own != high.own").selectExpr(*select_exprs)


def count_shared_values(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Count the distinct non-null values `shared` by each pair of shards within each `by` group.

    Values are first counted by the set of shards that contain them, so pairs are generated once per
    shard set instead of once per value.
    """
    shard_sets_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(by, value_col)
        .agg(F.sort_array(F.collect_set(SHARD)).alias("members"))
    )
    set_counts_df = (
        shard_sets_df.filter(F.size("members") > 1).groupBy(by, "members").count()
    )
    pair_cols = F.col("low").alias(PAIR[0]), F.col("high").alias(PAIR[1])
    return (
        _explode_pairs(set_counts_df)
        .groupBy(by, *pair_cols)
        .agg(F.sum("count").alias("shared"))
    )


def _explode_pairs(df: DataFrame) -> DataFrame:
    """Pair each element of the sorted array `members` (`low`) with every later element (`high`)."""
    exploded_df = df.select("*", F.posexplode("members").alias("index", "low"))
    later_members = F.slice("members", F.col("index") + 2, F.size("members"))
    return exploded_df.withColumn("high", F.explode(later_members)).drop(
        "members", "index"
    )
