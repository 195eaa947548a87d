"""Remap keys to avoid collisions between shards."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.functions.arrays import cumulative_fold
from shardfold.functions.numbers import shift_key
from shardfold.functions.text import numeric_sort_keys
from shardfold.merge import SHARD
from shardfold.operators.numbering import number_rows
from shardfold.runtime import quoted, require_unused_columns

OLD_ID = "old_id"
ROW_POSITION = "row_position"
_KEY_SEPARATOR = "0"


def offset_keys(df: DataFrame, columns: Sequence[str], offset: Column) -> DataFrame:
    """Add `offset` to integer keys. Offsetting a key and its foreign keys equally preserves referential integrity."""
    return df.withColumns(
        {
            name: shift_key(F.col(name), offset, df.schema[name].dataType)
            for name in columns
        }
    )


def tag_shard(df: DataFrame, column: str, after: str) -> DataFrame:
    """Add the shard number as a new column directly following `after`, so the two form a composite key."""
    require_unused_columns(df, column)
    columns = [*map(quoted, df.columns)]
    insert_index = df.columns.index(after) + 1
    return df.select(
        *columns[:insert_index], F.col(SHARD).alias(column), *columns[insert_index:]
    )


def qualify_key(df: DataFrame, key_col: str) -> DataFrame:
    """Prefix a string key with `<shard>_`. Unlike `rekey_sequential`, this needs no shuffle and is never ambiguous."""
    return df.withColumn(
        key_col, F.concat(F.col(SHARD).cast("string"), F.lit("_"), key_col)
    )


def rekey_sequential(
    df: DataFrame, key_col: str, old_col: str = OLD_ID, position_col: str = ROW_POSITION
) -> DataFrame:
    """Replace a string key with the shard number, a `0`, and the row number within the shard.

    Rows are numbered in numeric order of the old key. `old_col` stores the old key and `position_col` the row number.
    """
    require_unused_columns(df, old_col)
    numbered_df = number_rows(df, [SHARD], numeric_sort_keys(key_col), position_col)
    return numbered_df.withColumns(
        {
            old_col: F.col(key_col),
            key_col: F.concat_ws(_KEY_SEPARATOR, SHARD, position_col),
        }
    )


def find_rekey_collisions(df: DataFrame, key_col: str) -> DataFrame:
    """Return the `rekey_sequential` rows whose new key collides across shards, with its count in `copies`.

    Two shards can collide only if one's key prefix starts with the other's, so only those shards are
    numbered. A shard's row count determines which keys it generates, so no group-by on the key is needed.
    """
    row_counts = dict(df.groupBy(SHARD).count().collect())
    prefixes = {shard: f"{shard}{_KEY_SEPARATOR}" for shard in row_counts}
    candidates = {
        shard
        for a, b in permutations(row_counts, 2)
        if prefixes[a].startswith(prefixes[b])
        for shard in (a, b)
    }

    def match_shard(shard: int) -> Column:
        has_prefix = F.col(key_col).rlike(f"^{prefixes[shard]}[1-9]")
        position = F.substr(key_col, F.lit(len(prefixes[shard]) + 1)).try_cast("bigint")
        return F.when(has_prefix & (position <= row_counts[shard]), shard)

    num_copies = F.size(F.array_compact(F.array(*map(match_shard, candidates)))).cast(
        "bigint"
    )
    rekeyed_df = rekey_sequential(df.filter(F.col(SHARD).isin(candidates)), key_col)
    return rekeyed_df.withColumn("copies", num_copies).filter("copies > 1")


def compute_disjoint_offsets(
    df: DataFrame, key: str, group_col: str, primary: int, unit: int
) -> DataFrame:
    """Return `min_id`, `max_id` and `id_offset` per group and shard, such that no shifted ID ranges overlap.

    The primary comes first, then the other shards in ascending order. Each offset is the smallest
    multiple of `unit` that shifts the shard's range above all previous ranges.
    """

    def assign_offset(previous: Column, current: Column) -> Column:
        previous_max = shift_key(previous["max_id"], previous["id_offset"])
        overlap = previous_max.cast("decimal(20)") - current["min_id"]
        offset = F.when(overlap < 0, 0).otherwise(overlap - overlap % unit + unit)
        in_range = (
            offset.try_cast("bigint").isNotNull()
            & (offset + current["max_id"]).try_cast("bigint").isNotNull()
        )
        overflow = F.raise_error(
            F.format_string(
                "the ids of shard %s overflow when they are raised", current[SHARD]
            )
        )
        return current.withField(
            "id_offset", F.when(in_range, offset.cast("bigint")).otherwise(overflow)
        )

    ranges_df = (
        df.filter(F.isnotnull(key))
        .groupBy(group_col, SHARD)
        .agg(F.min(key).alias("min_id"), F.max(key).alias("max_id"))
    )
    is_secondary = (F.col(SHARD) != primary).alias("secondary")
    initial_range = F.struct(
        is_secondary,
        SHARD,
        "min_id",
        "max_id",
        F.lit(0).cast("bigint").alias("id_offset"),
    )
    # The array has one element per shard, regardless of table size.
    sorted_df = ranges_df.groupBy(group_col).agg(
        F.sort_array(F.collect_list(initial_range)).alias("ranges")
    )
    return sorted_df.select(
        group_col, F.inline(cumulative_fold(F.col("ranges"), assign_offset))
    ).drop("secondary")
