"""Merge prize pools by summing their amounts and concatenating their JSON arrays of winners."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.functions.arrays import cumulative_fold
from shardfold.functions.json_text import concat_json_arrays
from shardfold.functions.numbers import truncate_toward_zero
from shardfold.functions.text import numeric_sort_keys
from shardfold.merge import SHARD, STEP, Merge


@dataclass(frozen=True)
class PoolColumns:
    """Column names for a pool's key (unique per shard), amount and JSON array payload."""

    key: str = "id"
    amount: str = "pool"
    payload: str = "info"


def latest_row_per_shard(df: DataFrame, key_col: str = "id") -> DataFrame:
    """Return each shard's row with the numerically largest string key. Each task shuffles one row per shard."""
    latest_row = F.max_by(F.struct(*df.columns), F.struct(*numeric_sort_keys(key_col)))
    return df.groupBy(SHARD).agg(latest_row.alias("_latest")).select("_latest.*")


def fold_latest(
    df: DataFrame, merge: Merge, columns: PoolColumns = PoolColumns()
) -> DataFrame:
    """Merge the absorbed shards' latest pools into the primary's latest row, leaving other rows unchanged."""
    final_pool_df = _fold_history(df, merge, columns).select(
        F.try_element_at("history", F.lit(-1)).alias("_folded")
    )
    final_pool = F.col("_folded")
    is_latest = merge.from_primary() & (F.col(columns.key) == final_pool[columns.key])
    # The final pool comes from a global aggregate, so at most one row is broadcast.
    joined_df = df.join(F.broadcast(final_pool_df), is_latest, "left")
    updates = {
        name: F.when(
            final_pool.isNotNull(), final_pool[name].cast(df.schema[name].dataType)
        ).otherwise(F.col(name))
        for name in (columns.amount, columns.payload)
    }
    return joined_df.withColumns(updates).drop("_folded")


def running_pools(
    df: DataFrame, merge: Merge, columns: PoolColumns = PoolColumns()
) -> DataFrame:
    """Return the primary's latest pool after each `step`, which merges in the latest pool of `shard`."""
    return (
        _fold_history(df, merge, columns)
        .select(F.inline("history"))
        .filter(F.col(STEP) > 0)
    )


def spliced_rows(
    df: DataFrame, merge: Merge, columns: PoolColumns = PoolColumns()
) -> DataFrame:
    """Return the latest rows whose payloads `fold_latest` concatenates (nonzero truncated amount), if any pools are merged."""
    has_amount = truncate_toward_zero(F.col(columns.amount).cast("double")) != 0
    should_merge = F.bool_or(merge.from_primary()) & F.bool_or(
        has_amount & ~merge.from_primary()
    )
    nonzero_pools = F.collect_list(F.when(has_amount, F.struct("*")))
    return (
        latest_row_per_shard(merge.select(df), columns.key)
        .agg(F.when(should_merge, nonzero_pools).alias("rows"))
        .select(F.inline("rows"))
    )


def fold_by_key(
    df: DataFrame, merge: Merge, columns: PoolColumns = PoolColumns()
) -> DataFrame:
    """Return each of the primary's pools merged with the absorbed shards' pools that have the same key."""
    history_df = _fold_groups(
        merge.select(df), merge.resolved(df), columns, columns.key
    )
    final_pools_df = history_df.select(
        F.try_element_at("history", F.lit(-1)).alias("_folded")
    ).select("_folded.*")
    return final_pools_df.drop(STEP, SHARD)


def _fold_history(df: DataFrame, merge: Merge, columns: PoolColumns) -> DataFrame:
    pools_df = merge.select(df).select(
        SHARD, columns.key, columns.amount, columns.payload
    )
    return _fold_groups(
        latest_row_per_shard(pools_df, columns.key), merge.resolved(df), columns
    )


def _fold_groups(
    df: DataFrame, merge: Merge, columns: PoolColumns, *group_cols: str
) -> DataFrame:
    """Return the step-by-step `history` of the primary's row for each group that has one.

    Each group must have at most one row per shard, which bounds the size of the collected array.
    """
    amount = F.col(columns.amount).cast("double").alias(columns.amount)
    pool = F.struct(
        merge.step().alias(STEP), SHARD, columns.key, amount, columns.payload
    )
    sorted_pools_df = df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(pool)).alias("pools")
    )
    history = cumulative_fold(
        F.col("pools"), lambda acc, incoming: _absorb(acc, incoming, columns)
    )
    return sorted_pools_df.filter(F.get("pools", 0)[STEP] == 0).select(
        history.alias("history")
    )


def _absorb(acc: Column, incoming: Column, columns: PoolColumns) -> Column:
    """Merge the `incoming` pool into the accumulated pool `acc`.

    Both amounts are first truncated toward zero. If the incoming amount is then 0, the pool is unchanged.
    If the accumulated amount is 0, its payload is replaced instead of extended.
    """
    acc_amount = truncate_toward_zero(acc[columns.amount])
    incoming_amount = truncate_toward_zero(incoming[columns.amount])
    merged_payload = concat_json_arrays(
        F.when(acc_amount != 0, acc[columns.payload]), incoming[columns.payload]
    )
    return F.struct(
        incoming[STEP].alias(STEP),
        incoming[SHARD].alias(SHARD),
        acc[columns.key].alias(columns.key),
        F.when(incoming_amount == 0, acc[columns.amount])
        .otherwise(acc_amount + incoming_amount)
        .alias(columns.amount),
        F.when(incoming_amount == 0, acc[columns.payload])
        .otherwise(merged_payload)
        .alias(columns.payload),
    )
