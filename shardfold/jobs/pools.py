"""Jobs that merge the prize pools stored in the `money_tree_reward` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.functions.json_text import is_bracketed
from shardfold.game import FLEET_MERGE, PAIR_MERGE
from shardfold.jobs.tables import read_table, move_shard_column_first
from shardfold.merge import SHARD, Merge
from shardfold.operators.filters import keep_primary
from shardfold.operators.pools import (
    fold_by_key,
    fold_latest,
    latest_row_per_shard,
    running_pools,
    spliced_rows,
)
from shardfold.sources.database import FolderDatabase

POOLS = "money_tree_reward"


def fold_prize_pool(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Add the absorbed server's latest prize pool and its winners to the primary's latest pool.

    Writes the pools and `unusable_winner_lists`: the input rows of the merge whose winners could not be
    carried over because `info` is neither null nor enclosed in brackets.
    """
    pools = merge.select(read_table(spark, source, POOLS))
    tables = {
        POOLS: keep_primary(fold_latest(pools, merge), merge).drop(SHARD),
        "unusable_winner_lists": spliced_rows(pools, merge).filter(
            ~is_bracketed(F.col("info"))
        ),
    }
    return FolderDatabase.at_or_fresh(spark, target, "pools").write_all(tables)[POOLS]


def merge_many_pools(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Return the running total and winner list of the primary's latest pool after each merge step."""
    history = running_pools(read_table(spark, source, POOLS), merge)
    return history.select(F.col(SHARD).alias("absorbed_shard"), "pool", "info")


def fold_pools_by_round(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Merge the full prize history, adding each absorbed pool to the primary's pool with the same id."""
    return fold_by_key(read_table(spark, source, POOLS), merge)


def latest_reward_per_shard(spark: SparkSession, source: str) -> DataFrame:
    """Return each server's latest prize pool, comparing string ids numerically."""
    return move_shard_column_first(
        latest_row_per_shard(read_table(spark, source, POOLS))
    )
