"""Resolve parent-pointer chains, such as from each server to the one it was merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.operators.lookup import Lookup, attach
from shardfold.sources.workspace import materialize


def resolve_chain_roots(df: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return the root of each unique `key` in an `end` column. A row with a null `parent_key` is its own root.

    The root is null if the chain has a cycle or reaches an unknown key. Pointer jumping doubles the distance
    covered in each iteration, so the iteration count is logarithmic in the length of the longest chain.
    The algorithm has converged once an iteration resolves no new rows.
    """
    state = df.select(
        key,
        F.coalesce(parent_key, key).alias("ahead"),
        F.isnull(parent_key).alias("ended"),
    )
    resolved_count = state.filter("ended").count()
    while True:
        next_hop = Lookup(
            state.select(key, F.struct("ahead", "ended").alias("next")), {key: "ahead"}
        )
        advanced = (
            attach(state.filter("NOT ended"), next_hop)
            .select(key, "next.*")
            .fillna(False)
        )
        state = materialize(state.filter("ended").unionByName(advanced), "chains")
        previous_count = resolved_count
        resolved_count = state.filter("ended").count()
        if resolved_count == previous_count:
            return state.select(
                key, F.when(F.col("ended"), F.col("ahead")).alias("end")
            )
