"""Single-task and distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.llm.workers import ship_package
from shardfold.sources.workspace import materialize

# Maximum number of edges processed in a single task, at 16 bytes each.
EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, *, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each connected `node` and its component's `root`, given edges between the integer columns `a` and `b`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbour with the smallest hash, which shrinks the graph by a constant factor, so even a long chain needs
    few iterations. Each iteration is materialized to the shared folder. Both sides of each join are then plain
    tables, which lets adaptive query execution split partitions skewed by a high-degree node or a giant component.

    An iteration costs several shuffles no matter how few edges remain, so once the graph has at most
    `links_per_task` edges, a single task processes the rest.
    """
    ship_package(edges_df.sparkSession)
    contractions: list[DataFrame] = []
    while (edges_df := _normalize_edges(edges_df)).count() > links_per_task:
        representatives_df = materialize(
            _choose_representatives(edges_df, seed=len(contractions)), "leaders"
        )
        contractions.append(representatives_df)
        edges_df = _replace_with_roots(
            _replace_with_roots(edges_df, "a", representatives_df),
            "b",
            representatives_df,
        )
    roots_df = materialize(
        edges_df.coalesce(1).mapInArrow(
            _compute_local_components, edges_df.toDF("node", "root").schema
        ),
        "roots",
    )
    for representatives_df in reversed(contractions):
        roots_df = _replace_with_roots(representatives_df, "root", roots_df)
    return materialize(roots_df, "components") if contractions else roots_df


def update_components(roots_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Update a `connected_components` result with new edges, treating each existing component as a single node."""
    merged_roots_df = connected_components(
        _replace_with_roots(_replace_with_roots(edges_df, "a", roots_df), "b", roots_df)
    )
    new_nodes_df = merged_roots_df.join(roots_df, "node", "left_anti")
    return materialize(
        _replace_with_roots(roots_df, "root", merged_roots_df).unionByName(
            new_nodes_df
        ),
        "components",
    )


def union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges to a union-find forest in place, keeping `roots[node]` the smallest node in its component."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_edges(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered_df.filter("a != b").distinct(), "links")


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    representative = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), representative.alias("root")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("root", hash_node("root")).alias("root")
    )


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    joined_df = df.join(
        roots_df.toDF("old", "new"), F.col(column) == F.col("old"), "left"
    )
    return joined_df.withColumn(column, F.coalesce("new", column)).drop("old", "new")
