"""Random forests trained with Spark ML and evaluated as native column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

# Spark ML exposes a tree's nodes only as a debug string, in preorder.
_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<share>\S+)"
)


@dataclass(frozen=True)
class Split:
    """An internal tree node. A leaf is a float: the fraction of its training rows with label 1."""

    feature: str
    threshold: float
    at_most: Split | float
    above: Split | float


Tree = Split | float


def sort_training_sample(sample: DataFrame) -> DataFrame:
    """Sort a bounded sample into one partition, so training doesn't depend on input partitioning or row order."""
    return sample.coalesce(1).sortWithinPartitions(*sample.columns)


def has_both_classes(sample: DataFrame) -> bool:
    return sample.select("label").distinct().count() == 2


def train_forest(
    sample: DataFrame, feature_cols: Sequence[str], *, trees: int, depth: int
) -> tuple[Tree, ...]:
    """Fit trees to a 0/1 `label`, each on a bootstrap sample with a random feature subset at every split.

    With binary labels, regression splits are equivalent to Gini splits, and leaf values are probabilities.
    """
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(sample)
    regressor = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=2, seed=1
    )
    return tuple(
        _parse_tree(_NODE_PATTERN.finditer(tree.toDebugString), feature_cols)
        for tree in regressor.fit(assembled).trees
    )


def tree_to_sql(tree: Tree) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if({tree.feature} <= {tree.threshold!r}D, {tree_to_sql(tree.at_most)}, {tree_to_sql(tree.above)})"


def _parse_tree(nodes: Iterator[re.Match], feature_cols: Sequence[str]) -> Tree:
    node = next(nodes)
    if node["share"]:
        return float(node["share"])
    feature = feature_cols[int(node["feature"])]
    return Split(
        feature,
        float(node["threshold"]),
        _parse_tree(nodes, feature_cols),
        _parse_tree(nodes, feature_cols),
    )
