"""Fold operations for small arrays, such as those with one element per shard."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def cumulative_fold(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the inclusive left scan of an array: `[a, b, c]` becomes `[a, f(a, b), f(f(a, b), c)]`."""

    def append_result(acc: Column, item: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

    return F.aggregate(
        F.slice(items, 2, F.size(items)), F.slice(items, 1, 1), append_result
    )
