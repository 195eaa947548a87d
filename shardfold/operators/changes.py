"""Change data capture (CDC) logs, in which each record holds a `before` and an `after` row image.

Inserts have a null `before`, and deletes have a null `after`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.runtime import union_all

BEFORE = "before"
AFTER = "after"


def drop_noop_changes(changes: DataFrame) -> DataFrame:
    """Drop changes whose before and after images are equal."""
    return changes.filter(~F.col(BEFORE).eqNullSafe(F.col(AFTER)))


def change_kind() -> Column:
    return (
        F.when(F.isnull(BEFORE), "insert")
        .when(F.isnull(AFTER), "delete")
        .otherwise("update")
    )


def invert_changes(changes: DataFrame) -> DataFrame:
    """Swap the before and after images to produce a log that reverts `changes`."""
    return changes.select(F.col(AFTER).alias(BEFORE), F.col(BEFORE).alias(AFTER))


def apply_changes(
    df: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Apply deletes and upserts by a unique, non-null key. The operation is idempotent."""
    before_rows, after_rows = (
        changes.filter(F.isnotnull(image)).select(f"{image}.*")
        for image in (BEFORE, AFTER)
    )
    changed_keys = union_all(
        images.select(*key_columns) for images in (before_rows, after_rows)
    )
    return after_rows.unionByName(df.join(changed_keys, list(key_columns), "left_anti"))
