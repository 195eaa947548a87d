"""What a policy can do to a table within each shard, before any shards are combined.

A table's repairs apply in order. Another table that one of them reads is taken as it is in the source.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from shardfold.merge import Merge
from shardfold.operators.checks import CountMismatch
from shardfold.operators.keys import qualify_key, rekey_sequential, tag_shard
from shardfold.operators.orphans import drop_orphans
from shardfold.plans.rules import ColumnRequirements
from shardfold.runtime import (
    require_unused_columns,
    unused_column_name,
    run_concurrently,
)
from shardfold.sources.shards import Fleet
from shardfold.sources.workspace import materialize


@dataclass(frozen=True)
class Repair(ABC):
    # Whether it looks at one row at a time, and whether it is harmless on rows that have had it before.
    row_wise: ClassVar[bool] = False
    repeatable: ClassVar[bool] = False

    @abstractmethod
    def needs(self) -> ColumnRequirements:
        """The columns that the table must have."""

    @abstractmethod
    def apply(self, rows: DataFrame, fleet: Fleet, merge: Merge) -> DataFrame:
        """The repaired rows."""

    def reads(self) -> dict[str, ColumnRequirements]:
        """The other tables that it reads, with their columns."""
        return {}

    def layout(self, rows: DataFrame) -> DataFrame:
        """Rows with the columns of the repaired table, got without running or writing anything."""
        return rows


@dataclass(frozen=True)
class DropOrphans(Repair):
    """Drop the rows whose `column` is no `parent_key` of the table `parent` in their own shard."""

    repeatable = True
    column: str
    parent: str
    parent_key: str

    def needs(self) -> ColumnRequirements:
        return {self.column: DataType}

    def reads(self) -> dict[str, ColumnRequirements]:
        return {self.parent: {self.parent_key: DataType}}

    def apply(self, rows: DataFrame, fleet: Fleet, merge: Merge) -> DataFrame:
        """The result is stored, because a merge both writes and counts it."""
        parent = merge.select(fleet.table(self.parent))
        return materialize(
            drop_orphans(rows, self.column, parent, self.parent_key, merge.collation),
            "owned",
        )


@dataclass(frozen=True)
class Renumber(Repair):
    """Replace a text key by the shard number, a `0` and a position. `keep_old_as` names a column for the old."""

    key: str
    keep_old_as: str = ""

    def needs(self) -> ColumnRequirements:
        return {self.key: StringType}

    def layout(self, rows: DataFrame) -> DataFrame:
        require_unused_columns(rows, self.keep_old_as)
        return (
            rows.withColumn(self.keep_old_as, F.col(self.key))
            if self.keep_old_as
            else rows
        )

    def apply(self, rows: DataFrame, fleet: Fleet, merge: Merge) -> DataFrame:
        old = self.keep_old_as or unused_column_name("_old", rows)
        position = unused_column_name("_position", rows)
        renumbered = rekey_sequential(rows, self.key, old, position).drop(position)
        before, after = run_concurrently(
            rows.sparkSession, rows.count, renumbered.count
        )
        if before != after:
            raise CountMismatch(
                f"renumbering {self.key} left {after} rows instead of {before}"
            )
        return renumbered if self.keep_old_as else renumbered.drop(old)


@dataclass(frozen=True)
class QualifyKey(Repair):
    """Put `<shard>_` before a text key."""

    row_wise = True
    key: str

    def needs(self) -> ColumnRequirements:
        return {self.key: StringType}

    def apply(self, rows: DataFrame, fleet: Fleet, merge: Merge) -> DataFrame:
        return qualify_key(rows, self.key)


@dataclass(frozen=True)
class TagShard(Repair):
    """Add the shard number as `column`, next to `after`. It becomes part of the table's unique key."""

    row_wise = True
    column: str
    after: str

    def needs(self) -> ColumnRequirements:
        return {self.after: DataType}

    def layout(self, rows: DataFrame) -> DataFrame:
        return tag_shard(rows, self.column, self.after)

    def apply(self, rows: DataFrame, fleet: Fleet, merge: Merge) -> DataFrame:
        return self.layout(rows)
