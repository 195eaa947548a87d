"""Merge configuration: the participating shards, the merge time and the text collation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation

# A stacked table is the union of many shards' rows. This column identifies each row's source shard.
SHARD = "shard"
# Merged tables tag the shard column with this metadata to distinguish it from a source column of the same name.
ORIGIN_METADATA = {"shardfold": "origin"}
# A packed table is the union of many tables with the same schema. This column identifies each row's source table.
TABLE = "table_name"
# The 1-based position of an absorbed shard in the merge order. The primary's own rows have step 0.
STEP = "step"


def distinct_shards(df: DataFrame) -> list[int]:
    """Return the distinct shard numbers of a stacked table in ascending order."""
    return sorted(row[SHARD] for row in df.select(SHARD).distinct().collect())


def shard_position(shards: Sequence[int], column: str = SHARD) -> Column:
    """Return the zero-based index in `shards` of the shard number in `column`, or -1 if it is not found."""
    return (
        F.array_position(F.lit(list(shards)).cast("array<int>"), F.col(column)) - 1
    ).cast("int")


@dataclass(frozen=True)
class Merge:
    """A merge of the `absorbed` shards into `primary`, in order. `None` means all other shards, ascending.

    `at` is the servers' wall-clock time of the merge. Generated rows derive their ids and dates from
    it rather than from the system clock, so a retried task or a restarted job produces the same rows.

    `absorbed_before` is the number of shards previously merged into the primary. Their
    id ranges are already in use, so this merge's keys are offset past them.
    """

    primary: int
    absorbed: tuple[int, ...] | None
    at: datetime
    collation: Collation = Collation.EXACT
    absorbed_before: int = 0

    def __post_init__(self) -> None:
        if self.absorbed is not None and len(set(self.shards)) != len(self.shards):
            raise ValueError(
                f"a shard can take part in a merge only once: {self.shards}"
            )
        if self.at.tzinfo is not None:
            raise ValueError(
                "the merge time is a wall-clock time and must not have a time zone"
            )

    def resolved(self, df: DataFrame) -> Merge:
        """Return this merge with an explicit shard list, inferred from `df` if `absorbed` is None."""
        if self.absorbed is not None:
            return self
        return replace(
            self,
            absorbed=tuple(
                shard for shard in distinct_shards(df) if shard != self.primary
            ),
        )

    @property
    def shards(self) -> tuple[int, ...]:
        """The primary, then the absorbed shards in order."""
        if self.absorbed is None:
            raise ValueError(
                "name the shards to absorb, or find them with Merge.resolved"
            )
        return (self.primary, *self.absorbed)

    @property
    def steps(self) -> list[tuple[int, int]]:
        """Pairs of step number and the shard absorbed in that step."""
        return list(enumerate(self.shards))[1:]

    def select(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the participating shards."""
        return (
            df if self.absorbed is None else df.filter(F.col(SHARD).isin(*self.shards))
        )

    def from_primary(self) -> Column:
        return F.col(SHARD) == self.primary

    def step(self) -> Column:
        """Return the step in which each row is merged."""
        return shard_position(self.shards)

    def offset(self, ids_per_step: int) -> Column:
        """Return each row's key offset, allocating a range of `ids_per_step` ids to every step."""
        range_index = F.when(self.from_primary(), 0).otherwise(
            self.step() + self.absorbed_before
        )
        return F.try_multiply(range_index.cast("bigint"), F.lit(ids_per_step))

    def arrived_by(self, step: int) -> Column:
        """Return a predicate for rows that are in the merged database once `step` completes."""
        return F.col(SHARD).isin(*self.shards[: step + 1])

    def to_json(self) -> dict:
        return {
            "primary": self.primary,
            "absorbed": self.shards[1:],
            "at": self.at.isoformat(),
            "collation": self.collation.value,
            "absorbed_before": self.absorbed_before,
        }

    @classmethod
    def from_json(cls, data: dict) -> Merge:
        merge_time = datetime.fromisoformat(data["at"])
        collation = Collation(data["collation"])
        return cls(
            data["primary"],
            tuple(data["absorbed"]),
            merge_time,
            collation,
            data["absorbed_before"],
        )
