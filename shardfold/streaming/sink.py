"""Exactly-once streaming sink for a live database."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shardfold.operators.filters import keep_latest_by_key
from shardfold.sources.releases import LiveDatabase, Release

QUARANTINE = "quarantine"
# Each micro-batch adds a folder to a table. Above this limit, the small folders are compacted.
MOST_FOLDERS = 16

# Takes a micro-batch and the current release, stages the output, and returns a draft of the next release.
BatchStep = Callable[[DataFrame, Release], Release]


def exactly_once_writer(
    stream: DataFrame, live: LiveDatabase, step: BatchStep, output_mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that publishes one release per micro-batch and checkpoints under the target database."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{live.location}/checkpoint"
    )
    return writer.foreachBatch(
        lambda batch, batch_id: commit_batch(live, step, batch, batch_id)
    )


def commit_batch(
    live: LiveDatabase, step: BatchStep, batch: DataFrame, batch_id: int
) -> None:
    """Commit a micro-batch idempotently, skipping it if it was already published before a restart.

    The table updates and the batch ID are recorded in the same release file, so they commit atomically.
    """
    release = live.current()
    if batch_id > release.notes.get("batch", -1):
        live.publish(
            live.tidied(step(batch, release), MOST_FOLDERS).noting(batch=batch_id)
        )
    else:
        # A stateful query commits its state only when the batch is consumed.
        batch.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per `key`, ordered by `newest_by` with nulls lowest.

    An upsert appends only the deduplicated batch, so its cost is proportional to the batch size.
    Reads deduplicate across batches. The table is fully compacted every `compact_at` batches.
    """

    name: str
    key: tuple[str, ...]
    newest_by: tuple[str, ...]
    compact_at: int = 16

    def read(self, release: Release) -> DataFrame:
        rows = release.read(self.name)
        return (
            self._winners(rows) if len(release.tables[self.name].folders) > 1 else rows
        )

    def upsert(self, live: LiveDatabase, release: Release, rows: DataFrame) -> Release:
        if len(release.tables[self.name].folders) < self.compact_at:
            return release.appending(live.stage({self.name: self._winners(rows)}))
        return release.replacing(
            live.stage(
                {self.name: self._winners(release.read(self.name).unionByName(rows))}
            )
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return keep_latest_by_key(rows, self.key, self.newest_by)
