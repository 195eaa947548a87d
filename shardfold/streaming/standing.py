"""Large lookup tables for streaming joins, bucketed so that only the micro-batch is shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shardfold.runtime import (
    has_small_inputs,
    estimate_partitions,
    shuffle_partitions,
    union_all,
)
from shardfold.sources import files
from shardfold.sources.buckets import open_bucketed, save_bucketed
from shardfold.sources.releases import LiveDatabase, Release, StoredTable
from shardfold.sources.workspace import new_scratch_folder


def prepare_static_keys(table: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Select a static table's unique key columns and bucket them once, unless they are small enough to broadcast."""
    keys = table.select(*key_columns)
    spark = table.sparkSession
    if has_small_inputs(keys):
        return keys
    num_buckets = max(shuffle_partitions(spark), estimate_partitions(keys))
    return save_bucketed(
        keys.repartition(num_buckets, *key_columns),
        new_scratch_folder(spark, "keys"),
        key_columns,
        num_buckets,
    )


def narrowed_for(
    batch: DataFrame, lookup: DataFrame, join_keys: Mapping[str, str]
) -> DataFrame:
    """Filter a lookup table to the rows that match the batch's join keys. Small tables are returned unfiltered.

    `join_keys` maps lookup columns to batch columns. Batch keys are deduplicated so hot keys don't skew the shuffle.
    """
    if has_small_inputs(lookup):
        return lookup
    return lookup.join(
        batch.select(*join_keys.values()).toDF(*join_keys).distinct(),
        list(join_keys),
        "left_semi",
    )


@dataclass(frozen=True)
class BucketedAppendTable:
    """A live database table with each folder bucketed by `key`. Small folders are compacted as it grows."""

    name: str
    key: tuple[str, ...]
    most_folders: int = 8

    def append(self, live: LiveDatabase, release: Release, rows: DataFrame) -> Release:
        table = release.tables[self.name]
        num_buckets = release.notes.get("buckets", shuffle_partitions(live.spark))
        retained_folders = table.folders
        if len(retained_folders) >= self.most_folders:
            small_folders, retained_folders = files.split_by_size(
                live.spark, retained_folders
            )
            rows = rows.unionByName(
                rows.sparkSession.read.schema(table.schema).parquet(*small_folders)
            )
        folder = live.staging().folder(self.name)
        save_bucketed(
            rows.repartition(num_buckets, *self.key), folder, self.key, num_buckets
        )
        return release.replacing(
            {self.name: StoredTable(table.schema, (*retained_folders, folder))}
        ).noting(buckets=num_buckets)

    def narrowed_for(
        self, release: Release, batch: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return the rows whose key appears in the batch's `key_columns`, or all rows if the table is small."""
        table = release.tables[self.name]
        all_rows = release.read(self.name)
        if not table.folders or has_small_inputs(all_rows):
            return all_rows
        join_keys = dict(zip(self.key, key_columns))
        num_buckets = release.notes["buckets"]
        parts = (
            open_bucketed(release.spark, folder, table.schema, self.key, num_buckets)
            for folder in table.folders
        )
        return union_all(narrowed_for(batch, part, join_keys) for part in parts)
