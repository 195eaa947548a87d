"""A live database with atomic commits across tables.

Spark has no multi-table transactions, so data is only ever written to new staging folders, and a
small release manifest lists the folders that make up each table. Creating the next manifest is the
only step visible to readers. Nothing is copied or deleted, and earlier releases stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardfold.merge import TABLE
from shardfold.operators.combine import row_hash, subtract_rows, sum_by_key
from shardfold.runtime import literal_table, union_all
from shardfold.sources import files
from shardfold.sources.database import ROW_COUNT, FolderDatabase
from shardfold.sources.workspace import new_scratch_folder

RETRACTED = "is_retracted"
UNMATCHED = "unmatched_retractions"
_BALANCE_SCHEMA = f"{TABLE} string, {ROW_COUNT} int, {UNMATCHED} int"


@dataclass(frozen=True)
class StoredTable:
    """A table stored in Parquet `folders`. Each row in the `retracted` folders cancels one matching row."""

    schema: StructType
    folders: tuple[str, ...] = ()
    retracted: tuple[str, ...] = ()

    def plus(self, other: StoredTable) -> StoredTable:
        """Return the union of both tables, using this table's schema."""
        return StoredTable(
            self.schema, self.folders + other.folders, self.retracted + other.retracted
        )

    @classmethod
    def of(cls, database: FolderDatabase, name: str) -> StoredTable:
        """Reference an existing table without copying its data."""
        return cls(
            database.read(name).schema,
            (files.qualify_path(database.spark, database.locate(name)),),
        )


@dataclass(frozen=True)
class Release:
    """A snapshot of a live database, or a draft of the next one. `notes` holds free-form JSON metadata."""

    spark: SparkSession
    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def read(
        self, name: str, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read a table, applying `prefilter` before retracted rows are subtracted."""
        table = self.tables[name]
        df = prefilter(self._scan(table, table.folders))
        return (
            subtract_rows(df, prefilter(self._scan(table, table.retracted)))
            if table.retracted
            else df
        )

    def row_counts(self) -> DataFrame:
        """Return the `table_name` and `row_count` of every table, after applying retractions."""
        return self.balance().drop(UNMATCHED)

    def balance(self) -> DataFrame:
        """Return `row_counts` plus `unmatched_retractions`, the number of retractions with no matching row.

        Columns are read only from tables that have retractions.
        """
        count_dfs = [
            literal_table(
                self.spark, [(name, 0, 0) for name in self.tables], _BALANCE_SCHEMA
            )
        ]
        stored_hashes, retracted_hashes = [], []
        for name, table in self.tables.items():
            for sign, folders, hashes in (
                (1, table.folders, stored_hashes),
                (-1, table.retracted, retracted_hashes),
            ):
                df = self._scan(table, folders)
                table_col = F.lit(name).alias(TABLE)
                if folders:
                    count_dfs.append(
                        df.select(
                            table_col,
                            F.lit(sign).alias(ROW_COUNT),
                            F.lit(0).alias(UNMATCHED),
                        )
                    )
                if table.retracted:
                    hashes.append(
                        df.select(
                            table_col,
                            row_hash(df).alias("digest"),
                            F.lit(sign).alias("copies"),
                        )
                    )
        if retracted_hashes:
            key = [TABLE, "digest"]
            retracted_df = union_all(retracted_hashes)
            unmatched_df = sum_by_key(
                key,
                retracted_df,
                union_all(stored_hashes).join(retracted_df, key, "left_semi"),
            ).filter("copies < 0")
            count_dfs.append(
                unmatched_df.selectExpr(
                    TABLE, f"-copies AS {ROW_COUNT}", f"-copies AS {UNMATCHED}"
                )
            )
        return sum_by_key([TABLE], *count_dfs)

    def _scan(self, table: StoredTable, folders: tuple[str, ...]) -> DataFrame:
        if not folders:
            return literal_table(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def replacing(self, tables: Mapping[str, StoredTable]) -> Release:
        return replace(self, tables={**self.tables, **tables})

    def appending(self, tables: Mapping[str, StoredTable]) -> Release:
        combined = {
            name: self.tables[name].plus(table)
            for name, table in tables.items()
            if name in self.tables
        }
        return self.replacing({**tables, **combined})

    def noting(self, **notes: object) -> Release:
        return replace(self, notes={**self.notes, **notes})


class LiveDatabase:
    """The releases stored at one location. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)

    @classmethod
    def at_or_fresh(
        cls, spark: SparkSession, location: str | None, prefix: str
    ) -> LiveDatabase:
        """Open the database at `location`, or a new one in the shared workspace if no location is given."""
        return cls(spark, location or new_scratch_folder(spark, prefix))

    def current(self) -> Release:
        """Return the latest release, or an empty release numbered 0 if none has been published."""
        manifests = files.children(self.spark, f"{self.location}/releases")
        return (
            self.release(int(manifests[-1].removesuffix(".json")))
            if manifests
            else Release(self.spark)
        )

    def release(self, number: int) -> Release:
        manifest = json.loads(files.read_text(self.spark, self._release_file(number)))
        tables = {
            name: StoredTable(
                StructType.fromJson(table["schema"]),
                tuple(table["folders"]),
                tuple(table["retracted"]),
            )
            for name, table in manifest["tables"].items()
        }
        return Release(self.spark, number, tables, manifest["notes"])

    def staging(self) -> FolderDatabase:
        """Return a new staging database, invisible to readers until a release references its tables."""
        return FolderDatabase(self.spark, f"{self.location}/data/{uuid.uuid4().hex}")

    def stage(self, tables: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        """Write tables to a new staging database."""
        staging = self.staging()
        written = staging.write_all(tables)
        return {
            name: StoredTable(df.schema, (staging.folder(name),))
            for name, df in written.items()
        }

    def stage_packed(self, packed_df: DataFrame) -> dict[str, StoredTable]:
        """Stage multiple tables in a single pass, routing each row by its `table_name`."""
        return self.stage_changes(packed_df.withColumn(RETRACTED, F.lit(False)))

    def stage_changes(self, packed_df: DataFrame) -> dict[str, StoredTable]:
        """Like `stage_packed`, but stage rows where `is_retracted` is true as retractions."""
        location = self.staging().location
        packed_df.write.partitionBy(RETRACTED, TABLE).parquet(location)

        def list_table_folders(partition_value: str) -> dict[str, tuple[str]]:
            partition = FolderDatabase(
                self.spark, f"{location}/{RETRACTED}={partition_value}"
            )
            return {name: (partition.folder(name),) for name in partition.names()}

        schema = packed_df.drop(RETRACTED, TABLE).schema
        added = list_table_folders("false")
        retracted = list_table_folders("true")
        return {
            name: StoredTable(schema, added.get(name, ()), retracted.get(name, ()))
            for name in added | retracted
        }

    def ensure(self, tables: Mapping[str, DataFrame | StructType]) -> Release:
        """Create any missing tables, either populated from a DataFrame or empty with the given schema."""
        release = self.current()
        missing = {
            name: source
            for name, source in tables.items()
            if name not in release.tables
        }
        if not missing:
            return release
        empty = {
            name: StoredTable(source)
            for name, source in missing.items()
            if isinstance(source, StructType)
        }
        populated = self.stage(
            {name: source for name, source in missing.items() if name not in empty}
        )
        return self.publish(release.replacing(empty | populated))

    def compact(self, names: Iterable[str]) -> Release:
        """Compact each named table into a single folder without changing its rows."""
        release = self.current()
        return self.publish(
            release.replacing(self.stage({name: release.read(name) for name in names}))
        )

    def tidied(self, draft: Release, max_folders: int) -> Release:
        """Compact the smaller half of any folder list longer than `max_folders`, without changing any rows."""

        def compact_folders(
            table: StoredTable, folders: tuple[str, ...]
        ) -> tuple[str, ...]:
            if len(folders) <= max_folders:
                return folders
            smaller, larger = files.split_by_size(self.spark, folders)
            df = self.spark.read.schema(table.schema).parquet(*smaller)
            return *larger, *self.stage({"joined": df})["joined"].folders

        return draft.replacing(
            {
                name: StoredTable(
                    table.schema,
                    compact_folders(table, table.folders),
                    compact_folders(table, table.retracted),
                )
                for name, table in draft.tables.items()
            }
        )

    def publish(self, draft: Release) -> Release:
        """Commit a draft as the current release. Raises `FileExistsError` if its base release is stale."""
        release = replace(draft, number=draft.number + 1)
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "folders": table.folders,
                "retracted": table.retracted,
            }
            for name, table in release.tables.items()
        }
        manifest = json.dumps({"tables": tables, "notes": release.notes})
        files.create_text(self.spark, self._release_file(release.number), manifest)
        return release

    def _release_file(self, number: int) -> str:
        return f"{self.location}/releases/{number:012d}.json"
