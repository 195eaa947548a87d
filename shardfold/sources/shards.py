"""Read and write shards, and union their tables into a `Fleet`.

Merge rules operate on stacked tables: one DataFrame per table, with a `shard` column. This makes
appending shards free, and each table is scanned once regardless of the number of shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardfold.merge import ORIGIN_METADATA, SHARD, TABLE
from shardfold.operators.combine import SchemaMismatch, append_rows
from shardfold.runtime import (
    map_concurrently,
    literal_table,
    require_unused_columns,
    union_all,
)
from shardfold.sources import files
from shardfold.sources.database import ROW_COUNT, Database, FolderDatabase, unpack

# Name of the packed table, which holds the rows of all tables without a dedicated schema.
PACKED = "minor_rows"
# Changes the shards committed after their dump. Stored alongside the stacked tables, but not part of any database.
CHANGE_LOG = "change_log"


@dataclass(frozen=True)
class Shard:
    """One server's database."""

    number: int
    tables: Mapping[str, DataFrame]


def read_shard(
    database: Database, number: int, tables: Collection[str] | None = None
) -> Shard:
    """Discover a database's tables and read each with its stored schema, optionally limited to `tables`."""
    return Shard(
        number,
        map_concurrently(
            database.spark, database.read, _filter_names(database.names(), tables)
        ),
    )


def write_shard(shard: Shard, database: Database) -> Shard:
    """Write every table, including empty ones, and return a shard backed by the written data."""
    return Shard(shard.number, database.write_all(shard.tables))


def _filter_names(names: Sequence[str], include: Collection[str] | None) -> list[str]:
    return [name for name in names if include is None or name in include]


@dataclass(frozen=True)
class Fleet:
    """The stacked tables of several shards.

    By default, a shard has every table in `tables`, plus each table in `packed` for which it has rows.
    `holders` overrides this per table by listing the shards that have it.
    """

    tables: Mapping[str, DataFrame]
    packed: DataFrame | None = None
    holders: Mapping[str, Collection[int]] = field(default_factory=dict)

    @classmethod
    def of(cls, stacked: Mapping[str, DataFrame]) -> Fleet:
        return cls(
            {name: df for name, df in stacked.items() if name != PACKED},
            stacked.get(PACKED),
        )

    @classmethod
    def stack(cls, shards: Sequence[Shard], by_position: bool = False) -> Fleet:
        """Union each table across shards, primary first. Raises `SchemaMismatch` if a table's schemas differ.

        A `shard` column written by an earlier merge is overwritten. Any other `shard` column is rejected.
        """
        shard_dfs_by_table = defaultdict(dict)
        for shard in shards:
            for name, df in shard.tables.items():
                if any(
                    field.name.lower() == SHARD and field.metadata != ORIGIN_METADATA
                    for field in df.schema
                ):
                    raise SchemaMismatch(
                        f"table {name} of shard {shard.number} has a column {SHARD} of its own"
                    )
                shard_dfs_by_table[name][shard.number] = df.withColumn(
                    SHARD, F.lit(shard.number)
                )
        stacked = {}
        for name, shard_dfs in shard_dfs_by_table.items():
            try:
                stacked[name] = append_rows(
                    *shard_dfs.values(), by_position=by_position
                )
            except SchemaMismatch as mismatch:
                raise SchemaMismatch(
                    f"table {name} differs between shards: {mismatch}"
                ) from None
        return replace(
            cls.of(stacked),
            holders={
                name: set(shard_dfs_by_table[name])
                for name in shard_dfs_by_table
                if name != PACKED
            },
        )

    @property
    def stored(self) -> dict[str, DataFrame]:
        """The tables in the format accepted by `of`, with the packed table under `PACKED`."""
        return (
            dict(self.tables)
            if self.packed is None
            else {**self.tables, PACKED: self.packed}
        )

    def labelled(self) -> list[DataFrame]:
        """Return the stored tables, each with a `table_name` column like the packed table's."""
        for df in self.tables.values():
            require_unused_columns(df, TABLE)
        return [
            df if name == PACKED else df.withColumn(TABLE, F.lit(name))
            for name, df in self.stored.items()
        ]

    @cached_property
    def packed_holders(self) -> dict[str, list[int]]:
        if self.packed is None:
            return {}
        return dict(self.packed.groupBy(TABLE).agg(F.collect_set(SHARD)).collect())

    def names(self, shards: Collection[int]) -> list[str]:
        """List the tables present in at least one of `shards`, including packed tables."""
        defaults = self.packed_holders | dict.fromkeys(self.tables, shards)
        return sorted(
            name
            for name, table_shards in {**defaults, **self.holders}.items()
            if set(table_shards) & set(shards)
        )

    def table(self, name: str) -> DataFrame:
        if name in self.tables or self.packed is None:
            return self.tables[name]
        return unpack(self.packed, name)

    def schema(self, name: str) -> StructType:
        if name in self.tables or self.packed is None:
            return self.tables[name].schema
        return StructType(
            [column for column in self.packed.schema if column.name != TABLE]
        )

    def shard(self, number: int) -> Shard:
        """Return one shard's database as its server stores it, without the `shard` column."""
        in_shard = F.col(SHARD) == number
        return Shard(
            number,
            {
                name: self.table(name).filter(in_shard).drop(SHARD)
                for name in self.names([number])
            },
        )

    def transformed(self, transform: Callable[[DataFrame], DataFrame]) -> Fleet:
        """Return a copy of the fleet with `transform` applied to every stored table."""
        packed_df = None if self.packed is None else transform(self.packed)
        return replace(
            self,
            tables={name: transform(df) for name, df in self.tables.items()},
            packed=packed_df,
        )

    def renaming(self, new_names: Mapping[str, str]) -> Fleet:
        """Return a copy of the fleet with non-packed tables renamed according to `new_names`."""
        tables = {new_names.get(name, name): df for name, df in self.tables.items()}
        return Fleet(
            tables,
            self.packed,
            {
                new_names.get(name, name): shards
                for name, shards in self.holders.items()
            },
        )


def open_fleet(
    spark: SparkSession,
    location: str,
    shards: Sequence[int] | None = None,
    tables: Collection[str] | None = None,
) -> Fleet:
    """Discover the tables under `location`.

    If it contains one database per shard in `shard=<number>` folders, `shards` selects which to open.
    Otherwise it is read as stacked tables, ignoring the change log and tables without a `shard` column.
    """
    if databases := shard_databases(spark, location):
        if missing := set(shards or ()) - set(databases):
            raise FileNotFoundError(
                f"{location} has no database for the shards {sorted(missing)}"
            )
        return Fleet.stack(
            [
                read_shard(databases[number], number, tables)
                for number in shards or databases
            ]
        )
    database = FolderDatabase(spark, location)
    names = [
        name for name in _filter_names(database.names(), tables) if name != CHANGE_LOG
    ]
    discovered = map_concurrently(
        spark, lambda name: _read_stacked(database, name, shards), names
    )
    stacked = {name: df for name, df in discovered.items() if SHARD in df.columns}
    if not stacked:
        raise FileNotFoundError(
            f"{location} holds neither shard databases nor stacked tables"
        )
    return Fleet.of(stacked)


def _read_stacked(
    database: FolderDatabase, name: str, shards: Sequence[int] | None
) -> DataFrame:
    """Read a stacked table, validating schemas across shard partitions because Spark would infer from only one."""
    spark = database.spark
    location = database.locate(name)
    folders = _shard_folders(spark, location)
    partitions = [
        Shard(n, {name: spark.read.parquet(folders[n])})
        for n in shards or folders
        if n in folders
    ]
    if not partitions:
        return database.read(name)
    return spark.read.schema(Fleet.stack(partitions).stored[name].schema).parquet(
        location
    )


def _shard_folders(spark: SparkSession, location: str) -> dict[int, str]:
    names = files.children(spark, location, prefix=f"{SHARD}=")
    return dict(
        sorted((int(name.partition("=")[2]), f"{location}/{name}") for name in names)
    )


def shard_databases(spark: SparkSession, root: str) -> dict[int, FolderDatabase]:
    """Return the databases in the `shard=<number>` folders of `root`, in ascending shard order."""
    return {
        number: FolderDatabase(spark, folder)
        for number, folder in _shard_folders(spark, root).items()
    }


def export_shards(
    spark: SparkSession, fleet: Fleet, root: str
) -> dict[int, FolderDatabase]:
    """Write each shard as a separate database under `root`, scanning every table only once."""
    if files.children(spark, root):
        raise FileExistsError(f"{root} is not empty")
    # Jobs that write under the same root share its commit folder, so they must run sequentially.
    for df in fleet.labelled():
        df.write.mode("append").partitionBy(SHARD, TABLE).parquet(root)
    databases = shard_databases(spark, root)
    for number, database in databases.items():
        empty_tables = set(replace(fleet, packed=None).names([number])) - set(
            database.names()
        )
        database.write_all(
            {name: fleet.tables[name].drop(SHARD).limit(0) for name in empty_tables}
        )
    return databases


def list_tables(
    spark: SparkSession,
    databases: Mapping[int, Database],
    primary: int,
    tables: Collection[str] | None = None,
) -> DataFrame:
    """List each shard's tables with their `row_count` and whether they exist on the primary (`in_primary`)."""

    def count_rows(number: int) -> DataFrame:
        database = databases[number]
        return database.row_counts(_filter_names(database.names(), tables)).withColumn(
            SHARD, F.lit(number)
        )

    empty_df = literal_table(
        spark, [], f"{SHARD} int, {TABLE} string, {ROW_COUNT} bigint"
    )
    counts_df = union_all(
        [empty_df, *map_concurrently(spark, count_rows, databases).values()]
    )
    return counts_df.withColumn(
        "in_primary", F.bool_or(F.col(SHARD) == primary).over(Window.partitionBy(TABLE))
    )
