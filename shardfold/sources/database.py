"""Database abstractions for listing, reading and writing named tables."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardfold.merge import TABLE
from shardfold.runtime import map_concurrently, literal_table, union_all
from shardfold.sources import files
from shardfold.sources.workspace import new_scratch_folder, save

ROW_COUNT = "row_count"


class Database(ABC):
    """A set of tables. Writing a table that already exists is an error."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def names(self) -> list[str]:
        """Return the names of the existing tables."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""

    @abstractmethod
    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table and read it back."""

    def require_free(self, names: Collection[str]) -> None:
        """Raise `FileExistsError` if any of these tables can't be written, so that the job fails fast."""
        if conflicts := sorted(
            name
            for name in self.names()
            if name in names and self._blocks_writing(name)
        ):
            raise FileExistsError(f"the target already has the tables {conflicts}")

    def _blocks_writing(self, existing_table: str) -> bool:
        return True

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def write_packed(self, names: Collection[str], packed_df: DataFrame) -> None:
        """Create one table per name from `packed_df`, which must contain rows for these tables only."""
        self.write_all({name: unpack(packed_df, name) for name in names})

    def row_counts(self, names: Collection[str]) -> DataFrame:
        """Return `table_name` and `row_count` for each named table, computed from the stored data."""
        zeros_df = literal_table(
            self.spark,
            [(name, 0) for name in names],
            f"{TABLE} string, {ROW_COUNT} int",
        )
        count_dfs = [
            df.withColumn(ROW_COUNT, F.lit(1)) for df in self._row_labels(names)
        ]
        return (
            union_all([zeros_df, *count_dfs])
            .groupBy(TABLE)
            .agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
        )

    def _row_labels(self, names: Collection[str]) -> list[DataFrame]:
        """Return DataFrames whose union contains the table name of every stored row."""
        tables = map_concurrently(self.spark, self.read, names)
        return [df.select(F.lit(name).alias(TABLE)) for name, df in tables.items()]


def unpack(packed_df: DataFrame, name: str) -> DataFrame:
    """Extract a single table from a packed table."""
    return packed_df.filter(F.col(TABLE) == name).drop(TABLE)


# Spark's encoding of partition values in directory names.
_ESCAPED_CHARACTERS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"


class FolderDatabase(Database):
    """A directory of Parquet tables, each stored as `table_name=<name>/` or `<name>.parquet`.

    New tables use the first, Hive-style layout. It lets a single Spark job write or count any number of
    tables that share a schema, without moving files afterwards.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark)
        self.location = location.rstrip("/")

    @classmethod
    def at_or_fresh(
        cls, spark: SparkSession, location: str | None, purpose: str
    ) -> FolderDatabase:
        """Return the database at `location`, or a new one in the shared workspace if no location is given."""
        return cls(spark, location or new_scratch_folder(spark, purpose))

    def folder(self, name: str) -> str:
        """Return the partition directory that the table is written to."""
        escaped_name = _ESCAPED_CHARACTERS.sub(
            lambda match: f"%{ord(match[0]):02X}", name
        )
        return f"{self.location}/{TABLE}={escaped_name or _EMPTY_VALUE}"

    def names(self) -> list[str]:
        return sorted(self._stored())

    def _stored(self) -> dict[str, str]:
        table_paths = {}
        for child in files.children(self.spark, self.location):
            if child.startswith(f"{TABLE}="):
                value = child.removeprefix(f"{TABLE}=")
                table_paths["" if value == _EMPTY_VALUE else unquote(value)] = (
                    f"{self.location}/{child}"
                )
            elif child.endswith(".parquet"):
                table_paths[child.removesuffix(".parquet")] = f"{self.location}/{child}"
        return table_paths

    def locate(self, name: str) -> str:
        """Return the path of an existing table."""
        for location in (self.folder(name), f"{self.location}/{name}.parquet"):
            if files.exists(self.spark, location):
                return location
        raise FileNotFoundError(f"{self.location} has no table {name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.locate(name))

    def read_packed(self, names: Collection[str], like: DataFrame) -> DataFrame:
        """Read tables written by `write_packed` back into one packed table with the schema of `like`."""
        if not names:
            return like.limit(0)
        reader = self.spark.read.schema(like.schema).option("basePath", self.location)
        return (
            reader.parquet(*map(self.folder, names))
            .fillna("", TABLE)
            .select(*like.columns)
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self.require_free([name])
        return save(df, self.folder(name))

    def write_packed(self, names: Collection[str], packed_df: DataFrame) -> None:
        self.require_free(names)
        packed_df.write.mode("append").partitionBy(TABLE).parquet(self.location)
        empty_tables = set(names) - set(self.names())
        self.write_all(dict.fromkeys(empty_tables, packed_df.drop(TABLE).limit(0)))

    def _row_labels(self, names: Collection[str]) -> list[DataFrame]:
        table_paths = self._stored()
        hive_style_tables = {
            name for name in names if table_paths.get(name) == self.folder(name)
        }
        labels_df = self.read_packed(
            hive_style_tables, literal_table(self.spark, [], f"{TABLE} string")
        )
        return [labels_df, *super()._row_labels(set(names) - hive_style_tables)]
