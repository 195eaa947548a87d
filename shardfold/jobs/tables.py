"""Helpers for reading the game's tables, unioned across shards, from either source layout."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shardfold.functions.json_text import to_lossless_json
from shardfold.game import FULL_TABLES, PACKED_SCHEMA
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators.combine import align_to_schema
from shardfold.runtime import map_concurrently, literal_table, quoted, union_all
from shardfold.sources.database import FolderDatabase
from shardfold.sources.shards import PACKED, Fleet, open_fleet, shard_databases

SOURCE_COLUMN = "source_column"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table across all shards."""
    return read_tables(spark, source, [name])[name]


def read_tables(
    spark: SparkSession, source: str, names: Iterable[str], merge: Merge | None = None
) -> dict[str, DataFrame]:
    """Read the named tables across all shards, or only the shards in `merge` if it is given.

    `source` holds either tables already unioned across shards, or one database per server, unioned on read.
    """
    if shard_databases(spark, source):
        tables = _union_databases(spark, source, list(names))
    else:
        tables = map_concurrently(spark, FolderDatabase(spark, source).read, names)
    return (
        tables
        if merge is None
        else {name: merge.select(df) for name, df in tables.items()}
    )


def open_minor_tables(spark: SparkSession, location: str) -> Fleet:
    """Open every table not in `FULL_TABLES`, each in its stored layout."""
    if not (databases := shard_databases(spark, location)):
        return Fleet.of(read_tables(spark, location, [PACKED]))
    table_names = {name for database in databases.values() for name in database.names()}
    return open_fleet(spark, location, tables=table_names - set(FULL_TABLES))


def _union_databases(
    spark: SparkSession, source: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    tables = dict(open_fleet(spark, source, tables=set(names) - {PACKED}).tables)
    if PACKED in names:
        tables[PACKED] = to_packed_layout(spark, open_minor_tables(spark, source))
    if missing := sorted(set(names) - tables.keys()):
        raise FileNotFoundError(f"{source} has no table {', '.join(missing)}")
    return {name: tables[name] for name in names}


def to_packed_layout(spark: SparkSession, fleet: Fleet) -> DataFrame:
    """Union all tables in the packed layout. Columns that don't fit its schema are serialized to `payload` as JSON."""
    schema = StructType.fromDDL(PACKED_SCHEMA)
    packed_dfs = [
        literal_table(spark, [], schema) if fleet.packed is None else fleet.packed
    ]
    compatible_fields = {
        (field.name, field.dataType.simpleString()) for field in schema
    } | {("id", "int"), ("rid", "int")}
    for name, df in sorted(fleet.tables.items()):
        if extra_columns := [
            column
            for column, dtype in df.dtypes
            if (column, dtype) not in compatible_fields or column == TABLE
        ]:
            payload = to_lossless_json(
                F.struct(
                    *(
                        quoted(column_name)
                        for column_name in df.columns
                        if column_name in (*extra_columns, "payload")
                    )
                )
            )
            df = df.select(
                *df.drop(*extra_columns, "payload").columns, payload.alias("payload")
            )
        packed_dfs.append(
            df.select(align_to_schema(df.columns, schema)).withColumn(
                TABLE, F.lit(name)
            )
        )
    return union_all(packed_dfs)


def move_shard_column_first(df: DataFrame) -> DataFrame:
    return df.select(
        SHARD, *(quoted(column) for column in df.columns if column != SHARD)
    )


def union_column_values(
    spark: SparkSession, source: str, columns: Iterable[str], data_type: str
) -> DataFrame:
    """Union several `table.column`s into one DataFrame of `table_name`, `source_column`, `shard` and `value`."""
    table_columns = [column.split(".") for column in columns]
    tables = read_tables(spark, source, (table for table, _ in table_columns))
    return union_all(
        tables[table].select(
            F.lit(table).alias(TABLE),
            F.lit(f"{table}.{column}").alias(SOURCE_COLUMN),
            SHARD,
            F.col(column).cast(data_type).alias("value"),
        )
        for table, column in table_columns
    )
