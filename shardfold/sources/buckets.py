"""Bucketed Parquet tables, which can be joined repeatedly on their bucket key without a shuffle.

Spark stores bucketing metadata in the catalog rather than in the data files, so each function temporarily
registers the directory as an external table to write or resolve it. Dropping that table leaves the files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shardfold.runtime import quoted
from shardfold.sources.files import qualify_path


def save_bucketed(
    df: DataFrame, location: str, bucket_columns: Sequence[str], num_buckets: int
) -> DataFrame:
    """Write a new bucketed table and read it back. Input already partitioned by bucket yields one file per bucket."""
    spark = df.sparkSession
    with _temporary_catalog_table(spark) as table_name:
        writer = df.write.bucketBy(num_buckets, *bucket_columns).sortBy(*bucket_columns)
        writer.saveAsTable(
            table_name, format="parquet", path=qualify_path(spark, location)
        )
        return spark.table(table_name)


def open_bucketed(
    spark: SparkSession,
    location: str,
    schema: StructType,
    bucket_columns: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a table written by `save_bucketed` with the same bucket columns and number of buckets."""
    with _temporary_catalog_table(spark) as table_name:
        path = qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(map(quoted, bucket_columns))}) INTO {num_buckets} BUCKETS LOCATION '{path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"shardfold_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
