"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to every executor.

    These folders are not deleted because results are read from them lazily. They are grouped by
    application ID for easy cleanup after the application ends.
    """
    app_folder = f"{_shared_folder(spark).rstrip('/')}/shardfold/{spark.sparkContext.applicationId}"
    return f"{app_folder}/{prefix}-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shardfold-"))
    return sc.getCheckpointDir()


def save(df: DataFrame, location: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch folder to compute it once and truncate its lineage.

    The written table survives executor loss. Unlike a checkpoint, it also supports column pruning
    and gives Spark accurate size statistics for choosing a join strategy.
    """
    return save(df, new_scratch_folder(df.sparkSession, prefix))


def materialize_by(df: DataFrame, partition_col: str, prefix: str) -> DataFrame:
    """Like `materialize`, but partition by an integer column to enable partition pruning."""
    location = new_scratch_folder(df.sparkSession, prefix)
    df.write.partitionBy(partition_col).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
