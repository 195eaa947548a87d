"""Stream the Parquet files that servers write to inbox folders, and replay stored tables through those folders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shardfold.runtime import map_concurrently
from shardfold.sources import files
from shardfold.sources.releases import LiveDatabase
from shardfold.sources.workspace import new_scratch_folder

REPLAY_BATCHES = 3


def read_inbox(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Stream Parquet files from `inbox` and its subfolders using the given schema."""
    files.make_folder(spark, inbox)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start or resume a stream, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def create_replay_target(spark: SparkSession, location: str | None) -> LiveDatabase:
    """Return the target database for a replay. It must have no tables, to avoid double-counting rows."""
    live_db = LiveDatabase.at_or_fresh(spark, location, "replay")
    if live_db.current().tables:
        raise FileExistsError(f"{live_db.location} already has tables")
    return live_db


def replay(
    writer: DataStreamWriter,
    dfs_by_inbox: Mapping[str, DataFrame],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Deliver each DataFrame to its inbox in batches, restarting the stream for each batch.

    Rows are hash-partitioned into batches to maximize out-of-order arrival.
    """
    spark = next(iter(dfs_by_inbox.values())).sparkSession

    def stage_batches(inbox: str) -> str:
        df = dfs_by_inbox[inbox]
        staging_folder = new_scratch_folder(spark, "outbox")
        batch_id = F.pmod(F.xxhash64(*df.columns), F.lit(batches))
        df.withColumn("replay_batch", batch_id).write.partitionBy(
            "replay_batch"
        ).parquet(staging_folder)
        return staging_folder

    staging_folders = map_concurrently(spark, stage_batches, dfs_by_inbox)
    for batch_id in range(batches):
        for inbox, staging_folder in staging_folders.items():
            if files.exists(
                spark, batch_folder := f"{staging_folder}/replay_batch={batch_id}"
            ):
                files.move(
                    spark,
                    batch_folder,
                    f"{inbox}/{staging_folder.rpartition('/')[2]}-{batch_id}",
                )
        run_available_now(writer)
