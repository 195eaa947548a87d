"""Streaming ingestion and aggregation of wealth (gold) records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shardfold.game import PAIR_MERGE, SCHEMAS
from shardfold.jobs.tables import read_table, move_shard_column_first
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators.filters import keep_primary
from shardfold.session import clone_session
from shardfold.sources.releases import LiveDatabase, Release
from shardfold.sources.workspace import new_scratch_folder
from shardfold.streaming.inbox import read_inbox, replay, create_replay_target
from shardfold.streaming.sink import QUARANTINE, exactly_once_writer
from shardfold.streaming.standing import narrowed_for, prepare_static_keys

WEALTH = "wealth"
DAILY_TOTALS = "daily_totals"


def build_wealth_writer(
    inbox: str, live: LiveDatabase, primary_rows: DataFrame
) -> DataStreamWriter:
    """Build a writer that appends to `wealth`, seeded with `primary_rows`, and quarantines records reusing their IDs."""
    stream = read_inbox(live.spark, inbox, SCHEMAS[WEALTH])
    live.ensure({WEALTH: primary_rows, QUARANTINE: stream.schema})
    primary_ids = prepare_static_keys(primary_rows, ["id"])

    def process_batch(batch: DataFrame, release: Release) -> Release:
        existing_ids = narrowed_for(batch, primary_ids, {"id": "id"}).select(
            "id", F.lit(QUARANTINE).alias(TABLE)
        )
        return release.appending(
            live.stage_packed(
                batch.join(existing_ids, "id", "left").fillna(WEALTH, TABLE)
            )
        )

    return exactly_once_writer(stream, live, process_batch)


def stream_append_wealth(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Stream the absorbed shard's records into the primary shard and return every record with its `outcome`."""
    wealth = merge.select(read_table(spark, source, WEALTH))
    inbox = new_scratch_folder(spark, "inbox")
    live = create_replay_target(spark, target)
    replay(
        build_wealth_writer(inbox, live, keep_primary(wealth, merge)),
        {inbox: wealth.filter(~merge.from_primary())},
    )
    release = live.current()
    merged = release.read(WEALTH).withColumn(
        "outcome", F.when(merge.from_primary(), "primary").otherwise("appended")
    )
    return move_shard_column_first(
        merged.unionByName(
            release.read(QUARANTINE).withColumn("outcome", F.lit("conflict"))
        )
    )


def build_daily_totals_writer(inbox: str, live: LiveDatabase) -> DataStreamWriter:
    """Build a writer that maintains the `daily_totals` aggregate.

    State is one row per shard and day regardless of input volume, so each micro-batch overwrites the table.
    A few state partitions suffice; a typical cluster setting of thousands would write a checkpoint file for each.
    """
    stream = read_inbox(
        clone_session(live.spark, {"spark.sql.shuffle.partitions": "8"}),
        inbox,
        SCHEMAS[WEALTH],
    )
    totals = stream.groupBy(
        SHARD, F.col("create_time").cast("date").alias("event_day")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("gold").alias("gold_sum"),
        F.max("create_time").alias("last_time"),
    )
    live.ensure({DAILY_TOTALS: totals.schema})

    def process_batch(batch: DataFrame, release: Release) -> Release:
        return release.replacing(live.stage({DAILY_TOTALS: batch}))

    return exactly_once_writer(totals, live, process_batch, output_mode="complete")


def stream_daily_control_totals(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Stream records from all shards and return daily row counts and gold totals for migration reconciliation."""
    inbox = new_scratch_folder(spark, "inbox")
    live = create_replay_target(spark, target)
    replay(
        build_daily_totals_writer(inbox, live),
        {inbox: read_table(spark, source, WEALTH)},
    )
    return live.current().read(DAILY_TOTALS)
