"""Streaming detection of duplicate character names across shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shardfold.game import SCHEMAS
from shardfold.jobs.tables import read_table
from shardfold.merge import SHARD
from shardfold.runtime import estimate_partitions
from shardfold.session import clone_session
from shardfold.sources.releases import LiveDatabase, Release
from shardfold.sources.workspace import new_scratch_folder
from shardfold.streaming.inbox import read_inbox, replay, create_replay_target
from shardfold.streaming.sink import KeyedTable, exactly_once_writer

# `copies` increases monotonically for each name, so it serves as the row version.
NAME_CLASHES = KeyedTable("name_clashes", key=("name",), newest_by=("copies",))

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric costs an extra read on every update.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_name_clashes_writer(
    inbox: str, live: LiveDatabase, state_partitions: int | None = None
) -> DataStreamWriter:
    """Build a writer that upserts names used on multiple shards into `name_clashes`, with their earliest owner.

    The state store holds one small row per distinct name, and a micro-batch updates only the names it contains.
    State can outgrow the heap, so RocksDB is used unless the session configures another provider.
    `state_partitions` defaults to the session's shuffle partition count and cannot change after the first run.
    """
    settings = {
        key: live.spark.conf.get(key, value)
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    stream = read_inbox(
        clone_session(live.spark, settings), inbox, SCHEMAS["player"]
    ).filter("name IS NOT NULL")
    owner_sort_key = F.struct(
        F.isnull("created_at").alias("undated"), "created_at", SHARD, "id"
    )
    name_stats = stream.groupBy("name").agg(
        F.count("*").alias("copies"),
        F.size(F.collect_set(SHARD)).cast("bigint").alias("shard_count"),
        F.min(owner_sort_key)[SHARD].alias("first_shard"),
        F.min(owner_sort_key)["id"].alias("first_id"),
    )
    live.ensure({NAME_CLASHES.name: name_stats.schema})

    def process_batch(batch: DataFrame, release: Release) -> Release:
        return NAME_CLASHES.upsert(live, release, batch)

    return exactly_once_writer(
        name_stats.filter("shard_count > 1"), live, process_batch, output_mode="update"
    )


def stream_name_clashes(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Stream characters from all shards and return the names used on more than one shard."""
    inbox = new_scratch_folder(spark, "inbox")
    live = create_replay_target(spark, target)
    players = read_table(spark, source, "player")
    replay(
        build_name_clashes_writer(inbox, live, estimate_partitions(players)),
        {inbox: players},
    )
    return NAME_CLASHES.read(live.current())
