"""Streaming jobs for mentor relations and their daily tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shardfold.game import KEY_OFFSET, PAIR_MERGE, SCHEMAS
from shardfold.jobs.tables import read_table, move_shard_column_first
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators.keys import offset_keys
from shardfold.operators.lookup import Lookup, attach
from shardfold.runtime import run_concurrently
from shardfold.sources.releases import RETRACTED, LiveDatabase, Release, StoredTable
from shardfold.sources.workspace import new_scratch_folder, materialize
from shardfold.streaming.inbox import read_inbox, replay, create_replay_target
from shardfold.streaming.sink import QUARANTINE, KeyedTable, exactly_once_writer
from shardfold.streaming.standing import BucketedAppendTable

TASKS = "master_daily_target"
RELATIONS = "master_relation"
RELEASED = "released_tasks"
WAITING = "waiting_tasks"

PROGRESS = KeyedTable(
    "task_progress", key=("rid", "target_id"), newest_by=("updated_at", "progress")
)
_ARRIVED_RELATIONS = BucketedAppendTable(RELATIONS, key=(SHARD, "id"))
_AWAITED_RELATIONS = BucketedAppendTable("awaited_relations", key=(SHARD, "rid"))


def build_task_progress_writer(
    inbox: str, live_db: LiveDatabase, merge: Merge
) -> DataStreamWriter:
    """Build a writer that upserts each task's latest record into `task_progress` under its merged `rid`.

    Records with a null key are quarantined.
    """
    stream_df = merge.select(read_inbox(live_db.spark, inbox, SCHEMAS[TASKS]))
    live_db.ensure(
        {PROGRESS.name: stream_df.drop(SHARD).schema, QUARANTINE: stream_df.schema}
    )
    has_key = F.isnotnull("rid") & F.isnotnull("target_id")
    offset = merge.offset(KEY_OFFSET)

    def process_batch(batch_df: DataFrame, release: Release) -> Release:
        updates_df = offset_keys(batch_df.filter(has_key), ["rid"], offset).drop(SHARD)
        upserted, quarantined = run_concurrently(
            live_db.spark,
            lambda: PROGRESS.upsert(live_db, release, updates_df),
            lambda: live_db.stage({QUARANTINE: batch_df.filter(~has_key)}),
        )
        return upserted.appending(quarantined)

    return exactly_once_writer(stream_df, live_db, process_batch)


def stream_upsert_mentor_targets(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Stream both servers' task updates into one merged table of current task progress."""
    inbox = new_scratch_folder(spark, "inbox")
    live_db = create_replay_target(spark, target)
    replay(
        build_task_progress_writer(inbox, live_db, merge),
        {inbox: merge.select(read_table(spark, source, TASKS))},
    )
    return PROGRESS.read(live_db.current())


def build_task_links_writer(
    task_inbox: str, relation_inbox: str, live_db: LiveDatabase
) -> DataStreamWriter:
    """Build a writer that appends each task to `released_tasks` once it and its relation arrive, in either order.

    A stream-stream join without a watermark would keep every task in state indefinitely, with all tasks
    of a relation in one partition. Instead, pending tasks are stored in an append-only table that is read
    only when a missing relation arrives. A relation with many tasks is salted like any other hot key.
    """
    tasks_df = read_inbox(live_db.spark, task_inbox, SCHEMAS[TASKS])
    relations_df = read_inbox(live_db.spark, relation_inbox, SCHEMAS[RELATIONS]).select(
        SHARD, "id", "master_id", "pupil_id"
    )
    is_task = F.col("is_task")
    stream_df = tasks_df.withColumn("is_task", F.lit(True)).unionByName(
        relations_df.withColumn("is_task", F.lit(False)), allowMissingColumns=True
    )
    joined_schema = stream_df.select(*tasks_df.columns, "master_id", "pupil_id").schema
    schemas = {
        RELATIONS: relations_df.schema,
        _AWAITED_RELATIONS.name: tasks_df.select(SHARD, "rid").schema,
        RELEASED: joined_schema,
    }
    live_db.ensure(schemas | {WAITING: tasks_df.schema, QUARANTINE: tasks_df.schema})

    def join_relations(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return attach(
            df,
            Lookup(
                lookup_df.withColumn("arrived", F.lit(True)),
                {SHARD: SHARD, "id": "rid"},
            ),
        )

    def release_pending_tasks(
        new_relations_df: DataFrame, release: Release
    ) -> dict[str, StoredTable]:
        """Stage the changes that move tasks matching the new relations from `waiting_tasks` to `released_tasks`."""
        pending_keys_df = _AWAITED_RELATIONS.narrowed_for(
            release, new_relations_df, [SHARD, "id"]
        ).toDF(SHARD, "id")
        matched_df = materialize(
            new_relations_df.join(pending_keys_df, [SHARD, "id"], "left_semi"), "due"
        )
        if matched_df.isEmpty():
            return {}
        # A relation arrives only once, so none of its tasks can have been retracted yet.
        pending_history_df = release.spark.read.schema(tasks_df.schema).parquet(
            *release.tables[WAITING].folders
        )
        change_cols = F.stack(
            F.lit(2), *map(F.lit, (RELEASED, False, WAITING, True))
        ).alias(TABLE, RETRACTED)
        return live_db.stage_changes(
            join_relations(pending_history_df, matched_df)
            .filter("arrived")
            .select("*", change_cols)
        )

    def process_batch(batch_df: DataFrame, release: Release) -> Release:
        new_relations_df = batch_df.filter(~is_task).select(*relations_df.columns)
        new_tasks_df = batch_df.filter(is_task)
        release = _ARRIVED_RELATIONS.append(
            live_db,
            release.appending(release_pending_tasks(new_relations_df, release)),
            new_relations_df,
        )
        lookup_df = _ARRIVED_RELATIONS.narrowed_for(
            release, new_tasks_df, [SHARD, "rid"]
        )
        destination = (
            F.when(F.col("arrived"), RELEASED)
            .when(F.isnull("rid"), QUARANTINE)
            .otherwise(WAITING)
        )
        routed_df = join_relations(
            new_tasks_df.select(*tasks_df.columns), lookup_df
        ).withColumn(TABLE, destination)
        staged = Release(live_db.spark, tables=live_db.stage_packed(routed_df))
        if WAITING in staged.tables:
            release = _AWAITED_RELATIONS.append(
                live_db, release, staged.read(WAITING).select(SHARD, "rid").distinct()
            )
        return release.appending(staged.tables)

    return exactly_once_writer(stream_df, live_db, process_batch)


def stream_link_targets(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Stream all servers' tasks and relations, and return the tasks that have a matching relation."""
    tasks_df = read_table(spark, source, TASKS)
    relations_df = read_table(spark, source, RELATIONS)
    task_inbox = new_scratch_folder(spark, "inbox")
    relation_inbox = new_scratch_folder(spark, "inbox")
    live_db = create_replay_target(spark, target)
    replay(
        build_task_links_writer(task_inbox, relation_inbox, live_db),
        {task_inbox: tasks_df, relation_inbox: relations_df},
    )
    return move_shard_column_first(live_db.current().read(RELEASED))
