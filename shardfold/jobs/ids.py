"""Jobs that offset counter-generated ids, which overlap across servers, and check for remaining collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfold.functions.numbers import shift_key
from shardfold.game import COUNTER_TABLES, FLEET_MERGE, KEY_OFFSET, KEYS, PAIR_MERGE
from shardfold.jobs.tables import read_table, read_tables, move_shard_column_first
from shardfold.merge import SHARD, TABLE, Merge
from shardfold.operators import checks
from shardfold.operators.filters import keep_primary
from shardfold.operators.keys import compute_disjoint_offsets, offset_keys
from shardfold.operators.lookup import Lookup, attach
from shardfold.runtime import union_all
from shardfold.sources.database import FolderDatabase, unpack
from shardfold.sources.shards import PACKED

RELATIONS = "master_relation"
DAILY_TASKS = "master_daily_target"
GRADUATION_TASKS = "master_graduate_target"


def merge_mentor_relations(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Merge the servers' mentor relations, offsetting the absorbed server's ids beyond the primary's range.

    Ids that still collide are kept and reported in the `colliding_ids` table.
    """
    database = FolderDatabase.at_or_fresh(spark, target, "relations")
    relations = merge.select(read_table(spark, source, RELATIONS))
    merged = database.write(
        RELATIONS, offset_keys(relations, ["id"], merge.offset(KEY_OFFSET))
    )
    database.write("colliding_ids", checks.find_duplicate_values(merged, ["id"]))
    return move_shard_column_first(merged)


def merge_mentor_targets(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = PAIR_MERGE,
) -> DataFrame:
    """Merge daily and graduation tasks using their relations' id offset, and return each task with its mentor."""
    tables = read_tables(spark, source, [DAILY_TASKS, PACKED, RELATIONS], merge)
    offset = merge.offset(KEY_OFFSET)
    task_tables = {
        DAILY_TASKS: tables[DAILY_TASKS],
        GRADUATION_TASKS: unpack(tables[PACKED], GRADUATION_TASKS),
    }
    database = FolderDatabase.at_or_fresh(spark, target, "tasks")
    written_tables = database.write_all(
        {name: offset_keys(df, ["rid"], offset) for name, df in task_tables.items()}
    )
    all_tasks = union_all(
        (df.withColumn(TABLE, F.lit(name)) for name, df in written_tables.items()),
        fill_missing=True,
    )
    mentors = offset_keys(
        tables[RELATIONS].select(SHARD, "id", "master_id"), ["id"], offset
    )
    task_progress = all_tasks.select(
        TABLE, SHARD, "rid", "target_id", "progress", "updated_at"
    )
    return attach(task_progress, Lookup(mentors, {SHARD: SHARD, "id": "rid"}))


def key_conflicts(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """List the keys that would violate uniqueness if the servers' tables were unioned unchanged."""
    return checks.key_conflicts(read_tables(spark, source, KEYS, merge), KEYS, merge)


def key_crosswalk(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    merge: Merge = FLEET_MERGE,
) -> DataFrame:
    """Write the mapping from old to new counter ids using the fixed offset, flagging new ids that still collide."""
    ids = _select_counter_ids(read_tables(spark, source, [RELATIONS, PACKED], merge))
    merge = merge.resolved(ids)
    # A new id has at most one source id per shard, so a single aggregation deduplicates and detects collisions.
    source_ids = F.collect_set(F.struct(SHARD, F.col("id").alias("old_id"))).alias(
        "origins"
    )
    grouped_by_new_id = ids.groupBy(
        TABLE, shift_key(F.col("id"), merge.offset(KEY_OFFSET)).alias("new_id")
    )
    has_collision = (F.size("origins") > 1).alias("collides")
    crosswalk = grouped_by_new_id.agg(source_ids).select(
        TABLE, F.inline("origins"), "new_id", has_collision
    )
    return FolderDatabase.at_or_fresh(spark, target, "crosswalk").write(
        "key_crosswalk", crosswalk
    )


def safe_key_offsets(
    spark: SparkSession, source: str, *, merge: Merge = FLEET_MERGE
) -> DataFrame:
    """Compute collision-free id offsets from the data, including for previously merged servers."""
    ids = _select_counter_ids(read_tables(spark, source, [RELATIONS, PACKED], merge))
    return compute_disjoint_offsets(ids, "id", TABLE, merge.primary, KEY_OFFSET)


def sequence_headroom(
    spark: SparkSession, source: str, *, merge: Merge = PAIR_MERGE
) -> DataFrame:
    """Report how many ids each of the primary's counters can issue before a collision, and a safe restart value."""
    tables = read_tables(spark, source, [RELATIONS, PACKED], merge)
    ids = offset_keys(_select_counter_ids(tables), ["id"], merge.offset(KEY_OFFSET))
    counters = (
        keep_primary(unpack(tables[PACKED], "sequence"), merge)
        .filter(F.col("payload").isin(*COUNTER_TABLES) & F.isnotnull("id"))
        .groupBy(F.col("payload").alias(TABLE))
        .agg(F.max("id").alias("next_id"))
    )
    # Safe to broadcast: there is at most one row per counter table.
    ids_ahead = ids.join(F.broadcast(counters), TABLE).filter("id >= next_id")
    used_ranges = ids_ahead.groupBy(TABLE).agg(
        F.min("id").alias("first_taken_id"), F.max("id").alias("last_taken_id")
    )
    return counters.join(used_ranges, TABLE, "left").select(
        TABLE,
        "next_id",
        "first_taken_id",
        (F.col("first_taken_id") - F.col("next_id")).alias("free_ids"),
        F.coalesce(shift_key(F.col("last_taken_id"), F.lit(1)), "next_id").alias(
            "safe_next_id"
        ),
    )


def forecast_id_growth(
    spark: SparkSession, source: str, *, horizon_days: int = 365
) -> DataFrame:
    """Forecast mentor relation counts by linear regression, and flag servers that will exceed their id range."""
    relations = read_table(spark, source, RELATIONS).filter("created_at IS NOT NULL")
    daily_counts = relations.groupBy(
        SHARD, F.col("created_at").cast("date").alias("day")
    ).count()
    window = Window.partitionBy(SHARD).orderBy("day")
    points = daily_counts.withColumns(
        {
            "x": F.datediff("day", F.min("day").over(window)),
            "y": F.sum("count").over(window),
        }
    )
    forecast = F.regr_intercept("y", "x") + F.regr_slope("y", "x") * (
        F.max("x") + horizon_days
    )
    shard_forecasts = points.groupBy(SHARD).agg(
        F.count("*").alias("active_days"),
        F.regr_slope("y", "x").alias("rows_per_day"),
        forecast.alias("forecast_rows"),
    )
    return shard_forecasts.withColumn(
        "outgrows_offset", F.col("forecast_rows") >= KEY_OFFSET
    )


def _select_counter_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name`, `shard` and `id` for every counter table row with a non-null id."""
    relation_ids = tables[RELATIONS].select(F.lit(RELATIONS).alias(TABLE), SHARD, "id")
    packed_ids = (
        tables[PACKED]
        .filter(F.col(TABLE).isin(*COUNTER_TABLES))
        .select(TABLE, SHARD, "id")
    )
    return relation_ids.unionByName(packed_ids).filter("id IS NOT NULL")
