"""Tests for physical plans and partition skew, which determine whether a job scales to a large cluster."""

from __future__ import annotations

import re
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardfold.game import FLEET_MERGE, PAIR_MERGE, POLICY
from shardfold.jobs import guilds, mail, name_reports, players, sizing, wealth
from shardfold.operators.combine import subtract_rows
from shardfold.operators.lookup import Lookup, attach
from shardfold.operators.numbering import number_rows
from shardfold.operators.orphans import drop_orphans
from shardfold.operators.reassign import remap_ids
from shardfold.operators.sketches import heavy_hitters
from shardfold.plans.engine import plan_merge
from shardfold.runtime import literal_table
from shardfold.sources.shards import open_fleet
from shardfold.sources.workspace import materialize
from tests.support import assert_rows_equal, to_multiset, get_final_plan

NUM_ROWS = 90_000


@pytest.fixture
def cluster(spark) -> SparkSession:
    """Return a session with auto-broadcast and partition coalescing disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_df(session: SparkSession, hot_key: int | None = 0) -> DataFrame:
    """Build a DataFrame where a third of the rows share `hot_key` and the rest have unique keys."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    return session.range(NUM_ROWS, numPartitions=12).withColumn("key", key)


def get_max_partition_size(df: DataFrame) -> int:
    return max(
        to_multiset(df.withColumn("task", F.spark_partition_id()), ["task"]).values()
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_distributes_hot_key_across_partitions(cluster, hot_key):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    df = make_skewed_df(cluster, hot_key)
    counts_df = df.groupBy(F.col("key").cast("int").alias("key")).count()
    joined_df = attach(df, Lookup(counts_df, {"key": "key"}))
    assert get_max_partition_size(joined_df) < 1.5 * NUM_ROWS / 16
    hot_key_count = None if hot_key is None else NUM_ROWS // 3
    assert_rows_equal(
        joined_df.groupBy("count").agg(F.count("*").alias("rows")),
        [(hot_key_count, NUM_ROWS // 3), (1, 2 * NUM_ROWS // 3)],
    )


@pytest.mark.parametrize(
    ("child_type", "children", "parent_type", "parents", "orphans"),
    [
        ("string", ["007", "7", "08", "9", "x"], "bigint", [7, 8], ["9", "x"]),
        ("bigint", [7, 8, 9], "string", ["007", "7", "08", "x"], [9]),
        ("int", [1, 2, 3], "double", [1.0, 2.5], [2, 3]),
        (
            "string collate UTF8_LCASE",
            ["ANN", "bo", "cy"],
            "string",
            ["ann", "Ann", "BO"],
            ["cy"],
        ),
        (
            "string",
            ["Zoé", "bo", "cy"],
            "string collate UNICODE_CI_AI",
            ["ZOE", "bö"],
            ["cy"],
        ),
    ],
)
def test_mixed_type_join_keys_match_consistently_with_and_without_broadcast(
    spark, cluster, child_type, children, parent_type, parents, orphans
):
    def make_keys_df(session: SparkSession, key_type: str, keys: list) -> DataFrame:
        df = literal_table(
            session, [(1, key) for key in keys], f"shard int, key {key_type.split()[0]}"
        )
        return df.withColumn("key", F.col("key").cast(key_type))

    child_keys = children + children[:1] * 500
    for session in (spark, cluster):
        valid_df = drop_orphans(
            make_keys_df(session, child_type, child_keys),
            "key",
            make_keys_df(session, parent_type, parents),
            "key",
        )
        assert_rows_equal(
            valid_df.select("key"), [key for key in child_keys if key not in orphans]
        )


def test_lookup_does_not_duplicate_rows_or_overwrite_columns(table):
    df = table("key bigint, `_key0` int, `_salt` int, `a.b` int", (7, 1, 2, 3))
    assert_rows_equal(
        attach(df, Lookup(table("key string, n int", ("07", 4)), {"key": "key"})),
        [(7, 1, 2, 3, 4)],
    )
    with pytest.raises(PySparkException, match="different rows for keys"):
        attach(
            df, Lookup(table("key string, n int", ("07", 4), ("7", 5)), {"key": "key"})
        ).collect()
    with pytest.raises(ValueError, match="already has a column _salt"):
        attach(df, Lookup(table("key bigint, `_salt` int"), {"key": "key"}))


def test_aqe_splits_skewed_partition_of_identical_rows(cluster):
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = cluster.range(NUM_ROWS, numPartitions=12).selectExpr(
        "IF(id < 100, id, 0) AS key"
    )
    assert "skew=true" in get_final_plan(
        attach(df, Lookup(df.groupBy("key").count(), {"key": "key"}))
    )


def test_salted_join_is_deterministic_after_shuffle_output_loss(cluster):
    df = make_skewed_df(cluster).repartition(7, "id")
    joined_df = attach(df, Lookup(df.groupBy("key").count(), {"key": "key"}))
    expected = sorted(joined_df.collect())
    spark_env = cluster._jvm.org.apache.spark.SparkEnv.get()
    map_output_tracker = spark_env.mapOutputTracker()
    for shuffle_id in sorted(
        map(int, map_output_tracker.shuffleStatuses().keys().mkString(",").split(","))
    )[-4:]:
        map_output_tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().blockManagerId()
        )
    assert sorted(joined_df.collect()) == expected


@pytest.mark.parametrize("hot_key", [0, None])
def test_number_rows_matches_window_row_number_across_partitions(cluster, hot_key):
    df = make_skewed_df(cluster, hot_key)
    sort_key = F.xxhash64("id")
    expected_df = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("key").orderBy(sort_key)).cast("bigint"),
    )
    numbered_df = number_rows(df, ["key"], [sort_key], "position")
    assert numbered_df.count() == NUM_ROWS
    assert numbered_df.exceptAll(expected_df).isEmpty()


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(cluster):
    value_expr = "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 101 = 1 THEN -2 WHEN id < 2000 THEN -3 ELSE id END"
    df = cluster.range(NUM_ROWS, numPartitions=3).selectExpr(
        "0 AS group", f"{value_expr} AS value"
    )
    assert_rows_equal(
        heavy_hitters(df, "value", by="group", share=0.02).select("value"), [-1, -3]
    )


def test_subtracting_few_rows_uses_broadcast_anti_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    remaining_df = subtract_rows(
        make_skewed_df(session).select("key"), session.range(3).toDF("key")
    )
    assert re.search("BroadcastHashJoin .* LeftAnti", get_final_plan(remaining_df))
    assert remaining_df.count() == NUM_ROWS - 3


def test_subtract_rows_distributes_remaining_duplicates_across_partitions(cluster):
    duplicates_df = cluster.range(NUM_ROWS).selectExpr("id - id AS key")
    remaining_df = subtract_rows(duplicates_df, cluster.range(1).toDF("key"))
    assert remaining_df.count() == NUM_ROWS - 1
    assert get_max_partition_size(remaining_df) < NUM_ROWS / 2


def test_remap_ids_join_is_pruned_when_remapped_column_is_not_selected(spark, table):
    df = spark.range(9).selectExpr("1 AS shard", "id AS owner", "id AS gold")
    remapped_df = remap_ids(
        df, {"owner": table("shard int, old_id bigint, new_id bigint", (1, 8, 80))}
    )
    assert_rows_equal(remapped_df.where("owner <> gold"), [(1, 80, 8)])
    assert "Join" not in get_final_plan(remapped_df.select("gold"))


def test_estimate_name_overlap_distributes_shard_pairs_across_partitions(
    spark, tmp_path
):
    names_df = spark.range(200 * 100).selectExpr(
        "int(id div 100) AS shard", "string(id div 100 * 50 + id % 100) AS name"
    )
    names_df.write.parquet(str(tmp_path / "player.parquet"))
    pairs = (
        sizing.estimate_name_overlap(spark, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert to_multiset((row.low_shard, row.high_shard) for row in pairs) == to_multiset(
        combinations(range(200), 2)
    )
    assert max(to_multiset(row.task for row in pairs).values()) < len(pairs) / 5
    assert all(
        abs(row.shared_names - 50 * (row.high_shard == row.low_shard + 1)) <= 7
        for row in pairs
    )


def test_guild_conflicts_are_computed_once_without_materializing_full_rows(
    cluster, awkward, monkeypatch
):
    materialize_calls = []

    def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
        materialize_calls.append((purpose, "notice" in df.columns))
        return materialize(df, purpose)

    monkeypatch.setattr("shardfold.operators.guilds.materialize", materialize_spy)
    plan = plan_merge(
        cluster,
        open_fleet(cluster, awkward.folder),
        replace(PAIR_MERGE, absorbed=(3, 5, 0)),
        POLICY,
    )
    scan_counts = [
        get_final_plan(plan.merged(name)).count("owner_name:string")
        for name in ("tong", "letters_player")
    ]
    assert scan_counts == [2, 0]
    assert to_multiset(materialize_calls) == {
        ("clashes", False): 3,
        ("leaders", False): 2,
    }


def test_row_wise_rules_scan_once_without_shuffle_for_any_shard_count(spark, awkward):
    fleet = open_fleet(spark, awkward.folder)
    plan = plan_merge(spark, fleet, FLEET_MERGE.resolved(fleet.table("player")), POLICY)
    for df in (
        plan.merged_packed(),
        *map(plan.merged, ("wealth", "master_daily_target", "title_fight", "letters")),
    ):
        physical_plan = get_final_plan(df)
        assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (
            1,
            0,
        )


def test_shard_filter_is_pushed_down_and_truncated_table_is_not_scanned(spark, awkward):
    plan = plan_merge(spark, open_fleet(spark, awkward.folder), PAIR_MERGE, POLICY)
    assert "PushedFilters: [In(shard, [1,3])]" in get_final_plan(plan.merged("wealth"))
    assert "FileScan" not in get_final_plan(plan.merged("arena"))


@pytest.mark.parametrize(
    "job",
    [
        players.merge_players_collated,
        name_reports.account_impact_report,
        guilds.guild_name_conflicts,
        guilds.leader_name_mismatches,
        mail.unclaimed_attachments,
        mail.repair_garbled_mail,
        sizing.shard_pair_overlap,
        sizing.estimate_name_overlap,
        wealth.player_balance_check,
        wealth.screen_key_conflicts,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    large_spark, awkward, job
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast",
        get_final_plan(job(large_spark, awkward.folder)),
    )
