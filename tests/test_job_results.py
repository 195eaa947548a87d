"""Run every job with its default arguments and validate the result against an independent reference."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pytest

from shardfold.registry import find_jobs
from shardfold.sql import expected_sql, has_sql
from tests import brute_force
from tests.support import to_multiset

JOBS = find_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]
JOBS_WITH_BRUTE_FORCE = [name for name in JOBS if hasattr(brute_force, name)]
JOBS_WITH_BOUNDS = [
    "estimate_name_overlap",
    "estimate_hot_keys",
    "estimate_copy_ranges",
    "rehearsal_sample",
    "learn_robot_rows",
]


@pytest.fixture(
    scope="module", params=["sf0.01", "awkward", "no_primary", "only_primary", "empty"]
)
def dataset(request, datasets):
    return datasets(request.param)


@pytest.fixture(scope="module")
def result_of(request, dataset, awkward, spark, large_spark, tmp_path_factory):
    """Run the selected jobs concurrently, since each is too small to saturate the machine on its own.

    The edge-case (`awkward`) tables are treated as large: they are partitioned by shard and their joins are salted.
    """
    session, source = spark, dataset.folder
    if dataset is awkward:
        session, source = large_spark, dataset.partitioned_copy(
            tmp_path_factory.mktemp("partitioned")
        )
    parametrized_tests = (
        item for item in request.session.items if hasattr(item, "callspec")
    )
    selected_jobs = dict.fromkeys(
        item.callspec.params.get("job") for item in parametrized_tests
    )

    def run_job(job: str):
        return JOBS[job](session, source).toArrow()

    pool = ThreadPoolExecutor(4)
    futures = {job: pool.submit(run_job, job) for job in selected_jobs if job in JOBS}
    yield lambda job: futures[job].result() if job in futures else run_job(job)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job, dataset, result_of):
    actual = result_of(job)
    expected = dataset.query(expected_sql(job))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())


@pytest.mark.parametrize("job", JOBS_WITH_BRUTE_FORCE)
def test_job_matches_brute_force(job, dataset, result_of):
    actual = result_of(job)
    assert to_multiset(actual.to_pylist()) == to_multiset(
        getattr(brute_force, job)(dataset.tables), actual.schema.names
    )


def test_name_overlap_is_within_five_percent(dataset, result_of):
    names_by_shard = defaultdict(set)
    for row in dataset.tables["player"]:
        names_by_shard[row["shard"]] |= {row["name"]} - {None}
    estimates = result_of("estimate_name_overlap").to_pylist()
    assert to_multiset(estimates, ["low_shard", "high_shard"]) == to_multiset(
        combinations(sorted(names_by_shard), 2)
    )
    for row in estimates:
        low_names = names_by_shard[row["low_shard"]]
        high_names = names_by_shard[row["high_shard"]]
        for column, exact_names in (
            ("low_names", low_names),
            ("high_names", high_names),
            ("union_names", low_names | high_names),
        ):
            assert abs(row[column] - len(exact_names)) <= max(
                2, 0.05 * len(exact_names)
            )
        assert row["shared_names"] >= 0
        assert abs(row["shared_names"] - len(low_names & high_names)) <= max(
            2, 0.05 * len(low_names | high_names)
        )


def test_hot_key_estimates_include_all_frequent_keys_and_exclude_rare_keys(
    dataset, result_of
):
    estimates = result_of("estimate_hot_keys").to_pylist()
    for table_name, column in (
        ("wealth", "player_id"),
        ("letters_player", "letter_id"),
        ("player", "name"),
    ):
        exact_counts = Counter(
            str(row[column])
            for row in dataset.tables[table_name]
            if row[column] is not None
        )
        total = exact_counts.total()
        column_estimates = (
            row for row in estimates if row["source_column"] == f"{table_name}.{column}"
        )
        estimated_counts = {
            row["key_value"]: row["estimated_rows"] for row in column_estimates
        }
        assert {
            value for value, count in exact_counts.items() if count >= 0.005 * total
        } <= estimated_counts.keys()
        for value, estimate in estimated_counts.items():
            assert exact_counts[value] >= 0.0025 * total
            assert abs(estimate - exact_counts[value]) <= 0.0025 * total + 1


def test_copy_range_boundaries_approximate_quantiles(dataset, result_of):
    values_by_group = defaultdict(list)
    for table_name, column in (
        ("master_relation", "id"),
        ("master_daily_target", "rid"),
        ("letters_player", "letter_id"),
    ):
        for row in dataset.tables[table_name]:
            if row[column] is not None:
                values_by_group[f"{table_name}.{column}", row["shard"]].append(
                    row[column]
                )
    boundaries = result_of("estimate_copy_ranges").to_pylist()
    expected_keys = (
        (*group, index) for group in values_by_group for index in range(1, 16)
    )
    assert to_multiset(boundaries, ["source_column", "shard", "cut"]) == to_multiset(
        expected_keys
    )
    for group in values_by_group.values():
        group.sort()
    for row in boundaries:
        sorted_values = values_by_group[row["source_column"], row["shard"]]
        quantile = row["cut"] / 16
        lower_rank = bisect_left(sorted_values, row["boundary"])
        upper_rank = bisect_right(sorted_values, row["boundary"])
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.01) * len(sorted_values) + 1
        assert upper_rank >= (quantile - 0.01) * len(sorted_values) - 1


def test_rehearsal_sample_keeps_all_rows_for_ten_percent_of_names(dataset, result_of):
    def get_sampling_key(row: dict):
        return (row["shard"], row["id"]) if row["name"] is None else row["name"]

    sample = result_of("rehearsal_sample").to_pylist()
    players = dataset.tables["player"]
    sampled_keys = set(map(get_sampling_key, sample))
    num_keys = len(set(map(get_sampling_key, players)))
    assert abs(len(sampled_keys) - 0.1 * num_keys) <= 1.5 * math.sqrt(num_keys) + 1
    wealth_counts = to_multiset(dataset.tables["wealth"], ["shard", "player_id"])
    guild_counts = to_multiset(dataset.tables["tong"], ["shard", "owner_id"])
    names_by_player = {
        (row["shard"], row["id"]): row["name"]
        for row in players
        if get_sampling_key(row) in sampled_keys
    }
    assert to_multiset(sample) == to_multiset(
        (*key, name, wealth_counts[key], guild_counts[key])
        for key, name in names_by_player.items()
    )


def test_robot_scores_cover_held_out_shards_and_depend_only_on_gameplay_features(
    dataset, result_of
):
    standings = {
        (row["shard"], row["player_id"]): row for row in dataset.tables["title_fight"]
    }
    predictions = result_of("learn_robot_rows").to_pylist()
    expected = (
        (shard, player_id, player_id.startswith("r"))
        for shard, player_id in standings
        if shard != 1
    )
    assert to_multiset(predictions, ["shard", "player_id", "is_robot"]) == to_multiset(
        expected
    )
    has_both_classes = (
        len({player_id.startswith("r") for shard, player_id in standings if shard == 1})
        == 2
    )
    score_by_features = {}
    for row in predictions:
        features = tuple(
            standings[row["shard"], row["player_id"]][column]
            for column in ("level", "fight", "wins", "losses")
        )
        assert 0 <= row["robot_score"] <= 1
        assert row["robot_score"] == (
            score_by_features.setdefault(features, row["robot_score"])
            if has_both_classes
            else 0.5
        )


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.001", 0.7), ("sf0.01", 0.85)])
def test_robot_scores_meet_minimum_auc_on_held_out_shards(
    spark, datasets, scale, least_area
):
    predictions = JOBS["learn_robot_rows"](spark, datasets(scale).folder).collect()
    human_scores = sorted(row.robot_score for row in predictions if not row.is_robot)
    robot_scores = [row.robot_score for row in predictions if row.is_robot]
    mann_whitney_u = (
        sum(
            bisect_left(human_scores, score) + bisect_right(human_scores, score)
            for score in robot_scores
        )
        / 2
    )
    assert mann_whitney_u / (len(human_scores) * len(robot_scores)) >= least_area
