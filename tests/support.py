"""Test helpers for comparing rows as multisets and inspecting Spark plans and stage metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(
    rows: DataFrame | Iterable, columns: Sequence[str] | None = None
) -> Counter:
    """Count identical rows in a DataFrame, dicts, tuples or scalars, rounding floats to 12 significant digits."""

    def get_values(row) -> Iterable:
        if isinstance(row, dict):
            return (
                row.values() if columns is None else (row[column] for column in columns)
            )
        return row if isinstance(row, tuple) else (row,)

    rows = records(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.12g}" if isinstance(v, float) else v for v in get_values(row))
        for row in rows
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable) -> None:
    """Assert that the rows match, ignoring order. Expected dicts are matched by the actual column names."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected, actual.columns)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:5]}; missing: {list(expected_counts - actual_counts)[:5]}"


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    tracked_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    )
    stages += (
        stage
        for stage in map(sc.statusStore().lastStageAttempt, tracked_ids)
        if stage.numCompleteTasks()
    )


def count_shuffled_rows(stages: Iterable) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)
