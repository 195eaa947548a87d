"""Tests for restoring from dumps and a change log: read volume and row-matching edge cases. All data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from shardfold.jobs.history import restore_to_point_in_time
from shardfold.runtime import literal_table
from shardfold.sources.database import FolderDatabase
from tests.support import assert_rows_equal, stages_of

ROW_IMAGE_TYPE = "struct<a: int, b: int>"
CHANGE_LOG_SCHEMA = f"shard int, seq bigint, table_name string, before_row {ROW_IMAGE_TYPE}, after_row {ROW_IMAGE_TYPE}, committed_at timestamp_ntz"
TABLE_SCHEMA = "shard int, a int, b int"


@pytest.fixture
def restore(large_spark, tmp_path):
    """Return a function that restores dumps to the `target` directory. Changes are (shard, seq, table, before, after)."""

    def run_restore(dumps: dict[str, list[tuple]], changes: list[tuple]):
        source_db = FolderDatabase(large_spark, str(tmp_path / "source"))
        for name, rows in dumps.items():
            schema = (
                f"{TABLE_SCHEMA}, table_name string"
                if name == "minor_rows"
                else TABLE_SCHEMA
            )
            source_db.write(name, literal_table(large_spark, rows, schema))
        source_db.write(
            "change_log",
            literal_table(
                large_spark,
                [(*c, datetime(2024, 1, 31)) for c in changes],
                CHANGE_LOG_SCHEMA,
            ),
        )
        return restore_to_point_in_time(
            large_spark, source_db.location, target=str(tmp_path / "target")
        )

    return run_restore


def test_restore_scans_dumps_twice_and_prunes_changes_by_table(large_spark, restore):
    table_names = "wxyz"
    num_rows = 5000
    num_updates = 100
    dumps = {name: [(1, a, 0) for a in range(num_rows)] for name in table_names}
    changes = [
        (1, a, table_names[a % 4], (a, 0), (a, 1)) for a in range(4 * num_updates)
    ]
    with stages_of(large_spark) as stages:
        assert_rows_equal(
            restore(dumps, changes),
            [
                (1, name, num_rows, 0, num_updates, 0, num_rows, None)
                for name in table_names
            ],
        )
    # Each row is read a third time to count the written output.
    assert sum(stage.inputRecords() for stage in stages) <= 3 * 4 * num_rows + 15 * len(
        changes
    )


def test_hot_table_changes_are_written_by_multiple_tasks(large_spark, restore):
    large_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report_df = restore(
            {"busy": [(1, 1, 1)]},
            [(1, seq, "busy", (1, 1), (1, 1)) for seq in range(1000)],
        )
    finally:
        large_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows_equal(report_df, [(1, "busy", 1, 0, 1000, 0, 1, None)])
    assert sum("/changes-" in file for file in report_df.inputFiles()) > 4


@pytest.mark.parametrize("gap", [1, 2**20])
def test_restore_matches_full_rows_per_table_and_respects_duplicate_counts(
    large_spark, restore, tmp_path, gap
):
    dumps = {
        "left": [
            (1, None, None),
            (1, None, None),
            (2, 7, None),
            (3, 1, 1),
            (4, 1, 1),
            (None, 1, 1),
        ],
        "right": [],
        "minor_rows": [(5, 1, 1, ""), (5, 1, 1, None)],
    }
    changes = [
        # A third delete of a row that has only two copies.
        *((1, seq, "left", (None, None), None) for seq in (1, 1, 2, 3)),
        # Deletes that must not match: same values in different columns, and same row in a different table.
        (2, 1, "left", (None, 7), None),
        (3, 1, "right", (1, 1), None),
        # A delete sequenced immediately before the matching insert.
        (4, 1, "left", (1, 1), (1, 1)),
        (4, 2, "left", (2, 2), None),
        (4, 3, "left", None, (2, 2)),
        (5, 1, "", (1, 1), (2, 2)),
        (5, 2, "new", None, (3, 3)),
        (5, 3, "new", (3, 3), (4, 4)),
    ]
    report_df = restore(
        dumps, [(shard, seq * gap, *rest) for shard, seq, *rest in changes]
    )
    expected = [
        (1, "left", 2, 0, 0, 2, 0, 3 * gap),
        (2, "left", 1, 0, 0, 0, 1, gap),
        (3, "left", 1, 0, 0, 0, 1, gap),
        (4, "left", 1, 0, 1, 0, 1, 2 * gap),
        (None, "left", 1, 0, 0, 0, 1, None),
        (5, "", 1, 0, 1, 0, 1, None),
        (5, None, 1, 0, 0, 0, 1, None),
        (5, "new", 0, 1, 1, 0, 1, None),
    ]
    assert_rows_equal(report_df, expected)
    minor_rows_df = FolderDatabase(large_spark, str(tmp_path / "target")).read(
        "minor_rows"
    )
    assert_rows_equal(minor_rows_df, [(5, 2, 2, ""), (5, 1, 1, None), (5, 4, 4, "new")])


def test_empty_change_log_leaves_single_packed_table_unchanged(restore):
    assert_rows_equal(
        restore({"minor_rows": [(1, 1, 1, "x")] * 2}, []),
        [(1, "x", 2, 0, 0, 0, 2, None)],
    )
