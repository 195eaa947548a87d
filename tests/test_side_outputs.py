"""Tests for the side outputs that jobs write in addition to their returned results."""

from __future__ import annotations

from datetime import datetime

import pytest

from shardfold.jobs import databases, history, mail, players, pools, previews
from shardfold.sources.database import FolderDatabase
from shardfold.sql import expected_sql
from tests import brute_force
from tests.fleets import SHARD_SETS, Dataset
from tests.support import assert_rows_equal, records


@pytest.fixture
def target(spark, tmp_path) -> FolderDatabase:
    return FolderDatabase(spark, str(tmp_path / "target"))


def test_merge_players_writes_rename_audit(large_spark, awkward, target):
    players.merge_players(large_spark, awkward.folder, target=target.location)
    assert_rows_equal(
        target.read("renamed_players"),
        awkward.query(expected_sql("renamed_players_audit")).to_pylist(),
    )


def test_wave_merge_writes_one_database_per_target_shard_with_all_columns(
    spark, awkward, target
):
    players.merge_wave_players(spark, awkward.folder, target=target.location)
    source_by_key = {(row["shard"], row["id"]): row for row in awkward.tables["player"]}
    merged_rows = awkward.query(expected_sql("merge_wave_players")).to_pylist()
    for target_shard in (0, 3, 101):
        written_df = FolderDatabase(
            spark, f"{target.location}/target_shard={target_shard}"
        ).read("player")
        assert written_df.columns == list(awkward.tables["player"][0])
        shard_rows = (row for row in merged_rows if row["target_shard"] == target_shard)
        assert_rows_equal(
            written_df,
            [source_by_key[row["shard"], row["id"]] | row for row in shard_rows],
        )


def test_notify_all_guild_owners_writes_one_letter_per_shard(spark, awkward, target):
    mail.notify_all_guild_owners(spark, awkward.folder, target=target.location)
    numbered_shards = enumerate(
        sorted(SHARD_SETS["awkward"]), brute_force.FIRST_LETTER_ID
    )
    assert_rows_equal(
        target.read("letters"),
        [
            brute_force.LETTER | {"id": key, "shard": shard}
            for key, shard in numbered_shards
        ],
    )


def test_successive_merges_write_two_letters_each(spark, awkward, target):
    mail.merge_many_notices(spark, awkward.folder, target=target.location)
    notices = [
        {"step": step, "shard": shard}
        for step, source_shard in enumerate([0, 3, 5, 101], 1)
        for shard in (1, source_shard)
    ]
    numbered_notices = enumerate(notices, brute_force.FIRST_LETTER_ID)
    assert_rows_equal(
        target.read("letters"),
        [brute_force.LETTER | notice | {"id": key} for key, notice in numbered_notices],
    )


@pytest.mark.parametrize(
    ("ours", "theirs", "reported"),
    [(1.0, 1.0, [1, 3]), (0.5, 1.0, [3]), (1.0, 0.5, [])],
)
def test_invalid_winner_lists_are_reported_only_when_merged(
    spark, tmp_path, target, ours, theirs, reported
):
    rows = [
        {"shard": shard, "id": "1", "pool": pool, "info": "none"}
        for shard, pool in ((1, ours), (3, theirs))
    ]
    source = Dataset.write(tmp_path / "source", {"money_tree_reward": rows})
    pools.fold_prize_pool(spark, source.folder, target=target.location)
    assert_rows_equal(target.read("unusable_winner_lists").select("shard"), reported)


def test_reconciliation_detects_row_dropped_on_write(spark, awkward, monkeypatch):
    original_write = FolderDatabase.write_packed

    def write_with_missing_row(database: FolderDatabase, table_names, df) -> None:
        original_write(
            database,
            table_names,
            df.exceptAll(df.filter("table_name = 'guaji'").limit(1)),
        )

    monkeypatch.setattr(FolderDatabase, "write_packed", write_with_missing_row)
    mismatched_df = previews.reconciled_row_counts(spark, awkward.folder).filter(
        "NOT counts_match"
    )
    assert_rows_equal(
        mismatched_df.selectExpr("table_name", "expected_rows - stored_rows"),
        [("guaji", 1)],
    )


def test_point_in_time_restore_matches_sequential_change_log_replay(
    spark, awkward, target
):
    until = datetime(2024, 1, 31, 6)
    report_df = history.restore_to_point_in_time(
        spark, awkward.folder, target=target.location, until=until
    )
    assert_rows_equal(
        report_df.filter("broken_seq IS NOT NULL").select("shard").distinct(), [5]
    )
    for name, rows in brute_force.replay_change_log(awkward.tables, until)[0].items():
        assert target.read(name).columns == list(rows[0])
        assert_rows_equal(target.read(name), rows)


def test_servers_with_non_terminating_merge_chains_are_reported(spark, awkward, target):
    history.merged_opening_date(spark, awkward.folder, target=target.location)
    assert_rows_equal(
        target.read("unplaced_servers").select("server_id"), range(50, 57)
    )


def test_prepare_shards_preserves_passthrough_columns(spark, awkward, target):
    databases.prepare_shards_by_policy(spark, awkward.folder, target=target.location)
    assert target.names() == ["player_fashion", "user", "wealth"]
    assert target.read("user").columns == [
        "username",
        "server_id",
        "channel",
        "created_at",
        "shard",
    ]
    assert_rows_equal(target.read("player_fashion"), awkward.tables["player_fashion"])
    source_by_key = {(row["shard"], row["id"]): row for row in awkward.tables["wealth"]}
    for row in records(target.read("wealth")):
        assert row == source_by_key[row["shard"], row["old_id"]] | {
            "id": row["id"],
            "old_id": row["old_id"],
        }
