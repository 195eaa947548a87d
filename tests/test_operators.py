"""Unit tests for the operators, using small inputs that can be verified by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shardfold.functions.collation import Collation
from shardfold.game import LOOSE_PAIR_MERGE, PAIR_MERGE, RENAME_NOTICE
from shardfold.operators import (
    changes,
    checks,
    combine,
    filters,
    guilds,
    keys,
    names,
    notices,
    orphans,
    pools,
)
from shardfold.operators.sketches import distinct_sketches
from tests.support import assert_rows_equal

PLAYER_SCHEMA = "shard int, name string, server_id int"
GUILD_SCHEMA = "shard int, name string, owner_id string"
POOL_SCHEMA = "shard int, id string, pool double, info string"


def test_merge_rejects_duplicate_shards_and_timezone_aware_timestamps():
    with pytest.raises(ValueError, match="only once"):
        replace(PAIR_MERGE, absorbed=(3, 1))
    with pytest.raises(ValueError, match="wall-clock"):
        replace(PAIR_MERGE, at=datetime(2024, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("collation", "left"),
    [(Collation.EXACT, [None, " ", "7"]), (Collation.LOOSE, [None, "7"])],
)
def test_drop_blank_keys_preserves_null_keys(table, collation, left):
    assert_rows_equal(
        filters.drop_blank_keys(
            table("key string", "", None, " ", "7"), "key", collation
        ),
        left,
    )


@pytest.mark.parametrize(
    ("collation", "left"), [(Collation.EXACT, ["R-2", "17"]), (Collation.LOOSE, ["17"])]
)
def test_drop_key_prefix_preserves_null_keys(table, collation, left):
    df = table("key string", "r-1", "rob", "R-2", None, "17")
    assert_rows_equal(filters.drop_key_prefix(df, "key", "r", collation), [None, *left])


def test_append_keeps_duplicates_and_matches_columns_by_name_or_position(table):
    target_df = table("id string, gold int", ("007", 1))
    assert_rows_equal(
        combine.append_rows(target_df, table("gold int, id string", (1, "007"))),
        [("007", 1)] * 2,
    )
    by_position_df = combine.append_rows(
        target_df, table("id string, coins int", ("8", 2)), by_position=True
    )
    assert_rows_equal(by_position_df.select("gold"), [1, 2])


@pytest.mark.parametrize(
    ("schema", "by_position", "message"),
    [
        ("id int, gold int", False, "id is int instead of string"),
        ("id string, coins int", False, "gold is missing; coins is unexpected"),
        (
            "gold int, id string",
            True,
            "id is int instead of string; gold is string instead of int",
        ),
        ("id string", True, "gold is missing"),
    ],
)
def test_append_reports_mismatched_columns(table, schema, by_position, message):
    with pytest.raises(combine.SchemaMismatch, match=f"^{message}$"):
        combine.append_rows(
            table("id string, gold int"), table(schema), by_position=by_position
        )


def test_offset_keys_preserves_nulls_and_column_type(table):
    shifted_df = keys.offset_keys(table("id int", 1, None), ["id"], F.lit(20_000_000))
    assert shifted_df.dtypes == [("id", "int")]
    assert_rows_equal(shifted_df, [20_000_001, None])


def test_tag_shard_disambiguates_duplicate_usernames(table):
    accounts_df = table(
        "username string, channel string, shard int",
        ("amy", "web", 1),
        ("amy", "web", 3),
    )
    tagged_df = keys.tag_shard(accounts_df, "server_id", after="username")
    assert tagged_df.columns == ["username", "server_id", "channel", "shard"]
    checks.require_unique(tagged_df, ["username", "server_id"])
    with pytest.raises(checks.DuplicateKeys, match="amy"):
        checks.require_unique(tagged_df, ["username"])
    with pytest.raises(ValueError, match="already has"):
        keys.tag_shard(tagged_df, "server_id", after="username")


def test_rekey_sequential_uses_numeric_order(table):
    rekeyed_df = keys.rekey_sequential(
        table("shard int, id string", (3, "2"), (3, "10"), (3, "9"), (1, "9")), "id"
    )
    assert_rows_equal(
        rekeyed_df.select("old_id", "id"),
        [("2", "301"), ("9", "302"), ("10", "303"), ("9", "101")],
    )


def test_compute_disjoint_offsets_raises_on_overflow(table):
    ids_df = table(
        "name string, shard int, id bigint",
        ("t", 1, 5),
        ("t", 3, 1),
        ("t", 3, 2**63 - 2),
    )
    with pytest.raises(PySparkException, match="shard 3 overflow"):
        keys.compute_disjoint_offsets(
            ids_df, "id", "name", primary=1, unit=100
        ).collect()


def test_merge_players_renames_duplicates_only_in_absorbed_shard(table):
    primary_rows = [
        (1, "Ann", 1),
        (1, "Bob", 1),
        (1, "Bob", 1),
        (1, "Ann_3", 1),
        (1, None, 1),
    ]
    absorbed_rows = [
        (3, "Ann", 3),
        (3, "Cy", 3),
        (3, "Cy", 3),
        (3, "Di", 3),
        (3, "Bob", 4),
        (3, None, 3),
        (3, "Ann", None),
    ]
    merged_df = names.merge_players(
        table(PLAYER_SCHEMA, *primary_rows, *absorbed_rows, (5, "Di", 5)), PAIR_MERGE
    )
    assert_rows_equal(merged_df.filter("shard = 1").drop(names.RENAME), primary_rows)
    assert_rows_equal(
        merged_df.filter("shard <> 1").select("name"),
        ["Ann_3", "Cy_3", "Cy_3", "Di", "Bob", None, "Ann"],
    )
    assert_rows_equal(
        merged_df.filter("rename IS NOT NULL").select("rename.*"),
        [("Ann", 3, 3), ("Cy", 2, 3), ("Cy", 2, 3)],
    )


def test_merge_players_detects_conflicts_with_earlier_renames(table):
    players_df = table(PLAYER_SCHEMA, (1, "A", 1), (5, "A", 5), (3, "A_5", 3))
    for absorbed, expected_name in (((5, 3), "A_5_3"), ((3, 5), "A_5")):
        merged_df = names.merge_players(
            players_df, replace(PAIR_MERGE, absorbed=absorbed)
        )
        assert_rows_equal(merged_df.select("name"), ["A", "A_5", expected_name])


def test_rename_until_unique_resolves_chained_collisions(table):
    existing_rows = [
        (1, str(suffix_count), "A" + "_3" * suffix_count) for suffix_count in range(6)
    ]
    result_df = names.rename_until_unique(
        table(
            "shard int, id string, name string",
            *existing_rows,
            (3, "x", "A"),
            (3, "y", "A"),
        )
    )
    assert_rows_equal(
        result_df,
        [
            *((*row, 0) for row in existing_rows),
            (3, "x", "A" + "_3" * 6, 6),
            (3, "y", "A_3_2", 1),
        ],
    )


def test_conflicts_require_non_null_name_in_both_shards(table):
    df = table(
        "shard int, name string",
        (1, "A"),
        (1, "B"),
        (1, "B"),
        (1, None),
        (3, "A"),
        (3, "a "),
        (3, None),
    )
    assert_rows_equal(guilds.find_conflicts(df, "name"), [(1, "A"), (3, "A")])
    assert_rows_equal(
        guilds.count_conflicts(df, "name", collation=Collation.LOOSE),
        [(1, "A", 2), (3, "A", 1), (3, "a ", 1)],
    )


def test_owner_with_two_conflicts_gets_two_suffixes_on_every_guild(table):
    guilds_df = table(
        GUILD_SCHEMA,
        (1, "A", "1"),
        (1, "B", "1"),
        (1, "C", "1"),
        (1, None, "1"),
        (3, "A", "8"),
        (3, "B", None),
    )
    by_owner_df = guilds.rename_both_sides(guilds_df, "name", "owner_id")
    assert_rows_equal(
        by_owner_df.select("name"), ["A_1_1", "B_1_1", "C_1_1", "1_1", "A_3", "B"]
    )
    assert_rows_equal(
        guilds.rename_both_sides(guilds_df, "name", None).select("name"),
        ["A_1", "B_1", "C", None, "A_3", "B_3"],
    )


def test_merge_guilds_with_loose_collation(table):
    schema = f"{GUILD_SCHEMA}, owner_name string"
    guilds_df = table(
        schema,
        (1, "Élan", "1", "ANN"),
        (3, "elan ", "2", "ann"),
        (3, "Other", "3", "Bo"),
    )
    merged_df = guilds.merge_guilds(guilds_df, LOOSE_PAIR_MERGE)
    assert_rows_equal(
        merged_df.select("name", "owner_name"),
        [("Élan_1", "ANN"), ("elan _3", "ann_3"), ("Other", "Bo")],
    )


def test_merge_notices_generates_two_letters_per_step(spark):
    letters_df = notices.merge_notices(
        spark, replace(PAIR_MERGE, absorbed=(2, 3)), RENAME_NOTICE
    )
    assert_rows_equal(
        letters_df.select("shard", F.col("id") - 1706702400000),
        [(1, 0), (2, 1), (1, 2), (3, 3)],
    )
    assert_rows_equal(
        letters_df.select("end_time").distinct(), [datetime(2024, 2, 7, 12)]
    )


def test_deliveries_keep_duplicates_and_expire_after_one_calendar_month(table):
    owners_df = table("owner string", "1", "1", "2")
    deliveries_df = notices.fan_out_notice(
        owners_df,
        "owner",
        F.lit(9),
        RENAME_NOTICE,
        datetime(2024, 2, 10, 2, 30),
        keep=(),
    )
    assert_rows_equal(
        deliveries_df, [(owner, 9, 0, datetime(2024, 3, 10, 2, 30)) for owner in "112"]
    )


@pytest.mark.parametrize(
    ("ours", "theirs", "outcome"),
    [
        (5.9, 7.9, (12.0, '[{"a":1}, {"b":2}]')),
        (5.9, 0.9, (5.9, '[{"a":1}]')),
        (0.4, 7.9, (7.0, '[{"b":2}]')),
        (None, None, (None, '[{"a":1}]')),
        (5.9, -5.2, (0.0, '[{"a":1}, {"b":2}]')),
    ],
)
def test_fold_latest_updates_only_latest_primary_pool(table, ours, theirs, outcome):
    unchanged_rows = [
        (1, "9", 1.5, "[9]"),
        (3, "10", 99.0, "[0]"),
        (3, "11a", theirs, '[{"b":2}]'),
    ]
    merged_df = pools.fold_latest(
        table(POOL_SCHEMA, (1, "10", ours, '[{"a":1}]'), *unchanged_rows), PAIR_MERGE
    )
    assert_rows_equal(merged_df, [(1, "10", *outcome), *unchanged_rows])


def test_running_pools_resets_winners_after_total_reaches_zero(table):
    pools_df = table(
        POOL_SCHEMA,
        (1, "1", 5.0, "[1]"),
        (2, "1", -5.0, "[2]"),
        (3, "1", 0.5, "[3]"),
        (4, "1", 4.0, "[4]"),
    )
    history_df = pools.running_pools(pools_df, replace(PAIR_MERGE, absorbed=(2, 3, 4)))
    assert_rows_equal(
        history_df.select("shard", "pool", "info"),
        [(2, 0.0, "[1, 2]"), (3, 0.0, "[1, 2]"), (4, 4.0, "[4]")],
    )


def test_drop_orphans_ignores_parents_in_other_shards(table):
    child_df = table("shard int, player_id string", (1, "7"), (3, "7"), (3, None))
    parent_df = table("shard int, id string", (1, "7"), (1, "7"), (3, None))
    assert_rows_equal(
        orphans.drop_orphans(child_df, "player_id", parent_df, "id"),
        [(1, "7"), (3, None)],
    )


def test_key_conflicts_supports_composite_keys_and_ignores_nulls(table):
    df = table(
        "shard int, a string, b int",
        (1, "x", 1),
        (3, "X", 1),
        (3, "x", 2),
        (1, None, 1),
        (3, None, 1),
    )
    assert_rows_equal(
        checks.key_conflicts({"t": df}, {"t": ["a", "b"]}, PAIR_MERGE), []
    )
    assert_rows_equal(
        checks.key_conflicts({"t": df}, {"t": ["a", "b"]}, LOOSE_PAIR_MERGE),
        [("t", '["x","1"]', 1, 1)],
    )


def test_count_reconciliation_fails_for_missing_table(table):
    schema = "table_name string, row_count bigint"
    reconciled_df = checks.reconcile_counts(
        table(schema, ("a", 2), ("b", 1)), table(schema, ("a", 2))
    )
    assert_rows_equal(reconciled_df, [("a", 2, 2, True), ("b", 1, 0, False)])
    with pytest.raises(checks.CountMismatch, match="^b has 0 rows instead of 1$"):
        checks.require_matching_counts(reconciled_df)


def test_shard_with_only_null_names_has_empty_sketch(table):
    sketches_df = distinct_sketches(
        table("shard int, name string", (1, None), (3, ""), (3, "")), "name", by="shard"
    )
    assert_rows_equal(
        sketches_df.select("shard", F.hll_sketch_estimate("sketch")), [(1, 0), (3, 1)]
    )


def test_apply_changes_is_idempotent_and_reversible(table):
    original_rows = [(1, "same"), (2, "old"), (3, "doomed")]
    image_type = "struct<id: int, name: string>"
    log_df = table(
        f"before {image_type}, after {image_type}",
        ((2, "old"), (2, "new")),
        ((3, "doomed"), None),
        (None, (4, "born")),
    )
    applied_once_df = changes.apply_changes(
        table("id int, name string", *original_rows), log_df, ["id"]
    )
    for result_df in (
        applied_once_df,
        changes.apply_changes(applied_once_df, log_df, ["id"]),
    ):
        assert_rows_equal(result_df, [(1, "same"), (2, "new"), (4, "born")])
    assert_rows_equal(
        changes.apply_changes(applied_once_df, changes.invert_changes(log_df), ["id"]),
        original_rows,
    )
