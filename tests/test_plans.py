"""Tests for full database merges: output, validation and failure recovery."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal
from itertools import islice
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.cli import EXIT_BAD_REQUEST, EXIT_NOT_PUBLISHED, main
from shardfold.game import (
    FOREIGN_KEYS,
    KEYS,
    LOOSE_PAIR_MERGE,
    PAIR_MERGE,
    POLICY,
    PREPARED_POLICY,
    RENAME_NOTICE,
)
from shardfold.jobs import (
    databases,
    guilds,
    ids,
    players,
    pools,
    repairs,
    runbook,
    wealth,
)
from shardfold.merge import Merge
from shardfold.operators.checks import CountMismatch
from shardfold.operators.combine import SchemaMismatch
from shardfold.operators.orphans import ForeignKey
from shardfold.plans.change_logs import apply_logs
from shardfold.plans.engine import plan_merge
from shardfold.plans.policy import PolicyEntry, Policy, PolicyError
from shardfold.plans.publish import publish_merge
from shardfold.plans.resume import ResumableMerge
from shardfold.plans.rules import (
    AddLetters,
    ColumnDefault,
    CounterFloor,
    RaiseCounters,
    Rule,
)
from shardfold.sources.database import FolderDatabase
from shardfold.sources.releases import LiveDatabase
from shardfold.sources.shards import (
    Fleet,
    Shard,
    export_shards,
    open_fleet,
    read_shard,
    write_shard,
)
from tests import brute_force
from tests.fleets import Dataset
from tests.support import assert_rows_equal, to_multiset, records


def assert_database_matches(
    spark, location: Path, expected: brute_force.Tables
) -> None:
    actual = read_shard(FolderDatabase(spark, str(location)), 1).tables
    assert actual.keys() == expected.keys()
    for name, rows in expected.items():
        assert_rows_equal(actual[name], rows)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.fixture(scope="module")
def repairable(tmp_path_factory) -> Dataset:
    """Create a two-shard dataset whose key collisions can all be repaired by the runbook."""
    wealth_fields = {
        "wealth_id": 1,
        "gold": 5,
        "time_id": 0,
        "create_time": datetime(2024, 1, 1),
    }
    row_factories = {
        "player": lambda shard: [
            {"id": f"p{shard}", "name": "Ann", "server_id": shard}
        ],
        "user_account": lambda shard: [{"username": "amy"}],
        "wealth": lambda shard: [
            {"id": "1", "player_id": f"p{shard}", **wealth_fields}
        ],
        "player_fashion": lambda shard: [{"player_id": "p1"}, {"player_id": "p3"}],
        "title_fight": lambda shard: [{"player_id": "r-1"}],
        "master_relation": lambda shard: [{"id": 1}],
        "minor_rows": lambda shard: [
            {"table_name": "arena"},
            {"table_name": "auction_item", "id": 1},
        ],
    }
    tables = {
        name: [row | {"shard": n} for n in (1, 3) for row in make_rows(n)]
        for name, make_rows in row_factories.items()
    }
    return Dataset.write(tmp_path_factory.mktemp("repairable"), tables)


def test_merge_writes_all_tables_without_modifying_sources(spark, awkward, tmp_path):
    source_mtimes = get_file_mtimes(Path(awkward.folder))
    databases.merge_shards(spark, awkward.folder, target=str(tmp_path))
    assert_database_matches(
        spark, tmp_path, brute_force.merged_database(awkward.tables, [3])
    )
    assert FolderDatabase(spark, str(tmp_path)).read("arena").columns[:3] == [
        "id",
        "rid",
        "player_id",
    ]
    assert get_file_mtimes(Path(awkward.folder)) == source_mtimes
    target_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        databases.merge_shards(spark, awkward.folder, target=str(tmp_path))
    assert get_file_mtimes(tmp_path) == target_mtimes


def test_merging_separate_databases_matches_sequential_merges_in_given_order(
    spark, awkward, tmp_path
):
    export_shards(spark, open_fleet(spark, awkward.folder), str(tmp_path / "shards"))
    merge = replace(PAIR_MERGE, absorbed=(5, 3, 0))
    databases.merge_many_shards(
        spark, str(tmp_path / "shards"), target=str(tmp_path / "merged"), merge=merge
    )
    assert_database_matches(
        spark,
        tmp_path / "merged",
        brute_force.merged_database(awkward.tables, [5, 3, 0]),
    )
    assert (
        not spark.read.parquet(str(tmp_path / "merged/key_conflicts"))
        .filter("table_name = 'player'")
        .isEmpty()
    )


def test_merged_database_can_be_primary_in_subsequent_merge(spark, awkward, tmp_path):
    table_names = ["master_relation", "master_daily_target", "player", "tong"]
    fleet = open_fleet(spark, awkward.folder, tables=table_names)
    root = tmp_path / "shards"
    plan_merge(spark, fleet, PAIR_MERGE, POLICY).write(
        FolderDatabase(spark, str(root / "shard=1"))
    )
    write_shard(fleet.shard(5), FolderDatabase(spark, str(root / "shard=5")))
    second_merge = replace(PAIR_MERGE, absorbed=(5,), absorbed_before=1)
    databases.merge_shards(
        spark, str(root), target=str(tmp_path / "merged"), merge=second_merge
    )
    merged_db = FolderDatabase(spark, str(tmp_path / "merged"))
    expected = brute_force.merged_database(awkward.tables, [3, 5])
    for name in table_names:
        assert_rows_equal(merged_db.read(name).drop("shard"), expected[name])


def test_publish_preserves_user_columns_named_like_internal_columns(
    large_spark, table, tmp_path
):
    user_columns = dict.fromkeys(
        ["side", "rename", "step", "verdict", "old_id", "row_position", "_kept", "a.b"],
        F.lit("mine"),
    )
    tables = {
        "player": table("id string, name string, server_id int", ("1", "Ann", 3)),
        "tong": table(
            "name string, owner_id string, owner_name string", ("A", "1", "Ann")
        ),
        "letters": table("id bigint", 1),
        "wealth": table("id string", "1"),
        "player_fashion": table("player_id string", "1"),
    }
    for shard_id in (1, 3):
        shard = Shard(
            shard_id,
            {name: df.withColumns(user_columns) for name, df in tables.items()},
        )
        write_shard(
            shard, FolderDatabase(large_spark, str(tmp_path / f"shard={shard_id}"))
        )
    live_db = LiveDatabase(large_spark, str(tmp_path / "live"))
    plan = plan_merge(
        large_spark, open_fleet(large_spark, str(tmp_path)), PAIR_MERGE, PREPARED_POLICY
    )
    publish_merge(live_db, plan, keys={})
    for name in tables:
        generated_rows = [(None,) * len(user_columns)] * 2 * (name == "letters")
        assert to_multiset(live_db.current().read(name), user_columns) == to_multiset(
            [("mine",) * len(user_columns)] * 2 + generated_rows
        )
    assert_rows_equal(
        live_db.current().read("tong").select("name", "owner_name"),
        [("A_1", "Ann"), ("A_3", "Ann_3")],
    )
    for job in (players.merge_players, guilds.merge_guilds):
        assert to_multiset(job(large_spark, str(tmp_path)), user_columns) == {
            ("mine",) * len(user_columns): 2
        }


def test_stack_rejects_existing_shard_column(table):
    with pytest.raises(SchemaMismatch, match="has a column shard of its own"):
        Fleet.stack(
            [Shard(shard_id, {"t": table("Shard int", 77)}) for shard_id in (1, 3)]
        )


@pytest.mark.parametrize(
    ("job", "offset"),
    [
        (databases.merge_minor_tables, 20_000_000),
        (databases.merge_by_policy_file, 300_000_000),
    ],
)
def test_minor_table_merge_preserves_schema_and_offsets_unsigned_ids(
    spark, table, tmp_path, job, offset
):
    sold_at = datetime(2024, 1, 1, microsecond=123456)
    items_df = table(
        "id decimal(20,0), price int, sold timestamp_ntz", (Decimal(2**63), 5, sold_at)
    )
    for shard_id in (1, 3):
        write_shard(
            Shard(shard_id, {"auction_item": items_df}),
            FolderDatabase(spark, str(tmp_path / f"shard={shard_id}")),
        )
    result_df = job(spark, str(tmp_path), target=str(tmp_path / "merged"))
    written_df = FolderDatabase(spark, str(tmp_path / "merged")).read("auction_item")
    assert written_df.drop("shard").dtypes == items_df.dtypes
    assert_rows_equal(
        written_df, [(2**63, 5, sold_at, 1), (2**63 + offset, 5, sold_at, 3)]
    )
    assert (
        json.loads(result_df.filter("shard = 3").first().payload)["sold"]
        == sold_at.isoformat()
    )


def test_game_policy_round_trips_through_json():
    assert (
        Policy.from_json(json.loads(json.dumps(PREPARED_POLICY.to_json())))
        == PREPARED_POLICY
    )


@pytest.mark.parametrize(
    ("entry", "message"),
    [
        ({"rule": "shuffle"}, "unknown rule 'shuffle'"),
        ({"rule": "append", "colum": "id"}, r"unknown options \['colum'\]"),
        ({"rule": "shift", "columns": ["id"]}, r"lacks the options \['offset'\]"),
        ({"rule": "shift", "columns": "id", "offset": 1}, "columns cannot be 'id'"),
        (
            {"rule": "shift", "columns": ["id"], "offset": 1, "times": "luck"},
            "times cannot be 'luck'",
        ),
        (
            {"rule": "shift", "columns": ["uid"], "offset": 1},
            "guaji: there is no column uid",
        ),
        (
            {"rule": "shift", "columns": ["payload"], "offset": 1},
            "cannot use payload of type string",
        ),
        (
            {"rule": "append", "repairs": [{"repair": "polish"}]},
            "unknown repair 'polish'",
        ),
        (
            {"rule": "append", "repairs": [{"repair": "renumber", "key": "uid"}]},
            "there is no column uid",
        ),
        (
            {
                "rule": "keep",
                "repairs": [
                    {
                        "repair": "drop_orphans",
                        "column": "id",
                        "parent": "x",
                        "parent_key": "y",
                    }
                ],
            },
            "there is no table x",
        ),
    ],
)
def test_invalid_policy_is_rejected_before_writing(
    spark, awkward, tmp_path, entry, message
):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(
        json.dumps(
            {
                "entries": [
                    {"tables": ["guaji"], **entry},
                    {"tables": ["*"], "rule": "append"},
                ]
            }
        )
    )
    with pytest.raises(PolicyError, match=message):
        databases.merge_by_policy_file(
            spark,
            awkward.folder,
            target=str(tmp_path / "merged"),
            policy_file=str(policy_path),
        )
    assert not (tmp_path / "merged").exists()


def test_generated_letters_use_policy_defaults_for_unknown_columns(spark, table):
    rule = AddLetters(RENAME_NOTICE, defaults=(ColumnDefault("priority", "5"),))
    policy = Policy.from_json(Policy((PolicyEntry(("letters",), rule),)).to_json())
    fleet = Fleet({"letters": table("shard int, id string, priority int, note string")})
    letters_df = plan_merge(spark, fleet, PAIR_MERGE, policy).merged("letters")
    assert_rows_equal(
        letters_df, [(1, "1706702400000", 5, None), (3, "1706702400001", 5, None)]
    )


def test_merging_deliveries_requires_guild_table(spark, awkward):
    with pytest.raises(PolicyError, match="tong must be merged too"):
        plan_merge(
            spark,
            open_fleet(spark, awkward.folder, tables=["letters_player"]),
            PAIR_MERGE,
            POLICY,
        )


def test_jobs_write_warnings_alongside_output_tables(spark, tmp_path):
    tables = {
        "master_relation": [{"shard": 1, "id": 20_000_001}, {"shard": 3, "id": 1}],
        "money_tree_reward": [
            {"shard": 1, "id": "1", "pool": 1.0},
            {"shard": 3, "id": "1", "pool": 1.0, "info": "[1"},
        ],
        "minor_rows": [{"shard": 3, "table_name": "fair"}],
    }
    source_path = Dataset.write(tmp_path / "source", tables).folder
    target_db = FolderDatabase(spark, str(tmp_path / "target"))
    for job in (
        ids.merge_mentor_relations,
        pools.fold_prize_pool,
        databases.merge_minor_tables,
    ):
        job(spark, source_path, target=target_db.location)
    assert_rows_equal(target_db.read("colliding_ids"), [(20_000_001, 2)])
    assert_rows_equal(
        target_db.read("unusable_winner_lists").select("shard", "info"), [(3, "[1")]
    )
    assert json.loads((tmp_path / "target/skipped_tables.json").read_text()) == ["fair"]


def test_reassigned_ids_cascade_to_all_references_in_same_shard(spark, tmp_path):
    rows_by_table = {
        "player": [{"id": "7"}],
        "letters": [{"id": 50, "player_ids": "7,,17,7"}],
        "letters_player": [
            {"player_id": "7", "letter_id": 50},
            {"player_id": None, "letter_id": 4},
        ],
        "minor_rows": [{"table_name": "guaji", "player_id": "7"}],
    }
    tables = {
        name: [row | {"shard": n} for n in (0, 1) for row in rows]
        for name, rows in rows_by_table.items()
    }
    target_db = FolderDatabase(spark, str(tmp_path / "target"))
    repairs.reassign_colliding_ids(
        spark,
        Dataset.write(tmp_path / "source", tables).folder,
        target=target_db.location,
    )
    assert_rows_equal(
        target_db.read("letters").select("shard", "id", "player_ids"),
        [(1, 50, "7,,17,7"), (0, 51, "18,,17,18")],
    )
    deliveries_df = target_db.read("letters_player").select(
        "shard", "player_id", "letter_id"
    )
    assert_rows_equal(
        deliveries_df, [(1, "7", 50), (0, "18", 51), (1, None, 4), (0, None, 4)]
    )
    assert_rows_equal(
        target_db.read("minor_rows").select("shard", "player_id"), [(1, "7"), (0, "18")]
    )


def test_reassigned_ids_do_not_collide_with_dangling_references(spark, tmp_path):
    tables = {
        "player": [{"shard": 1, "id": "7"}, {"shard": 3, "id": "7"}],
        "letters": [
            {"shard": 1, "id": 50, "player_ids": "7,9"},
            {"shard": 3, "id": 50},
        ],
        "letters_player": [{"shard": 3, "player_id": "8", "letter_id": 51}],
    }
    id_map_df = repairs.reassign_colliding_ids(
        spark, Dataset.write(tmp_path, tables).folder
    )
    assert_rows_equal(id_map_df, [("player", 3, "7", "10"), ("letters", 3, "50", "52")])


def links(tables: brute_force.Tables, fk: ForeignKey) -> Counter:
    """Count parent rows by (shard, number of child rows in that shard)."""
    child_counts = Counter((row["shard"], row[fk.column]) for row in tables[fk.table])
    return Counter(
        (row["shard"], child_counts[row["shard"], row[fk.parent_key]])
        for row in tables[fk.parent]
    )


@pytest.mark.parametrize("stacked", [True, False])
def test_repaired_merge_preserves_relationships_and_has_unique_keys(
    spark, awkward, awkward_databases, tmp_path, stacked
):
    runbook.repair_and_publish(
        spark, awkward.folder if stacked else awkward_databases, target=str(tmp_path)
    )
    release = LiveDatabase(spark, str(tmp_path)).current()
    merged = {name: records(release.read(name)) for name in release.tables}
    for name, key in brute_force.UNIQUE_KEYS.items():
        assert {
            count
            for value, count in to_multiset(merged[name], key).items()
            if None not in value
        } == {1}
    mergeable = brute_force.mergeable_rows(awkward.tables)
    for key in FOREIGN_KEYS:
        if key.table != "letters_player":
            assert links(merged, key) == links(mergeable, key)
    players_by_id = {row["id"]: row for row in merged["player"]}
    for row in (row for rows in merged.values() for row in rows):
        for column in ("player_id", "owner_id", "master_id", "pupil_id"):
            assert players_by_id.get(row.get(column), row)["shard"] == row["shard"]
    assert set(
        to_multiset(
            row["name"] for row in merged["player"] if row["name"] is not None
        ).values()
    ) == {1}
    owned_guilds = [
        guild for guild in merged["tong"] if guild["owner_id"] in players_by_id
    ]
    assert owned_guilds and all(
        guild["owner_name"] == players_by_id[guild["owner_id"]]["name"]
        for guild in owned_guilds
    )
    quarantine_db = FolderDatabase(spark, release.notes["quarantine"])
    for name, reason in (
        ("wealth", "false_parent"),
        ("master_daily_target", "parent_removed"),
    ):
        quarantined_rows = to_multiset(awkward.tables[name]) - to_multiset(
            mergeable[name]
        )
        assert_rows_equal(
            quarantine_db.read(name),
            [(*row, reason) for row in quarantined_rows.elements()],
        )
    assert ("superseded",) in to_multiset(
        quarantine_db.read("player_fashion"), ["verdict"]
    )
    counters = [row for row in merged["sequence"] if row["payload"] in merged]
    assert counters
    for counter in counters:
        assert all(
            counter["id"] > row["id"]
            for row in merged[counter["payload"]]
            if row["id"] is not None
        )
    shard_by_relation_id = {
        row["id"]: row["shard"] for row in merged["master_relation"]
    }
    assert all(
        shard_by_relation_id.get(task["rid"], task["shard"]) == task["shard"]
        for task in merged["master_daily_target"]
    )
    id_map_rows = records(
        FolderDatabase(spark, release.notes["id_maps"]).read("new_player_ids")
    )
    old_id_by_new_id = {row["new_id"]: row["old_id"] for row in id_map_rows}
    restored_keys = (
        (row["shard"], old_id_by_new_id.get(row["id"], row["id"]))
        for row in merged["player"]
    )
    assert to_multiset(restored_keys) == to_multiset(
        awkward.tables["player"], ["shard", "id"]
    )


@pytest.mark.parametrize(
    ("merge", "padded"),
    [(PAIR_MERGE, "7 "), (LOOSE_PAIR_MERGE, "3_7 ")],
    ids=["exact", "loose"],
)
def test_repair_keys_prevents_cross_shard_letter_recipients(
    spark, table, tmp_path, merge, padded
):
    letters = [
        (1, 1, "7,8,9"),
        (3, 2, "7,8,9,7,20"),
        (3, 3, "7"),
        (3, 4, ""),
        (3, 5, None),
        (3, 6, "7 "),
    ]
    tables = {
        "player": table(
            "shard int, id string", (1, ""), (1, "7"), (1, "8"), (3, "8"), (3, "9")
        ),
        "letters": table("shard int, id bigint, player_ids string", *letters),
        "tong": table("shard int, id bigint, owner_id string"),
    }
    id_map_db, quarantine_db = (
        FolderDatabase(spark, str(tmp_path / name)) for name in ("ids", "quarantine")
    )
    repaired, _ = repairs.repair_keys(Fleet(tables), merge, id_map_db, quarantine_db)
    expected = [
        (1, "7,8,1_9"),
        (2, "3_7,21,9,3_7,20"),
        (3, "3_7"),
        (4, ""),
        (5, None),
        (6, padded),
    ]
    assert_rows_equal(repaired.table("letters").select("id", "player_ids"), expected)


def test_counters_are_raised_to_floor_and_never_lowered(spark, table):
    rule = RaiseCounters(
        "counter",
        "next",
        (CounterFloor("a", 10), CounterFloor("b", 10), CounterFloor("c", 10)),
    )
    policy = Policy.from_json(Policy((PolicyEntry(("sequence",), rule),)).to_json())
    counters = [(1, "a", 3), (1, "b", 30), (1, "c", None), (1, None, 1), (3, "a", 99)]
    fleet = Fleet({"sequence": table("shard int, counter string, next int", *counters)})
    merged_df = plan_merge(spark, fleet, PAIR_MERGE, policy).merged("sequence")
    assert_rows_equal(
        merged_df, [(1, "a", 10), (1, "b", 30), (1, "c", 10), (1, None, 1)]
    )


def test_prepared_merge_publishes_all_tables_in_one_release(
    spark, repairable, tmp_path
):
    report_df = runbook.prepare_merge_publish(
        spark, repairable.folder, target=str(tmp_path)
    )
    assert_rows_equal(report_df.select("duplicate_keys", "published"), [(0, True)] * 8)
    release = LiveDatabase(spark, str(tmp_path)).current()
    assert (release.number, len(release.tables)) == (1, 13)
    assert_rows_equal(release.read("wealth").select("id"), ["101", "301"])
    assert_rows_equal(release.read("player").select("name"), ["Ann", "Ann_3"])
    assert_rows_equal(release.read("auction_item").select("id"), [1, 20_000_001])
    assert_rows_equal(release.read("arena"), [])


def test_key_collisions_leave_live_tables_unchanged(spark, repairable, tmp_path):
    report_df = runbook.refuse_conflicting_merge(
        spark, repairable.folder, target=str(tmp_path)
    )
    assert_rows_equal(report_df.select("published"), [False] * 3)
    release = LiveDatabase(spark, str(tmp_path)).current()
    assert release.number == 1
    assert_rows_equal(
        release.read("wealth"),
        brute_force.filter_by_shard(repairable.tables["wealth"], 1),
    )


@dataclass(frozen=True)
class RowDroppingRule(Rule):
    label = "faulty"

    def rewrite(self, df: DataFrame, merge: Merge) -> DataFrame:
        return df.filter("n > 1")


@dataclass(frozen=True)
class ColumnDroppingRule(Rule):
    label = "faulty"

    def rewrite(self, df: DataFrame, merge: Merge) -> DataFrame:
        return df.drop("n")


def test_publish_aborts_when_rule_drops_column(spark, table, tmp_path):
    policy = Policy((PolicyEntry(("t",), ColumnDroppingRule()),))
    live_db = LiveDatabase(spark, str(tmp_path))
    with pytest.raises(SchemaMismatch, match="n is missing"):
        publish_merge(
            live_db,
            plan_merge(
                spark, Fleet({"t": table("shard int, n int")}), PAIR_MERGE, policy
            ),
            keys={},
        )
    assert live_db.current().tables == {}


@pytest.mark.parametrize("stop_after", range(8))
def test_resuming_after_any_step_matches_uninterrupted_merge(
    spark, awkward, tmp_path, stop_after
):
    table_names = ["letters", "master_relation", "player"]
    merge = ResumableMerge(spark, str(tmp_path))
    merge.begin(awkward.folder, PAIR_MERGE, POLICY, keys={}, tables=table_names)
    completed_steps = list(islice(merge.steps(), stop_after))
    assert bool(LiveDatabase(spark, str(tmp_path)).current().tables) == (
        "published" in completed_steps
    )

    resumed_steps = ResumableMerge(spark, str(tmp_path)).finish()
    assert [name for name in table_names if f"wrote {name}" in resumed_steps] == [
        n for n in table_names if f"finished {n}" not in completed_steps
    ]
    release = LiveDatabase(spark, str(tmp_path)).current()
    expected = brute_force.merged_database(awkward.tables, [3])
    for name in table_names:
        assert_rows_equal(release.read(name), expected[name])

    final_mtimes = get_file_mtimes(tmp_path)
    assert ResumableMerge(spark, str(tmp_path)).finish() == []
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_resumable_merge_applies_repairs_and_publishes_only_with_unique_keys(
    spark, repairable, tmp_path
):
    for _ in range(2):
        report_df = runbook.resumable_merge(
            spark, repairable.folder, target=str(tmp_path / "sound")
        )
        assert_rows_equal(
            report_df.select("duplicate_keys", "published"), [(0, True)] * 13
        )
    assert_rows_equal(
        LiveDatabase(spark, str(tmp_path / "sound"))
        .current()
        .read("wealth")
        .select("id"),
        ["101", "301"],
    )
    conflicting_merge = ResumableMerge(spark, str(tmp_path / "unsound"))
    conflicting_merge.begin(repairable.folder, PAIR_MERGE, POLICY, KEYS, ["wealth"])
    assert_rows_equal(conflicting_merge.report(), [("wealth", 2, 1, False)])
    assert (conflicting_merge.finish(), conflicting_merge.target.current().number) == (
        ["refused"],
        0,
    )


def test_failed_rekey_leaves_live_table_unchanged(
    spark, repairable, tmp_path, monkeypatch
):
    live_db = LiveDatabase(spark, str(tmp_path))
    wealth.rekey_wealth_and_swap(spark, repairable.folder, target=live_db.location)
    original_release = live_db.current()
    monkeypatch.setattr(wealth, "rekey_sequential", lambda df, key: df.limit(1))
    with pytest.raises(CountMismatch):
        wealth.rekey_wealth_and_swap(spark, repairable.folder, target=live_db.location)
    assert live_db.current() == original_release


def test_runbook_accepts_snapshot_with_original_table_names(spark, table, tmp_path):
    for shard_id in (1, 3):
        FolderDatabase(spark, str(tmp_path / f"shard={shard_id}")).write(
            "user", table("username string", "amy")
        )
    assert_rows_equal(
        runbook.prepare_merge_publish(spark, str(tmp_path)), [("user", 2, 0, True)]
    )


def test_merge_in_place_is_idempotent_on_change_log_replay(spark, awkward, tmp_path):
    runbook.merge_in_place(spark, awkward.folder, target=str(tmp_path))
    live_db = LiveDatabase(spark, str(tmp_path))
    expected = brute_force.merged_database(awkward.tables, [3])
    change_logs = read_shard(
        FolderDatabase(spark, str(tmp_path / "changes/1")), 1
    ).tables
    for release in (live_db.current(), apply_logs(live_db, change_logs, KEYS)):
        for name in ("player", "title_fight"):
            assert_rows_equal(release.read(name), expected[name])


def test_rollback_restores_all_columns(spark, awkward, tmp_path):
    runbook.undo_merge(spark, awkward.folder, target=str(tmp_path))
    for shard_id in (1, 3):
        original = brute_force.database(awkward.tables, shard_id)
        expected = {
            name: original[name]
            for name in ("player", "master_relation", "title_fight")
        }
        assert_database_matches(
            spark, tmp_path / f"restored/shard={shard_id}", expected
        )


def test_cli_forwards_merge_and_job_options(spark, repairable, tmp_path):
    merge_args = ["--primary", "3", "--absorb", "1", "--at", "1970-01-01T00:00:01"]
    path_args = ["--source", repairable.folder, "--target", str(tmp_path)]
    assert main(["merge_letters", *path_args, *merge_args, "--title", "Sorry"]) == 0
    letters_df = FolderDatabase(spark, str(tmp_path)).read("letters")
    assert_rows_equal(
        letters_df.select("shard", "id", "title"),
        [(3, 1000, "Sorry"), (1, 1001, "Sorry")],
    )


def test_cli_exit_codes_distinguish_rejected_merge_from_bad_request(
    spark, repairable, tmp_path, capsys
):
    report_path = str(tmp_path / "report")
    assert (
        main(
            [
                "refuse_conflicting_merge",
                "--source",
                repairable.folder,
                "--output",
                report_path,
            ]
        )
        == EXIT_NOT_PUBLISHED
    )
    assert spark.read.parquet(report_path).count() == 3
    assert main(["merge_players", "--source", str(tmp_path)]) == EXIT_BAD_REQUEST
    assert "has no table player" in capsys.readouterr().err
