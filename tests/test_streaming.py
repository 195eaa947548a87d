"""Tests for streaming restarts, replays and late-arriving data."""

from __future__ import annotations

import json
import random
import uuid
from collections import Counter
from datetime import datetime
from itertools import count, zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shardfold.game import PAIR_MERGE, POLICY
from shardfold.sources.releases import LiveDatabase, Release
from shardfold.sources.shards import Fleet, open_fleet
from shardfold.streaming import deliveries, mentors, names, sink, wealth
from shardfold.streaming.cutover import LiveMerge
from shardfold.streaming.inbox import run_available_now
from shardfold.streaming.sink import QUARANTINE, KeyedTable
from shardfold.streaming.standing import BucketedAppendTable
from tests import brute_force
from tests.fleets import SHARD_SETS, arrow_schema, generate_edge_case_tables
from tests.support import assert_rows_equal, get_final_plan

EARLY = datetime(2023, 8, 1)
LATE = datetime(2024, 1, 1)
EVENT_SCHEMA = pa.schema(
    {"shard": "int32", "seq": "int64"}
    | dict.fromkeys(["table_name", "before", "after"], "string")
)


def write_input_batch(inbox: Path, schema: str | pa.Schema, *rows: dict) -> None:
    inbox.mkdir(exist_ok=True)
    schema = arrow_schema(schema) if isinstance(schema, str) else schema
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), inbox / f"{uuid.uuid4().hex}.parquet"
    )


class CrashingDatabase(LiveDatabase):
    """Test database that fails once, just `before` or just `after` publishing a release."""

    crash = None

    def publish(self, draft: Release) -> Release:
        crash_point, self.crash = self.crash, None
        release = None if crash_point == "before" else super().publish(draft)
        if crash_point:
            raise OSError("the machine went down")
        return release


def drain_with_crash_recovery(
    writer, live_db: CrashingDatabase, crash_point: str
) -> None:
    live_db.crash = crash_point
    with pytest.raises(StreamingQueryException, match="went down"):
        run_available_now(writer)
    run_available_now(writer)


@pytest.mark.parametrize("crash", ["before", "after"])
def test_rows_are_appended_exactly_once_after_crash(spark, table, tmp_path, crash):
    live_db = CrashingDatabase(spark, str(tmp_path / "live"))
    inbox = tmp_path / "inbox"
    writer = wealth.build_wealth_writer(
        str(inbox), live_db, table("id string, shard int", ("1", 1))
    )
    write_input_batch(inbox, "wealth", {"id": "1", "shard": 3}, {"id": "2", "shard": 3})
    drain_with_crash_recovery(writer, live_db, crash)
    assert_rows_equal(live_db.current().read("wealth"), [("1", 1), ("2", 3)])
    assert_rows_equal(
        live_db.current().read(QUARANTINE).select("id", "shard"), [("1", 3)]
    )


@pytest.mark.parametrize("crash", ["before", "after"])
def test_name_state_survives_crash_and_late_row_can_rank_first(spark, tmp_path, crash):
    live_db = CrashingDatabase(spark, str(tmp_path / "live"))
    inbox = tmp_path / "inbox"
    writer = names.build_name_clashes_writer(str(inbox), live_db)
    undated_player = {"id": "0", "name": "Ann", "shard": 1}
    write_input_batch(
        inbox,
        "player",
        undated_player | {"id": "1", "created_at": LATE},
        undated_player,
    )
    drain_with_crash_recovery(writer, live_db, crash)
    assert_rows_equal(names.NAME_CLASHES.read(live_db.current()), [])
    write_input_batch(
        inbox, "player", {"id": "9", "name": "Ann", "shard": 3, "created_at": EARLY}
    )
    run_available_now(writer)
    assert_rows_equal(
        names.NAME_CLASHES.read(live_db.current()), [("Ann", 3, 2, 3, "9")]
    )


def test_late_update_does_not_overwrite_newer_record(spark, tmp_path):
    live_db = LiveDatabase(spark, str(tmp_path / "live"))
    inbox = tmp_path / "inbox"
    for progress, updated_at in ((2, LATE), (9, EARLY), (9, None)):
        update = {
            "shard": 3,
            "rid": 1,
            "target_id": 1,
            "progress": progress,
            "updated_at": updated_at,
        }
        write_input_batch(inbox, mentors.TASKS, update, update | {"rid": None})
        run_available_now(
            mentors.build_task_progress_writer(str(inbox), live_db, PAIR_MERGE)
        )
    assert_rows_equal(
        mentors.PROGRESS.read(live_db.current()), [(20_000_001, 1, 2, LATE)]
    )
    assert live_db.current().read(QUARANTINE).count() == 3


def test_replay_rejects_existing_target_database(spark, table, awkward, tmp_path):
    LiveDatabase(spark, str(tmp_path)).ensure({"wealth": table("n int", 1)})
    with pytest.raises(FileExistsError):
        wealth.stream_append_wealth(spark, awkward.folder, target=str(tmp_path))


def test_upserts_are_compacted(spark, table, tmp_path):
    live_db = LiveDatabase(spark, str(tmp_path))
    keyed_table = KeyedTable("t", ("key",), ("version",), compact_at=2)
    release = live_db.ensure({"t": table("key int, version int").schema})
    for version in (3, 5, 1, 4):
        release = live_db.publish(
            keyed_table.upsert(
                live_db,
                release,
                table("key int, version int", (0, version), (version, 0)),
            )
        )
        assert len(release.tables["t"].folders) <= 2
    assert_rows_equal(
        keyed_table.read(release), [(0, 5), (3, 0), (5, 0), (1, 0), (4, 0)]
    )


def test_task_stays_pending_across_restarts_until_same_shard_relation_arrives(
    spark, tmp_path
):
    live_db = LiveDatabase(spark, str(tmp_path / "live"))
    task_inbox = tmp_path / "tasks"
    relation_inbox = tmp_path / "relations"

    def run_and_count_tasks() -> tuple[int, int]:
        run_available_now(
            mentors.build_task_links_writer(
                str(task_inbox), str(relation_inbox), live_db
            )
        )
        return (
            live_db.current().read(mentors.RELEASED).count(),
            live_db.current().read(mentors.WAITING).count(),
        )

    write_input_batch(task_inbox, mentors.TASKS, *[{"shard": 1, "rid": 7}] * 2)
    write_input_batch(relation_inbox, mentors.RELATIONS, {"shard": 3, "id": 7})
    assert run_and_count_tasks() == (0, 2)
    write_input_batch(relation_inbox, mentors.RELATIONS, {"shard": 1, "id": 7})
    assert run_and_count_tasks() == (2, 0)
    write_input_batch(task_inbox, mentors.TASKS, {"shard": 1, "rid": 7})
    assert run_and_count_tasks() == (3, 0)


def generate_change_events(
    old_tables: brute_force.Tables, new_tables: brute_force.Tables, shard: int
) -> list[dict]:
    """Diff two synthetic shard snapshots into CDC events, pairing removed and added rows as updates."""

    def count_json_rows(rows: brute_force.Rows) -> Counter:
        rows_without_shard = (
            {column: value for column, value in row.items() if column != "shard"}
            for row in rows
        )
        return Counter(
            json.dumps(row, default=datetime.isoformat) for row in rows_without_shard
        )

    events = []
    for name in sorted(old_tables.keys() | new_tables.keys()):
        old_counts = count_json_rows(old_tables.get(name, []))
        new_counts = count_json_rows(new_tables.get(name, []))
        image_pairs = zip_longest(
            [None, *(old_counts - new_counts).elements()],
            (new_counts - old_counts).elements(),
        )
        events += [
            {"table_name": name, "shard": shard, "before": before, "after": after}
            for before, after in image_pairs
        ]
    return events


def test_live_merge_matches_batch_merge_of_final_snapshot(spark, awkward, tmp_path):
    final_tables = generate_edge_case_tables(SHARD_SETS["awkward"], seed=8)
    live_merge = LiveMerge(spark, str(tmp_path / "state"), str(tmp_path / "inbox"))
    live_merge.seed(open_fleet(spark, awkward.folder), PAIR_MERGE, POLICY)
    expected_initial = brute_force.merged_database(awkward.tables, [3])
    assert_rows_equal(
        live_merge.merged().read("letters_player"), expected_initial["letters_player"]
    )

    snapshots = {
        shard: [
            brute_force.database(tables, shard)
            for tables in (awkward.tables, final_tables)
        ]
        for shard in (1, 3, 5)
    }
    events = [
        event
        for shard, (old, new) in snapshots.items()
        for event in generate_change_events(old, new, shard)
    ]
    events = [event | {"seq": seq} for seq, event in enumerate(events)]
    random.Random(3).shuffle(events)
    late_insert = {
        "table_name": "player",
        "shard": 3,
        "seq": -2,
        "after": '{"id":"x","name":"Ann","server_id":3}',
    }
    write_input_batch(
        tmp_path / "inbox",
        EVENT_SCHEMA,
        late_insert | {"seq": -1, "before": late_insert["after"], "after": None},
        *events[::2],
    )
    run_available_now(live_merge.follow())
    write_input_batch(
        tmp_path / "inbox", EVENT_SCHEMA, late_insert, *events[1::2], *events[:50]
    )
    target = LiveDatabase(spark, str(tmp_path / "target"))
    report_df = live_merge.cut_over(target, keys={})
    assert_rows_equal(
        report_df.filter("unmatched_retractions + quarantined_events > 0"), []
    )

    primary_tables = dict.fromkeys(expected_initial, []) | snapshots[1][1]
    expected = brute_force.absorb_database(
        primary_tables, snapshots[3][1], shard=3, step=1
    )
    release = target.current()
    assert release.tables.keys() == expected.keys()
    for name, rows in expected.items():
        assert_rows_equal(release.read(name), rows)
    assert_rows_equal(
        report_df.select("table_name", "row_count"),
        [(name, len(rows)) for name, rows in expected.items()],
    )
    assert not list((tmp_path / "target").rglob("table_name=*"))


class Migration(LiveMerge):
    """Live merge of two minimal shards. Initially, only the source shard has a `fair` table."""

    def __init__(self, table, folder: Path) -> None:
        packed_df = table(
            "table_name string, n int, shard int", ("shop", 1, 1), ("fair", 3, 3)
        )
        super().__init__(
            packed_df.sparkSession, str(folder / "state"), str(folder / "inbox")
        )
        self.seed(Fleet({}, packed_df), PAIR_MERGE, POLICY)
        self.target = LiveDatabase(self.spark, str(folder / "target"))
        self._numbers = count()

    def send(self, table_name: str, before: str | None, after: str | None) -> None:
        event = {
            "table_name": table_name,
            "shard": 1,
            "seq": next(self._numbers),
            "before": before,
            "after": after,
        }
        write_input_batch(Path(self.inbox), EVENT_SCHEMA, event)


def test_first_row_on_primary_shard_adds_table_to_merge(table, tmp_path):
    live_merge = Migration(table, tmp_path)
    assert list(live_merge.merged().tables) == ["shop"]
    for name in ("fair", "market", "new_rank"):
        live_merge.send(name, None, '{"n":1}')
    live_merge.cut_over(live_merge.target, keys={})
    assert_rows_equal(
        live_merge.target.current().row_counts(),
        [("shop", 1), ("fair", 2), ("market", 1), ("new_rank", 0)],
    )


def test_cutover_is_blocked_by_missing_events_invalid_events_and_duplicate_keys(
    table, tmp_path
):
    live_merge = Migration(table, tmp_path)
    keys = {"shop": ["n"]}
    live_merge.send("shop", '{"n":2}', '{"n":3}')
    assert_rows_equal(
        live_merge.cut_over(live_merge.target, keys), [("shop", 2, 1, 0, 0, False)]
    )
    live_merge.send("shop", '{"n":1}', '{"n":2}')
    # Synthetic row images that are intentionally invalid.
    errors_by_image = {
        '{"n":"x"}': "unreadable image",
        "[": "unreadable image",
        '{"m":1}': "unknown column",
    }
    for image in errors_by_image:
        live_merge.send("shop", None, image)
    assert_rows_equal(
        live_merge.cut_over(live_merge.target, keys), [("shop", 1, 0, 3, 0, False)]
    )
    assert_rows_equal(
        live_merge.state.current().read(QUARANTINE).select("after", "problem"),
        errors_by_image.items(),
    )
    live_merge.send("shop", None, '{"n":3}')
    assert_rows_equal(
        live_merge.cut_over(live_merge.target, keys, accept_quarantine=True),
        [("shop", 2, 0, 3, 1, False)],
    )
    assert live_merge.target.current().number == 0
    live_merge.cut_over(live_merge.target, keys={}, accept_quarantine=True)
    assert_rows_equal(live_merge.target.current().read("shop"), [(3, 1), (3, 1)])


def test_long_running_stream_keeps_folder_count_bounded(table, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "MOST_FOLDERS", 3)
    live_merge = Migration(table, tmp_path)
    for n in range(1, 8):
        live_merge.send("shop", json.dumps({"n": n}), json.dumps({"n": n + 1}))
        run_available_now(live_merge.follow())
        assert all(
            max(len(entry.folders), len(entry.retracted)) <= 3
            for entry in live_merge.state.current().tables.values()
        )
    assert_rows_equal(live_merge.merged().read("shop"), [(8, 1)])


def test_bucketed_table_compaction_preserves_rows_and_buckets(large_spark, tmp_path):
    live_db = LiveDatabase(large_spark, str(tmp_path))
    bucketed_table = BucketedAppendTable("t", ("id",), most_folders=2)
    release = live_db.ensure({"t": large_spark.range(0).schema})
    for start in range(0, 50, 10):
        release = bucketed_table.append(
            live_db, release, large_spark.range(start, start + 10)
        )
        assert len(release.tables["t"].folders) <= 2
    assert_rows_equal(
        bucketed_table.narrowed_for(
            release, large_spark.range(0, 99, 3).toDF("key"), ["key"]
        ),
        range(0, 50, 3),
    )


class PlanCapturingDatabase(LiveDatabase):
    """Test database that captures the query plan of the last staged micro-batch."""

    def stage_packed(self, packed_df):
        self.plan = get_final_plan(packed_df)
        return super().stage_packed(packed_df)


@pytest.mark.parametrize(
    ("fed", "standing_scans"),
    [("wealth", 1), ("letters_player", 2), (mentors.TASKS, 1)],
)
def test_bucketed_lookup_table_is_not_shuffled_for_large_batch(
    large_spark, awkward, tmp_path, fed, standing_scans
):
    live_db = PlanCapturingDatabase(large_spark, str(tmp_path / "live"))
    inbox = str(tmp_path / "inbox")
    source_tables = open_fleet(large_spark, awkward.folder).tables
    write_input_batch(tmp_path / "inbox", fed, *awkward.tables[fed])
    write_input_batch(
        tmp_path / "relations", mentors.RELATIONS, *awkward.tables[mentors.RELATIONS]
    )
    writer_factories = {
        "wealth": lambda: wealth.build_wealth_writer(
            inbox, live_db, source_tables["wealth"].filter("shard = 1")
        ),
        "letters_player": lambda: deliveries.build_deliveries_writer(
            inbox, live_db, source_tables["player"], source_tables["letters"]
        ),
        mentors.TASKS: lambda: mentors.build_task_links_writer(
            inbox, str(tmp_path / "relations"), live_db
        ),
    }
    run_available_now(writer_factories[fed]())
    join_to_scan_fragments = [
        part.rpartition("LeftSemi")[2]
        for part in live_db.plan.split("Bucketed: true")[:-1]
    ]
    assert len(join_to_scan_fragments) == standing_scans
    assert not any("Exchange" in fragment for fragment in join_to_scan_fragments)
