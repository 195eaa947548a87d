"""Tests for reading and writing databases, dumps and releases."""

from __future__ import annotations

import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from shardfold.cli import main
from shardfold.game import PAIR_MERGE
from shardfold.jobs.tables import read_table
from shardfold.operators.checks import DuplicateKeys
from shardfold.operators.combine import SchemaMismatch
from shardfold.registry import find_jobs
from shardfold.sources.database import FolderDatabase
from shardfold.sources.dump import read_dump, write_dump
from shardfold.sources.releases import LiveDatabase
from shardfold.sources.shards import (
    Fleet,
    Shard,
    export_shards,
    list_tables,
    open_fleet,
    write_shard,
)
from shardfold.sources.workspace import new_scratch_folder
from shardfold.sql import expected_sql
from tests.fleets import TEXTS
from tests.support import assert_rows_equal


@pytest.fixture
def url() -> str:
    """Return the JDBC URL of an embedded in-memory Derby database."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_write_rejects_table_that_would_shadow_source_file(spark, table, tmp_path):
    table("n int", 1).write.parquet(str(tmp_path / "player.parquet"))
    with pytest.raises(FileExistsError):
        FolderDatabase(spark, str(tmp_path)).write("player", table("n int", 2))


def test_packed_tables_preserve_exact_names(spark, table, tmp_path):
    populated = ["Rank", "rank", "007", "_x", "a/b=%41 *", "驿站", "", "a}b,c"]
    empty = ["e:m?p[ty]", "..", "null"]
    packed_df = table("table_name string, n int", *((name, 1) for name in populated))
    database = FolderDatabase(spark, str(tmp_path))
    database.write_packed(populated + empty, packed_df)
    assert database.names() == sorted(populated + empty)
    assert_rows_equal(
        database.read_packed(database.names(), like=packed_df),
        [(name, 1) for name in populated],
    )
    assert [database.read(name).count() for name in populated + empty] == [1] * len(
        populated
    ) + [0] * len(empty)


@pytest.mark.parametrize(
    "job",
    ["merge_players", "key_conflicts", "merge_minor_tables", "rekey_wealth_and_swap"],
)
def test_jobs_return_same_result_from_per_shard_databases(
    spark, awkward, awkward_databases, job
):
    assert_rows_equal(
        find_jobs()[job](spark, awkward_databases),
        awkward.query(expected_sql(job)).to_pylist(),
    )


def test_packing_stores_columns_outside_packed_schema_in_payload(
    spark, table, tmp_path
):
    tables = {
        "auction_item": table("id int, price int", (7, 30)),
        "guaji": table("id string", "007"),
    }
    write_shard(Shard(3, tables), FolderDatabase(spark, str(tmp_path / "shard=3")))
    packed_df = read_table(spark, str(tmp_path), "minor_rows").select(
        "table_name", "shard", "id", "payload"
    )
    assert_rows_equal(
        packed_df,
        [("auction_item", 3, 7, '{"price":30}'), ("guaji", 3, None, '{"id":"007"}')],
    )
    with pytest.raises(FileNotFoundError, match="has no table player"):
        read_table(spark, str(tmp_path), "player")


def test_fleet_round_trips_through_shard_export(spark, awkward, tmp_path):
    databases = export_shards(spark, open_fleet(spark, awkward.folder), str(tmp_path))
    assert "shard" not in databases[3].read("letters").columns
    assert_rows_equal(
        open_fleet(spark, str(tmp_path), tables=["letters"]).table("letters"),
        awkward.tables["letters"],
    )
    listing_df = list_tables(spark, databases, primary=1, tables=["only_1", "only_3"])
    assert_rows_equal(
        listing_df.select("shard", "table_name", "in_primary"),
        [(1, "only_1", True), (3, "only_3", False)],
    )
    with pytest.raises(FileExistsError):
        export_shards(spark, Fleet({}), str(tmp_path))
    with pytest.raises(FileNotFoundError, match=r"\[4\]"):
        open_fleet(spark, str(tmp_path), shards=[1, 4])


def test_stack_reports_table_name_on_schema_drift(table):
    shards = [
        Shard(1, {"wealth": table("gold int", 1)}),
        Shard(3, {"wealth": table("coins int", 2)}),
    ]
    with pytest.raises(
        SchemaMismatch, match="table wealth differs between shards: gold is missing"
    ):
        Fleet.stack(shards)
    assert_rows_equal(
        Fleet.stack(shards, by_position=True).table("wealth"), [(1, 1), (2, 3)]
    )


def test_detects_schema_drift_between_shard_partitions(spark, table, tmp_path):
    for shard, schema in {1: "gold int", 3: "gold int", 0: "coins int"}.items():
        table(schema, shard).write.parquet(
            str(tmp_path / f"wealth.parquet/shard={shard}")
        )
    assert_rows_equal(
        PAIR_MERGE.select(open_fleet(spark, str(tmp_path), [1, 3]).table("wealth")),
        [(1, 1), (3, 3)],
    )
    with pytest.raises(SchemaMismatch, match="coins is unexpected"):
        open_fleet(spark, str(tmp_path), [1, 0])


def test_dump_round_trip_preserves_all_values(spark, table, tmp_path):
    schema = "text string, flag boolean, price decimal(9,2), ratio double, day date"
    non_text_values = True, Decimal("1.50"), 1e-300, date(2024, 2, 29)
    rows = [(text, *non_text_values) for text in ["\ufefffirst", *TEXTS]] + [
        (None,) * 5
    ]
    write_dump(table(schema, *rows), str(tmp_path / "dump"))
    dump = read_dump(spark, str(tmp_path / "dump"), StructType.fromDDL(schema))
    assert_rows_equal(dump.rows, rows)
    assert dump.rejected.isEmpty()


def test_releases_are_published_atomically(spark, table, tmp_path):
    live_db = LiveDatabase(spark, str(tmp_path))
    first_release = live_db.ensure({"a": table("n int", 1), "b": table("n int", 1)})
    draft = first_release.replacing(live_db.stage({"a": table("n int", 2)})).appending(
        live_db.stage({"b": table("n int", 2)})
    )
    assert_rows_equal(live_db.current().read("a"), [1])
    live_db.publish(draft)
    assert_rows_equal(live_db.current().read("a"), [2])
    assert_rows_equal(live_db.current().read("b"), [1, 2])
    assert_rows_equal(live_db.release(first_release.number).read("a"), [1])
    with pytest.raises(FileExistsError):
        live_db.publish(first_release.noting(writer="too late"))


def test_retraction_removes_one_copy_and_compaction_preserves_rows(
    spark, table, tmp_path
):
    live_db = LiveDatabase(spark, str(tmp_path))
    changes = [
        ("t", 1, False),
        ("t", 1, False),
        ("t", 1, True),
        ("t", None, False),
        ("t", None, True),
        ("t", 2, False),
    ]
    staged = live_db.stage_changes(
        table("table_name string, n int, is_retracted boolean", *changes)
    )
    for release in (
        live_db.publish(live_db.current().appending(staged)),
        live_db.compact(["t"]),
    ):
        assert_rows_equal(release.read("t"), [1, 2])
        assert_rows_equal(release.row_counts(), [("t", 2)])
    assert live_db.current().tables["t"].retracted == ()


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, applicationId="app-1", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_workspace_falls_back_to_local_disk_only_in_local_mode():
    assert new_scratch_folder(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/shardfold/app-1/x-")
    assert (
        Path(new_scratch_folder(make_stub_session("local[2]", None), "x"))
        .parents[2]
        .is_dir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_stub_session("yarn", None), "x")
