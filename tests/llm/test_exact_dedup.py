from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardfold.llm import corpus, exact_dedup, queries
from shardfold.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    find_existing_texts,
    open_snapshot,
    write_snapshot,
)
from shardfold.llm.fuse_filter import FuseFilter
from tests.llm.corpora import documents, run_duckdb_query
from tests.support import assert_rows_equal, get_final_plan, stages_of


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000), [size]
    )
    serialized = FuseFilter.build(np.tile(keys, 2)).to_bytes()
    assert FuseFilter.from_bytes(serialized).may_contain(keys).all()
    assert FuseFilter.from_bytes(serialized).may_contain(absent_keys).mean() < 0.005
    assert len(serialized) < 1.2 * size + 3000


def test_query_matches_reference_sql(spark, source):
    expected = run_duckdb_query(
        source, "documents", queries.expected_sql("exact_copy_groups")
    )
    assert_rows_equal(queries.exact_copy_groups(spark, source), expected)


@pytest.mark.parametrize("batches", [1, 3])
def test_keeps_longest_duplicate_across_batches(large_spark, batches):
    rows = [
        (1, "a b"),
        (2, "ab"),
        (3, "a\x0b\tb"),
        (4, " ab "),
        (5, "A b"),
        (6, "a b"),
        (7, "é"),
        (8, "é"),
    ]
    groups_df = group_exact_duplicates(
        [documents(large_spark, rows[start::batches]) for start in range(batches)]
    )
    expected = [
        (1, 3, 4),
        (2, 3, 4),
        (3, 3, 4),
        (4, 3, 4),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 2),
        (8, 7, 2),
    ]
    assert_rows_equal(groups_df.select("doc_id", "keep_id", "group_size"), expected)


def test_new_texts_in_latest_batch_are_not_shuffled(large_spark):
    # Synthetic 4096-character texts that don't compress.
    text_expr = "array_join(transform(sequence(1, 32), n -> sha2(concat(id % 1000, ':', n), 512)), '') AS text"
    batches = [
        large_spark.range(*id_range).selectExpr("id AS doc_id", text_expr)
        for id_range in [(0, 20), (20, 1010)]
    ]
    with stages_of(large_spark) as stages:
        assert_rows_equal(
            group_exact_duplicates(batches).filter("NOT kept").select("keep_id"),
            range(10),
        )
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1000 * 4096 / 4


def test_groups_by_compact_key_and_reports_hex_digest(large_spark):
    groups_df = group_exact_duplicates(
        [
            documents(large_spark, rows)
            for rows in ([(1, "a b")], [(2, "ab"), (3, None)])
        ]
    )
    expected = [
        (doc_id, sha256(body).hexdigest())
        for doc_id, body in [(1, b"ab"), (2, b"ab"), (3, b"")]
    ]
    assert_rows_equal(groups_df.select("doc_id", "text_sha256"), expected)
    members_df = large_spark.read.parquet(*groups_df.inputFiles())
    assert "string" not in dict(members_df.dtypes).values()


@pytest.mark.parametrize("colliding", [False, True])
def test_groups_edge_case_rows_across_batches_despite_prefilter_collisions(
    large_spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            exact_dedup, "_digest", lambda body: F.length(body).cast("bigint")
        )
        monkeypatch.setattr(corpus, "FILTER_WORDS", 1)
    older_rows = [(1, None), (2, "a"), (2, "a"), (None, "b ")]
    latest_rows = [
        (3, " "),
        (None, ""),
        (2, "a"),
        (2, "b"),
        (4, "c"),
        (4, "c"),
        (5, "d"),
    ]
    groups_df = group_exact_duplicates(
        [documents(large_spark, rows) for rows in (older_rows, [], latest_rows)]
    )
    canonical_rows = [(3, 3, 3), (2, 2, 3), (None, None, 2), (4, 4, 2), (5, 5, 1)]
    duplicate_rows = [
        (1, 3, 3),
        (None, 3, 3),
        (2, 2, 3),
        (2, 2, 3),
        (2, None, 2),
        (4, 4, 2),
    ]
    expected = [
        *((*row, True) for row in canonical_rows),
        *((*row, False) for row in duplicate_rows),
    ]
    assert_rows_equal(
        groups_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_handles_empty_latest_batch(large_spark):
    groups_df = group_exact_duplicates(
        [documents(large_spark, rows) for rows in ([(1, "a"), (2, "a")], [])]
    )
    assert_rows_equal(groups_df.select("doc_id", "keep_id"), [(1, 1), (2, 1)])


def test_incremental_ingestion_emits_each_text_once(spark, tmp_path):
    batches = [
        [(1, "a"), (2, "a "), (3, "b")],
        [(4, " b"), (5, "c"), (6, None)],
        [(7, "a"), (8, ""), (9, "d")],
    ]
    snapshot_dirs = [str(tmp_path / str(i)) for i in range(3)]
    for i, expected_ids in enumerate([[2, 3], [5, 6], [9]]):
        ingested_df = exact_dedup.ingest_batch(
            documents(spark, batches[i]), snapshot_dirs[i], snapshot_dirs[:i]
        )
        assert_rows_equal(ingested_df.select("doc_id"), expected_ids)


def test_dropping_few_duplicates_does_not_shuffle_or_aggregate_texts(
    spark, large_spark
):
    def run_dedup(session):
        return drop_exact_duplicates(
            session.range(300).selectExpr("id AS doc_id", "string(id % 290) AS text")
        )

    default_session_df = run_dedup(spark)
    large_session_df = run_dedup(large_spark)
    for df in (default_session_df, large_session_df):
        assert_rows_equal(df, [(doc_id, str(doc_id)) for doc_id in range(290)])
        assert "Aggregate" not in get_final_plan(df)
    assert "Exchange hashpartitioning" not in get_final_plan(default_session_df)


def test_digest_collisions_are_resolved_by_comparing_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda body: F.length(body).cast("bigint")
    )
    existing = write_snapshot(
        documents(spark, [(1, "aa"), (2, "bb")]), str(tmp_path / "earlier")
    )
    incoming = write_snapshot(
        documents(spark, [(3, "b b"), (4, "cc"), (5, "cc")]), str(tmp_path / "incoming")
    )
    assert_rows_equal(incoming.buckets.select("body"), ["bb", "cc"])
    assert_rows_equal(
        incoming.buckets.join(
            find_existing_texts(incoming, existing), "text_sha256"
        ).select("body"),
        ["bb"],
    )


def test_reopened_snapshot_prefilters_larger_batch_without_shuffling_texts(
    large_spark, tmp_path, monkeypatch
):
    def build_docs(count: int):
        return large_spark.range(count).selectExpr("id AS doc_id", "string(id) AS text")

    write_snapshot(build_docs(500), str(tmp_path / "it's earlier"))
    existing = open_snapshot(large_spark, str(tmp_path / "it's earlier"))
    incoming = write_snapshot(build_docs(20_000), str(tmp_path / "incoming"))
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_TASK", 500)
    assert 500 <= exact_dedup.prefilter_snapshot(incoming, existing).count() < 650
    matched_df = find_existing_texts(incoming, existing)
    assert matched_df.count() == 500
    plan = get_final_plan(matched_df)
    assert plan.count("Bucketed: true") == 2
    assert not re.search(r"Exchange hashpartitioning\((stored_digest|.*body)", plan)


def test_handles_edge_case_rows(odd_docs, no_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected_ids = [3, 4, 5, 7, 7, None, -(2**63), 2**63 - 1, 8]
    assert_rows_equal(
        deduped_df.select("doc_id", "row_key", "kept"),
        [(doc_id, "mine", "mine") for doc_id in expected_ids],
    )
    assert drop_exact_duplicates(no_docs).isEmpty()
