"""Tests for filtering out non-canonical rows. All texts are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.llm import corpus
from shardfold.llm.corpus import mark_canonical_rows, filter_canonical_rows, row_key
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_rows_equal, count_shuffled_rows, stages_of


def deduplicate_by_text(docs_df: DataFrame) -> DataFrame:
    members_df = docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        row_key().alias("row_key"),
        "text",
    )
    return filter_canonical_rows(docs_df, mark_canonical_rows(members_df, ["text"]))


@pytest.mark.parametrize("repeated", [0, 10])
def test_unaffected_texts_are_not_shuffled_when_dropped_keys_exceed_broadcast_limit(
    large_spark, repeated
):
    ids_df = large_spark.range(5000).union(large_spark.range(repeated))
    deduped_df = deduplicate_by_text(
        ids_df.selectExpr("id AS doc_id", "string(id % 4800) AS text")
    )
    with stages_of(large_spark) as stages:
        assert_rows_equal(deduped_df, [(doc_id, str(doc_id)) for doc_id in range(4800)])
    assert 400 <= count_shuffled_rows(stages) < 700


@pytest.mark.parametrize("id_type", ["int", "string"])
@pytest.mark.parametrize("words", [1, 1000])
def test_result_is_independent_of_filter_saturation(
    large_spark, monkeypatch, words, id_type
):
    monkeypatch.setattr(corpus, "FILTER_WORDS", words)
    canonical_rows = [
        *((doc_id, str(doc_id)) for doc_id in range(-5, 300)),
        (300, "its id is also a copy's"),
        (None, "no id"),
    ]
    duplicate_rows = [
        *((doc_id + 300, str(doc_id)) for doc_id in range(300)),
        (7, "7"),
        (None, "7"),
        (None, "no id"),
    ]

    def build_docs(rows: list[tuple]) -> DataFrame:
        typed_df = documents(large_spark, rows).withColumn(
            "doc_id", F.col("doc_id").cast(id_type)
        )
        return with_conflicting_columns(
            typed_df.withColumns({"word": F.lit("mine"), "bits": F.lit("mine")})
        )

    deduped_df = deduplicate_by_text(build_docs(canonical_rows + duplicate_rows))
    expected_df = build_docs(canonical_rows)
    assert deduped_df.dtypes == expected_df.dtypes
    assert_rows_equal(deduped_df, expected_df.collect())
