"""End-to-end tests for the five-stage corpus pipeline. The injected toxic text is synthetic."""

from __future__ import annotations

from itertools import accumulate, pairwise

import pytest

import corpus_pipeline
from shardfold.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed
from tests.support import to_multiset, records

BENCHMARK_TEXT = generate_text(30, seed=-1)
CLEAN_DOCS = [(doc_id, generate_text(60, doc_id)) for doc_id in range(100, 300)] + [
    (300, generate_text(3000, 300))
]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(30, doc_id)} nitwit {generate_text(30, -doc_id - 1000)}")
    for doc_id in range(400, 500)
]
INJECTED_DOCS_BY_STAGE = {
    "toxicity": TOXIC_DOCS,
    "exact_dedup": [(600, CLEAN_DOCS[0][1].replace(" ", "\n"))],
    "near_dedup": [(601, CLEAN_DOCS[-1][1] + " more")],
    "decontamination": [
        (
            602,
            f"{generate_text(500, 602)} {BENCHMARK_TEXT.upper()} {generate_text(500, 603)}",
        )
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS
    ]
    tables = {
        "documents": documents(
            spark,
            [
                *CLEAN_DOCS,
                *(row for rows in INJECTED_DOCS_BY_STAGE.values() for row in rows),
            ],
        ),
        "labels": documents(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": documents(
            spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_packs_only_clean_documents(spark, folder, ids_of):
    assert_packed(records(corpus_pipeline.run(spark, folder)), CLEAN_DOCS, ids_of)


def test_cli_writes_token_ids_for_clean_documents_only(spark, folder, ids_of, tmp_path):
    args = ["--source", folder, "--target", str(tmp_path / "sequences")]
    corpus_pipeline.main(args)
    rows = spark.read.parquet(args[-1]).collect()
    assert all(len(row.ids) <= 2048 and len(row.ids).bit_count() == 1 for row in rows)
    pieces = [
        row.ids[start:stop]
        for row in rows
        for start, stop in pairwise(accumulate(row.lengths, initial=0))
    ]
    tokenized_docs = ([*ids_of(text), 1] for _, text in CLEAN_DOCS)
    assert sorted(pieces) == sorted(
        ids[start : start + 2048]
        for ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(args)


def test_each_stage_drops_expected_rows_and_preserves_columns(
    spark, folder, odd_docs, ids_of
):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    ).union(odd_docs)
    edge_case_duplicate_ids = {"exact_dedup": [1, 2, None, None, 6, 7, 7]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, folder), name)
        assert filtered_df.dtypes == docs_df.dtypes
        expected_dropped_ids = [
            doc_id for doc_id, _ in INJECTED_DOCS_BY_STAGE[name]
        ] + edge_case_duplicate_ids.get(name, [])
        assert to_multiset(docs_df.select("doc_id")) - to_multiset(
            filtered_df.select("doc_id")
        ) == to_multiset(expected_dropped_ids)
        assert not to_multiset(filtered_df) - to_multiset(docs_df)
        docs_df = filtered_df
    assert docs_df.count() == len(CLEAN_DOCS) + len(EDGE_CASE_DOCUMENTS) - 7
    assert_packed(
        records(corpus_pipeline.packed(spark, docs_df, folder)),
        docs_df.select("doc_id", "text").collect(),
        ids_of,
    )


def test_every_stage_handles_empty_input(spark, folder, no_docs):
    assert all(
        stage(spark, materialize(no_docs, "empty"), folder).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
