from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from shardfold.llm import decontamination, queries
from shardfold.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_contamination,
)
from shardfold.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan

ITEM_SCHEMA = "item_id bigint, text string"


def find_overlaps_brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def extract_shingles(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    shingled_items = [(item_id, extract_shingles(text)) for item_id, text in items]
    overlaps = []
    for doc_id, text in docs:
        doc_shingles = extract_shingles(text)
        for item_id, item_shingles in shingled_items:
            if Fraction(
                num_shared := len(item_shingles & doc_shingles), len(item_shingles)
            ) >= Fraction(4, 5):
                overlaps.append(
                    (
                        doc_id,
                        item_id,
                        num_shared,
                        len(item_shingles),
                        num_shared / len(item_shingles),
                    )
                )
    return overlaps


def test_query_matches_brute_force_in_single_scan(spark, source):
    docs = stored_rows(source, "documents", "doc_id", "text")
    items = stored_rows(source, "benchmark", "item_id", "text")
    leaks_df = queries.benchmark_leaks(spark, source)
    assert_rows_equal(leaks_df, find_overlaps_brute_force(docs, items))
    plan = get_final_plan(leaks_df)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 3000])
def test_edited_and_fragmented_items_match_only_at_or_above_threshold(
    spark, block_bytes
):
    rng = random.Random(5)
    items = [
        (item_id, generate_text(size, item_id))
        for item_id, size in enumerate([5, 9, 14, 19, 20, 35, 36, 60, 140, 700])
    ]
    docs = []
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 1 + len(words) // 14)):
            words.insert(
                rng.randrange(len(words)),
                generate_text(rng.choice([1, 300]), rng.random()),
            )
        docs.append(
            (doc_id, f"{generate_text(50, -doc_id - 50)} {', '.join(words).upper()}")
        )
    expected = find_overlaps_brute_force(docs, items)
    assert 0.8 in {row[-1] for row in expected} and len(expected) < 350
    input_dfs = documents(spark, docs), documents(spark, items, ITEM_SCHEMA)
    assert_rows_equal(find_contamination(*input_dfs, block_bytes=block_bytes), expected)
    clean_ids = set(range(400)) - {row[0] for row in expected}
    assert_rows_equal(
        drop_contaminated(*input_dfs, block_bytes=block_bytes).select("doc_id"),
        clean_ids,
    )


def test_shingles_do_not_cross_document_boundaries():
    index = ContainmentIndex(pa.table({"item_id": [1], "text": ["a b c d e"]}), 5, 0.8)
    assert index.search(pa.array(["a b", "c d e", "", "x a b c d e"])) == [
        [],
        [],
        [],
        [(1, 1, 1)],
    ]


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(Words, "hashes", lambda words: words.lengths.astype(np.uint64))
    index = ContainmentIndex(
        pa.table({"item_id": [1], "text": ["a b c d e f"]}), 5, 0.8
    )
    assert index.search(pa.array(["u v w x y z", "a b c d e f"])) == [[], [(1, 2, 2)]]


def test_tokenizes_mixed_script_text():
    words = Words.of(pa.array(["skipped", "L’Été—驿站 x_1", "", "y" * 40])[1:])
    tokens = [
        words.data[start : start + length].decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    assert tokens == ["l", "été", "驿", "站", "x", "1", "y" * 32, "y" * 8]
    assert words.bounds.tolist() == [0, 6, 6, 8]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    suffix = " ".join(EDGE_CASE_DOCUMENTS[-1][1].split()[-12:])
    rows = [
        (1, None),
        (2, "?!"),
        (3, "repeated row"),
        (3, "repeated row"),
        (None, "no id"),
        (4, suffix),
        (5, suffix),
    ]
    items_df = documents(spark, rows, ITEM_SCHEMA)
    expected = [(7, 3), (7, 3), (7, 3), (None, None), (8, 4), (8, 5)]
    assert_rows_equal(
        find_contamination(odd_docs, items_df).select("doc_id", "item_id"), expected
    )
    clean_df = drop_contaminated(odd_docs, items_df)
    assert (clean_df.columns, clean_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_DOCUMENTS) - 5,
    )
    assert drop_contaminated(odd_docs, items_df.limit(0)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert find_contamination(with_conflicting_columns(no_docs), items_df).isEmpty()
