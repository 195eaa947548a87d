from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shardfold.llm import queries
from shardfold.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_documents,
    pack_pieces,
)
from shardfold.llm.tokens import default_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, stored_rows
from tests.support import assert_rows_equal, to_multiset, records


def assert_packed(packed_pieces: list[dict], docs: list[tuple], tokenize) -> float:
    """Assert that each token is in exactly one piece and that sequences have no gaps. Return the padding ratio."""
    expected = []
    for doc_id, text in docs:
        token_ids = np.array([*tokenize(text), 1], "<u4")
        pieces = (
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        )
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            for start, piece in pieces
        ]
    assert to_multiset(
        packed_pieces, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ) == to_multiset(expected)
    sequence_lengths = Counter()
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= 2048
    return 1 - sequence_lengths.total() / (2048 * len(sequence_lengths))


@pytest.mark.parametrize("window", [1, 7, 8, 100])
def test_best_fit_selects_tightest_bin(window):
    lengths = random.Random(window).choices(range(1, window + 1), k=500)
    remaining_capacities = []
    for length, bin_index, offset in zip(lengths, *pack_best_fit(lengths, window)):
        if not (
            candidates := [
                capacity for capacity in remaining_capacities if capacity >= length
            ]
        ):
            remaining_capacities.append(window)
        assert (
            remaining_capacities[bin_index]
            == min(candidates, default=window)
            == window - offset
        )
        remaining_capacities[bin_index] -= length
    with pytest.raises(ValueError, match="doesn't belong"):
        pack_best_fit([window + 1], window)


def test_query_packs_each_token_once_with_low_padding(spark, source, ids_of):
    docs = stored_rows(source, "documents", "doc_id", "text")
    assert (
        assert_packed(records(queries.packed_pieces(spark, source)), docs, ids_of)
        < 0.01
    )


def test_pooled_packing_is_dense_and_independent_of_partitioning(large_spark):
    pieces_df = large_spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS start", "1 + pmod(hash(id), 40) AS length"
    )
    packed_df, repacked_df = (
        pack_pieces(df, window=64, pool_pieces=500)
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert_rows_equal(packed_df, records(repacked_df))
    sequence_lengths = (
        packed_df.groupBy("sequence_id")
        .sum("length")
        .toArrow()["sum(length)"]
        .to_numpy()
    )
    assert sequence_lengths.max() == 64 and sequence_lengths.mean() > 63


def test_sequences_concatenate_pieces_and_are_padded_unless_length_is_power_of_two(
    spark, ids_of
):
    def build_sequences(*texts: str):
        pieces_df = split_documents(
            documents(spark, enumerate(texts)),
            default_tokenizer_path(),
            end_id=1,
            window=8,
        )
        sequences_df = assemble_sequences(
            pack_pieces(pieces_df, window=8), pad_id=9, window=8
        ).orderBy("sequence_id")
        return [(row.ids, row.lengths) for row in sequences_df.collect()]

    [a_id] = ids_of(" a")
    assert build_sequences(" a" * 12, " a", " a" * 3) == [
        ([a_id] * 8, [8]),
        ([a_id, a_id, a_id, a_id, 1, a_id, 1, 9], [5, 2]),
        ([a_id, a_id, a_id, 1], [4]),
    ]


def test_handles_edge_case_rows(spark, odd_docs, no_docs, ids_of):
    assert_packed(
        records(queries.build_packing_report(odd_docs)), EDGE_CASE_DOCUMENTS, ids_of
    )
    window_boundary_docs = [(count, " a" * count) for count in (2046, 2047, 2048)]
    assert_packed(
        records(queries.build_packing_report(documents(spark, window_boundary_docs))),
        window_boundary_docs,
        ids_of,
    )
    assert queries.build_packing_report(no_docs).isEmpty()
