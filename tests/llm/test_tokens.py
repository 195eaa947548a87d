"""Tests for tokenization and the wavelet-matrix shards that store token IDs."""

from __future__ import annotations

import io
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shardfold.llm import queries, tokens
from shardfold.llm.token_shards import Shard, TokenCorpus, write_token_shards
from shardfold.llm.tokens import ChunkEncoder, default_tokenizer_path
from shardfold.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    by_id,
    documents,
    generate_text,
    stored_rows,
)
from tests.support import assert_rows_equal, to_multiset

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0    　aé驿😀1.'",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def tokenizer_and_encoder(request):
    path = default_tokenizer_path().replace("byte_bpe_50k", request.param)
    return Tokenizer.from_file(path), ChunkEncoder(Tokenizer.from_file(path))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6)
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_cache_eviction_does_not_change_encoding(monkeypatch, ids_of):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3000)
    encoder = ChunkEncoder(Tokenizer.from_file(default_tokenizer_path()))
    for text in (generate_text(100, seed) for seed in range(10)):
        assert encoder.encode(pa.array([text]), end_id=0)[0].tolist() == [
            *ids_of(text),
            0,
        ]


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, 1), (512, 2), (1025, 256), (5000, 257), (200_000, 100_000)],
)
def test_wavelet_matrix_queries_match_source_array(length, alphabet):
    ids = (
        3 * np.random.default_rng(length).permutation(np.arange(length) % alphabet)
    ).astype(np.uint32)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in (0, 1, int(ids[0]), int(ids.max()), 10**7):
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token) == (ids == token).sum()
        assert (
            matrix.count(token, length // 3, length // 2)
            == (ids[length // 3 : length // 2] == token).sum()
        )


def test_stored_token_ids_query_matches_sequential_encoding(spark, source, ids_of):
    docs = sorted(stored_rows(source, "documents", "doc_id", "text"))
    encoded = {doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in docs}
    starts = accumulate(map(len, encoded.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded.items(), starts)
    ]
    assert_rows_equal(queries.stored_token_ids(spark, source), expected)


def test_multi_shard_corpus_supports_lookup_count_and_search(spark, tmp_path, ids_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(200)]
    output_dir = tmp_path / "the shards"
    write_token_shards(
        documents(session, rows[::-1]),
        str(output_dir),
        default_tokenizer_path(),
        end_id=0,
        shard_tokens=3000,
    )
    token_rows = [
        (doc_id, offset, token)
        for doc_id, text in rows
        for offset, token in enumerate([*ids_of(text), 0])
    ]
    corpus = TokenCorpus(spark, str(output_dir))
    token = token_rows[500][2]
    expected = [
        (position, doc_id, offset)
        for position, (doc_id, offset, token_id) in enumerate(token_rows)
        if token_id == token
    ]
    assert_rows_equal(corpus.occurrences(token), expected)
    assert_rows_equal(
        corpus.count([0, token, 50_000]),
        [(0, 200), (token, len(expected)), (50_000, 0)],
    )
    assert_rows_equal(
        corpus.at([-1, 0, 500, len(token_rows) - 1, len(token_rows)]),
        [(0, 0), (500, token), (len(token_rows) - 1, 0)],
    )

    shards = [path.read_bytes() for path in output_dir.glob("*.wavelet")]
    assert len(shards) > 8 and sum(map(len, shards)) < 1.5 * len(token_rows)
    with pytest.raises(zstandard.ZstdError):
        Shard.read(io.BytesIO(shards[0][:-9] + b"corrupted"))
    with pytest.raises(FileExistsError):
        write_token_shards(
            documents(spark, rows), str(output_dir), default_tokenizer_path(), end_id=0
        )


def test_write_token_shards_handles_edge_cases_and_empty_input(
    odd_docs, no_docs, tmp_path, ids_of
):
    corpus = write_token_shards(
        odd_docs,
        str(tmp_path / "odd"),
        default_tokenizer_path(),
        end_id=0,
        shard_tokens=10,
    )
    actual = corpus.documents().orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in sorted(EDGE_CASE_DOCUMENTS, key=by_id)
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    expected = (
        (doc_id, np.array([*ids_of(text), 0], "<u4").tobytes())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in actual) == to_multiset(
        expected
    )
    assert (
        write_token_shards(
            no_docs, str(tmp_path / "none"), default_tokenizer_path(), end_id=0
        )
        .documents()
        .isEmpty()
    )
