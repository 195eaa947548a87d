"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the context window, and then into full windows plus one remainder.
Pieces are placed from longest to shortest, each into the open window with the smallest remaining capacity
that still fits it.

To parallelise packing, pieces are ranked by descending length and assigned round-robin to pools of
bounded size. Every pool thus has the same length distribution and packs almost as tightly as a global pass.
Packing uses only the lengths, and the result doesn't depend on how the input is partitioned.

A null or empty text yields a piece containing only the end id. Length ties are broken by id. An empty
table yields no sequences. Null ids, duplicate rows and other columns are handled as described in `corpus`,
so a duplicate row is packed twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardfold.llm.arrays import to_binary_array, sizes_to_offsets, ragged_indices
from shardfold.llm.corpus import select_id_and_text
from shardfold.llm.tokens import ID_TYPE, encode_documents
from shardfold.llm.workers import ship_package
from shardfold.operators.numbering import number_rows
from shardfold.runtime import unused_column_name
from shardfold.sources.workspace import materialize

CONTEXT_LENGTH = 2048
PIECES_PER_POOL = 16_384

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def split_documents(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per piece: doc_id, start (within the document), length, doc_tokens and token `ids` as bytes."""
    ship_package(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in encode_documents(batches, tokenizer_file, end_id):
            token_counts = np.diff(encoded.bounds)
            doc_idx, piece_idx = ragged_indices(-(-token_counts // window))
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * window, window)
            yield pa.record_batch(
                {
                    "doc_id": encoded.doc_ids.take(doc_idx),
                    "start": piece_idx * window,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": to_binary_array(encoded.ids, sizes_to_offsets(lengths)),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    *,
    window: int = CONTEXT_LENGTH,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign `sequence_id` and `offset` to rows of doc_id, start and length. Sequence ids have gaps between pools."""
    join_key = unused_column_name("piece", pieces)
    keyed_df = pieces.drop("sequence_id", "offset").withColumn(
        join_key, F.monotonically_increasing_id()
    )
    materialized_df = materialize(keyed_df, "pieces")
    num_pools = max(1, math.ceil(materialized_df.count() / pool_pieces))

    lengths_df = materialized_df.select(
        F.col(join_key).alias("piece"),
        "doc_id",
        "start",
        "length",
        F.lit(0).alias("all"),
    )
    sort_keys = [
        -F.col("length"),
        F.isnull("doc_id"),
        F.col("doc_id"),
        F.col("start"),
        F.col("piece"),
    ]
    ranked_df = number_rows(lengths_df, ["all"], sort_keys, "rank")
    pooled_df = ranked_df.select(
        "piece", "length", "rank", ((F.col("rank") - 1) % num_pools).alias("pool")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        window_ids, offsets = pack_best_fit(pool["length"].to_pylist(), window)
        first_id = pool["pool"][0].as_py() * pool_pieces
        return pa.table(
            {
                join_key: pool["piece"],
                "sequence_id": np.add(window_ids, first_id),
                "offset": offsets,
            }
        )

    assignments_df = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, f"{join_key} bigint, sequence_id bigint, offset bigint"
    )
    return materialized_df.join(assignments_df, join_key).drop(join_key)


def assemble_sequences(
    packed_pieces: DataFrame, *, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per sequence: sequence_id, token `ids`, and piece `lengths` for attention masks.

    A sequence is padded to the window size unless its length is a power of two, which already batches well.
    """
    ship_package(packed_pieces.sparkSession)
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    grouped_df = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    sequences_df = grouped_df.select(
        "sequence_id",
        F.col("parts.ids").alias("ids"),
        F.col("parts.length").alias("lengths"),
    )
    concat_fn = partial(_concat_pieces, pad_id=pad_id, window=window)
    return sequences_df.mapInArrow(
        concat_fn, "sequence_id bigint, ids array<int>, lengths array<bigint>"
    )


def pack_best_fit(lengths: Sequence[int], window: int) -> tuple[list[int], list[int]]:
    """Pack pieces by best fit in the given order, and return each piece's window id and offset."""
    open_windows = CapacitySegmentTree(window)
    num_windows = 0
    window_ids, offsets = [], []
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(
                f"a piece of {length} ids doesn't belong in a window of {window}"
            )
        window_id, capacity = open_windows.take_tightest(length) or (
            num_windows,
            window,
        )
        num_windows = max(num_windows, window_id + 1)
        window_ids.append(window_id)
        offsets.append(window - capacity)
        if capacity > length:
            open_windows.put(window_id, capacity - length)
    return window_ids, offsets


class CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity. Each node counts the open windows in its subtree."""

    def __init__(self, window: int) -> None:
        self._first_leaf = 1 << window.bit_length()
        self._counts = [0] * (2 * self._first_leaf)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, window_id: int, capacity: int) -> None:
        self._by_room[capacity].append(window_id)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` and return its id and remaining capacity, or None if none fits."""
        node = self._first_leaf + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        capacity = node - self._first_leaf
        self._count(capacity, -1)
        return self._by_room[capacity].pop(), capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._first_leaf + capacity
        while node:
            self._counts[node] += delta
            node //= 2


def _concat_pieces(
    batches: Iterator[pa.RecordBatch], pad_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    def concat_and_pad(pieces: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(pieces), ID_TYPE).astype(np.int32)
        return (
            ids
            if len(ids).bit_count() == 1
            else np.append(ids, np.full(window - len(ids), pad_id, np.int32))
        )

    for batch in batches:
        ids = pa.array(
            [concat_and_pad(pieces.as_py()) for pieces in batch["ids"]],
            pa.list_(pa.int32()),
        )
        yield pa.record_batch(
            {
                "sequence_id": batch["sequence_id"],
                "ids": ids,
                "lengths": batch["lengths"],
            }
        )
