"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item is contained in a document if at least a `threshold` fraction of its distinct word shingles occur there.
Jaccard similarity is unsuitable because it approaches zero for long documents. Instead, items are
partitioned by shingle count, and each is indexed by a bottom-k MinHash sketch whose length depends
on its partition. A document's sketch for a partition consists of all its hashes up to the largest hash
indexed in that partition. An item becomes a candidate when the two sketches overlap sufficiently.

A sketch is longer than the number of shingles that a contained item in its partition can be missing, so there
are no false negatives. Candidates are verified against the actual words, so there are no false positives.

Documents are never shuffled. The index is broadcast in size-checked blocks, with one scan of the
documents per block. Case, punctuation and whitespace are ignored (see `words`).

An item shorter than a shingle must match in full. Null or empty items and texts produce no matches, nor
do empty tables. Items with the same text are all reported, while duplicate items are reported once. See
`corpus` for the handling of null IDs, duplicate rows and additional document columns.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.llm.arrays import mix64, ragged_indices, text_batch_slices
from shardfold.llm.corpus import sanitize_text
from shardfold.llm.words import Words
from shardfold.llm.workers import ship_package
from shardfold.runtime import union_all
from shardfold.sources.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Bytes of item text per broadcast index. The index itself is about seven times as large.
BLOCK_BYTES = 16 * 2**20

_TEXT_BATCH_BYTES = 2**20
_BYTES_PER_ITEM = 64
# Minimum sketch overlap for a candidate, so that a single common phrase isn't enough to qualify.
_MIN_HITS = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, shared_shingles: bigint, item_shingles: bigint>>"
)
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(("item_id", "shared_shingles", "item_shingles"), pa.int64())
    )
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching item (`item_id`, `text`), with shingle counts and containment."""
    exploded = union_all(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), F.inline_outer(matches)
        )
        for matches in _iter_block_searches(
            items, shingle_words, threshold, block_bytes
        )
    )
    # With a non-outer inline, Spark would search every text twice because it first filters out empty arrays.
    matched = exploded.filter(F.isnotnull("item_shingles"))
    return matched.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark item, preserving all columns."""
    for block_index, matches in enumerate(
        _iter_block_searches(items, shingle_words, threshold, block_bytes)
    ):
        # Materialize between blocks so that no task needs more than one index.
        docs = (materialize(docs, "uncontaminated") if block_index else docs).filter(
            F.size(matches) == 0
        )
    return docs


@dataclass(frozen=True)
class _IndexedItem:
    item_id: int | None
    width: int
    first_words: range
    size: int
    needed: int


class _SizePartition:
    """MinHash sketches for items with the same shingle width and similar shingle counts."""

    def __init__(
        self, hashes_by_item: dict[int, np.ndarray], max_missing: np.ndarray
    ) -> None:
        sketches = [
            hashes[: max_missing.max() + _MIN_HITS]
            for hashes in hashes_by_item.values()
        ]
        lengths = np.array([len(sketch) for sketch in sketches])
        values = np.concatenate(sketches)
        order = np.argsort(values)
        self.values = values[order]
        self._owners = ragged_indices(lengths)[0][order]
        self._items = np.array(list(hashes_by_item))
        self._needed_hits = lengths - max_missing

    def candidates(self, hashes: np.ndarray) -> list[int]:
        """Return candidate item indices for a document, given its distinct hashes in ascending order."""
        sketch = hashes[: np.searchsorted(hashes, self.values[-1], "right")]
        starts = np.searchsorted(self.values, sketch)
        sketch_indices, offsets = ragged_indices(
            np.searchsorted(self.values, sketch, "right") - starts
        )
        local_indices, hit_counts = np.unique(
            self._owners[starts[sketch_indices] + offsets], return_counts=True
        )
        return self._items[
            local_indices[hit_counts >= self._needed_hits[local_indices]]
        ].tolist()


class ContainmentIndex:
    """Search index holding the sketches and tokenized text of a size-bounded block of benchmark items."""

    def __init__(self, items: pa.Table, shingle_words: int, threshold: float) -> None:
        self._words = Words.of(items["text"].combine_chunks())
        self._items: list[_IndexedItem] = []
        self._word_hashes = self._words.hashes()
        hashes_by_partition: dict[tuple[int, int], dict[int, np.ndarray]] = defaultdict(
            dict
        )
        bounds = self._words.bounds.tolist()
        for item_id, start, stop in zip(
            items["item_id"].to_pylist(), bounds, bounds[1:]
        ):
            if width := min(shingle_words, stop - start):
                shingle_starts = range(start, stop - width + 1)
                size = len(self._words.phrases(np.array(shingle_starts), width))
                item = _IndexedItem(
                    item_id,
                    width,
                    shingle_starts,
                    size,
                    max(1, math.ceil(round(threshold * size, 9))),
                )
                hashes_by_partition[width, size.bit_length()][len(self._items)] = (
                    self._hashes_of(item)
                )
                self._items.append(item)

        self._partitions: dict[int, list[_SizePartition]] = defaultdict(list)
        for (width, _), hashes_by_item in hashes_by_partition.items():
            max_missing = np.array(
                [self._items[i].size - self._items[i].needed for i in hashes_by_item]
            )
            self._partitions[width].append(_SizePartition(hashes_by_item, max_missing))
        self._indexed = {
            width: np.unique(
                np.concatenate([partition.values for partition in partitions])
            )
            for width, partitions in self._partitions.items()
        }
        # A bitmap keyed by the low bits of the indexed hashes rejects most shingles with a single array lookup.
        self._marks = np.zeros(
            2 ** max(18, (8 * sum(map(len, self._indexed.values()))).bit_length()), bool
        )
        for values in self._indexed.values():
            self._marks[self._mark_of(values)] = True

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, int, int]]]:
        """For each text, return (item ID, shared shingle count, item shingle count) for every item it contains."""
        words = Words.of(texts)
        word_hashes = words.hashes()
        matches: list[list] = [[] for _ in range(len(texts))]
        for width, partitions in self._partitions.items():
            shingles = _shingle_hashes(word_hashes, width)
            hits = self._indexed_positions(shingles, width)
            starts = words.bounds[:-1]
            stops = words.bounds[1:] - width + 1
            hit_starts = np.searchsorted(hits, starts)
            hit_stops = np.searchsorted(hits, stops)
            for text_index in np.flatnonzero(hit_stops > hit_starts):
                hashes = np.unique(
                    shingles[hits[hit_starts[text_index] : hit_stops[text_index]]]
                )
                for item in (
                    self._items[i]
                    for partition in partitions
                    for i in partition.candidates(hashes)
                ):
                    match_offsets = _find_matching_positions(
                        shingles[starts[text_index] : stops[text_index]],
                        self._hashes_of(item),
                    )
                    item_shingles = self._words.phrases(
                        np.array(item.first_words), width
                    )
                    if (
                        num_shared := len(
                            item_shingles
                            & words.phrases(starts[text_index] + match_offsets, width)
                        )
                    ) >= item.needed:
                        matches[text_index].append(
                            (item.item_id, num_shared, item.size)
                        )
        return matches

    def _hashes_of(self, item: _IndexedItem) -> np.ndarray:
        word_hashes = self._word_hashes[
            item.first_words.start : item.first_words.stop + item.width - 1
        ]
        return np.unique(_shingle_hashes(word_hashes, item.width))

    def _mark_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & (len(self._marks) - 1)).view(np.int64)

    def _indexed_positions(self, shingles: np.ndarray, width: int) -> np.ndarray:
        candidate_positions = np.flatnonzero(self._marks[self._mark_of(shingles)])
        return candidate_positions[
            _find_matching_positions(
                shingles[candidate_positions], self._indexed[width]
            )
        ]


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def _find_matching_positions(
    hashes: np.ndarray, sorted_hashes: np.ndarray
) -> np.ndarray:
    """Return the indices of the `hashes` that occur in `sorted_hashes`."""
    return np.flatnonzero(
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )


def _iter_block_searches(
    items: DataFrame, shingle_words: int, threshold: float, block_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per block of items, listing that block's matches in a document's text."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    ship_package(items.sparkSession)
    distinct_items = items.select(
        F.col("item_id").cast("bigint").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    for block in _blocks(distinct_items, block_bytes):
        index = items.sparkSession.sparkContext.broadcast(
            ContainmentIndex(block.toArrow(), shingle_words, threshold)
        )
        yield _build_search_column(index)


def _build_search_column(index: Broadcast[ContainmentIndex]) -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def contained_items(texts: pa.Array) -> pa.Array:
        batch_slices = text_batch_slices(texts, _TEXT_BATCH_BYTES)
        return pa.array(
            [
                matches
                for batch in batch_slices
                for matches in index.value.search(texts[batch])
            ],
            _MATCHES_ARROW_TYPE,
        )

    return contained_items(sanitize_text())


def _blocks(items: DataFrame, block_bytes: int, depth: int = 0) -> Iterator[DataFrame]:
    """Recursively bisect the items by hash until each block fits in `block_bytes` or holds a single item."""
    count, size_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + _BYTES_PER_ITEM)
    ).first()
    if count <= 1 or size_bytes <= block_bytes:
        yield items
        return
    in_first_half = F.xxhash64(F.lit(depth), "item_id", "text") < 0
    for predicate in (in_first_half, ~in_first_half):
        yield from _blocks(items.filter(predicate), block_bytes, depth + 1)
