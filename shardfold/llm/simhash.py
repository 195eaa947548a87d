"""Near-duplicate detection with SimHash, using a grid index over per-segment bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments' bit
counts. Flipping one bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints. Candidate pairs are generated from a few grids
(`grid_masks`) and verified by exact Hamming distance. There are no false negatives at any corpus size.

Fingerprints are deduplicated before the search, and each task emits only a spanning forest of its edges. A cell
with too many points for one task is first split into blocks that are searched separately, which connects nearly
all of a large near-duplicate cluster. Only points outside the cell's largest component are then compared with
the rest of the cell.

Null, empty and blank texts have fingerprint zero, which is matched like any other. A text shorter than a
shingle is treated as one shingle, and long texts are not truncated. Empty input produces an empty result.
See `corpus` for the handling of null ids, duplicate rows and extra columns; one copy of a duplicate row is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shardfold.llm.arrays import batch_slices
from shardfold.llm.components import (
    connected_components,
    union_edges,
    update_components,
)
from shardfold.llm.corpus import (
    mark_canonical_rows,
    select_id_and_text,
    filter_canonical_rows,
    row_key,
)
from shardfold.llm.workers import ship_package
from shardfold.operators.lookup import Lookup, attach
from shardfold.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Bit counts of wider segments concentrate around their mean, which makes them much less selective.
SEGMENT_BITS = 2
BLOCK_POINTS = 2048

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_POINT_BATCH_SIZE = 2**15
# Approximate cost of shuffling one point, measured in pairwise comparisons.
_SHUFFLE_COST = 500
_CELL_JOIN_KEYS = {"grid": "grid", "cell": "cell"}


def group_near_copies(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document with doc_id, fingerprint, component_id, group_size, kept and row_key.
    The component id is the smallest doc_id in the component, and that document is marked as kept.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = compute_fingerprints(F.col("text").cast("binary")).alias(
        "fingerprint"
    )
    fingerprints_df = materialize(
        select_id_and_text(docs).select(
            "doc_id", row_key().alias("row_key"), fingerprint_col
        ),
        "fingerprints",
    )
    clustered_df = attach(
        fingerprints_df,
        Lookup(
            cluster_fingerprints(fingerprints_df, max_distance), {"node": "fingerprint"}
        ),
    )
    marked_df = mark_canonical_rows(
        clustered_df.withColumn("root", F.coalesce("root", "fingerprint")), ["root"]
    )
    component_id = F.col("keep_id").alias("component_id")
    return marked_df.select(
        "doc_id", "fingerprint", component_id, "group_size", "kept", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the canonical row of each near-duplicate group, preserving all columns."""
    return filter_canonical_rows(
        docs,
        group_near_copies(docs, shingle_words=shingle_words, max_distance=max_distance),
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)),
        ">u8",
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    *,
    segment_bits: int = SEGMENT_BITS,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Map each `fingerprint` with a neighbour within `max_distance` to its component, as `node` and `root`."""
    if not 0 <= max_distance < _BITS or segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError(
            "the distance must be from 0 to 63 bits, and segments must divide a half fingerprint"
        )
    ship_package(fingerprints_df.sparkSession)
    distinct_df = fingerprints_df.select("fingerprint").distinct()
    points_df = materialize(
        distinct_df.withColumn("point", segment_counts("fingerprint", segment_bits)),
        "points",
    )

    grids = F.lit(
        np.array(
            grid_masks(points_df.count(), max_distance, segment_bits), np.uint64
        ).view(np.int64)
    )
    cell_points_df = points_df.withColumn("grid", F.explode(grids)).withColumn(
        "cell", F.col("point").bitwiseAND(F.col("grid"))
    )
    block_counts_df = cell_points_df.groupBy("grid", "cell").agg(
        F.ceil(F.count("*") / block_points).alias("blocks")
    )
    skewed_cells_df = materialize(block_counts_df.filter("blocks > 1"), "crowded")
    if skewed_cells_df.isEmpty():
        return connected_components(
            _find_edges_within_tiles(cell_points_df, [], max_distance)
        )

    # Include the grid in the block hash so that a point is compared with different neighbours in each grid.
    cell_points_df = attach(cell_points_df, Lookup(skewed_cells_df, _CELL_JOIN_KEYS))
    block_id = F.pmod(F.xxhash64("grid", "fingerprint"), F.coalesce("blocks", F.lit(1)))
    components_df = connected_components(
        _find_edges_within_tiles(cell_points_df, [block_id], max_distance)
    )
    skewed_points_df = attach(
        cell_points_df.filter("blocks > 1").drop("blocks"),
        Lookup(components_df, {"node": "fingerprint"}),
    )
    skewed_points_df = materialize(
        skewed_points_df.withColumn("root", F.coalesce("root", "fingerprint")), "crowds"
    )
    tiles_df = assign_tiles(skewed_points_df, block_points)
    return update_components(
        components_df,
        _find_edges_within_tiles(
            tiles_df, [F.col("first_block"), F.col("second_block")], max_distance
        ),
    )


def assign_tiles(skewed_points_df: DataFrame, block_points: int) -> DataFrame:
    """Replicate points so that any two with the same `grid` and `cell` but a different `root` share a tile.

    A tile is a (`first_block`, `second_block`) pair. Points outside a cell's largest component are hashed into
    the first blocks and that component into the rest. Two blocks of the largest component are never paired.
    """
    component_sizes_df = skewed_points_df.groupBy("grid", "cell", "root").count()
    cell_stats_df = component_sizes_df.groupBy("grid", "cell").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.ceil(F.max("count") / block_points).alias("settled"),
        F.ceil((F.sum("count") - F.max("count")) / block_points).alias("loose"),
    )
    candidates_df = attach(
        skewed_points_df, Lookup(materialize(cell_stats_df, "cells"), _CELL_JOIN_KEYS)
    ).filter("loose > 0")
    largest_blocks = F.col("settled")
    remaining_blocks = F.col("loose")
    in_largest = F.col("root") == F.col("largest")
    point_hash = F.xxhash64("fingerprint")
    block_id = F.when(
        in_largest, remaining_blocks + F.pmod(point_hash, largest_blocks)
    ).otherwise(F.pmod(point_hash, remaining_blocks))
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(in_largest, remaining_blocks).otherwise(
            remaining_blocks + largest_blocks
        )
        - 1,
    )
    replicated_df = candidates_df.withColumn(
        "other", F.explode(paired_block_ids)
    ).filter(block_id != F.col("other"))
    return replicated_df.withColumns(
        {
            "first_block": F.least(block_id, "other"),
            "second_block": F.greatest(block_id, "other"),
        }
    )


def segment_counts(column: str, segment_bits: int) -> Column:
    """Map a fingerprint to its point by replacing each segment with its unary-encoded bit count.

    Each bit of the result indicates which side of a grid line the point is on, such as "segment 5 has
    more than 1 bit set". The Manhattan distance between two points is the number of lines separating
    them, which equals the bit count of their XOR.
    """
    coordinates = (
        f"shiftleft(shiftleft(1L, bit_count(shiftright({column}, {shift}) & {2**segment_bits - 1}L)) - 1, {shift})"
        for shift in range(0, _BITS, segment_bits)
    )
    return F.expr(" | ".join(coordinates))


def grid_masks(num_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return grid-line bitmasks such that any two points within `max_distance` share a cell in at least one grid.

    The lines are partitioned into bands. At most `max_distance` lines separate two such points, so
    there is one grid for each way to omit that many bands. More bands give finer cells but more
    grids. The band count is chosen to minimise the estimated cost and does not affect the results.
    """
    collision_probability = (
        math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    ) ** (_BITS / segment_bits)

    def estimate_cost(band_count: int) -> float:
        expected_cell_size = num_points * collision_probability ** (
            1 - max_distance / band_count
        )
        return math.comb(band_count, max_distance) * (
            _SHUFFLE_COST + expected_cell_size
        )

    num_bands = min(range(max_distance + 1, _BITS + 1), key=estimate_cost)
    band_masks = [
        sum(1 << bit for bit in range(_BITS) if bit * num_bands // _BITS == band)
        for band in range(num_bands)
    ]
    return [
        sum(selected_masks)
        for selected_masks in combinations(band_masks, num_bands - max_distance)
    ]


def _find_edges_within_tiles(
    cell_points_df: DataFrame, tile_keys: Sequence[Column], max_distance: int
) -> DataFrame:
    """Return a spanning forest, as edges (`a`, `b`), of the matches among points in the same cell and tile."""
    tiles_df = cell_points_df.groupBy("grid", "cell", *tile_keys).agg(
        F.collect_list(F.struct("fingerprint", "point")).alias("tile")
    )
    search = partial(_search_tiles, max_distance=max_distance)
    return (
        tiles_df.filter(F.size("tile") > 1)
        .select("tile")
        .mapInArrow(search, "a bigint, b bigint")
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["tile"].value_lengths().to_numpy()
        descending_order = np.argsort(-sizes)
        for batch_slice in batch_slices(sizes[descending_order], _POINT_BATCH_SIZE):
            yield _find_spanning_edges(
                batch["tile"].take(descending_order[batch_slice]), max_distance
            )


def _find_spanning_edges(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Search all tiles at once by comparing points `lag` positions apart. Tiles must be sorted by descending size."""
    sizes = tiles.value_lengths().to_numpy()
    fingerprints, points = (
        column.to_numpy().view(np.uint64) for column in tiles.flatten().flatten()
    )
    unique_fingerprints, node_ids = np.unique(
        fingerprints.view(np.int64), return_inverse=True
    )
    roots = np.arange(len(unique_fingerprints))
    tile_ends = np.cumsum(sizes)
    lags = np.arange(1, sizes[0])
    for lag, end in zip(
        lags.tolist(), tile_ends[np.searchsorted(-sizes, -lags) - 1].tolist()
    ):
        candidates = np.flatnonzero(
            np.bitwise_count(points[: end - lag] ^ points[lag:end]) <= max_distance
        )
        if len(candidates):
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + lag]
                )
                <= max_distance
            ]
            union_edges(roots, node_ids[matches], node_ids[matches + lag])
    child_nodes = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "a": unique_fingerprints[roots[child_nodes]],
            "b": unique_fingerprints[child_nodes],
        }
    )
