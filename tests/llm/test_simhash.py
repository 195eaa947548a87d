from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest
import xxhash

from shardfold.llm import queries
from shardfold.llm.components import connected_components, update_components
from shardfold.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    grid_masks,
    cluster_fingerprints,
    assign_tiles,
    segment_counts,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, stored_rows
from tests.support import assert_rows_equal, stages_of


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * bits[position::64].count("1") > len(shingles)]
            for position in range(64)
        ),
        2,
    )


def to_signed_int64(number: int) -> int:
    return number - (number >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def components(edges: Iterable[tuple]) -> set[frozenset]:
    groups = {}
    for a, b in edges:
        if b not in groups.get(a, ()):
            merged = groups.get(a, frozenset([a])) | groups.get(b, {b})
            groups.update(dict.fromkeys(merged, merged))
    return {group for group in groups.values() if len(group) > 1}


def test_near_duplicate_query_matches_all_pairs_comparison(spark, source):
    fingerprints = {
        doc_id: compute_reference_simhash(text)
        for doc_id, text in stored_rows(source, "documents", "doc_id", "text")
    }
    groups = components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    )
    component_ids = {doc_id: min(group) for group in groups for doc_id in group}
    expected = [
        (doc_id, f"{value:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(
        queries.near_copy_groups(spark, source).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )


def test_fingerprint_matches_reference_on_edge_cases():
    for text in [
        "A É\x1cb\x85c",
        "a b c d e",
        "a a a a a a b",
        *(text or "" for _, text in EDGE_CASE_DOCUMENTS),
    ]:
        assert fingerprint(text.encode()) == to_signed_int64(
            compute_reference_simhash(text)
        )


@pytest.mark.parametrize("segment_bits", [2, 8, 32])
def test_segment_count_distance_is_manhattan_and_lower_bounds_hamming(
    table, segment_bits
):
    def popcounts(value: int) -> list[int]:
        return [
            (value >> shift & 2**segment_bits - 1).bit_count()
            for shift in range(0, 64, segment_bits)
        ]

    values = [
        0,
        -1,
        *(to_signed_int64(random.Random(seed).getrandbits(64)) for seed in range(30)),
    ]
    points = dict(
        table("value bigint", *values)
        .select("value", segment_counts("value", segment_bits))
        .collect()
    )
    for a, b in combinations(values, 2):
        assert (
            hamming_distance(points[a], points[b])
            == sum(abs(x - y) for x, y in zip(popcounts(a), popcounts(b)))
            <= hamming_distance(a, b)
        )


@pytest.mark.parametrize("points", [0, 10**7, 10**11])
def test_any_four_bit_flips_miss_at_least_one_grid_mask(points):
    masks = grid_masks(points, 4, 2)
    rng = random.Random(1)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "block_points"),
    [(4, 2, 2048), (4, 8, 16), (1, 2, 3)],
)
def test_tiling_dense_cells_preserves_components_with_few_edges(
    large_spark, max_distance, segment_bits, block_points
):
    rng = random.Random(2)
    centres = [0] * 30 + [rng.getrandbits(64) for _ in range(30)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(900)
    )
    values = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    fingerprints_df = documents(large_spark, zip(values), "fingerprint bigint")
    edges = cluster_fingerprints(
        fingerprints_df,
        max_distance,
        segment_bits=segment_bits,
        block_points=block_points,
    ).collect()
    assert components(edges) == components(
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert len(set(edges)) < 8 * len(values)


def test_tiles_cover_cross_component_pairs_without_self_joining_large_component(spark):
    root_by_fingerprint = {value: 0 if value < 400 else value for value in range(403)}
    rows = [(0, 0, *entry) for entry in root_by_fingerprint.items()] + [
        (0, 1, value, 0) for value in range(400)
    ]
    dense_cells_df = documents(
        spark, rows, "grid bigint, cell bigint, fingerprint bigint, root bigint"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(dense_cells_df, block_points=10).collect():
        tiles[row.cell, row.first_block, row.second_block].append(row.fingerprint)
    candidate_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert candidate_pairs >= {
        (a, b)
        for a, b in combinations(root_by_fingerprint, 2)
        if root_by_fingerprint[a] != root_by_fingerprint[b]
    }
    assert sum(map(len, tiles.values())) == 400 + 3 * 40


def test_update_components_merges_existing_components_and_adds_new_nodes(spark):
    existing_edges = [(1, 2), (3, 4), (5, 6)]
    new_edges = [(2, 3), (4, 7), (8, 9), (6, 5)]
    roots_df = connected_components(
        documents(spark, existing_edges, "a bigint, b bigint")
    )
    actual = update_components(
        roots_df, documents(spark, new_edges, "a bigint, b bigint")
    ).collect()
    assert (len(actual), len({root for _, root in actual})) == (9, 3)
    assert components(actual) == components(existing_edges + new_edges)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = [
        *pairwise(range(400)),
        *((-1, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
        (1, 0),
    ]
    nodes_by_root = defaultdict(set)
    for node, root in connected_components(
        documents(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_root[root].add(node)
    assert set(map(frozenset, nodes_by_root.values())) == components(edges)


@pytest.mark.parametrize("links_per_task", [0, 60])
def test_contraction_preserves_components_when_graph_exceeds_task_limit(
    large_spark, links_per_task
):
    edges = [
        *pairwise(range(200)),
        *((-1, leaf) for leaf in range(1000, 1100)),
        (-(2**63), 2**63 - 1),
    ]
    edges_df = documents(large_spark, edges, "a bigint, b bigint")
    actual = connected_components(edges_df, links_per_task=links_per_task).collect()
    assert (len(actual), len({root for _, root in actual})) == (303, 3)
    assert components(actual) == components(edges)


def test_small_graph_needs_no_extra_iterations(spark):
    with stages_of(spark) as stages:
        actual = connected_components(
            documents(spark, pairwise(range(400)), "a bigint, b bigint")
        ).collect()
    assert (len(actual), len({root for _, root in actual})) == (400, 1)
    assert 0 < len(stages) < 10


def test_drop_near_duplicates_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = [1, 4, 5, 7, 7, None, -(2**63), 2**63 - 1, 8]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "fingerprint"),
        [(doc_id, "mine") for doc_id in expected],
    )
    assert drop_near_duplicates(no_docs).isEmpty()
