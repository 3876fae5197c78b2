import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from footfall.llm.simhash import (
    _unresolved_tiles,
    drop_near_duplicates,
    embed,
    link_fingerprints,
    near_duplicate_groups,
)
from footfall.sources.tables import table_from_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, sort_documents, words_of
from tests.support import to_multiset


def reference_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    """Map each node to the root of its connected component, the member that comes first in ``nodes``."""
    roots = {node: node for node in nodes}
    for a, b in edges:
        if roots[a] != roots[b]:
            new_root, old_root = sorted((roots[a], roots[b]), key=nodes.index)
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots


@pytest.fixture(scope="module")
def expected(rows):
    sorted_rows = sort_documents(rows)
    fingerprints = [reference_fingerprint(text) for _, text in sorted_rows]
    indices = list(range(len(rows)))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return sorted_rows, fingerprints, find_connected_components(indices, edges)


def test_edge_case_rows_match_brute_force(docs, expected):
    sorted_rows, fingerprints, roots = expected
    assert to_multiset(near_duplicate_groups(docs)) == to_multiset(
        (sorted_rows[i][0], signed(fingerprints[i]), sorted_rows[root][0])
        for i, root in roots.items()
    )


def test_keeps_only_first_row_of_each_group(docs, expected):
    sorted_rows, _, roots = expected
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        (*sorted_rows[i], None, *CONFLICTING_COLUMNS[1:]) for i in set(roots.values())
    )


@pytest.mark.parametrize(
    ("segment_bits", "distance", "tile_points"), [(2, 4, 8), (4, 3, 1024), (8, 6, 50)]
)
def test_grid_join_preserves_components_in_dense_cells_and_at_distance_threshold(
    spark, segment_bits, distance, tile_points
):
    rng = Random(segment_bits)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(100)]
    fingerprints = {
        *centres,
        *(
            flip_random_bits(centre, n_bits)
            for centre in centres
            for n_bits in (distance, distance + 1)
        ),
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 8)) for _ in range(150)
    }
    expected_edges = {
        (signed(a), signed(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    }

    nodes = sorted(map(signed, fingerprints))
    fingerprints_df = table_from_rows(
        spark, [(node,) for node in nodes], "fingerprint bigint"
    )
    edges = link_fingerprints(
        fingerprints_df, distance, segment_bits, tile_points
    ).collect()
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, expected_edges
    )


def test_tiles_skip_dominant_component_self_join_but_cover_all_other_pairs_in_cell(
    spark,
):
    dominant_points = range(200)
    outliers = range(200, 230)
    cell_rows = [(1, point, 0) for point in dominant_points] + [
        (1, point, point // 2) for point in outliers
    ]
    cell_rows += [(2, point, 0) for point in range(300, 400)]
    cells_df = table_from_rows(
        spark, cell_rows, "cell bigint, fingerprint bigint, component bigint"
    )
    tiles = (
        _unresolved_tiles(cells_df, tile_points=20)
        .groupBy("tile")
        .agg(F.collect_list("fingerprint"))
        .collect()
    )

    candidate_pairs = {
        pair for _, members in tiles for pair in combinations(sorted(members), 2)
    }
    assert candidate_pairs >= {
        (point, outlier) for outlier in outliers for point in range(outlier)
    }
    assert sum(len(members) for _, members in tiles) == 2 * len(
        dominant_points
    ) + 12 * len(outliers)


@pytest.mark.parametrize("segment_bits", [2, 4, 8])
def test_embedding_distance_equals_manhattan_and_lower_bounds_hamming(segment_bits):
    pairs = np.random.default_rng(0).integers(2**64, size=(2, 200), dtype=np.uint64)
    counts = (
        np.unpackbits(pairs.view(np.uint8))
        .reshape(2, 200, -1, segment_bits)
        .sum(axis=3, dtype=int)
    )
    manhattan = np.abs(counts[0] - counts[1]).sum(axis=1)
    points = embed(pairs, segment_bits)
    assert np.array_equal(np.bitwise_count(points[0] ^ points[1]), manhattan)
    assert (manhattan <= np.bitwise_count(pairs[0] ^ pairs[1])).all()


def test_empty_input_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
