"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents_df, reference_words, prose, words
from tillbook.llm import queries
from tillbook.llm.components import find_connected_components
from tillbook.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tillbook.llm.partenum import PartEnum
from tillbook.llm.ragged import RaggedArray


def brute_force_pairs(rows, width, threshold_pct):
    """Return the shingle set of each document ID and the Jaccard similarity of each pair that meets the threshold."""
    shingles, edges = {}, {}
    for doc_id, text in rows:
        tokens = reference_words(text)
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    for a, b in combinations(sorted(shingles), 2):
        intersection_size = len(shingles[a] & shingles[b])
        union_size = len(shingles[a]) + len(shingles[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            edges[a, b] = intersection_size / union_size
    return shingles, edges


def brute_force_components(rows, width, threshold_pct):
    shingles, edges = brute_force_pairs(rows, width, threshold_pct)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id, _ in rows
    ]


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = [f"new{rng.random()}"]
    return edited


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "1"])
def test_sets_at_threshold_meet_shared_signature_lower_bound(threshold):
    scheme = PartEnum(4, Fraction(threshold))
    rng = np.random.default_rng(0)
    for intersection_size in [*range(1, 300), 5000]:
        hamming_distance = int(intersection_size / scheme.threshold) - intersection_size
        elements = rng.integers(
            2**64, size=intersection_size + hamming_distance, dtype=np.uint64
        )
        n_left_only = rng.integers(hamming_distance + 1)
        pair = [elements[: intersection_size + n_left_only], elements[n_left_only:]]
        sizes = np.array(list(map(len, pair)))
        set_indices, signatures = scheme.signatures(
            RaggedArray.of_lengths(np.concatenate(pair), sizes)
        )
        band = np.searchsorted(scheme.band_limits(), sizes.max())
        shared = np.intersect1d(
            signatures[set_indices == 0], signatures[set_indices == 1]
        )
        lower_bounds = scheme.shared_at_least(sizes, np.full(2, band))
        assert (
            np.count_nonzero(shared % 128 == band) >= lower_bounds.max()
            and lower_bounds.min() >= 1
        )


@pytest.fixture(scope="module")
def borderline():
    """Build near-duplicates around the threshold, texts with shared boilerplate, short texts and a chain of edits."""
    rng = random.Random(3)
    base = words(rng, 100)
    boilerplate = words(rng, 70)
    chain = [words(rng, 80)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, base, rng.randrange(4)) for _ in range(120)),
        *(boilerplate + words(rng, rng.randrange(2, 60)) for _ in range(80)),
        *(words(rng, rng.randrange(9), vocabulary=3) for _ in range(60)),
        *chain,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("block_shingles", [1 << 18, 3000], ids=["whole", "in blocks"])
def test_clusters_match_brute_force(spark, borderline, block_shingles):
    clusters_df = cluster_near_duplicates(
        documents_df(spark, borderline), 4, 0.85, block_shingles
    )
    assert_rows_equal(
        collect_rows(clusters_df), brute_force_components(borderline, 4, 85)
    )


def test_pairs_and_link_counts_match_brute_force(spark, borderline):
    result = find_similar_pairs(documents_df(spark, borderline), block_shingles=5000)
    shingles, edges = brute_force_pairs(borderline, 5, 80)
    duplicate_ids = {
        right_id for (_, right_id), similarity in edges.items() if similarity == 1
    }
    assert_rows_equal(
        collect_rows(result.pairs),
        [(*pair, edges[pair]) for pair in edges if duplicate_ids.isdisjoint(pair)],
    )
    assert_rows_equal(
        collect_rows(result.link_counts()),
        [(doc_id, sum(doc_id in pair for pair in edges)) for doc_id in shingles],
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    numbers = [str(number) for number in range(24)]
    long_text = prose(random.Random(4), 60_000)
    texts = [
        None,
        "",
        " \n",
        "Two\tWORDS",
        "two words",
        "É",
        "é",
        long_text,
        long_text + " more",
        long_text[: len(long_text) // 2],
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *(
                    " ".join(numbers[start:end])
                    for start, end in [(0, 20), (0, 23), (4, 24)]
                ),
            ]
        )
    )
    rows += [rows[4], rows[7]]
    expected = brute_force_components(rows, 4, 85)
    assert (11, 20, 10) in expected and (12, 17, 12) in expected
    clusters_df = cluster_near_duplicates(
        documents_df(spark, [*rows, (None, "two words")]), 4, 0.85
    )
    assert_rows_equal(collect_rows(clusters_df), [*expected, (None, 1, None)])


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = prose(random.Random(5), 100)
    docs = documents_df(
        spark,
        [(3, text), (2, text + " more"), (9, text), (4, None), (5, None), (6, "other")],
    )
    assert collect_rows(drop_near_duplicates(docs)) == collect_rows(
        docs.where("doc_id NOT IN (3, 9)")
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents_df(spark, [])).isEmpty()


def test_long_paths_and_cycles_resolve_to_smallest_node(spark):
    cycle_nodes = random.Random(6).sample(range(100, 140), 40)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
        (200, 200),
    ]
    roots_df = find_connected_components(create_df(spark, "a long, b long", edges))
    assert collect_rows(roots_df) == [
        *((node, 0) for node in range(1, 61)),
        *((node, 100) for node in range(101, 140)),
    ]


def test_dataset_clusters_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert_rows_equal(
        collect_rows(queries.near_duplicate_clusters(spark, data_dir)),
        brute_force_components(rows, 4, 85),
    )
