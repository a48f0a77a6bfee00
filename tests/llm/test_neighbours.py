"""Tests for projection forest nearest-neighbour search against brute force."""

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tillbook.llm import queries
from tillbook.llm.forest import ProjectionForest
from tillbook.llm.neighbours import ForestSettings, find_nearest_neighbours


def embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)
    )


def recall(results, vectors, k):
    """Return mean recall@k, asserting that every query has ``k`` correctly ranked neighbours with exact scores."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = []
    results = np.array(collect_rows(results)).reshape(-1, k, 4)
    assert results[:, 0, 0].tolist() == sorted(ids[ids % 20 == 0])
    for query_ids, ranks, neighbours, scores in results.transpose(0, 2, 1):
        query = vectors[query_ids[0]]
        assert ranks.tolist() == (np.lexsort((neighbours, -scores)) + 1).tolist()
        np.testing.assert_allclose(
            scores,
            [np.dot(query, vectors[neighbour]) for neighbour in neighbours],
            rtol=1e-12,
        )
        ground_truth = [
            vec_id
            for vec_id in ids[np.lexsort((ids, -np.vecdot(matrix, query)))[: k + 1]]
            if vec_id != query_ids[0]
        ]
        hits.append(len(set(ground_truth[:k]) & set(neighbours)))
    return np.mean(hits) / k


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr("tillbook.llm.neighbours._REGION_VECTORS", 128)
    monkeypatch.setattr("tillbook.llm.neighbours._TILE_QUERIES", 40)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, (3000, 1))
    matrix[::3] = 2 * matrix[0]
    vectors_df = embeddings_df(spark, enumerate(matrix.tolist()))
    settings = ForestSettings(leaf_size=16, sample_size=1000, test_queries=60)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 10, settings
    )
    assert recall(neighbours_df, dict(enumerate(matrix)), 10) >= 0.9


def test_search_visits_leaves_of_query_cluster_first():
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.normal(size=(200, 16)), 10, axis=0) + rng.normal(
        scale=0.1, size=(2000, 16)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = ProjectionForest(matrix, trees=4, depth=7, seed=0)
    visit_orders = [list(forest.search(query)) for query in matrix[::10]]
    assert all(sorted(order) == list(range(4 << 7)) for order in visit_orders)
    clusters = forest.leaves(matrix).reshape(200, 10, 4)
    assert (
        np.mean(
            [
                np.isin(leaves, order[:8]).any(axis=1)
                for leaves, order in zip(clusters, visit_orders)
            ]
        )
        > 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (4, [-1.0, 0.5]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("inf")],
        [float("-inf"), 1.0],
    ]
    vectors_df = embeddings_df(
        spark, [*valid_rows, *enumerate(invalid, 10), (None, [5.0, 5.0])]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (3, 4)"), k=20
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 0.0),
        (2, 1, 3, 4.0),
        (2, 2, 1, 2.0),
        (2, 3, 4, -2.0),
    ]
    assert_rows_equal(collect_rows(neighbours_df), expected)


@pytest.mark.parametrize(("vectors", "asked"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_empty_result_without_queries_or_candidates(spark, vectors, asked):
    neighbours_df = find_nearest_neighbours(
        *(embeddings_df(spark, [(1, [1.0])] * count) for count in (vectors, asked)), k=3
    )
    assert (
        neighbours_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert neighbours_df.isEmpty()


def test_recall_on_dataset(spark, data_dir):
    rows = collect_rows(
        queries.read_table(spark, data_dir, "embeddings").dropna(subset="embedding"),
        "vec_id",
        "embedding",
    )
    assert recall(queries.nearest_vectors(spark, data_dir), dict(rows), 20) >= 0.9
