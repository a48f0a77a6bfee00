"""Approximate nearest neighbour (ANN) search by inner product, tuned to a target recall.

A projection forest is fitted on a bounded sample, and every vector is assigned to one leaf per tree. Brute-force
results for a sample of queries provide the ground truth for tuning the number of leaves to probe. Each query is
then cogrouped with the vectors in its probed leaves, and these candidates are reranked by exact inner product.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tillbook.llm.forest import ProjectionForest
from tillbook.llm.ragged import RaggedArray, concat_ranges, run_offsets
from tillbook.storage import stored

logger = logging.getLogger(__name__)

# Target vectors per region. Adjacent leaves form a region so a query is shuffled once per region, not once per leaf.
_REGION_VECTORS = 4096
_TILE_QUERIES = 2048
_CHUNK_VECTORS = 1024


@dataclass(frozen=True)
class ForestSettings:
    """ANN index settings. ``sample_size`` caps the training vectors; ``test_queries`` caps the tuning queries."""

    trees: int = 4
    leaf_size: int = 128
    recall: float = 0.96
    sample_size: int = 32_768
    test_queries: int = 256
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. The score is the double-precision inner product, ties
    are broken by the smaller id, and self-matches are excluded. Probing continues until ``k`` candidates are
    found or the index is exhausted.

    Rows are dropped if the id or vector is null, or if the vector is all zeros or contains a null or non-finite
    value. Shorter vectors are zero-padded and duplicate rows count once. Empty input returns no rows.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_vectors, dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
    if not num_vectors:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    sample = _embeddings_to_matrix(
        _collect_sample(vectors, settings.sample_size, num_vectors, settings.seed)[
            "embedding"
        ],
        dim,
    )
    depth = max(
        min(num_vectors // settings.leaf_size, len(sample) // 4).bit_length() - 1, 0
    )
    forest = ProjectionForest(sample, settings.trees, depth, settings.seed)

    index_df = stored(
        _with_leaves(vectors, dim, lambda matrix: forest.leaves(matrix).tolist()),
        "forest-index",
    )
    leaf_counts = (
        index_df.select(explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .count()
        .toArrow()
    )
    leaf_sizes = np.bincount(
        leaf_counts["leaf"], leaf_counts["count"], forest.trees << depth
    )
    test_queries = _collect_sample(
        queries, settings.test_queries, queries.count(), settings.seed
    )
    num_probes = _tune_probe_count(
        index_df, test_queries, forest, dim, k, settings.recall
    )

    def select_probes(matrix: np.ndarray) -> list[list[int]]:
        return [
            _select_probe_leaves(forest, query, num_probes, leaf_sizes, k)
            for query in matrix
        ]

    probes_df = stored(_with_leaves(queries, dim, select_probes), "searches")
    region_bits = min(
        max((_REGION_VECTORS << depth) // num_vectors, 1).bit_length() - 1, depth
    )
    return _merged(_rerank(index_df, probes_df, region_bits, dim, k), forest.trees, k)


def _merged(candidates_df: DataFrame, num_trees: int, k: int) -> DataFrame:
    """Merge per-tile candidates into a deduplicated, ranked top ``k`` for each query.

    A vector appears at most once per tree, so the top ``num_trees * k`` candidates contain the top ``k`` vectors.
    """
    top_candidates = F.slice(
        sort_array(flatten(collect_list("found"))), 1, num_trees * k
    )
    top_k_df = candidates_df.groupBy("query_id").agg(
        F.slice(array_distinct(top_candidates), 1, k).alias("best")
    )
    ranked_df = top_k_df.select("query_id", posexplode("best").alias("place", "hit"))
    return ranked_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.cost AS score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding that has no null elements.

    Note that ``array_max`` skips nulls and treats NaN as the largest value.
    """
    vector = col("embedding")
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = array_contains(vector, float("nan")).isNotNull()
    valid_df = df.where(
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return valid_df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")


def _collect_sample(
    df: DataFrame, sample_size: int, row_count: int, seed: int
) -> pa.Table:
    """Collect a deterministic sample of at most ``sample_size`` rows, prefiltering by hash before the sort."""
    sample_key = pmod(xxhash64("vec_id", lit(seed)), max(row_count, 1))
    return (
        df.where(sample_key < 2 * sample_size + 64)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _embeddings_to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dim: int
) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``dim`` columns.

    Truncation does not affect scores, since the extra components would only be multiplied by zeros.
    """
    ragged = RaggedArray.of_lists(embeddings)
    matrix = np.zeros((len(ragged), ragged.lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < ragged.lengths[:, None]] = ragged.values
    return matrix[:, :dim]


def _with_leaves(
    df: DataFrame, dim: int, assign_leaves: Callable[[np.ndarray], list[list[int]]]
) -> DataFrame:
    @arrow_udf("array<int>")
    def leaves_udf(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            assign_leaves(_embeddings_to_matrix(embeddings, dim)), pa.list_(pa.int32())
        )

    return df.withColumn("leaves", leaves_udf("embedding"))


def _select_probe_leaves(
    forest: ProjectionForest,
    query: np.ndarray,
    num_probes: int,
    leaf_sizes: np.ndarray,
    k: int,
) -> list[int]:
    """Select at least ``num_probes`` leaves, continuing until one tree yields ``k`` vectors besides the query."""
    leaves = []
    candidates_per_tree = [0] * forest.trees
    for leaf in forest.search(query):
        leaves.append(leaf)
        candidates_per_tree[leaf >> forest.depth] += leaf_sizes.item(leaf)
        if len(leaves) >= num_probes and max(candidates_per_tree) > k:
            break
    return leaves


def _tune_probe_count(
    index_df: DataFrame,
    test_queries: pa.Table,
    forest: ProjectionForest,
    dim: int,
    k: int,
    target_recall: float,
) -> int:
    """Return the minimum number of leaves to probe per query to reach ``target_recall`` on the test queries."""
    test_ids = test_queries["vec_id"].to_numpy()
    test_vectors = _embeddings_to_matrix(test_queries["embedding"], dim)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            vec_ids = batch["vec_id"].to_numpy()
            matrix = _embeddings_to_matrix(batch["embedding"], dim)
            all_pairs = [(np.arange(len(test_ids)), np.arange(len(vec_ids)))]
            query_idx, vec_idx, scores = _top_k_matches(
                test_ids, test_vectors, vec_ids, matrix, all_pairs, k
            )
            leaves = batch["leaves"].take(vec_idx)
            yield pa.record_batch(
                {
                    "test": query_idx,
                    "vec_id": vec_ids[vec_idx],
                    "score": scores,
                    "leaves": leaves,
                }
            )

    scored_df = index_df.mapInArrow(
        brute_force_search, "test long, vec_id long, score double, leaves array<int>"
    )
    rank = row_number().over(
        Window.partitionBy("test").orderBy(desc("score"), "vec_id")
    )
    ground_truth_df = (
        scored_df.withColumn("rank", rank)
        .where(col("rank") <= k)
        .groupBy("test")
        .agg(collect_list("leaves"))
    )
    required_probes = []
    for test_idx, neighbour_leaves in ground_truth_df.collect():
        leaf_ranks = np.argsort(list(forest.search(test_vectors[test_idx]))) + 1
        required_probes += leaf_ranks[neighbour_leaves].min(axis=1).tolist()
    required_probes = np.array(required_probes or [1])
    num_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    logger.info(
        "Recall %.3f on %d test queries with %d leaves each",
        np.mean(required_probes <= num_probes),
        len(test_queries),
        num_probes,
    )
    return num_probes


def _rerank(
    index_df: DataFrame, probes_df: DataFrame, region_bits: int, dim: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` per tile as ``query_id`` and ``found``, an array of (``cost``, ``vec_id``).

    Skewed regions with many vectors or queries, e.g. around a heavily duplicated vector, are salted into a grid
    of tiles. The number of regions is at most the number of leaves, which is bounded by the sample size.
    """

    def explode_regions(df: DataFrame) -> DataFrame:
        regions = array_distinct(
            transform("leaves", lambda leaf: shiftright(leaf, region_bits))
        )
        region_leaves = F.filter(
            "leaves", lambda leaf: shiftright(leaf, region_bits) == col("region")
        )
        return df.withColumn("region", explode(regions)).withColumn(
            "leaves", region_leaves
        )

    def count_salt_buckets(
        df: DataFrame, rows_per_bucket: int, output_col: str
    ) -> DataFrame:
        return df.groupBy("region").agg(
            ceil(count("*") / rows_per_bucket).alias(output_col)
        )

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted_df = df.join(broadcast(grid_df), "region").withColumn(
            salt_col, pmod(xxhash64("vec_id"), salt_col)
        )
        replicated_df = salted_df.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated_df.toDF(*replicated_df.columns).groupBy(
            "region", "down", "across"
        )

    def rerank_tile(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        vectors, queries = (
            table.take(np.unique(table["vec_id"], return_index=True)[1])
            for table in (vectors, queries)
        )
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = vectors["vec_id"].to_numpy()
        leaf_queries = _rows_by_leaf(queries["leaves"])
        leaf_vectors = _rows_by_leaf(vectors["leaves"])
        blocks = [
            (leaf_queries[leaf], leaf_vectors[leaf])
            for leaf in leaf_queries.keys() & leaf_vectors.keys()
        ]
        query_matrix = _embeddings_to_matrix(queries["embedding"], dim)
        vec_matrix = _embeddings_to_matrix(vectors["embedding"], dim)
        query_idx, vec_idx, scores = _top_k_matches(
            query_ids, query_matrix, vec_ids, vec_matrix, blocks, k
        )
        offsets = run_offsets(query_idx)
        matches = pa.StructArray.from_arrays(
            [0 - scores, vec_ids[vec_idx]], ["cost", "vec_id"]
        )
        match_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches)
        return pa.table(
            {"query_id": query_ids[query_idx[offsets[:-1]]], "found": match_lists}
        )

    vectors_df = explode_regions(index_df)
    queries_df = explode_regions(probes_df)
    grid_df = stored(
        count_salt_buckets(vectors_df, 2 * _REGION_VECTORS, "down").join(
            count_salt_buckets(queries_df, _TILE_QUERIES, "across"), "region"
        ),
        "grid",
    )
    tiles = group_by_tile(vectors_df, "down", "across").cogroup(
        group_by_tile(queries_df, "across", "down")
    )
    return tiles.applyInArrow(
        rerank_tile, "query_id long, found array<struct<cost: double, vec_id: long>>"
    )


def _rows_by_leaf(leaves: pa.ChunkedArray) -> dict[int, np.ndarray]:
    ragged = RaggedArray.of_lists(leaves)
    order = np.argsort(ragged.values, kind="stable")
    starts = run_offsets(ragged.values[order])[:-1]
    return dict(
        zip(
            ragged.values[order[starts]].tolist(),
            np.split(ragged.owners()[order], starts[1:]),
        )
    )


def _top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    blocks: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top ``k`` matches.

    Each block pairs query indices with the vector indices to score them against. Vectors must be sorted by id.
    Each inner product is computed independently, so a pair's score is bitwise identical in every block and
    equal vectors tie.
    """
    thresholds = np.full(len(queries), -np.inf)
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for block_queries, block_vectors in blocks:
        for vec_idx in np.split(
            block_vectors, range(_CHUNK_VECTORS, len(block_vectors), _CHUNK_VECTORS)
        ):
            scores = np.vecdot(queries[block_queries, None], vectors[vec_idx])
            scores[query_ids[block_queries, None] == vec_ids[vec_idx]] = -np.inf
            if len(vec_idx) >= k:
                thresholds[block_queries] = np.maximum(
                    thresholds[block_queries], np.partition(scores, -k)[:, -k]
                )
            ties = scores == thresholds[block_queries, None]
            keep_mask = (scores > thresholds[block_queries, None]) | ties & (
                ties.cumsum(axis=1) <= k
            ) & (scores > -np.inf)
            row_idx, col_idx = np.nonzero(keep_mask)
            matches.append(
                (block_queries[row_idx], vec_idx[col_idx], scores[keep_mask])
            )
    query_idx, vec_idx, scores = map(np.concatenate, zip(*matches))
    candidates = np.flatnonzero(scores >= thresholds[query_idx])
    order = candidates[
        np.lexsort((vec_idx[candidates], -scores[candidates], query_idx[candidates]))
    ]
    top_k = order[concat_ranges(0, np.diff(run_offsets(query_idx[order]))) < k]
    return query_idx[top_k], vec_idx[top_k], scores[top_k]
