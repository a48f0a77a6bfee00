"""An exact Jaccard similarity self-join on word shingles, returning near-duplicate clusters or matching pairs.

1. Documents with identical shingle sets are deduplicated to one representative.
2. PartEnum signatures connect the representatives into candidate groups (the ``neighbourhood`` column). Every
   true match falls within one group.
3. Exact set intersections are computed within each group, and large groups are split into blocks. Blocks that are
   compared together form a tile. For clustering, each block is compared with the first, which resolves a group of
   near-duplicates in linear time. Only documents outside the largest cluster are then compared with every block,
   so no match is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillbook.llm.bloom import split_by_keys
from tillbook.llm.components import find_connected_components
from tillbook.llm.hashing import mix64
from tillbook.llm.partenum import PartEnum, find_candidate_edges
from tillbook.llm.ragged import RaggedArray, run_offsets, split_batches
from tillbook.llm.words import select_id_and_text, build_shingle_sets
from tillbook.storage import stored

BLOCK_SHINGLES = 1 << 18

# Fixed overhead added to each set's shingle count, so the number of tiny sets per block is also bounded.
_SET_WEIGHT = 256
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarPairs:
    """A similarity join result, with identical sets deduplicated to avoid multiplying the number of pairs.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``owner``, its representative: the smallest id with
    the same shingle set. ``pairs`` has one row per matching pair of representatives, with ``first`` < ``second``
    and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other rows it matches, including duplicates."""
        duplicate_counts = stored(self.members.groupBy("owner").count(), "copy-counts")
        endpoints = explode(create_map("first", "second", "second", "first")).alias(
            "linked", "owner"
        )
        neighbour_counts = (
            self.pairs.select(endpoints)
            .join(duplicate_counts, "owner")
            .select("linked", "count")
        )
        degrees = stored(
            duplicate_counts.union(neighbour_counts)
            .groupBy("owner")
            .agg((F.sum("count") - 1).alias("n_links")),
            "degrees",
        )
        return (
            self.members.join(degrees, "owner", "left")
            .select("doc_id", "n_links")
            .fillna({"n_links": 0})
        )


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    A document's shingle set holds its distinct n-grams of ``width`` words, ASCII-lowercased; a shorter document is
    a single shingle. Two documents match if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component. Shingles are compared by 64-bit hash, and texts
    are not truncated.

    Null texts and texts without words have an empty set and match nothing. Rows with a null id also match nothing.
    Duplicate rows are preserved. Empty input returns no rows.
    """
    scheme = _build_signature_scheme(width, threshold)
    members, sets = _members_and_candidates(docs, scheme)
    clustered = members.join(
        _verify_components(sets, scheme, block_shingles).toDF("owner", "root"),
        "owner",
        "left",
    )
    return clustered.select(
        "doc_id", "n_shingles", coalesce("root", "owner").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Find all matching pairs, with the same matching and edge-case rules as ``cluster_near_duplicates``.

    A group of near-duplicates produces a roughly quadratic number of pairs. Its tiles are distributed across all
    tasks, but clustering is much cheaper when the individual pairs are not needed.
    """
    scheme = _build_signature_scheme(width, threshold)
    members, sets = _members_and_candidates(docs, scheme)

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        blocks = tile["block"].to_numpy()
        sets = RaggedArray.of_lists(tile["shingles"])
        intersections = _intersection_sizes(sets)
        size_sums = np.add.outer(sets.lengths, sets.lengths)
        is_tile_pair = np.equal.outer(tile["other"].to_numpy(), blocks) & np.less.outer(
            ids, ids
        )
        first, second = matches = np.nonzero(
            is_tile_pair & scheme.are_similar(intersections, size_sums)
        )
        similarity = intersections[matches] / (size_sums - intersections)[matches]
        return pa.table(
            {"first": ids[first], "second": ids[second], "similarity": similarity}
        )

    blocked = sets.dropDuplicates(["doc_id"]).join(
        _block_counts(sets, block_shingles, "blocks"), "neighbourhood"
    )
    tiled = blocked.withColumns(
        {
            "block": _block_id("blocks"),
            "other": explode(expr("sequence(0, blocks - 1)")),
        }
    )
    tiles = tiled.withColumn("tile", sort_array(array("block", "other"))).groupBy(
        "neighbourhood", "tile"
    )
    return SimilarPairs(
        members,
        tiles.applyInArrow(
            find_tile_pairs, "first long, second long, similarity double"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, preserving all columns."""
    clusters = cluster_near_duplicates(docs, width, threshold)
    duplicate_ids = clusters.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    _, deduplicated = split_by_keys(docs, stored(duplicate_ids, "near-copies"))
    return deduplicated


def _build_signature_scheme(width: int, threshold: float) -> PartEnum:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    return PartEnum(width, Fraction(threshold).limit_denominator(10_000))


def _members_and_candidates(
    docs: DataFrame, scheme: PartEnum
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its representative (``owner``), and the sets of representatives that share a signature."""
    texts = select_id_and_text(docs)
    fingerprints = stored(
        _fingerprint_shingle_sets(texts, scheme.width), "set-profiles"
    )
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    representatives = (
        fingerprints.where(is_matchable)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("owner"))
    )
    members = fingerprints.where(is_matchable).join(
        stored(representatives, "sets"), ["digest", "n_shingles"]
    )
    members = stored(members.select("doc_id", "n_shingles", "owner"), "set-members")

    is_representative = col("doc_id") == col("owner")
    duplicates = (
        members.groupBy("doc_id")
        .agg(bool_or(is_representative).alias("owns"))
        .where(~col("owns"))
    )
    _, deduplicated = split_by_keys(
        texts.where(col("doc_id").isNotNull()),
        stored(duplicates.select("doc_id"), "copies"),
    )
    candidate_groups = find_connected_components(
        find_candidate_edges(
            deduplicated, members.where(is_representative).drop("owner"), scheme
        )
    )
    unmatchable = fingerprints.where(~is_matchable).select(
        "doc_id", "n_shingles", "doc_id"
    )
    return members.union(unmatchable), _candidate_sets(
        texts, candidate_groups, scheme.width
    )


def _fingerprint_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute the size and a 128-bit ``digest`` of each row's shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            digest_parts = [
                sets.sums(values).view(np.int64)
                for values in (sets.values, mix64(sets.values))
            ]
            digest = pa.StructArray.from_arrays(digest_parts, ["low", "high"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.lengths,
                    "digest": digest,
                }
            )

    return texts.mapInArrow(
        fingerprint_batches,
        "doc_id long, n_shingles long, digest struct<low: long, high: long>",
    )


def _candidate_sets(
    texts: DataFrame, candidate_groups: DataFrame, width: int
) -> DataFrame:
    """Return ``doc_id``, ``neighbourhood``, ``shingles`` and ``weight`` for each document in a candidate group."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", build_shingle_sets(batch["text"], width).to_lists()
            )

    roots = candidate_groups.select("root").distinct().select("root", "root")
    assignments = stored(
        candidate_groups.union(roots).toDF("doc_id", "neighbourhood"), "neighbourhoods"
    )
    candidates, _ = split_by_keys(texts, assignments.select("doc_id"))
    sets = candidates.join(assignments, "doc_id").mapInArrow(
        shingle_batches, "doc_id long, neighbourhood long, shingles array<long>"
    )
    return stored(
        sets.withColumn("weight", size("shingles") + _SET_WEIGHT), "candidate-sets"
    )


def _verify_components(
    sets: DataFrame, scheme: PartEnum, block_shingles: int
) -> DataFrame:
    """Verify candidates exactly and map each non-root document to the smallest id in its connected component."""
    block_counts = _block_counts(sets, block_shingles, "blocks")
    blocked = sets.join(block_counts, "neighbourhood").withColumn(
        "block", _block_id("blocks")
    )
    is_first_block = col("block") == 0
    first_block_tiles = sequence(least(lit(1), col("blocks") - 1), col("blocks") - 1)
    tiles = explode(when(is_first_block, first_block_tiles).otherwise(array("block")))
    first_pass = stored(
        _find_tile_representatives(blocked.withColumn("tile", tiles), scheme), "leaders"
    )

    single_block, multi_block = (
        first_pass.join(
            block_counts.where(size_filter).select("neighbourhood"), "neighbourhood"
        )
        for size_filter in (col("blocks") == 1, col("blocks") > 1)
    )
    resolved = (
        single_block.where(col("doc_id") != col("leader"))
        .groupBy("doc_id")
        .agg(F.min("leader").alias("root"))
    )
    if block_counts.where(col("blocks") > 1).isEmpty():
        return stored(resolved, "classes")
    edges = multi_block.unionByName(
        _match_remaining_candidates(blocked, multi_block, scheme, block_shingles)
    )
    return stored(
        resolved.union(find_connected_components(edges.select("doc_id", "leader"))),
        "classes",
    )


def _match_remaining_candidates(
    blocked: DataFrame,
    representatives: DataFrame,
    scheme: PartEnum,
    block_shingles: int,
) -> DataFrame:
    """Compare blocks of the documents outside each group's largest cluster with every block in that group."""
    cluster_sizes = representatives.groupBy("neighbourhood", "leader").count()
    largest_clusters = stored(
        cluster_sizes.groupBy("neighbourhood").agg(
            max_by("leader", "count").alias("leader")
        ),
        "main-classes",
    )
    remaining_ids = representatives.join(
        largest_clusters, ["neighbourhood", "leader"], "left_anti"
    ).select("doc_id")
    remaining = stored(blocked.join(remaining_ids, "doc_id", "left_semi"), "strays")
    block_counts = _block_counts(remaining, block_shingles, "stray_blocks")
    width = col("blocks")
    row_start = _block_id("stray_blocks") * width
    tile_rows = remaining.join(block_counts, "neighbourhood").withColumn(
        "tile", explode(sequence(row_start, row_start + width - 1))
    )
    tile_columns = blocked.join(block_counts, "neighbourhood").withColumn(
        "tile", explode(sequence(col("block"), col("stray_blocks") * width - 1, width))
    )
    return _find_tile_representatives(tile_rows.unionByName(tile_columns), scheme)


def _block_counts(sets: DataFrame, block_shingles: int, output_col: str) -> DataFrame:
    n_blocks = least(ceil(F.sum("weight") / block_shingles), count("*"))
    return stored(
        sets.groupBy("neighbourhood").agg(n_blocks.alias(output_col)), "block-counts"
    )


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), block_count_col)


def _find_tile_representatives(tiled: DataFrame, scheme: PartEnum) -> DataFrame:
    """Map each set to its cluster's representative (``leader``) within each tile: the first by block and id."""

    def assign_representatives(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        sets = RaggedArray.of_lists(tile["shingles"])
        adjacency = scheme.are_similar(
            _intersection_sizes(sets), np.add.outer(sets.lengths, sets.lengths)
        )
        representatives = tile["doc_id"].take(_min_reachable_index(adjacency))
        return tile.select(["neighbourhood", "doc_id"]).append_column(
            "leader", representatives
        )

    tiles = tiled.select(
        "neighbourhood", "tile", "block", "doc_id", "shingles"
    ).groupBy("neighbourhood", "tile")
    return tiles.applyInArrow(
        assign_representatives, "neighbourhood long, doc_id long, leader long"
    )


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose, in bounded shingle chunks."""
    order = np.argsort(sets.values)
    inverted_index = RaggedArray(sets.owners()[order], run_offsets(sets.values[order]))
    shared_shingles = np.flatnonzero(inverted_index.lengths > 1)
    chunk_size = _MAX_MATRIX_CELLS // len(sets) + 1
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(shared_shingles), chunk_size):
        chunk = inverted_index.take(shared_shingles[start : start + chunk_size])
        incidence = np.zeros((len(chunk), len(sets)), np.float32)
        incidence[chunk.owners(), chunk.values] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    np.fill_diagonal(intersections, sets.lengths)
    return intersections


def _min_reachable_index(adjacency: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable index, given a symmetric adjacency matrix with a true diagonal."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, len(adjacency)).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
