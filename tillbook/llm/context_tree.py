"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), computed from counts of byte n-grams.

Each byte is decomposed into eight binary decisions, each with its own context tree. A node counts the zeros and ones
that followed its context, and its children extend that context by one earlier byte. Its weighted probability is the
mean of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. The estimate
depends only on the counts, not on bit order, so counts can be summed across tasks and subtrees weighted independently.

An n-gram is a context plus the following byte, encoded as a little-endian integer. The most recent bytes are the most
significant, so dropping the lowest byte of a node's key gives its parent's key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, shiftright, when, xxhash64

from tillbook.llm.ragged import run_offsets

# Subtrees rooted at this depth are weighted on the executors. The levels above hold at most 255 * 257 nodes.
SUBTREE_DEPTH = 2

_ROOT_CONTEXT = (1 << 8 * SUBTREE_DEPTH) - 1
_NGRAMS_PER_GROUP = 100_000
# Capped because the roots of split subtrees, up to 255 per context, are serialised into the task closure.
_MAX_SPLIT_CONTEXTS = 2048


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one tree depth, sorted by key.

    ``own`` is each node's log KT estimate, and ``children`` is the sum of its children's log weighted probabilities.
    """

    keys: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    children: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, children: np.ndarray | None = None
    ) -> Self:
        """Build a level by summing rows per key. Without ``children``, nodes are leaves and use only the KT estimate."""
        sort_order = np.argsort(keys, kind="stable")
        run_starts = run_offsets(keys[sort_order])[:-1]
        counts = np.add.reduceat(counts[sort_order], run_starts)
        log_kt = _log_kt_estimate(counts)
        log_product = (
            log_kt
            if children is None
            else np.add.reduceat(children[sort_order], run_starts)
        )
        return cls(keys[sort_order[run_starts]], counts, log_kt, log_product)

    @classmethod
    def merged(cls, *parts: Self) -> Self:
        columns = zip(*((part.keys, part.counts, part.children) for part in parts))
        return cls.of(*map(np.concatenate, columns))

    @classmethod
    def of_table(cls, nodes: pa.Table) -> Self:
        counts = np.column_stack([nodes["zeros"], nodes["ones"]])
        return cls.of(nodes["node"].to_numpy(), counts, nodes["children"].to_numpy())

    def to_table(self, is_root: bool) -> pa.Table:
        columns = [
            np.full(len(self.keys), is_root),
            self.keys,
            *self.counts.T,
            self.children,
        ]
        return pa.table(columns, ["is_root", "node", "zeros", "ones", "children"])

    def take(self, indexer: np.ndarray) -> Self:
        return type(self)(
            self.keys[indexer],
            self.counts[indexer],
            self.own[indexer],
            self.children[indexer],
        )

    def parents(self) -> Self:
        return self.of(
            self.keys >> 8,
            self.counts,
            np.logaddexp(self.own, self.children) - math.log(2),
        )

    def predict(
        self, keys: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | None
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate and ``child_probs`` by posterior weight."""
        indices = np.searchsorted(self.keys, keys)
        kt_probs = (self.counts[indices, bits] + 0.5) / (
            self.counts.sum(axis=1)[indices] + 1
        )
        if child_probs is None:
            return kt_probs
        kt_weight = np.exp(-np.logaddexp(0, self.children - self.own))[indices]
        return kt_weight * kt_probs + (1 - kt_weight) * child_probs


def compute_ngram_log_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``log10_p``, the log probability of each n-gram's last byte given the preceding ``depth`` bytes.

    ``ngrams`` has one row per ``key``. Its ``trained`` column holds the training count, which may be zero.
    """
    grouped_ngrams, skewed_contexts = _partition_ngrams(ngrams, depth)

    def is_split(roots: _TreeLevel) -> np.ndarray:
        return np.isin(roots.keys & _ROOT_CONTEXT, skewed_contexts)

    def aggregate_top_nodes(table: pa.Table) -> pa.Table:
        roots = _TreeLevel.merged(
            *(levels[-1] for _, _, levels in _iter_subtrees(table, depth))
        )
        split_mask = is_split(roots)
        return pa.concat_tables(
            [
                roots.take(split_mask).to_table(True),
                roots.take(~split_mask).parents().to_table(False),
            ]
        )

    partial_sums = grouped_ngrams.applyInArrow(
        aggregate_top_nodes,
        "is_root boolean, node long, zeros long, ones long, children double",
    )
    top_nodes = (
        partial_sums.groupBy("is_root", "node")
        .agg(*(F.sum(name).alias(name) for name in partial_sums.columns[2:]))
        .toArrow()
    )
    split_roots, unsplit_parents = (
        _TreeLevel.of_table(top_nodes.filter(pc.field("is_root") == is_root))
        for is_root in (True, False)
    )
    parent_level = _TreeLevel.merged(split_roots.parents(), unsplit_parents)
    shared_levels = [parent_level, parent_level.parents()]

    def score_ngrams(table: pa.Table) -> pa.Table:
        log10_p = np.zeros(len(table))
        for keys, bits, (*lower_levels, roots) in _iter_subtrees(table, depth):
            split_mask = is_split(roots)
            aggregated_roots = split_roots.take(
                np.searchsorted(split_roots.keys, roots.keys[split_mask])
            )
            probs = None
            for height, level in enumerate(
                [
                    *lower_levels,
                    _TreeLevel.merged(roots.take(~split_mask), aggregated_roots),
                    *shared_levels,
                ]
            ):
                probs = level.predict(keys >> 8 * height, bits, probs)
            log10_p += np.log10(probs)
        return table.drop_columns("group").append_column("log10_p", pa.array(log10_p))

    return grouped_ngrams.applyInArrow(
        score_ngrams, f"{ngrams.schema.toDDL()}, log10_p double"
    )


def _partition_ngrams(ngrams: DataFrame, depth: int) -> tuple[GroupedData, list[int]]:
    """Return the n-grams in groups of roughly equal size, and the skewed contexts that are split across groups.

    A subtree large enough to fill a group, such as that of a common word suffix, is split into the branches under
    its root. Only its root then needs to be aggregated across groups.
    """
    num_ngrams = ngrams.count()
    num_groups = max(
        num_ngrams // _NGRAMS_PER_GROUP,
        2 * int(ngrams.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    context = shiftright("key", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(_ROOT_CONTEXT)
    partition_keys, skewed_contexts = [context], []
    if depth > SUBTREE_DEPTH:
        skewed_counts = (
            ngrams.groupBy(context.alias("context"))
            .count()
            .where(col("count") > num_ngrams / num_groups)
        )
        skewed_contexts = (
            skewed_counts.orderBy(desc("count"), "context")
            .limit(_MAX_SPLIT_CONTEXTS)
            .toArrow()["context"]
            .to_pylist()
        )
        partition_keys.append(
            when(
                context.isin(skewed_contexts),
                shiftright("key", 8 * (depth - SUBTREE_DEPTH - 1)).bitwiseAND(255),
            )
        )
    return (
        ngrams.withColumn("group", pmod(xxhash64(*partition_keys), num_groups)).groupBy(
            "group"
        ),
        skewed_contexts,
    )


def _iter_subtrees(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_TreeLevel]]]:
    """For each of the eight bit positions, yield the n-grams' leaf keys, their bits, and the levels from the leaves up."""
    keys = ngrams["key"].to_numpy()
    train_counts = ngrams["trained"].to_numpy()
    byte_with_sentinel = keys >> 8 * depth | 256
    contexts = keys & (1 << 8 * depth) - 1
    for bit_index in range(8):
        leaf_keys = (byte_with_sentinel >> bit_index + 1) << 8 * depth | contexts
        bits = byte_with_sentinel >> bit_index & 1
        levels = [
            _TreeLevel.of(
                leaf_keys,
                np.column_stack([train_counts * (1 - bits), train_counts * bits]),
            )
        ]
        for _ in range(depth - SUBTREE_DEPTH):
            levels.append(levels[-1].parents())
        yield leaf_keys, bits, levels


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given counts of zeros and ones."""
    return (
        _log_gamma(counts + 0.5).sum(axis=1)
        - _log_gamma(counts.sum(axis=1) + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values.tolist()), float)[inverse_indices]
