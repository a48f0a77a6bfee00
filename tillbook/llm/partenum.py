"""Candidate generation for set-similarity joins using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes and a Hamming distance of at most ``k``, which is determined by their size band. The
shingle hash range is split into more than ``k / 2`` groups of three parts. Two similar sets differ in at most one
element in some group, so they match exactly on two of its three parts. A signature is the hash of such a pair of parts.

A few extra groups guarantee that similar sets share several signatures. A document can therefore prune its most
frequent signatures, which come from boilerplate, without missing any similar document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
)

from tillbook.llm.hashing import mix64
from tillbook.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_batches,
)
from tillbook.llm.words import build_shingle_sets
from tillbook.storage import stored

_PARTS = 3
_SPARE_GROUPS = 3
_BAND_GROWTH = Fraction(4, 3)
# The low bits of a signature encode its size band.
_BAND_BITS = 7
_SIGNATURES_PER_BUCKET = 1 << 19


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets of ``width``-word shingles with a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def band_limits(self) -> np.ndarray:
        """Return the maximum set size of each band."""
        limits = [1]
        while limits[-1] < 1 << 36:
            limits.append(int(limits[-1] * max(_BAND_GROWTH, 1 / self.threshold)) + 1)
        return np.array(limits)

    def signatures(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices into ``sets`` and their signatures.

        A pair is matched in the band of its larger set, so each set also emits signatures for any higher band
        that could contain a similar set.
        """
        limits, sizes = self.band_limits(), sets.lengths
        min_band = np.searchsorted(limits, sizes)
        max_band = np.searchsorted(limits, self._largest_partner(sizes))
        band_counts = (max_band - min_band + 1) * (sizes > 0)
        row_idx = np.repeat(np.arange(len(sets)), band_counts)
        bands = concat_ranges(min_band, band_counts)
        band_sets = sets.take(row_idx)
        part_counts = _PARTS * self._groups(limits[bands])

        part_idx = (band_sets.values >> 32).view(np.int64) * np.repeat(
            part_counts, band_sets.lengths
        ) >> 32
        part_sums = np.zeros(part_counts.sum(), np.uint64)
        np.add.at(
            part_sums,
            part_idx
            + np.repeat(lengths_to_offsets(part_counts)[:-1], band_sets.lengths),
            band_sets.values,
        )
        groups = part_sums.reshape(-1, _PARTS)
        pair_sums = (groups.sum(axis=1, keepdims=True) - groups).ravel()
        hashes = mix64(pair_sums + mix64(concat_ranges(0, part_counts))).view(np.int64)
        return np.repeat(row_idx, part_counts), hashes << _BAND_BITS | np.repeat(
            bands, part_counts
        )

    def shared_at_least(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures a set shares with any similar set matched in the given band.

        The first differing element in a group changes two of its signatures, and a second can change the third.
        """
        limits = self.band_limits()[bands]
        num_groups = self._groups(limits)
        max_distance = self._differences(
            sizes + np.minimum(self._largest_partner(sizes), limits)
        )
        return _PARTS * num_groups - max_distance - np.minimum(max_distance, num_groups)

    def are_similar(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            summed_sizes - overlap
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _differences(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance (symmetric difference size) between two similar sets."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return summed_sizes * ratio.numerator // ratio.denominator

    def _groups(self, limits: np.ndarray) -> np.ndarray:
        """Return the number of groups for each band limit.

        One shared signature requires half the maximum Hamming distance. Use 9/8 of that, plus ``_SPARE_GROUPS``.
        """
        return self._differences(2 * limits) * 9 // 16 + _SPARE_GROUPS


def find_candidate_edges(
    docs: DataFrame, sizes: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return candidate edges (``doc_id``, ``pivot``) that connect all similar documents, with false positives.

    For each retained signature, a document is linked only to the smallest ``doc_id`` with that signature, not
    to every such document. ``sizes`` has ``doc_id`` and ``n_shingles`` for the rows of ``docs``.
    """
    shared_df = stored(
        _find_shared_signatures(docs, scheme, _bucket_count(sizes, scheme)),
        "signatures",
    )
    signature_stats_df = shared_df.groupBy("signature").agg(
        count("*").alias("holders"), F.min("doc_id").alias("pivot")
    )

    @arrow_udf("long")
    def min_shared_signatures_udf(size: pa.Array, band: pa.Array) -> pa.Array:
        return pa.array(scheme.shared_at_least(size.to_numpy(), band.to_numpy()))

    num_prunable = min_shared_signatures_udf("n_shingles", "band") - 1
    return (
        shared_df.join(stored(signature_stats_df, "holders"), "signature")
        .groupBy(
            "doc_id", col("signature").bitwiseAND((1 << _BAND_BITS) - 1).alias("band")
        )
        .agg(sort_array(collect_list(struct("holders", "pivot"))).alias("rarest_first"))
        .select("doc_id", "band", col("rarest_first.pivot").alias("pivots"))
        .join(sizes, "doc_id")
        .withColumn(
            "kept", greatest(F.size("pivots") - num_prunable, lit(0)).cast("int")
        )
        .select(
            "doc_id",
            explode(array_distinct(F.slice("pivots", 1, col("kept")))).alias("pivot"),
        )
    )


def _bucket_count(sizes: DataFrame, scheme: PartEnum) -> int:
    """Choose a bucket count that keeps buckets small and uses all shuffle partitions.

    A set has about ``4 * (1 - threshold)`` signatures per shingle.
    """
    signatures_per_doc = (
        col("n_shingles") * float(4 * (1 - scheme.threshold))
        + 2 * _PARTS * _SPARE_GROUPS
    )
    total_signatures = sizes.agg(F.sum(signatures_per_doc)).first()[0] or 0
    shuffle_partitions = int(
        sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(int(total_signatures // _SIGNATURES_PER_BUCKET), 2 * shuffle_partitions)


def _find_shared_signatures(
    docs: DataFrame, scheme: PartEnum, num_buckets: int
) -> DataFrame:
    """Return ``doc_id`` and ``signature`` for signatures that occur more than once.

    Most signatures are unique, so they are shuffled in arrays rather than as individual rows. Each batch sends
    at most two occurrences of a signature to its bucket. The rest are known duplicates and are bucketed by
    ``doc_id`` to avoid skew.
    """

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_idx, signatures = scheme.signatures(
                build_shingle_sets(batch["text"], scheme.width)
            )
            doc_ids, is_known_duplicate = batch["doc_id"].to_numpy()[
                row_idx
            ], _excess_occurrence_mask(signatures)
            bucket = (
                mix64(np.where(is_known_duplicate, doc_ids, signatures)) % num_buckets
            )
            group_keys = (2 * bucket + is_known_duplicate).astype(
                np.min_scalar_type(2 * num_buckets)
            )
            order = np.argsort(group_keys, kind="stable")
            offsets = run_offsets(group_keys[order])
            unique_keys = group_keys[order[offsets[:-1]]].astype(np.int64)
            columns = [
                RaggedArray(values[order], offsets).to_lists()
                for values in (doc_ids, signatures)
            ]
            yield pa.record_batch(
                [unique_keys // 2, unique_keys % 2 == 1, *columns],
                ["bucket", "known", "ids", "signatures"],
            )

    def find_duplicates(bucket_table: pa.Table) -> pa.Table:
        doc_ids, signatures = (
            RaggedArray.of_lists(bucket_table[name]) for name in ("ids", "signatures")
        )
        _, inverse, counts = np.unique(
            signatures.values, return_inverse=True, return_counts=True
        )
        is_duplicate = (counts[inverse] > 1) | np.repeat(
            bucket_table["known"].to_numpy(), signatures.lengths
        )
        return pa.table(
            {
                "doc_id": doc_ids.values[is_duplicate],
                "signature": signatures.values[is_duplicate],
            }
        )

    bucketed_df = docs.mapInArrow(
        bucket_signatures,
        "bucket long, known boolean, ids array<long>, signatures array<long>",
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        find_duplicates, "doc_id long, signature long"
    )


def _excess_occurrence_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting all but two occurrences of each value."""
    order = np.argsort(values)
    sorted_values = values[order]
    mask = np.zeros(len(values), bool)
    mask[order[2:][sorted_values[2:] == sorted_values[:-2]]] = True
    return mask
