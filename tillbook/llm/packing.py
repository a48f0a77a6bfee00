"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing.

Each task packs its own partition, one bounded pool of documents at a time, so neither text nor token ids are shuffled.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tillbook.llm.bpe import BATCH_BYTES, BytePairEncoder
from tillbook.llm.ragged import RaggedArray, concat_ranges, run_offsets, split_batches
from tillbook.llm.words import select_id_and_text

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenise documents, split them into chunks and pack these into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document. Only documents longer than ``capacity`` are split, into full-length
    chunks and a remainder. Each output row is one chunk: ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``ids`` as little-endian uint32, and its ``offset`` in sequence
    ``sequence_id``. Chunks of the same sequence are consecutive rows. Sequence ids are unique but not
    consecutive, and which documents share a sequence depends on how ``docs`` is partitioned.

    Null or empty text produces only ``end_id``. Rows with null or duplicate ids are also packed, and chunks of
    equal length are placed in input order. Empty input returns no rows.
    """
    encoder = BytePairEncoder(tokenizer_file)

    def iter_token_pools(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        doc_ids, token_ids, lengths = [], [], []
        for batch in split_batches(batches, BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            doc_ids += batch["doc_id"].to_pylist()
            token_ids.append(np.insert(encoded.values, encoded.offsets[1:], end_id))
            lengths.append(encoded.lengths + 1)
            if sum(map(len, token_ids)) >= pool_tokens:
                yield pa.array(doc_ids, pa.int64()), RaggedArray.of_lengths(
                    np.concatenate(token_ids), np.concatenate(lengths)
                )
                doc_ids, token_ids, lengths = [], [], []
        if doc_ids:
            yield pa.array(doc_ids, pa.int64()), RaggedArray.of_lengths(
                np.concatenate(token_ids), np.concatenate(lengths)
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for doc_ids, documents in iter_token_pools(batches):
            chunks = _pack_pool(doc_ids, documents, capacity, next_sequence_id)
            next_sequence_id = chunks["sequence_id"][-1].as_py() + 1
            yield chunks

    return select_id_and_text(docs).mapInArrow(pack_partition, PIECES_SCHEMA)


def build_padded_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into one training row per ``sequence_id``.

    ``ids`` contains the sequence's ``n_tokens`` token ids, encoded as in the chunks and right-padded with
    ``pad_id`` to ``capacity``. Sequences whose length is a power of two already batch well and are not padded.
    ``doc_ids`` and ``offsets`` give the document boundaries needed for an attention mask; null ids are
    preserved. Each group contains at most ``capacity`` tokens. Empty input returns no rows.
    """
    sequences_df = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_ids = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        when((bit_count("n_tokens") > 1) & (col("n_tokens") < capacity), padded_ids)
        .otherwise(token_ids)
        .alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _pack_pool(
    doc_ids: pa.Array, documents: RaggedArray, capacity: int, first_sequence_id: int
) -> pa.RecordBatch:
    chunk_counts = -(-documents.lengths // capacity)
    doc_idx = np.repeat(np.arange(len(documents)), chunk_counts)
    starts = concat_ranges(0, chunk_counts) * capacity
    lengths = np.minimum(documents.lengths[doc_idx] - starts, capacity)
    bin_ids = assign_bins(lengths, capacity)

    order = np.argsort(bin_ids, kind="stable")
    chunks = RaggedArray.of_lengths(documents.values, lengths).take(order)
    doc_idx, bin_ids = doc_idx[order], bin_ids[order]
    bin_starts = chunks.offsets[run_offsets(bin_ids)]
    buffers = [
        None,
        pa.py_buffer(4 * chunks.offsets),
        pa.py_buffer(chunks.values.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts[order],
            "length": chunks.lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(chunks), buffers).cast(
                pa.binary()
            ),
            "doc_tokens": documents.lengths[doc_idx],
            "sequence_id": first_sequence_id + bin_ids,
            "offset": chunks.offsets[:-1] - bin_starts[bin_ids],
        }
    )


def assign_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each chunk a 0-based bin id such that no bin exceeds ``capacity``.

    The bin count starts at a lower bound and grows by a fraction of a percent each time differencing produces
    a bin that exceeds the capacity.
    """
    representatives = np.arange(len(lengths))
    partial_idx = np.flatnonzero(lengths < capacity)
    sizes = lengths[partial_idx].tolist()
    num_bins = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    while (assignment := partition_by_differencing(sizes, num_bins, capacity)) is None:
        num_bins += 1 + num_bins // 400
    representatives[partial_idx] = partial_idx[assignment]
    return np.unique(representatives, return_inverse=True)[1]


def partition_by_differencing(
    sizes: list[int], num_bins: int, capacity: int
) -> np.ndarray | None:
    """Partition items into ``num_bins`` balanced bins using the largest differencing method.

    Return, for each item, the index of its bin's representative item, or ``None`` if a bin exceeds ``capacity``.

    Each item starts as its own partial partition. The two partitions with the largest spread between maximum
    and minimum bin load are merged, pairing the heaviest bins of one with the lightest of the other, until one
    remains. A partition is a heap of only its non-empty bins, so merge cost scales with the smaller partition.
    """
    parents = list(range(len(sizes)))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, larger = heapq.heappop(partitions)
        _, _, other_max_load, smaller = heapq.heappop(partitions)
        max_load = max(max_load, other_max_load)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort()
        overlap = len(larger) + len(smaller) - num_bins
        for i in reversed(range(overlap)):
            (load, root), (other_load, other_root) = heapq.heappop(larger), smaller[i]
            parents[other_root] = root
            smaller[i] = (load + other_load, root)
            max_load = max(max_load, load + other_load)
        if max_load > capacity:
            return None
        for bin_entry in smaller:
            heapq.heappush(larger, bin_entry)
        min_load = larger[0][0] if len(larger) == num_bins else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, larger)
        )
    parents = np.array(parents, np.int64)
    while not np.array_equal(parents[parents], parents):
        parents = parents[parents]
    return parents
