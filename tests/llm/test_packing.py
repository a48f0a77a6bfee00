"""Tests for sequence packing: token ID round trips and differencing against a reference implementation."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpus import documents_df, prose
from tests.llm.test_token_counts import reference_token_ids
from tillbook.llm import queries
from tillbook.llm.packing import (
    assign_bins,
    partition_by_differencing,
    pack_documents,
    build_padded_sequences,
)


def reference_bin_loads(sizes, num_bins):
    """Return sorted bin loads from the textbook largest differencing method (Karmarkar-Karp)."""
    partitions = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return partitions[0]


def validated_sequence_lengths(chunks_df):
    """Return the sequence lengths, asserting that each sequence's chunks are contiguous from offset 0."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        chunks_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and length > 0
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("count", [1, 2, 7, 40])
def test_differencing_matches_reference_bin_loads(count):
    sizes = random.Random(count).sample(range(1, 10**9), 100)
    loads = np.bincount(partition_by_differencing(sizes, count, sum(sizes)), sizes)
    assert sorted(loads[loads > 0]) == reference_bin_loads(sizes, count)


def test_bin_count_increases_until_loads_fit_capacity():
    # Differencing gives loads of 16 and 14, although the optimal split is 15 and 15.
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(assign_bins(sizes, 16), sizes)) == [14, 16]
    assert sorted(np.bincount(assign_bins(sizes, 15), sizes)) == [8, 11, 11]


@pytest.mark.parametrize(
    ("sizes", "windows"), [([8] * 5, 5), ([2] * 40, 10), ([5] * 9, 9), ([1], 1)]
)
def test_bin_count_for_equal_size_and_full_capacity_chunks(sizes, windows):
    assert len(set(assign_bins(np.array(sizes), 8))) == windows


def test_every_token_is_packed_into_exactly_one_chunk(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(1)
    texts = [
        None,
        "",
        "a " * 63,
        prose(rng, 30_000),
        *(prose(rng, rng.randrange(40)) for _ in range(90)),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    chunks_df = pack_documents(
        documents_df(spark, rows),
        queries.tokenizer_file(),
        end_id=1,
        capacity=64,
        pool_tokens=500,
    )
    restored = defaultdict(list)
    for doc_id, start, length, doc_tokens, token_ids in collect_rows(
        chunks_df, "doc_id", "start", "length", "doc_tokens", "ids"
    ):
        assert start == len(restored[doc_id]) and length == min(64, doc_tokens - start)
        restored[doc_id] += np.frombuffer(token_ids, "<u4").tolist()
    assert restored == {
        doc_id: [*reference_token_ids(text), 1] for doc_id, text in rows
    }
    assert max(validated_sequence_lengths(chunks_df)) == 64


def test_packing_preserves_duplicates_and_handles_empty_input(spark):
    chunks_df = pack_documents(
        documents_df(spark, [(1, "a")] * 2, partitions=1),
        queries.tokenizer_file(),
        end_id=1,
    )
    assert collect_rows(chunks_df, "doc_id", "length", "sequence_id", "offset") == [
        (1, 2, 0, 0),
        (1, 2, 0, 2),
    ]
    assert pack_documents(
        documents_df(spark, []), queries.tokenizer_file(), end_id=1
    ).isEmpty()


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def collect_sequences(rows):
        chunks_df = pack_documents(
            documents_df(spark, rows, partitions=1),
            queries.tokenizer_file(),
            end_id=1,
            capacity=8,
        )
        sequences = (
            build_padded_sequences(chunks_df.repartition(3), pad_id=300, capacity=8)
            .orderBy("sequence_id")
            .collect()
        )
        return [
            (
                row.n_tokens,
                np.frombuffer(row.ids, "<u4").tolist(),
                row.doc_ids,
                row.offsets,
            )
            for row in sequences
        ]

    a, b = reference_token_ids("a b")
    assert collect_sequences([(7, "a b"), (None, "b")]) == [
        (5, [a, b, 1, b, 1, 300, 300, 300], [7, None], [0, 3])
    ]
    assert collect_sequences([(7, "a " * 10), (8, None)]) == [
        (8, [a] * 8, [7], [0]),
        (4, [a, a, 1, 1], [7, 8], [0, 3]),
    ]
    assert collect_sequences([]) == []


def test_dataset_packs_with_low_padding_overhead(spark, data_dir):
    chunks_df = queries.packed_sequences(spark, data_dir)
    lengths = validated_sequence_lengths(chunks_df)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.95 * 2048
    doc_rows = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    token_ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in doc_rows
    }
    assert sum(lengths) == sum(map(len, token_ids_by_doc.values()))
    for doc_id, start, length, checksum in collect_rows(
        chunks_df, "doc_id", "start", "length", "ids_crc32"
    ):
        assert checksum == zlib.crc32(token_ids_by_doc[doc_id][start : start + length])
