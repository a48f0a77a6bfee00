"""Shared text preprocessing: treat null as empty, split words on ASCII whitespace and lowercase A-Z."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillbook.llm.hashing import combine_hashes, hash_spans
from tillbook.llm.ragged import RaggedArray, concat_ranges

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, a non-null ``text`` and any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def to_delimited_bytes(
    texts: pa.Array, before: str = "", after: str = " "
) -> RaggedArray:
    """Return each text's bytes wrapped in ``before`` and ``after``, so words from adjacent texts do not merge."""
    before, after, separator = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    return RaggedArray.of_bytes(
        pc.binary_join_element_wise(before, texts, after, separator)
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of True in ``mask``. The last element must be False."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    return boundaries[0::2], boundaries[1::2]


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text, preserving their order."""
    lowercased = to_delimited_bytes(pc.ascii_lower(texts))
    starts, ends = mask_to_spans(is_word_byte(lowercased.values))
    return RaggedArray(
        hash_spans(lowercased.values, starts, ends),
        np.searchsorted(starts, lowercased.offsets),
    )


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct ``width``-word shingle hashes. Fewer words, if any, form one shingle."""
    words = hash_words(texts)
    lengths = words.lengths
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes = combine_hashes(
            hashes,
            words.values.take(starts + step, mode="clip") * (starts + step < ends),
        )
    shingles = RaggedArray.of_lengths(hashes, counts)
    offsets = shingles.offsets.tolist()
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])
