"""Blocked Bloom filters stored as small DataFrames, built and probed with SQL functions.

Each hash selects one 64-bit word and one bit in each of its four 16-bit lanes, so a lookup is a single join on the
word index. All-zero words are not stored. A filter has at most ``MAX_WORDS`` rows of two longs, which bounds its
broadcast size. Beyond about ten million keys the false positive rate grows, but there are never false negatives.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillbook.storage import stored

MAX_WORDS = 1 << 21

_PROBES, _PROBE_BITS = 4, 4
# 16 bits per key keeps the false positive rate below 1%.
_KEYS_PER_WORD = 4


def _word_index(key_hash: Column, num_words: int) -> Column:
    return shiftrightunsigned(key_hash, _PROBES * _PROBE_BITS).bitwiseAND(num_words - 1)


def _probe_masks(key_hash: Column) -> list[Column]:
    lane_width = 1 << _PROBE_BITS
    positions = (
        shiftright(key_hash, i * _PROBE_BITS).bitwiseAND(lane_width - 1)
        + i * lane_width
        for i in range(_PROBES)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in positions
    ]


def _combined_mask(key_hash: Column) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _probe_masks(key_hash))


def _required_word_count(num_keys: int) -> int:
    """Return a power-of-two word count, so the filter can be shrunk by dropping high bits of the word index."""
    return 1 << (num_keys // _KEYS_PER_WORD).bit_length()


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by ``table``, which has columns ``word`` and ``bits`` and at most ``words`` rows."""

    table: DataFrame
    words: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS) -> Self:
        """Build a filter containing every ``key`` in ``df``."""
        num_words = min(_required_word_count(df.count()), max_words)
        key_hash = xxhash64(key)
        table = df.groupBy(_word_index(key_hash, num_words).alias("word")).agg(
            bit_or(_combined_mask(key_hash)).alias("bits")
        )
        return cls(stored(table, "bloom"), num_words)

    @classmethod
    def of_repeated(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> Self:
        """Build a filter containing every ``key`` that occurs more than once in ``df``.

        Starts with a counting filter sized for all rows, using map-side aggregation before the shuffle.
        Bits with a count of at least two form the result, which is shrunk to ``max_words`` if it is larger.
        """
        num_counting_words = _required_word_count(df.count())
        key_hash = col("hash")
        num_words = min(num_counting_words, max_words)
        table = (
            df.select(xxhash64(key).alias("hash"))
            .select(
                _word_index(key_hash, num_counting_words).alias("word"),
                explode(array(*_probe_masks(key_hash))).alias("bit"),
            )
            .groupBy("word", "bit")
            .count()
            .where(col("count") > 1)
            .groupBy("word")
            .agg(bit_or("bit").alias("bits"))
            .where(bit_count("bits") >= _PROBES)
        )
        if num_words < num_counting_words:
            table = table.groupBy((col("word") % num_words).alias("word")).agg(
                bit_or("bits").alias("bits")
            )
        return cls(stored(table, "bloom"), num_words)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on ``key``, without a shuffle."""
        key_hash = col("hash")
        probed_df = df.select(
            struct("*").alias("row"), xxhash64(key).alias("hash")
        ).join(
            broadcast(self.table),
            _word_index(key_hash, self.words) == col("word"),
            "left",
        )
        might_contain = coalesce("bits", lit(0)).bitwiseAND(
            _combined_mask(key_hash)
        ) == _combined_mask(key_hash)
        return probed_df.where(might_contain).select("row.*"), probed_df.where(
            ~might_contain
        ).select("row.*")


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match a key in ``keys_df`` and rows that do not.

    Matching is exact and null-safe. Only rows that pass a Bloom filter of the keys are joined.
    ``keys_df`` must have a single column, named as in ``df``. It is read three times, so it should be materialised.
    """
    (key_col,) = keys_df.columns
    keys_df = keys_df.select(
        col(key_col).cast(df.schema[key_col].dataType).alias(key_col)
    )
    candidates_df, unmatched_df = BloomFilter.of(keys_df, col(key_col)).split(
        df, col(key_col)
    )
    join_cond = candidates_df[key_col].eqNullSafe(keys_df[key_col])
    return candidates_df.join(keys_df, join_cond, "left_semi"), unmatched_df.union(
        candidates_df.join(keys_df, join_cond, "left_anti")
    )
