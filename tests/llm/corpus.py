"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "hash",
    "word",
    "bits",
    "serial",
    "kept",
    "score",
    "key",
    "cell",
    "draw",
    "tokens",
    "probability",
    "selected",
    "spans",
    "n_tokens",
    "start",
    "part",
    "position",
    "leaves",
    "toxic",
    "held_out",
    "root",
    "a.b",
]


def documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame of document IDs and texts, with ``CONFLICTING_COLUMNS`` added as extra columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def words(rng: random.Random, count: int, vocabulary: int = 2000) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "é", "ße"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(count))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def reference_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
