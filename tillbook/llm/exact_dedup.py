"""Two-pass exact deduplication that avoids shuffling unique texts.

The first pass builds a Bloom filter of the text hashes seen more than once. In the second, rows that do not match the
filter skip the shuffle. The remaining candidates are grouped by SHA-256, which also eliminates false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)

from tillbook.llm.bloom import MAX_WORDS, BloomFilter
from tillbook.llm.words import text_or_empty
from tillbook.storage import stored


def find_duplicate_groups(
    docs_df: DataFrame,
    compared: Column | None = None,
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs_df``.

    Rows are duplicates if they have the same ``compared`` value, which defaults to the full, unmodified text. Null is
    treated as empty. Each group keeps the row with the largest ``doc_id``, with null ids sorting lowest. If several
    rows share that id, all count towards the group size and exactly one is kept. Empty input returns no rows.
    """
    flagged_df = _flag_duplicates(docs_df, compared, struct("doc_id"), max_filter_words)
    return flagged_df.select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    compared: Column | None = None,
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` keeps, preserving all input columns regardless of name."""
    return (
        _flag_duplicates(docs_df, compared, struct("*"), max_filter_words)
        .where("kept")
        .select("row.*")
    )


def _flag_duplicates(
    docs_df: DataFrame, compared: Column | None, payload: Column, max_filter_words: int
) -> DataFrame:
    text = text_or_empty() if compared is None else coalesce(compared, lit(""))
    candidates_df, unique_df = (
        df.select(payload.alias("row"), sha2(text, 256).alias("text_sha256"))
        for df in BloomFilter.of_repeated(docs_df, text, max_filter_words).split(
            docs_df, text
        )
    )
    singleton_cols = {
        "keep_id": col("row.doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    return unique_df.withColumns(singleton_cols).unionByName(
        _resolve_duplicate_candidates(candidates_df)
    )


def _resolve_duplicate_candidates(candidates_df: DataFrame) -> DataFrame:
    """Annotate each candidate with its group size, the id to keep and whether it is the kept row.

    Map-side aggregation emits one row per group from each task. Both sides of the subsequent join are
    materialised, so adaptive query execution can split a skewed group across as many tasks as needed.
    """
    candidates_df = stored(
        candidates_df.withColumn("serial", monotonically_increasing_id()), "suspects"
    )
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max(struct("row.doc_id", "serial")).alias("keeper"),
        count("*").alias("group_size"),
    )
    return candidates_df.join(stored(groups_df, "copy-groups"), "text_sha256").select(
        "row",
        "text_sha256",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("keeper.serial")).alias("kept"),
    )
