"""Corpus operators with production settings, run against a directory of ``<name>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillbook.llm.exact_dedup import find_duplicate_groups
from tillbook.llm.jaccard import cluster_near_duplicates
from tillbook.llm.language_model import score_documents
from tillbook.llm.mixing import (
    Margin,
    MixingRecipe,
    assign_mix,
    vocabulary_topic,
    word_count,
)
from tillbook.llm.neighbours import find_nearest_neighbours
from tillbook.llm.packing import pack_documents
from tillbook.llm.personal_data import PII_KINDS, redact_pii
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import fit_toxicity, score_toxicity
from tillbook.llm.words import text_or_empty
from tillbook.storage import stored

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1
TOPICS = 8

# DuckDB equivalent of ``exact_duplicates``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def tokenizer_file(directory: str | None = None) -> str:
    """Return the path of the production tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document hashes to ``fold`` of ``num_folds``. The split is reproducible across engines."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def training_recipe(topic: Column, token_count: Column) -> MixingRecipe:
    """Build a recipe that samples half of the tokens, upweighting small sources, languages and topics."""
    dimensions = (col("source"), col("lang"), topic)
    return MixingRecipe(
        [Margin(dimension, exponent=0.7) for dimension in dimensions],
        token_count,
        fraction=0.5,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(), CONTEXT_TOKENS
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity of four-word shingles, with a threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 20 == 0), k=20
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, all redacted spans, and digests of its PII spans and sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return redact_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source, language, topic, word count, sampling probability and training mix membership."""
    topic = vocabulary_topic(text_or_empty(), TOPICS)
    token_count = word_count(text_or_empty())
    docs = read_table(spark, data_dir, "documents")
    tagged = stored(
        docs.select(
            "doc_id",
            "source",
            "lang",
            topic.alias("topic"),
            token_count.alias("n_tokens"),
        ),
        "classed",
    )
    return assign_mix(tagged, training_recipe(col("topic"), col("n_tokens")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and code length under a model trained with 10% of the corpus held out."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(0, 10)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(),
        END_OF_DOCUMENT,
        CONTEXT_TOKENS,
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 25% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
