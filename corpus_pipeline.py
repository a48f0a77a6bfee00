"""Pipeline that converts raw documents into packed training sequences.

Every stage except the last only filters rows, preserving all input columns regardless of their names.
Texts are never truncated, null text is treated as empty, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.mixing import sample_mix, vocabulary_topic, word_count
from tillbook.llm.packing import pack_documents, build_padded_sequences
from tillbook.llm.queries import (
    CONTEXT_TOKENS,
    END_OF_DOCUMENT,
    TOPICS,
    read_table,
    tokenizer_file,
    training_recipe,
)
from tillbook.llm.toxicity import drop_toxic, fit_toxicity
from tillbook.llm.words import text_or_empty
from tillbook.session import build_session
from tillbook.storage import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels.

    Predictions depend only on the text, so duplicate rows get the same result and rows with a null ID are scored too.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest ID.

    Null IDs sort lowest, identical rows are reduced to one, and null and empty texts are treated as duplicates.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with a null ID or no words never match and are kept. Identical rows are kept or dropped together.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions.

    A null source or language is its own category. Sampling hashes the ID, even if null, so duplicate rows are kept
    or dropped together. Strata with no words are not sampled.
    """
    text = text_or_empty()
    return sample_mix(
        docs, training_recipe(vocabulary_topic(text, TOPICS), word_count(text))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the token IDs into context-length sequences.

    Rows with null or duplicate IDs are included. Empty texts yield only the end-of-document token; long ones are split.
    """
    return pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT, CONTEXT_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "dataset", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    parser.add_argument(
        "--pad-id",
        type=int,
        help="write whole sequences, padded with this id, instead of pieces",
    )
    args = parser.parse_args()
    packed_df = run(build_session("corpus pipeline"), args.dataset)
    if args.pad_id is not None:
        packed_df = build_padded_sequences(packed_df, args.pad_id, CONTEXT_TOKENS)
    packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
