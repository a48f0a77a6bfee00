"""Per-document token counts, computed in a single pass without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.bpe import BATCH_BYTES, BytePairEncoder
from tillbook.llm.ragged import RaggedArray, split_batches
from tillbook.llm.words import select_id_and_text


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    Texts are never truncated, and each special token counts as one token. Null or empty texts have zero bytes
    and zero tokens. Null and duplicate ids are passed through, and empty input returns no rows.
    """
    encoder = BytePairEncoder(tokenizer_file)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            texts = batch["text"]
            sizes = {
                "n_bytes": RaggedArray.of_bytes(texts).lengths,
                "n_tokens": encoder.count(texts),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **sizes})

    counts = select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
