"""Tests comparing the rank-synchronous BPE encoder and its token counts with the tokenizers library."""

import json
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import documents_df, prose
from tillbook.llm import queries
from tillbook.llm.bpe import BytePairEncoder
from tillbook.llm.token_counts import count_tokens

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "it's",
    "'LL",
    "aaaaaaa",
    "!!!!!",
    "2024",
    " ",
    "\n",
    "\x1c",
    "\x00",
    "\x85",
    "\xa0",
    "e\u0301",
    "İ",
    "ΟΔΟΣ",
    "市場",
    "🛒",
    "Straße",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(st.characters(max_codepoint=0x2FF)) | st.text()
).map("".join)


@cache
def both(name: str) -> tuple[BytePairEncoder, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return BytePairEncoder(path), Tokenizer.from_file(path)


def reference_token_ids(text: str | None) -> list[int]:
    return both("word_bpe_49k.json")[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder, reference_tokenizer = both(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist() == expected
    )
    assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


def test_counts_tokens_in_every_row_without_truncation(spark):
    texts = [
        None,
        "",
        " \t",
        "one <|endoftext|>",
        prose(random.Random(0), 100_000),
        "ab" * 50_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    counts_df = count_tokens(
        documents_df(spark, rows), queries.tokenizer_file(), limit=2
    )
    expected_counts = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        collect_rows(counts_df), [(*row, row[2] > 2) for row in expected_counts]
    )


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(documents_df(spark, []), queries.tokenizer_file()).isEmpty()


def test_rejects_unsupported_tokenizer(tmp_path):
    tokenizer_config = json.loads(
        Path(queries.tokenizer_file()).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(tokenizer_config | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(str(tmp_path / "other.json"))


def test_dataset_token_counts_match_reference_without_shuffle(spark, data_dir):
    counts_df = queries.token_counts(spark, data_dir)
    doc_rows = collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(reference_token_ids(text))) for doc_id, text in doc_rows
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
