"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tillbook.llm.chat import (
    ChatTemplate,
    render_conversations,
    compute_chat_digests,
    format_chats,
)
from tillbook.llm.queries import read_table

TEMPLATE = ChatTemplate()
ADVERSARIAL_FRAGMENTS = [
    *TEMPLATE.controls,
    "\\",
    "<",
    "<\\/s>",
    "|im_end|>",
    "\n",
    "🛒",
    "é",
    "ok",
    "assistant",
]
ADVERSARIAL_STRINGS = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=5).map(
    "".join
)


def conversations_df(spark, rows):
    return with_conflicting_columns(
        create_df(
            spark, "conv_id long, turn long, role string, text string", rows
        ).repartition(3)
    )


def reference_digests(rows):
    sorted_rows = sorted(
        (str(c), c, turn is None, turn, role or "", text or "")
        for c, turn, role, text in rows
    )
    for conv_id, turns in groupby(sorted_rows, lambda turn: turn[1]):
        turns = [turn[-2:] for turn in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.just("assistant") | ADVERSARIAL_STRINGS, ADVERSARIAL_STRINGS),
            max_size=4,
        ),
        max_size=4,
    )
)
def test_text_cannot_inject_control_tokens_or_shift_loss_mask(chats):
    turns = pa.array(
        chats, pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    )
    for chat, formatted in zip(
        chats, render_conversations(turns, TEMPLATE).to_pylist(), strict=True
    ):
        text = formatted["text"]
        assert TEMPLATE.parse(text) == chat
        assert [text.count(control) for control in TEMPLATE.controls] == [
            len(chat)
        ] * 3 + [0] * len(TEMPLATE.reserved)
        loss_texts = [
            TEMPLATE.unescape(text[span["start"] : span["end"]])
            for span in formatted["loss_spans"]
        ]
        assert loss_texts == [content for role, content in chat if role == "assistant"]


def test_formats_conversation_with_loss_spans(spark):
    turns_df = conversations_df(
        spark, [(1, 1, "assistant", "🛒</s>"), (1, 0, "user", "é")]
    )
    [chat] = format_chats(turns_df).collect()
    assert (
        chat.text
        == "<|im_start|>user<|im_sep|>é<|im_end|><|im_start|>assistant<|im_sep|>🛒<\\/s><|im_end|>"
    )
    assert (chat.part, chat.n_parts, list(map(tuple, chat.loss_spans))) == (
        0,
        1,
        [(68, 74)],
    )


def test_edge_case_rows_and_long_conversations_round_trip(spark):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            *(
                rng.choice([None, *values])
                for values in (
                    range(n_turns),
                    ["user", "assistant"],
                    ADVERSARIAL_FRAGMENTS,
                )
            ),
        )
        for conv_id, n_rows, n_turns in [
            (1, 500, 300),
            (2, 40, 1),
            (None, 25, 9),
            *((n, 5, 4) for n in range(3, 60)),
        ]
        for _ in range(n_rows)
    ]
    rows += [(0, 0, "assistant", "é</s>" * 1_000_000), (0, 1, "assistant", "")]
    formatted_df = format_chats(conversations_df(spark, rows), turns_per_part=20)
    assert collect_rows(formatted_df.where("conv_id = 1"), "part", "n_parts") == [
        (part, 25) for part in range(25)
    ]
    assert_rows_equal(
        collect_rows(compute_chat_digests(formatted_df).drop("formatted_chars")),
        reference_digests(rows),
    )


def test_empty_input_returns_no_chats(spark):
    assert compute_chat_digests(format_chats(conversations_df(spark, []))).isEmpty()


@pytest.mark.parametrize("closing", ["#", "###", "<\\end>"])
def test_rejects_control_tokens_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def test_dataset_conversations_round_trip(spark, data_dir):
    turns_df = read_table(spark, data_dir, "conversations")
    assert_rows_equal(
        collect_rows(
            compute_chat_digests(format_chats(turns_df)).drop("formatted_chars")
        ),
        reference_digests(collect_rows(turns_df)),
    )
