"""Format conversations as training text with a loss mask, using vectorised byte operations.

Each turn has five segments: opening delimiter, role, separator, text and closing delimiter. Offsets for a whole
batch are computed from the segment lengths, and each segment type is scattered into one preallocated buffer.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.bloom import split_by_keys
from tillbook.llm.ragged import (
    SLICE_BYTES,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_batches,
)
from tillbook.llm.words import text_or_empty
from tillbook.operators.ordering import with_row_numbers
from tillbook.storage import stored

_ESCAPE = "\\"
_FORMATTED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn delimiters and the role whose text contributes to the training loss.

    The three delimiters and the ``reserved`` strings are *control strings*. Roles and texts are escaped to prevent
    injection: backslashes are doubled, and a backslash is inserted after the first character of each control string.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        other_chars = "".join(control[1:] for control in self.controls)
        if (
            min(map(len, self.controls)) < 2
            or first_chars & set(other_chars)
            or _ESCAPE in "".join(self.controls)
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and first ones used nowhere else"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, strings: pa.Array) -> pa.Array:
        strings = pc.replace_substring(strings, _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            strings = pc.replace_substring(
                strings, control, control[0] + _ESCAPE + control[1:]
            )
        return strings

    def unescape(self, string: str) -> str:
        return re.sub(r"\\(.)", r"\1", string, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into ``(role, text)`` pairs."""
        turns = (
            turn.removeprefix(self.opening).split(self.separator)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Apply a chat template to turns with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``, with one row per conversation.
    Conversations with more than ``turns_per_part`` turns instead use a distributed sort and are split into parts,
    which concatenate in order to the full text. ``loss_spans`` holds the ``start`` and ``end`` offsets, in code
    points, of the trained role's texts within each part.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns, a
    null role or text is treated as empty, and rows with a null id form one conversation. Empty input returns no rows.
    """
    df = turns_df.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    sort_cols = df.columns[1:]
    long_ids_df = stored(
        df.groupBy("conv_id")
        .count()
        .where(col("count") > turns_per_part)
        .drop("count"),
        "lengthy",
    )
    single_part_cols = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if long_ids_df.isEmpty():
        subsets = [df.withColumns(single_part_cols)]
    else:
        long_df, short_df = split_by_keys(df, long_ids_df)
        multi_part_cols = {
            "part": floor((col("position") - 1) / turns_per_part),
            "n_parts": ceil(col("group_size") / turns_per_part),
        }
        subsets = [
            short_df.withColumns(single_part_cols),
            with_row_numbers(long_df, ["conv_id"], sort_cols).withColumns(
                multi_part_cols
            ),
        ]
    sorted_turns = sort_array(collect_list(struct(*sort_cols))).alias("turns")
    parts_df = reduce(
        DataFrame.union,
        (
            subset.groupBy("conv_id", "part", "n_parts").agg(sorted_turns)
            for subset in subsets
        ),
    )

    @arrow_udf(_FORMATTED_SCHEMA)
    def render_udf(conversations: pa.Array) -> pa.Array:
        return render_conversations(conversations, template)

    return parts_df.withColumn("formatted", render_udf("turns")).select(
        "conv_id", "part", "n_parts", "formatted.*"
    )


def render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> pa.StructArray:
    """Render each list of ``(role, text)`` turns as a struct of ``text`` and ``loss_spans``."""
    turns = conversations.flatten()
    conv_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    opening, separator, closing = (
        pa.repeat(delimiter, len(turns)) for delimiter in template.controls[:3]
    )
    segments = [
        opening,
        template.escape(turns.field("role")),
        separator,
        template.escape(turns.field("text")),
        closing,
    ]
    segments_per_turn = len(segments)
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack([length_fn(segment) for segment in segments]).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )

    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    segment_starts = byte_offsets[:-1].reshape(-1, segments_per_turn)
    slice_offsets = run_offsets(segment_starts[:, 0] // SLICE_BYTES).tolist()
    for turn_slice in map(slice, slice_offsets, slice_offsets[1:]):
        for segment, starts in zip(segments, segment_starts[turn_slice].T):
            source = RaggedArray.of_bytes(segment[turn_slice])
            output[concat_ranges(starts, source.lengths)] = source.values
    text_offsets = pa.py_buffer(byte_offsets[conv_offsets * segments_per_turn])
    texts = pa.Array.from_buffers(
        pa.large_string(), len(conversations), [None, text_offsets, buffer]
    )

    trained_indices = np.flatnonzero(
        pc.equal(turns.field("role"), template.trained_role)
    )
    base_offsets = np.repeat(
        char_offsets[conv_offsets[:-1] * segments_per_turn], np.diff(conv_offsets)
    )[trained_indices]
    closing_indices = (trained_indices + 1) * segments_per_turn - 1
    bounds = [
        char_offsets[closing_indices - 1] - base_offsets,
        char_offsets[closing_indices] - base_offsets,
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    loss_spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(trained_indices, conv_offsets), pa.int32()), spans
    )
    return pa.StructArray.from_arrays(
        [texts.cast(pa.string()), loss_spans], ["text", "loss_spans"]
    )


def compute_chat_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and return one row of counts and SHA-256 digests per conversation.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_sha256`` hashes
    the unescaped text in the loss spans. Together they verify that formatting is lossless and the mask is correct.
    A digest must be computed sequentially, so all parts of a long conversation are streamed through one task.
    Single-part conversations are not shuffled.
    """

    def compute_digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns = template.parse(part["text"])
            loss_text = "".join(
                template.unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(_DIGESTS_SCHEMA.names, values))

    def compute_partition_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in split_batches(batches) for part in batch.to_pylist())
        digests = (
            compute_digest(*conversation)
            for conversation in groupby(parts, lambda part: part["conv_id"])
        )
        while chunk := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, _DIGESTS_SCHEMA)

    single_part_df = formatted_df.where(col("n_parts") == 1)
    multi_part_df = formatted_df.where(col("n_parts") > 1)
    sorted_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    schema = from_arrow_schema(_DIGESTS_SCHEMA)
    return single_part_df.mapInArrow(compute_partition_digests, schema).union(
        sorted_df.mapInArrow(compute_partition_digests, schema)
    )
