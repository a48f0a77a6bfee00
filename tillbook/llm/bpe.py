"""Vectorised byte-pair encoding (BPE).

The distinct pre-tokens of a batch are concatenated into one symbol array. Each iteration merges every occurrence
of each pre-token's lowest-ranked pair, across all pre-tokens at once. A pre-token with no mergeable pair leaves the
active set, and its remaining symbols are its tokens.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.hashing import KeyIndex
from tillbook.llm.pre_tokens import PreTokenizer, byte_alphabet
from tillbook.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Each distinct word is encoded once per batch, so larger batches avoid more repeated work.
BATCH_BYTES = 8 << 20

_NO_MERGE = np.iinfo(np.int32).max


class BytePairEncoder:
    """Byte-level BPE encoder that produces the same ids as the ``tokenizers`` library, without adding special tokens.

    The tokenizer file is read on construction, and the lookup tables are serialised with the tasks.
    """

    def __init__(self, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_bytes())
        model = config["model"]
        if "merges" not in model or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{tokenizer_file} is not a plain BPE tokenizer")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.fromiter(
            ((vocab[left], vocab[right], vocab[left + right]) for left, right in pairs),
            (np.int64, 3),
        )
        if len(np.unique(merges[:, 2])) < len(merges):
            raise ValueError(
                f"{tokenizer_file} makes a token in two ways, so its merges cannot run side by side"
            )
        self._pre_tokenizer = PreTokenizer(config)
        self._inner = np.array([vocab[char] for char in byte_alphabet()], np.int32)
        self._final = np.array(
            [vocab[char + word_suffix] for char in byte_alphabet()], np.int32
        )
        self._pairs = KeyIndex(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2].astype(np.int32)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        units, tokens = self._encoded_units(texts)
        return units.expand(tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        units, tokens = self._encoded_units(texts)
        return units.sums(tokens.lengths[units.values])

    def _encoded_units(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the unit indices of each text and the token ids of each unit.

        A unit is a word if words are encoded independently, and a whole text otherwise.
        """
        if self._pre_tokenizer.by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            units = RaggedArray.of_lengths(
                dict_encoded.indices.to_numpy(), words.value_lengths().to_numpy()
            )
            unit_texts = dict_encoded.dictionary
        else:
            units = RaggedArray(np.arange(len(texts)), np.arange(len(texts) + 1))
            unit_texts = texts
        pre_tokens, pre_token_bytes = self._pre_tokenizer.split(unit_texts)
        merged = self._merge(pre_token_bytes)
        special_ids = np.fromiter(self._pre_tokenizer.specials.values(), np.int32)
        ids = RaggedArray.of_lengths(
            np.append(merged.values, special_ids),
            np.append(merged.lengths, np.ones_like(special_ids)),
        )
        return units, pre_tokens.expand(ids)

    def _merge(self, pre_token_bytes: RaggedArray) -> RaggedArray:
        """Apply all BPE merges to non-empty byte strings. ``ranks[i]`` is the rank of the pair at ``i`` and ``i + 1``."""
        last_positions = pre_token_bytes.offsets[1:] - 1
        symbols = self._inner[pre_token_bytes.values]
        symbols[last_positions] = self._final[pre_token_bytes.values[last_positions]]
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        row_ids = np.arange(len(pre_token_bytes))
        lengths = pre_token_bytes.lengths
        finished = [(row_ids[:0], lengths[:0], symbols[:0])]
        while len(row_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks < _NO_MERGE
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks < _NO_MERGE
            finished.append(
                (row_ids[~is_active], lengths[~is_active], symbols[~keep_mask])
            )

            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            ranks[merge_positions] = -1
            row_ids = row_ids[is_active]
            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)[
                is_active
            ]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            new_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([new_positions - 1, new_positions])
            ranks[stale_positions] = self._ranks(symbols, stale_positions)
        row_ids, lengths, symbols = map(np.concatenate, zip(*finished))
        return RaggedArray.of_lengths(symbols, lengths).take(np.argsort(row_ids))

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        ranks = self._pairs.find(
            symbols[positions].astype(np.int64) << 32
            | symbols.take(positions + 1, mode="clip")
        )
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in ``aaaa``), starting with the first."""
    run_lengths = np.diff(run_offsets(positions - np.arange(len(positions))))
    return positions[concat_ranges(0, run_lengths) & 1 == 0]
