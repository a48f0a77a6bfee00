"""Split text into pre-tokens, the byte strings within which a byte-level BPE tokenizer applies merges."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tillbook.llm.ragged import RaggedArray

# Configuration of tokenizers that lowercase text, split it into words and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# UTF-8 lead byte of U+0300. Lower code points are non-combining and classified the same in all Unicode versions.
_FIRST_NON_LATIN_BYTE = 0xCC


def byte_alphabet() -> list[str]:
    """Return the BPE byte-to-Unicode mapping: visible bytes map to themselves, the rest to U+0100 onwards."""
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


class PreTokenizer:
    """Extracts special tokens, then normalises and splits the remaining text according to a tokenizer config."""

    def __init__(self, settings: dict) -> None:
        splitter = settings["pre_tokenizer"] or {}
        splitters = splitter.get("pretokenizers", [splitter])
        added_tokens = settings["added_tokens"]
        if splitters[-1].get("type") != "ByteLevel":
            raise ValueError("Only byte-level tokenizers are supported")
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("Added tokens must match literally")
        self.specials = {token["content"]: token["id"] for token in added_tokens}
        literals = "|".join(
            map(regex.escape, sorted(self.specials, key=len, reverse=True))
        )
        self._special_pattern = regex.compile(f"({literals or '(?!)'})")
        tokenizer = Tokenizer.from_str(
            json.dumps(settings | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._bytes_of = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        self.by_word = (
            (settings["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and splitters == _WORD_SPLITTERS
            and not regex.search(r"\s", "".join(self.specials))
        )

    def split(self, strings: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return dictionary-encoded pre-tokens: the indices for each string and the bytes of each distinct pre-token.

        Indices past the end of the dictionary refer to special tokens, in the order of ``specials``.
        """
        is_latin = self._is_plain_latin(strings)
        row_idx = np.concatenate([np.flatnonzero(is_latin), np.flatnonzero(~is_latin)])
        latin_tokens, latin_counts = _split_latin(strings.filter(is_latin))
        fallback_splits = [
            self._split_one(string) for string in strings.filter(~is_latin).to_pylist()
        ]
        fallback_tokens = [token for tokens in fallback_splits for token in tokens]
        regular_tokens = pa.array(
            [token if isinstance(token, bytes) else None for token in fallback_tokens],
            pa.large_binary(),
        )
        encoded = pa.concat_arrays([latin_tokens, regular_tokens]).dictionary_encode()
        indices = encoded.indices.fill_null(-1).to_numpy().copy()
        special_indices = {
            token: idx
            for idx, token in enumerate(self.specials, len(encoded.dictionary))
        }
        indices[indices < 0] = [
            special_indices[token]
            for token in fallback_tokens
            if isinstance(token, str)
        ]
        counts = np.concatenate(
            [latin_counts, np.fromiter(map(len, fallback_splits), np.int64)]
        )
        indices_by_row = RaggedArray.of_lengths(indices, counts).take(
            np.argsort(row_idx, kind="stable")
        )
        return indices_by_row, RaggedArray.of_bytes(encoded.dictionary)

    def _is_plain_latin(self, words: pa.Array) -> np.ndarray:
        if not self.by_word:
            return np.zeros(len(words), bool)
        word_bytes = RaggedArray.of_bytes(words)
        has_special = pc.match_substring_regex(
            words, "|".join(map(regex.escape, self.specials)) or r"\s"
        )
        return (
            word_bytes.sums(word_bytes.values >= _FIRST_NON_LATIN_BYTE) == 0
        ) & ~has_special.to_numpy(zero_copy_only=False)

    def _split_one(self, string: str) -> list[bytes | str]:
        """Split one string, returning pre-tokens as ``bytes`` and special tokens unchanged as ``str``."""
        tokens = []
        for segment in filter(None, self._special_pattern.split(string)):
            if segment in self.specials:
                tokens.append(segment)
                continue
            normalized = (
                self._normalizer.normalize_str(segment)
                if self._normalizer is not None
                else segment
            )
            pre_tokens = self._splitter.pre_tokenize_str(normalized)
            tokens += [
                token.translate(self._bytes_of).encode("latin-1")
                for token, _ in pre_tokens
            ]
        return tokens


def _split_latin(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words that only need lowercasing in a single regex pass, returning pre-tokens and per-word counts."""
    text = "\n".join([*words.to_pylist(), ""]).lower()
    matches = pa.array(regex.findall(rf"\n|{_WORD_PATTERN}", text), pa.large_string())
    is_delimiter = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
    return (
        matches.filter(~is_delimiter).cast(pa.large_binary()),
        np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1,
    )
