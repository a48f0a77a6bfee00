"""Vectorised 64-bit hashing of byte spans, and vectorised key lookup."""

import numpy as np

from tillbook.llm.ragged import RaggedArray, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    mixed = keys.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:end]``. Spans can be any length."""
    windows = eight_byte_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        windows[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    tail_hashes = RaggedArray.of_lengths(
        mix64(tail_blocks ^ mix64(offsets)), n_tail_blocks
    )
    hashes[long_spans] += tail_hashes.sums(tail_hashes.values)
    return hashes + lengths.astype(np.uint64) * _FIRST


class KeyIndex:
    """A hash index over a fixed array of distinct 64-bit keys, with about one probe per lookup."""

    def __init__(self, keys: np.ndarray) -> None:
        hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(hashes)
        bits = len(keys).bit_length() + 1
        self._shift = 64 - bits
        self._keys = np.append(hashes[order], _LOW_BYTE_MASKS[8])
        self._positions = np.append(order, -1).astype(np.int32)
        bucket_bounds = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._first = np.searchsorted(self._keys, bucket_bounds).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. Missing keys get -1, which selects a default appended to a value array."""
        query_hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        probe_idx = self._first[(query_hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        probed_hashes = self._keys[probe_idx]
        pending = np.flatnonzero(probed_hashes < query_hashes)
        while pending.size:
            probe_idx[pending] += 1
            probed_hashes[pending] = self._keys[probe_idx[pending]]
            pending = pending[probed_hashes[pending] < query_hashes[pending]]
        return np.where(probed_hashes == query_hashes, self._positions[probe_idx], -1)
