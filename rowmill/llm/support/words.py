"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rowmill.llm.support.batches import (
    flatten_bytes,
    enumerate_runs,
    lengths_to_offsets,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_chunks = np.maximum((ends - starts + 7) >> 3, 1)
    span_idx, chunk_idx = enumerate_runs(n_chunks)
    offsets = starts[span_idx] + 8 * chunk_idx
    n_remaining = ends[span_idx] - offsets
    chunks = uint64_view[offsets] & _BYTE_MASKS[np.minimum(n_remaining, 8)]
    return np.add.reduceat(
        mix64(mix64(chunks) + n_remaining.view(np.uint64)),
        lengths_to_offsets(n_chunks)[:-1],
    )


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one n-gram hash per sliding window of `width` words."""
    ngram_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _GAMMA
    return ngram_hashes


def build_normalization_table(word_byte_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z, then maps non-matching bytes to spaces."""
    lowercased = (bytes([code]).lower() for code in range(256))
    return b"".join(
        byte if re.fullmatch(word_byte_pattern, byte) else b" " for byte in lowercased
    )


class WordBatch(NamedTuple):
    """Word hashes for a batch of texts. Text `i` maps to `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalization_table: bytes) -> WordBatch:
        """Normalize non-null texts, split them on spaces and hash each word.

        `normalization_table` comes from `build_normalization_table`.
        """
        data, offsets = flatten_bytes(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(normalization_table), np.uint8
        )
        in_word = np.concatenate([[False], normalized != ord(" "), [False]])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            hash_spans(normalized, starts, ends), np.searchsorted(starts, offsets)
        )

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.bounds[1:])[:-1]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1
