"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al. 2009)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rowmill.llm.support.batches import flatten_bytes
from rowmill.llm.support.words import mix64, hash_spans


def _hashes(keys: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(keys)
    return hash_spans(data, offsets[:-1], offsets[1:])


class MinimalPerfectHash:
    """Maps n distinct keys to unique slots from 0 to n - 1. Unknown keys map to arbitrary slots.

    Keys are hashed into n buckets, which are processed largest first. For each bucket, seeds are
    tried until one maps all its keys to free slots. A single-key bucket instead stores a remaining
    free slot directly, encoded as a negative number (its bitwise complement).
    """

    def __init__(self, keys: pa.Array) -> None:
        hashes = _hashes(keys)
        if len(np.unique(hashes)) != len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        self._seeds = np.zeros(len(keys), np.int64)
        hashes = hashes[np.argsort(self._buckets(hashes))]
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_free = np.ones(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            self._place(hashes[bucket_sizes == size].reshape(-1, size), is_free)
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.intp)

    def _place(self, pending: np.ndarray, is_free: np.ndarray) -> None:
        """Find collision-free seeds for equal-sized buckets, each given as a row of key hashes."""
        seed = 0
        while len(pending):
            seed += 1
            slots = self._buckets(mix64(pending + seed))
            can_place = (is_free[slots] & (np.bincount(slots.ravel())[slots] == 1)).all(
                axis=1
            )
            is_free[slots[can_place]] = False
            self._seeds[self._buckets(pending[can_place, 0])] = seed
            pending = pending[~can_place]

    def slots(self, keys: pa.Array) -> np.ndarray:
        hashes = _hashes(keys)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(
            seeds < 0, ~seeds, self._buckets(mix64(hashes + seeds.view(np.uint64)))
        )
