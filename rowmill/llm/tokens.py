"""Byte-level BPE encoding and decoding in a single pass, without a shuffle."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.perfect_hash import MinimalPerfectHash
from rowmill.llm.support.batches import (
    apply_batch_udf,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
)
from rowmill.llm.support.frames import text_or_empty, with_struct_fields

# The GPT-2 pattern that splits a text into pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cap the vocabulary size because it is broadcast to executors.
MAX_TOKENS = 2**20

_CACHED_PIECES, _CACHED_PIECE_BYTES = 2**18, 48
_ID = np.dtype("<i4")
_IDS = pa.list_(pa.int32())
_ROUND_TRIP = pa.struct(
    {
        "token_ids": _IDS,
        "n_tokens": pa.int64(),
        "ids_sha256": pa.string(),
        "decoded_sha256": pa.string(),
    }
)


class ByteBpe:
    """Byte-level BPE tokenizer that uses each token's merge rank as its ID.

    Each distinct pre-token in a batch is encoded once. Pre-tokens already in the vocabulary are
    looked up with a minimal perfect hash. The rest fall back to byte-pair merging, lowest rank
    first. Special tokens are not supported, so their strings are encoded as ordinary text.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if (
            len(id_to_token) < len(ranks)
            or min(id_to_token) < 0
            or max(id_to_token) >= MAX_TOKENS
        ):
            raise ValueError(
                f"ranks must be distinct, and from 0 to below {MAX_TOKENS}"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        keys = pa.array(list(ranks), pa.binary())
        self._hash = MinimalPerfectHash(keys)
        self._id_by_slot = np.empty(len(keys), _ID)
        self._id_by_slot[self._hash.slots(keys)] = list(ranks.values())

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_cached_merge"
        }

    @cached_property
    def _cached_merge(self) -> Callable[[bytes], bytes]:
        return lru_cache(_CACHED_PIECES)(self._merge)

    def _merge(self, piece: bytes) -> bytes:
        """Apply BPE merges to a pre-token in O(n log n) time and return its packed token IDs.

        Segments form a doubly linked list indexed by start offset. A min-heap holds candidate
        merges of adjacent segments. Entries invalidated by an earlier merge are skipped when popped.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if next_start[start] != middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, -1, start
            left, right = prev_start[start], next_start[end]
            if left >= 0 and (rank := get_rank(piece[left:end])) is not None:
                heappush(heap, (rank, left, start, end))
            if right <= size and (rank := get_rank(piece[start:right])) is not None:
                heappush(heap, (rank, start, end, right))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return pack(f"<{len(ids)}i", *ids)

    def _resolve(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token IDs for each pre-token."""
        candidate_ids = self._id_by_slot[self._hash.slots(pieces)]
        is_miss = pc.not_equal(self._tokens.take(candidate_ids), pieces)
        merged_ids = [
            (
                self._cached_merge(piece)
                if len(piece) <= _CACHED_PIECE_BYTES
                else self._merge(piece)
            )
            for piece in pieces.filter(is_miss).to_numpy(zero_copy_only=False)
        ]
        packed_ids = unflatten_bytes(
            candidate_ids, np.arange(len(pieces) + 1) * _ID.itemsize
        )
        return pc.replace_with_mask(
            packed_ids, is_miss, pa.array(merged_ids, pa.binary())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. Texts must be non-null."""
        pieces, text_offsets = [], [0]
        for text in texts.to_pylist():
            pieces += self._pattern.findall(text, concurrent=False)
            text_offsets.append(len(pieces))
        dict_encoded = (
            pa.array(pieces, pa.string()).cast(pa.binary()).dictionary_encode()
        )
        data, offsets = flatten_bytes(
            self._resolve(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pa.ListArray.from_arrays(
            offsets[text_offsets] // _ID.itemsize, data.view(_ID)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each ID list to bytes, skipping unknown IDs. Null lists decode to empty bytes."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        data, offsets = flatten_bytes(tokens.fill_null(b""))
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return unflatten_bytes(data, offsets[list_offsets])


def _round_trip(tokenizer: ByteBpe, texts: pa.Array) -> pa.Array:
    id_lists = tokenizer.encode(texts)
    columns = [
        id_lists,
        pc.list_value_length(id_lists).cast(pa.int64()),
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        ],
        [
            hashlib.sha256(text.as_buffer()).hexdigest()
            for text in tokenizer.decode(id_lists)
        ],
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_ROUND_TRIP))


def _apply_tokenizer(
    df: DataFrame,
    tokenizer: ByteBpe,
    func: Callable,
    result_type: pa.DataType,
    column: Column,
) -> Column:
    # Workers reuse broadcast values across tasks, which preserves the BPE merge cache.
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    return apply_batch_udf(
        lambda values: func(broadcast_tokenizer.value, values), result_type, column
    )


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode `text` into `token_ids` without truncation. Null or empty text gives an empty list."""
    ids = _apply_tokenizer(docs, tokenizer, ByteBpe.encode, _IDS, text_or_empty("text"))
    return with_struct_fields(docs, F.struct(ids.alias("token_ids")))


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids` into a `decoded` column.

    The column is binary because a truncated ID list may end mid-character. Null lists decode to
    empty bytes, and null or unknown IDs are skipped.
    """
    ids = F.col("token_ids").cast("array<int>")
    decoded = _apply_tokenizer(df, tokenizer, ByteBpe.decode, pa.binary(), ids)
    return with_struct_fields(df, F.struct(decoded.alias("decoded")))


def encode_and_decode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add `token_ids` as `encode` does, decode them in the same pass, and add checksums.

    `n_tokens` is the token count, and `ids_sha256` hashes the IDs as little-endian unsigned 32-bit
    integers. `decoded_sha256` matches the digest of the input text (treating null as empty) if and
    only if the round trip is lossless.
    """
    fields = _apply_tokenizer(
        docs, tokenizer, _round_trip, _ROUND_TRIP, text_or_empty("text")
    )
    return with_struct_fields(docs, fields)
