"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rowmill.llm.inputs import VOCABULARY_FILE, read_tokenizer
from rowmill.llm.perfect_hash import MinimalPerfectHash
from rowmill.llm.tokens import SPLIT_PATTERN, ByteBpe, decode, encode, encode_and_decode
from tests.llm.texts import collect_sorted, numbered, generate_sentence
from tests.support import make_df

CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"]) | st.sampled_from(" \n'se")
TEXTS = [
    *[None, "", " ", "it's  we'LL\n\n\n x \t", "<|endoftext|>", "\x00\x1c\x85\xa0 ½3"],
    *[
        "日本語のテキスト 👩‍👩‍👧",
        "a" * 20_001,
        " " * 999,
        generate_sentence(1, 5000, "zö"),
    ],
]


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return read_tokenizer()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(st.lists(st.text(CHARACTERS)))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_checksums_match_token_ids_and_decoded_bytes(spark, tokenizer, library):
    rows = collect_sorted(encode_and_decode(numbered(spark, TEXTS), tokenizer))
    for row in rows:
        token_ids = library.encode_ordinary(row.text or "")
        assert (row.token_ids, row.n_tokens) == (token_ids, len(token_ids))
        assert (
            row.ids_sha256
            == hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
        )


def test_dataframe_encode_decode_round_trip(spark, tokenizer):
    rows = collect_sorted(decode(encode(numbered(spark, TEXTS), tokenizer), tokenizer))
    assert [row.decoded.decode() for row in rows] == [text or "" for text in TEXTS]


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, tokenizer, library):
    input_rows = [(None,), ([None, -1, *library.encode_ordinary("ok"), 10**6],)]
    rows = decode(
        make_df(spark, "token_ids array<int>", input_rows), tokenizer
    ).collect()
    assert [row.decoded for row in rows] == [b"", b"ok"]


@settings(deadline=None)
@given(st.lists(st.binary(), min_size=1, unique=True))
def test_hash_is_minimal_and_perfect(keys):
    key_array = pa.array(keys, pa.binary())
    assert sorted(MinimalPerfectHash(key_array).slots(key_array)) == list(
        range(len(keys))
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe({b"a": 0})
