"""Detect and remove benchmark contamination in training documents.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. Matching
uses n-grams of `window_words` words; a shorter, non-empty benchmark item forms a single n-gram.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowmill.llm.support.batches import apply_batch_udf, apply_row_udf, enumerate_runs
from rowmill.llm.support.frames import (
    bind_once,
    document_key,
    text_or_empty,
    with_struct_fields,
    join_lookup,
)
from rowmill.llm.support.scratch import ScratchTables
from rowmill.llm.support.units import SPAN_FIELDS, Span, merge_spans, remove_spans
from rowmill.llm.support.words import (
    WordBatch,
    build_normalization_table,
    window_hashes,
)
from rowmill.operators.barrier import with_column_barrier

_NORMALIZATION_TABLE = build_normalization_table(rb"[0-9a-z\x80-\xff]")
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SPANS = pa.list_(pa.struct(SPAN_FIELDS))
_HITS = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "word_spans": _SPANS,
        "char_spans": _SPANS,
    }
)


class _NgramIndex:
    """Hash index of benchmark n-grams that stores their normalized text to rule out collisions."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        texts = items["text"].combine_chunks()
        words = WordBatch.of(texts, _NORMALIZATION_TABLE)
        n_words = np.diff(words.bounds)
        item_widths = np.clip(n_words, 1, window_words)
        item_indices, positions = enumerate_runs(n_words - item_widths + 1)
        starts = words.bounds[item_indices] + positions
        widths = item_widths[item_indices]
        self._widths = np.unique(widths).tolist()
        hashes = np.empty(len(starts), np.uint64)
        for width in self._widths:
            hashes[widths == width] = window_hashes(words.hashes, width)[
                starts[widths == width]
            ]

        item_words = (
            text.encode().translate(_NORMALIZATION_TABLE).split()
            for text in texts.to_pylist()
        )
        self._text = b"".join(b" ".join([b"", *item]) for item in item_words) + b" "
        space_offsets = np.flatnonzero(
            np.frombuffer(self._text, np.uint8) == ord(" ")
        ).astype(np.int32)
        order = np.argsort(hashes)
        entries = [
            item_indices.astype(np.int32),
            space_offsets[starts] + 1,
            space_offsets[starts + widths],
        ]
        self._hashes = hashes[order]
        self._entries = np.column_stack(entries)[order]
        self._item_ids = items["item_id"].to_pylist()

        # Prefilter on the leading hash bits so that most n-grams skip the binary search.
        self._shift = 64 - int(np.clip(len(hashes).bit_length() + 5, 8, 25))
        self._is_taken = np.zeros(2 ** (64 - self._shift), bool)
        self._is_taken[hashes >> self._shift] = True

    def _candidates(self, words: WordBatch) -> Iterator[list[int]]:
        """Return the n-grams whose hash is in the index, sorted by text index.

        Each row is [text index, start word, width, entry range start, entry range end].
        """
        matches = [np.empty((0, 5), np.int64)]
        for width in self._widths:
            hashes = window_hashes(words.hashes, width)
            starts = np.flatnonzero(
                self._is_taken[(hashes >> self._shift).view(np.int64)]
            )
            low, high = (
                self._hashes.searchsorted(hashes[starts], side)
                for side in ("left", "right")
            )
            text_indices = words.text_of(starts)
            columns = [
                text_indices,
                starts - words.bounds[text_indices],
                np.full(len(starts), width),
                low,
                high,
            ]
            is_hit = (low < high) & (starts + width <= words.bounds[text_indices + 1])
            matches.append(np.column_stack(columns)[is_hit])
        candidates = np.concatenate(matches)
        return map(np.ndarray.tolist, candidates[np.argsort(candidates[:, 0])])

    def _verified(
        self, text: str, candidates: Iterator[list[int]]
    ) -> tuple[list[Span], set[str]]:
        """Return the word spans and item IDs of candidates that exactly match an indexed n-gram."""
        words = text.encode().translate(_NORMALIZATION_TABLE).split()
        spans, items_by_ngram = [], {}
        for _, start, width, low, high in candidates:
            ngram = b" ".join(words[start : start + width])
            if ngram not in items_by_ngram:
                entries = self._entries[low:high].tolist()
                items_by_ngram[ngram] = [
                    i
                    for i, byte_start, byte_end in entries
                    if self._text[byte_start:byte_end] == ngram
                ]
            if items_by_ngram[ngram]:
                spans.append((start, start + width))
        return spans, {
            self._item_ids[i] for items in items_by_ngram.values() for i in items
        }

    def scan(self, texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
        """Find the hits in each text and merge them with hits from previous benchmark blocks."""
        words = WordBatch.of(texts, _NORMALIZATION_TABLE)
        matches_by_text = {
            i: self._verified(texts[i].as_py(), candidates)
            for i, candidates in groupby(
                self._candidates(words), key=lambda row: row[0]
            )
        }
        hits = []
        for i, (n_words, previous) in enumerate(
            zip(np.diff(words.bounds), previous_hits.to_pylist())
        ):
            spans, item_ids = matches_by_text.get(i) or ([], set())
            for hit in previous or ():
                spans += [(span["start"], span["end"]) for span in hit["word_spans"]]
                item_ids.update(hit["item_ids"])
            spans = merge_spans(spans)
            char_spans = _to_char_spans(texts[i].as_py(), spans) if spans else []
            hits.append((n_words, sorted(item_ids - {None}), spans, char_spans))
        return pa.array(hits, _HITS)


def _to_char_spans(text: str, word_spans: list[Span]) -> list[Span]:
    word_offsets = np.fromiter(
        map(re.Match.span, _WORD.finditer(text)), (np.int64, 2), word_spans[-1][1]
    )
    return [
        (word_offsets[start, 0], word_offsets[end - 1, 1]) for start, end in word_spans
    ]


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition items into blocks of at most `max_bytes`, not counting each one's largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    items = items.distinct()
    item_size, n_blocks = F.octet_length(F.concat_ws(" ", "item_id", "text")), 1
    while True:
        block_no = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_no).agg(
            (F.sum(item_size) - F.max(item_size)).alias("n_bytes")
        )
        largest_size = block_sizes.agg(F.max("n_bytes")).first()[0] or 0
        if largest_size <= max_bytes:
            return [items.where(block_no == i) for i in range(n_blocks)]
        n_blocks = n_blocks * largest_size // max_bytes + 1


def _summarize_hits(hits: Column, min_share: Fraction) -> Column:
    n_hit = F.aggregate(
        hits["word_spans"],
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    meets_threshold = (
        n_hit * min_share.denominator >= hits["n_words"] * min_share.numerator
    )
    return F.struct(
        hits["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        hits["char_spans"].alias("hit_spans"),
        hits["item_ids"].alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def _scan_for_contamination(
    docs: DataFrame, blocks: list[DataFrame], window_words: int, min_share: Fraction
) -> DataFrame:
    """Add columns summarizing hits across all blocks, keeping one block in memory at a time."""
    spark = docs.sparkSession
    null_hits = F.lit(None).cast(from_arrow_type(pa.list_(_HITS)))

    def broadcast_index(block: DataFrame) -> Broadcast:
        return spark.sparkContext.broadcast(_NgramIndex(block.toArrow(), window_words))

    def find_hits(index: Broadcast, previous_hits: Column) -> Column:
        arguments = text_or_empty("text"), previous_hits
        return apply_batch_udf(
            lambda *arrays: index.value.scan(*arrays), _HITS, *arguments
        )

    def build_summary(previous_hits: Column) -> Column:
        return bind_once(
            find_hits(broadcast_index(last_block), previous_hits),
            lambda hits: _summarize_hits(hits, min_share),
        )

    *other_blocks, last_block = blocks
    if not other_blocks:
        return with_struct_fields(docs, build_summary(null_hits))
    with ScratchTables(spark, "decontamination") as scratch:
        block_hits = []
        for block in other_blocks:
            index = broadcast_index(block)
            scanned = docs.select(
                document_key().alias("doc"), find_hits(index, null_hits).alias("hits")
            )
            matched_docs = with_column_barrier(scanned, "hits").where(
                F.size("hits.word_spans") > 0
            )
            block_hits.append(scratch.store(matched_docs))
            index.destroy()
        by_doc = reduce(DataFrame.union, block_hits).groupBy("doc")
        previous_hits = scratch.keep(by_doc.agg(F.collect_set("hits").alias("hits")))
    return join_lookup(
        docs, document_key(), previous_hits, lambda row: build_summary(row["hits"])
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_share: float = 0.05,
    max_broadcast_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Flag n-gram overlap between each `text` and a benchmark with `item_id` and `text` columns.

    Adds `n_words`; `n_hit`, the number of words covered by a matching n-gram; `hit_spans`, the
    `start` and `end` of each matched span in code points; `item_ids`, as sorted strings; and
    `contaminated`, which is true if there are hits and they cover at least `min_share` of the words.

    Null text is treated as empty in both tables. Items with a null ID still match but are omitted
    from `item_ids`, which is deduplicated. An empty benchmark produces no hits.

    The n-gram index is broadcast, so documents are scanned without a shuffle. A benchmark with more
    than `max_broadcast_bytes` of text is split into blocks of that size, each requiring one scan.
    """
    if min(window_words, max_broadcast_bytes) < 1:
        raise ValueError("window_words and max_broadcast_bytes must be positive")
    blocks = _split_benchmark(benchmark, max_broadcast_bytes)
    return _scan_for_contamination(
        docs, blocks, window_words, Fraction(min_share).limit_denominator()
    )


def drop_contaminated(marked_docs: DataFrame) -> DataFrame:
    """Drop the rows that `mark_contamination` flagged as contaminated."""
    return marked_docs.where(~F.col("contaminated"))


def remove_hit_spans(marked_docs: DataFrame) -> DataFrame:
    """Remove the spans found by `mark_contamination` from `text`, preserving nulls."""

    def remove_hits(text: str | None, spans: list[dict]) -> str | None:
        return text and remove_spans(
            text, [(span["start"], span["end"]) for span in spans]
        )

    text = text_or_empty("text")
    spans = F.col("hit_spans")
    cleaned_text = apply_row_udf(
        remove_hits, pa.string(), F.when(F.size(spans) > 0, text), spans
    )
    return marked_docs.withColumn("text", F.coalesce(cleaned_text, "text"))
