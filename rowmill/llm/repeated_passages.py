"""Corpus-wide passage deduplication based on sentence, line or paragraph hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rowmill.llm.support.batches import apply_row_udf
from rowmill.llm.support.frames import document_key, text_or_empty
from rowmill.llm.support.scratch import ScratchTables
from rowmill.llm.support.units import (
    SEPARATORS,
    SPAN_FIELDS,
    Span,
    find_removable_runs,
    unit_spans,
    with_spans_removed,
)
from rowmill.operators.barrier import with_column_barrier


def _normalize_unit(unit: str) -> bytes:
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split()).encode()


def _hash_units(text: str, unit: str) -> list[bytes]:
    return [
        xxh3_128_digest(_normalize_unit(text[start:end]))
        for start, end in unit_spans(text, unit)
    ]


def _find_first_occurrences(
    docs: DataFrame, unit: str, rank_by: Sequence[Column | str]
) -> DataFrame:
    """Return the indices of first-occurrence units (`kept`) and `n_units` for each `doc`.

    Documents with no first occurrences are omitted.
    """
    digests = apply_row_udf(
        partial(_hash_units, unit=unit), pa.list_(pa.binary()), text_or_empty("text")
    )
    rank = F.struct(*rank_by) if rank_by else F.lit(0)
    hashed = docs.select(
        rank.alias("rank"), document_key().alias("doc"), digests.alias("digests")
    )
    return (
        with_column_barrier(hashed, "digests")
        .withColumn("n_units", F.size("digests"))
        .select(
            "rank", "doc", "n_units", F.posexplode("digests").alias("unit_no", "digest")
        )
        .groupBy("digest")
        .agg(F.min(F.struct("rank", "doc", "unit_no", "n_units")).alias("first"))
        .groupBy("first.doc", "first.n_units")
        .agg(F.collect_list("first.unit_no").alias("kept"))
    )


def remove_repeated_passages(
    docs: DataFrame,
    *,
    unit: str = "sentence",
    min_chars: int = 20,
    min_inline_chars: int = 80,
    rank_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    `unit` is `paragraph`, `line` or `sentence`. Sentence mode also splits lines at terminal
    punctuation, so it detects passages pasted mid-line. Comparison ignores case, whitespace and
    Unicode form. Occurrences are ordered by `rank_by` ascending, then `doc_id`, then position, so
    duplicates within a document are removed too.

    Adjacent duplicates form a passage. Short text such as "Yes." repeats by chance, so passages
    shorter than `min_chars` and partial lines shorter than `min_inline_chars` are kept.

    `text` is replaced with the deduplicated text. `removed_spans` holds each span's `start` and
    `end` as code point offsets into the original text, and `n_removed_chars` is their total length.

    Null and blank texts are unchanged. A null `doc_id` sorts last, and different texts with the
    same ID are ordered by hash. Rows with the same ID and text count as one document and all get
    the same result.

    The aggregation groups only 128-bit digests, and each task emits only its first occurrence of
    a digest, so frequent units do not cause skew. Texts are shuffled once, to join the results.
    """
    if unit not in SEPARATORS:
        raise ValueError(f"unit must be one of {sorted(SEPARATORS)}, not {unit!r}")

    def find_duplicate_spans(text: str, match: dict | None) -> list[Span]:
        keep_indices = set(match["kept"] if match else ())
        runs = find_removable_runs(
            text, unit, lambda i: i not in keep_indices, min_chars, min_inline_chars
        )
        return [(start, end) for start, end, _ in runs]

    def has_duplicates(match: Column) -> Column:
        return match.isNull() | (F.size(match["kept"]) < match["n_units"])

    scratch = ScratchTables(docs.sparkSession, "repeated_passages")
    first_occurrences = scratch.keep(_find_first_occurrences(docs, unit, rank_by))
    return with_spans_removed(
        docs,
        first_occurrences,
        has_duplicates,
        find_duplicate_spans,
        pa.struct(SPAN_FIELDS),
    )
