"""Text segmentation into units (paragraphs, lines or sentences) and span removal."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.llm.support.batches import apply_row_udf
from rowmill.llm.support.frames import (
    bind_once,
    document_key,
    text_or_empty,
    join_lookup,
)

Span = tuple[int, int]

SEPARATORS = {
    "paragraph": re.compile(r"(\n\s*\n)"),
    "line": re.compile(r"(\n)"),
    # Match a newline, a CJK sentence terminator, or a space after ".", "!" or "?".
    "sentence": re.compile(r"([\n。！？ ](?:(?<! )|(?<=[.!?] )))"),
}

SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}


def unit_spans(text: str, unit: str) -> list[Span]:
    """Return the (start, end) offsets of each non-blank unit. Unit indices refer to this list."""
    parts = SEPARATORS[unit].split(text)
    ends = list(accumulate(map(len, parts)))
    return [
        (end - len(part), end)
        for part, end in zip(parts[::2], ends[::2])
        if part.strip()
    ]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge those that are adjacent or overlapping."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: str, spans: Iterable[Sequence[int]]) -> str:
    """Remove `spans` from `text`. The spans must be sorted and non-overlapping."""
    boundaries = [0, *(offset for span in spans for offset in span[:2]), len(text)]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def find_removable_runs(
    text: str,
    unit: str,
    should_remove: Callable[[int], bool],
    min_chars: int = 0,
    min_inline_chars: int = 0,
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, first unit index) for each run of consecutive units to remove.

    `should_remove` selects units by index. Runs shorter than `min_chars` and partial lines shorter
    than `min_inline_chars` are skipped.
    """
    units = unit_spans(text, unit)

    def count_chars(start_idx: int, end_idx: int) -> int:
        return units[end_idx - 1][1] - units[start_idx][0]

    def count_newlines_before(i: int) -> float:
        return (
            text.count("\n", units[i - 1][1], units[i][0])
            if 0 < i < len(units)
            else math.inf
        )

    def split_by_line(start_idx: int, end_idx: int) -> Iterator[Span]:
        return pairwise(
            [
                start_idx,
                *filter(count_newlines_before, range(start_idx + 1, end_idx)),
                end_idx,
            ]
        )

    segments = (
        segment
        for run in merge_spans(
            (i, i + 1) for i in filter(should_remove, range(len(units)))
        )
        for segment in split_by_line(*run)
        if all(map(count_newlines_before, segment))
        or count_chars(*segment) >= min_inline_chars
    )
    for start_idx, end_idx in merge_spans(segments):
        if count_chars(start_idx, end_idx) < min_chars:
            continue
        # Also remove whichever adjacent separator has fewer newlines.
        if end_idx - start_idx == len(units):
            yield 0, len(text), start_idx
        elif count_newlines_before(end_idx) > count_newlines_before(start_idx):
            yield units[start_idx - 1][1], units[end_idx - 1][1], start_idx
        else:
            yield units[start_idx][0], units[end_idx][0], start_idx


def with_spans_removed(
    docs: DataFrame,
    lookup_df: DataFrame,
    is_affected: Callable[[Column], Column],
    find_spans: Callable[[str, dict | None], list[tuple]],
    span_type: pa.DataType,
) -> DataFrame:
    """Remove spans from `text` and add `removed_spans` and `n_removed_chars` columns.

    `lookup_df` must be materialized and have at most one row per `doc`. `is_affected` and
    `find_spans` receive the document's matching row, or null if there is none. Only affected texts
    are sent to the Python UDF.
    """
    text = text_or_empty("text")
    result_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})

    def clean_text(
        original_text: str | None, match: dict | None
    ) -> tuple[str | None, list]:
        spans = find_spans(original_text, match) if original_text else []
        return remove_spans(original_text, spans) if spans else None, spans

    def format_result(result: Column) -> Column:
        n_removed = F.coalesce(F.length(text) - F.length(result["text"]), F.lit(0))
        return F.struct(
            F.coalesce(result["text"], "text").alias("text"),
            result["spans"].alias("removed_spans"),
            n_removed.cast("bigint").alias("n_removed_chars"),
        )

    def build_fields(match: Column) -> Column:
        arguments = (
            F.when(is_affected(match), value)
            for value in (text, match.dropFields("doc"))
        )
        return bind_once(
            apply_row_udf(clean_text, result_type, *arguments), format_result
        )

    return join_lookup(docs, document_key(), lookup_df, build_fields)
