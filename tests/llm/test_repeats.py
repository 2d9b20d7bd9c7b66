"""Tests for removing repeated passages and copied blocks of lines from documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rowmill.llm.alignment import PatienceDiff
from rowmill.llm.copied_blocks import remove_copied_blocks
from rowmill.llm.repeated_passages import (
    _find_first_occurrences,
    remove_repeated_passages,
)
from rowmill.llm.support.units import remove_spans
from tests.llm.texts import collect_sorted, numbered, generate_sentence
from tests.support import get_physical_plan

A, B, C, D, E = (generate_sentence(name, 15, "zö") for name in "ABCDE")


def join_lines(*lines: str) -> str:
    return "\n".join(lines)


def deduplicate_and_check_spans(operator, spark, texts, **options) -> list[str | None]:
    """Return the deduplicated texts, asserting that each is its input minus the reported spans."""
    rows = collect_sorted(operator(numbered(spark, texts), **options))
    for text, row in zip(texts, rows, strict=True):
        assert row.text == (text and remove_spans(text, row.removed_spans))
        assert row.n_removed_chars == sum(
            span.end - span.start for span in row.removed_spans
        )
    return [row.text for row in rows]


def test_keeps_only_first_occurrence_of_each_line_in_corpus(spark):
    rng = random.Random(3)
    line_pool = [generate_sentence(n, 8) for n in range(400)]
    documents = [
        rng.choices(line_pool, k=rng.randrange(8)) + [A] * (n % 2) for n in range(150)
    ]
    seen, expected = set(), []
    for document in documents:
        expected.append(
            join_lines(*(line for line in dict.fromkeys(document) if line not in seen))
        )
        seen.update(document)
    texts = [join_lines(*document) for document in documents]
    assert (
        deduplicate_and_check_spans(remove_repeated_passages, spark, texts) == expected
    )


def test_normalises_units_and_keeps_coincidental_repeats(spark):
    cases = {
        join_lines(A, "Yes.", f"{B} {C}", "ﬁve ﬁsh in the ﬁrst line"): None,
        join_lines(f"  {A.upper().replace(' ', '  ')}\r", "\tindented"): "\tindented",
        join_lines("Yes.", "FIVE FISH IN THE FIRST LINE", "own", "Yes."): join_lines(
            "own", "Yes."
        ),
        f"😀 before. {B} {C} Behind.": "😀 before. Behind.",
        join_lines(f"Head. {B}", "next", "", A, ""): join_lines("Head.", "next", ""),
        join_lines(A, "Yes. But no."): "Yes. But no.",
        " \n": None,
    }
    expected = [remaining or text for text, remaining in cases.items()]
    assert deduplicate_and_check_spans(
        remove_repeated_passages, spark, [*cases, None]
    ) == [*expected, None]


def test_top_ranked_document_keeps_duplicate_line(spark):
    docs = numbered(spark, [join_lines("own", A, "end"), A])
    rows = collect_sorted(remove_repeated_passages(docs, rank_by=[-F.col("doc_id")]))
    assert [row.removed_spans for row in rows] == [[(4, 4 + len(A) + 1)], []]


@pytest.mark.parametrize(
    ("unit", "left"),
    [("paragraph", join_lines(A, f"{C} {B}")), ("line", f"{C} {B}"), ("sentence", C)],
)
def test_unit_controls_deduplication_granularity(spark, unit, left):
    texts = [join_lines(A, B), join_lines(A, B, "", A, f"{C} {B}")]
    assert deduplicate_and_check_spans(
        remove_repeated_passages, spark, texts, unit=unit
    ) == [texts[0], left]


def test_units_are_hashed_once_and_partially_aggregated_before_shuffle(spark):
    plan = get_physical_plan(_find_first_occurrences(numbered(spark, [A]), "line", ()))
    assert plan.count(") ArrowEvalPython") == 1
    assert "partial_min" in plan


def test_removes_aligned_blocks_from_later_document(spark):
    cases = {
        join_lines(A, "No.", B, C, D, D): None,
        join_lines("new head", f"  {A}", "", "No.", B, "new middle", D): join_lines(
            "new head", "new middle"
        ),
        join_lines(C, A, "No.", B): C,
        join_lines("other", "No.", "text"): None,
        join_lines(E, E): None,
    }
    expected = [remaining or text for text, remaining in cases.items()]
    actual = deduplicate_and_check_spans(
        remove_copied_blocks, spark, [*cases, join_lines(E, E), None, ""]
    )
    assert actual == [*expected, "", None, ""]


def test_removed_span_records_source_document(spark):
    rows = collect_sorted(
        remove_copied_blocks(numbered(spark, [B, A, join_lines("own", A, "end")]))
    )
    assert [row.removed_spans for row in rows] == [[], [], [(4, 4 + len(A) + 1, 1)]]


def test_rare_line_matches_previous_document_version(spark):
    line_a, line_b = "twelve chars", "also twelve."
    texts = [
        line_a,
        line_b,
        join_lines(line_a, line_b, "v1"),
        join_lines(line_a, line_b, "v2"),
    ]
    assert deduplicate_and_check_spans(remove_copied_blocks, spark, texts) == [
        *texts[:3],
        "v2",
    ]


def test_removes_block_regardless_of_document_frequency(spark):
    texts = [join_lines(f"head {n}", A, B, f"tail {n}") for n in range(2000)]
    expected = [
        texts[0],
        *(join_lines(f"head {n}", f"tail {n}") for n in range(1, 2000)),
    ]
    assert deduplicate_and_check_spans(remove_copied_blocks, spark, texts) == expected


@pytest.mark.parametrize("comes_first", [True, False])
def test_large_concatenated_document_is_aligned_with_every_source(spark, comes_first):
    sources = [
        join_lines(*(f"line {k} of source number {n}" for k in range(20)))
        for n in range(3000)
    ]
    texts = (
        [join_lines(*sources), *sources]
        if comes_first
        else [*sources, join_lines(*sources)]
    )
    expected = [texts[0], *[""] * 3000] if comes_first else [*sources, ""]
    assert deduplicate_and_check_spans(remove_copied_blocks, spark, texts) == expected


def test_keeps_every_distinct_line_and_removes_all_same_order_copies(spark):
    rng = random.Random(4)
    line_pool = [generate_sentence(n, 8) for n in range(300)]
    documents = [sorted(rng.sample(line_pool, rng.randrange(9))) for _ in range(120)]
    texts = [join_lines(*document) for document in documents]
    actual = deduplicate_and_check_spans(
        remove_copied_blocks, spark, texts, rare_holders=3
    )
    first_occurrences = dict.fromkeys(
        line for document in documents for line in document
    )
    assert [line for text in actual for line in text.splitlines()] == list(
        first_occurrences
    )


def brute_force_deduplicate(documents: list[list[str]]) -> list[str]:
    """Return the texts deduplicated by aligning each document with every earlier one."""
    diffs = [PatienceDiff(document) for document in documents]
    deduplicated = []
    for n, later in enumerate(documents):
        removed_indices = set()
        for earlier, diff in zip(documents[:n], diffs):
            if len(later) <= len(earlier):
                blocks = [range(i, i + size) for i, _, size in diff.blocks(later)]
            else:
                blocks = [range(j, j + size) for _, j, size in diffs[n].blocks(earlier)]
            removed_indices.update(
                *(block for block in blocks if sum(len(later[k]) for k in block) >= 20)
            )
        deduplicated.append(
            join_lines(
                *(line for k, line in enumerate(later) if k not in removed_indices)
            )
        )
    return deduplicated


@pytest.mark.parametrize("n_holders", [50, 51, 2000])
def test_removes_block_when_first_document_has_different_line_order(spark, n_holders):
    documents = [
        [A, B],
        *([f"head {n}", B, A, f"tail {n}"] for n in range(1, n_holders)),
    ]
    actual = deduplicate_and_check_spans(
        remove_copied_blocks, spark, [join_lines(*document) for document in documents]
    )
    assert actual[2:] == [
        join_lines(f"head {n}", f"tail {n}") for n in range(2, n_holders)
    ]
    assert actual == brute_force_deduplicate(documents)


def test_finds_only_matching_source_regardless_of_distance(spark):
    documents = [[A, B, C], [A], *[[A, B, C]] * 900, [B, C, A]]
    actual = deduplicate_and_check_spans(
        remove_copied_blocks, spark, [join_lines(*document) for document in documents]
    )
    assert actual == [join_lines(A, B, C), *[""] * 902]


def test_block_removal_matches_brute_force_on_reordered_repeated_and_short_lines(spark):
    rng = random.Random(5)
    line_pool = [A, B, C, D, E] * 5 + [f"short {n}" for n in range(25)]
    documents = [rng.choices(line_pool, k=rng.randrange(12)) for _ in range(200)]
    texts = [join_lines(*document) for document in documents]
    assert deduplicate_and_check_spans(
        remove_copied_blocks, spark, texts
    ) == brute_force_deduplicate(documents)


def test_removes_short_line_above_boilerplate_frequency_threshold(spark):
    frequent = [join_lines(f"head {n}", "Share this", f"tail {n}") for n in range(51)]
    rare = [join_lines("No.", f"middle {n}", "No.") for n in range(50)]
    expected = [
        frequent[0],
        *(join_lines(f"head {n}", f"tail {n}") for n in range(1, 51)),
        *rare,
    ]
    assert (
        deduplicate_and_check_spans(remove_copied_blocks, spark, frequent + rare)
        == expected
    )
