"""Tests for every operator on nulls, duplicates, long or corrupt texts and column name collisions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm.copied_blocks import remove_copied_blocks
from rowmill.llm.decontamination import mark_contamination
from rowmill.llm.inputs import read_tokenizer
from rowmill.llm.language import identify_language, train_language_model
from rowmill.llm.near_duplicates import group_near_duplicates
from rowmill.llm.quality import evaluate_quality, learn_references
from rowmill.llm.repeated_passages import remove_repeated_passages
from rowmill.llm.tokens import encode_and_decode
from tests.llm.texts import DOCUMENTS_SCHEMA, apply_random_edits, generate_sentence
from tests.support import make_df

SHORT = generate_sentence("short", 40)
OTHER = generate_sentence("other", 40)
LONG = generate_sentence("long", 150_000)
# The last column (n_chars) holds a row index that is used to sort the results.
ROWS = [
    (1, SHORT, "ka", "web", 0),
    (1, SHORT, "ka", "web", 0),
    (1, OTHER, None, None, 1),
    (None, SHORT, "ka", None, 2),
    (2, None, "ka", "web", 3),
    (3, "", None, "web", 4),
    (4, LONG, "ka", "web", 5),
    (5, apply_random_edits(LONG, 200, 0), "ka", "web", 6),
]
INTERNAL_COLUMN_NAMES = "doc rank first content source_id salt _salt _work0 _WORK1 word n pos col a.b".split()


def decontaminated(docs: DataFrame) -> DataFrame:
    benchmark_df = make_df(docs.sparkSession, "item_id int, text string", [(1, OTHER)])
    return mark_contamination(docs, benchmark_df)


# Maps each name to (operator, output column to check, expected value for each row).
OPERATORS = {
    "near duplicates": (group_near_duplicates, "class_id", [1, 1, 1, 1, 2, 2, 4, 4]),
    "passages": (
        remove_repeated_passages,
        "n_removed_chars",
        [0, 0, 0, len(SHORT), 0, 0, 0, 0],
    ),
    "blocks": (
        remove_copied_blocks,
        "n_removed_chars",
        [0, 0, 0, len(SHORT), 0, 0, 0, 0],
    ),
    "benchmark": (decontaminated, "n_hit", [0, 0, 39, 0, 0, 0, 0, 0]),
    "quality": (
        lambda docs: evaluate_quality(docs, learn_references(docs)),
        "kept",
        [True] * 4 + [False] * 2 + [True] * 2,
    ),
    "language": (
        lambda docs: identify_language(docs, train_language_model(docs)),
        "lang_pred",
        ["ka"] * 4 + ["und"] * 2 + ["ka"] * 2,
    ),
    "tokens": (
        lambda docs: encode_and_decode(docs, read_tokenizer()).withColumn(
            "n_tokens", F.col("n_tokens") > 0
        ),
        "n_tokens",
        [True] * 4 + [False] * 2 + [True] * 2,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_and_preserves_other_columns(spark, name):
    operator, column, expected = OPERATORS[name]
    extra_columns = (
        F.lit("mine").alias(col_name)
        for col_name in [*INTERNAL_COLUMN_NAMES, column.upper()]
    )
    # Simulate corrupt text by replacing each full stop with an invalid UTF-8 byte.
    corrupted_text = F.replace("text", F.lit("."), F.lit(b"\xff").cast("string"))
    docs = make_df(spark, DOCUMENTS_SCHEMA, ROWS).withColumn("text", corrupted_text)
    rows = operator(docs.select("*", *extra_columns)).drop("text").collect()
    assert [
        row[column] for row in sorted(rows, key=lambda row: row.n_chars)
    ] == expected
    assert {row[col_name] for row in rows for col_name in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, column, _ = OPERATORS[name]
    assert operator(make_df(spark, DOCUMENTS_SCHEMA, [])).select(column).collect() == []
