"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rowmill.llm.inputs import COLUMNS
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    LANGUAGES,
    apply_random_edits,
    generate_sentence,
)
from tests.support import make_arrow_table, make_df

CLEAN_DOCUMENTS = [
    (generate_sentence(n, 100, lang), lang) for n in range(10) for lang in LANGUAGES
]
QUESTION = generate_sentence("question", 30)
OWN = generate_sentence("own", 50)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    first_text = CLEAN_DOCUMENTS[0][0]
    dirty_texts = [
        *[f"{first_text}\n{OWN}", None, "1234 5678", first_text],
        *[
            apply_random_edits(first_text, 1, 0),
            f"{generate_sentence('host', 99)} {QUESTION}",
        ],
    ]
    documents = CLEAN_DOCUMENTS + [(text, None) for text in dirty_texts]
    rows = [
        (n, text, lang, None, text and len(text))
        for n, (text, lang) in enumerate(documents)
    ]
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows + rows[:2]), path / "documents.parquet"
    )
    benchmark_table = make_arrow_table("item_id bigint, text string", [(1, QUESTION)])
    pq.write_table(benchmark_table, path / "benchmark.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, data_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    rows = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
    expected_texts = [*(text for text, _ in CLEAN_DOCUMENTS), OWN]
    assert [(row.doc_id, row.n_chars, row.decoded_sha256) for row in rows] == [
        (n, len(text), hashlib.sha256(text.encode()).hexdigest())
        for n, text in enumerate(expected_texts)
    ]
    assert len(list(checkpoint_dir.glob("*/corpus_pipeline/*"))) == 1


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [None, 3, 3]),
        ("line_dedup", [1, 2, 3, 3]),
        ("near_dedup", [1, 3]),
        ("decontamination", [None, 1, 2, 3, 3]),
        ("tokenization", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, data_dir, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, None), (2, ""), (3, OWN), (3, OWN), (None, OWN)]
    )
    colliding_columns = dict.fromkeys(
        ["score", "n_removed_chars", "contaminated", "token_ids"], F.lit("x")
    )
    result_df = stage(spark, docs.withColumns(colliding_columns), data_dir)
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == kept_ids
    assert (result_df.dtypes == docs.select(*COLUMNS["documents"]).dtypes) == (
        name != "tokenization"
    )
    assert stage(spark, docs.limit(0), data_dir).collect() == []
