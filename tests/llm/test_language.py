"""Tests for language identification, evaluated by accuracy on held-out texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowmill.llm.byte_network import ByteNetwork
from rowmill.llm.inputs import read_table
from rowmill.llm.language import identify_language, train_language_model
from rowmill.llm.queries import document_languages
from tests.llm.texts import LANGUAGES, collect_sorted, numbered, generate_sentence
from tests.support import make_df

LABELLED_SCHEMA = "text string, lang string"
ROWS = [(generate_sentence(n, 60, lang), lang) for n in range(40) for lang in LANGUAGES]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(None, "xx"), ("123", "yy"), ("unlabelled", None)]
    return train_language_model(
        make_df(spark, LABELLED_SCHEMA, ROWS + unusable_rows), n_steps=200
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.95


def test_prediction_uses_entire_text(spark, model):
    texts = [
        generate_sentence("new", 9, "zö").upper(),
        f"{generate_sentence(1, 1000)} {generate_sentence(2, 3000, 'zö')}",
    ]
    short, mixed = collect_sorted(identify_language(numbered(spark, texts), model))
    assert model.languages == tuple(LANGUAGES)
    assert short.lang_pred == mixed.lang_pred == "zö"
    assert short.score > 0.9 > mixed.score > 0.7


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_sorted(
        identify_language(numbered(spark, [None, "", "12 … 😀", "字"]), model)
    )
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3].lang_pred in LANGUAGES


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), (ROWS[:1], ("ka", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    assert identify_language(numbered(spark, ["text"]), model).first()[-2:] == expected


def test_training_is_independent_of_row_order(spark):
    train_df = make_df(spark, LABELLED_SCHEMA, ROWS)
    weights, reordered_weights = (
        train_language_model(df, max_documents=20, n_steps=20).network.weights
        for df in (train_df, train_df.orderBy(F.desc("text")).repartition(5))
    )
    assert np.array_equal(weights, reordered_weights)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 3), 4, rng)
    windows = rng.integers(256, size=(5, 6))
    labels = rng.integers(3, size=6)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        param.flat[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[max_index], rel=0.05
        )
        param.flat[max_index] -= 1e-3
