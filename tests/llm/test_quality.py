"""Tests for quality metrics against a Python reference, and for filter decisions against labels."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from rowmill.llm import quality
from rowmill.llm.inputs import read_table
from rowmill.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    learn_references,
)
from rowmill.llm.queries import document_quality
from tests.llm.texts import LANGUAGES, collect_sorted, numbered, generate_sentence
from tests.support import evaluate, make_df, get_physical_plan

# Synthetic vocabulary for the tests.
RARE_WORDS = ["".join(letters) for letters in product("klmnopqrst", repeat=4)]


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def top_word_frequencies(texts: list[str | None], top_n: int) -> dict[str, float]:
    counts = Counter(word for text in texts for word in (text or "").split())
    ranked_words = sorted(
        filter(str.isalpha, counts), key=lambda word: (-counts[word], word)
    )
    return {word: counts[word] / counts.total() for word in ranked_words[:top_n]}


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (generate_sentence(n, 200, lang), lang) for n in range(20) for lang in LANGUAGES
    ]
    noisy_rows = [
        (None, "ka"),
        ("$$$ " * 900, "ka"),
        ("too few words", "xx"),
        (generate_sentence(0, 2000), None),
    ]
    return learn_references(
        make_df(spark, "text string, lang string", rows + noisy_rows), n_common_words=5
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(6)
    eight_words = "a b c d e f g h "
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        " \r\n",
        "\x0b",
        "É😀\xa0#|",
        "\x1c\t",
        "<3 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        eight_words * 2,
        generate_sentence(1, 19),
        generate_sentence(1, 20),
    ]
    texts += [
        f"{eight_words}i {generate_sentence(2, n)} {eight_words}i" for n in (41, 42)
    ]
    rows = collect_sorted(evaluate_quality(numbered(spark, texts), []))
    assert [row[2:8] for row in rows] == [
        reference_quality_metrics(text or "") for text in texts
    ]
    assert all(
        row.kept != row.base_failed and row.char_distance is None for row in rows
    )


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(probs) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.5, 0.5], [0.5, 0.5]),
        ([0.7, 0.3, 0.0], [0.1, 0.5, 0.4]),
    ]
    expected = [
        math.sqrt(
            entropy((a + b) / 2 for a, b in zip(p, q)) - (entropy(p) + entropy(q)) / 2
        )
        for p, q in pairs
    ]
    distance = jensen_shannon_distance(F.col("p"), F.col("q"))
    actual = evaluate(spark, "p array<double>, q array<double>", pairs, distance)
    assert actual == pytest.approx(expected)


def test_references_contain_common_words_and_are_robust_to_noise(references):
    common_words = {lang: set(words) for lang, (_, words) in LANGUAGES.items()}
    assert {ref.lang: set(ref.word_shares) for ref in references} == common_words
    assert all(sum(ref.char_shares[-2:]) > 0.99 for ref in references)


def test_rare_words_are_filtered_before_shuffle(spark, monkeypatch):
    text = " ".join(RARE_WORDS + ["a", "be", "1", "be,"] * 50)
    docs = make_df(spark, "text string, lang string", [(text, "ka")])
    original_collect = type(docs).collect
    shuffle_row_counts = []

    def collect_and_record_shuffles(df):
        rows = original_collect(df)
        shuffle_row_counts.extend(
            re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(df))
        )
        return rows

    monkeypatch.setattr(type(docs), "collect", collect_and_record_shuffles)
    (reference,) = learn_references(docs, n_common_words=2)
    assert reference.word_shares == top_word_frequencies([text], 2)
    assert 0 < sum(map(float, shuffle_row_counts)) < len(RARE_WORDS) / 2


@pytest.mark.parametrize("n_buckets", [16, 4096])
def test_common_word_frequencies_match_exact_counts(spark, monkeypatch, n_buckets):
    monkeypatch.setattr(quality, "_WORD_BUCKETS", n_buckets)
    numbers = " ".join(map(str, range(100)))
    texts_by_lang = {
        "copies and blanks": [
            generate_sentence(1, 300),
            generate_sentence(1, 300),
            generate_sentence(2, 300),
            None,
            "",
            " \n",
        ],
        "all tied": [" ".join(RARE_WORDS[:40])],
        "flat": [" ".join(RARE_WORDS), "z z"],
        "mostly numbers": [numbers] * 5 + ["b b a c d"],
        "no letters": [numbers],
        "one word": ["é é"],
        "": ["a b b"],
    }
    rows = [(text, lang) for lang, texts in texts_by_lang.items() for text in texts]
    docs = make_df(
        spark, "text string, lang string", [*rows, (None, "no words"), ("a a", None)]
    )
    actual = learn_references(docs, n_common_words=3, min_reference_words=0)
    expected = {
        lang: top_word_frequencies(texts, 3) for lang, texts in texts_by_lang.items()
    }
    assert {ref.lang: ref.word_shares for ref in actual} == expected
    assert learn_references(docs.limit(0)) == []


def test_char_shares_are_medians_across_texts_for_any_label(spark):
    texts = ["aaa1"] * 3 + ["aa11", "a111", "1111", None, ""]
    # The language label is deliberately invalid UTF-8.
    docs = numbered(spark, texts).withColumn("lang", F.lit(b"k\xff").cast("string"))
    (reference,) = learn_references(docs, min_reference_words=1)
    digit_share = statistics.median(
        text.count("1") / len(text) for text in texts if text
    )
    assert reference.char_shares == [0, digit_share, 0, 0, 0, 0, 0, 1 - digit_share]
    (reference,) = learn_references(
        docs.withColumn("text", F.lit("a")), min_reference_words=1
    )
    assert reference.word_shares == {"a": 1}


def test_outlier_texts_are_rejected_unless_too_short_to_evaluate(spark, references):
    clean_text = generate_sentence("clean", 400)
    rare_words = [word for word in clean_text.split() if len(word) > 2]
    expected_kept = {
        clean_text: True,
        generate_sentence("other", 25, "zö"): True,
        clean_text.upper(): False,
        clean_text.replace(" ", " ### "): False,
        " ".join(rare_words): False,
        " ".join(rare_words[:30]): True,
    }
    rows = collect_sorted(
        evaluate_quality(numbered(spark, list(expected_kept)), references)
    )
    assert [row.kept for row in rows] == list(expected_kept.values())
    assert [row.nearest_lang for row in rows[:2]] == ["ka", "zö"]
    assert not any(row.base_failed for row in rows)


def test_quality_plan_has_no_python_udf_or_shuffle(spark, sample_dir, references):
    quality_df = evaluate_quality(
        read_table(spark, sample_dir, "documents"), references
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(quality_df))


def test_quality_filter_accuracy_on_sample_documents(spark, sample_dir):
    quality_df = document_quality(spark, sample_dir)
    rows = quality_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    ).collect()
    label_matches = [
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches) > 0
