"""Groups of near duplicates, against the comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowmill.llm import near_duplicates
from rowmill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from rowmill.llm.order_minhash import OrderMinHash
from rowmill.llm.support.frames import with_group_aggregates
from rowmill.llm.support.pairs import connected_components
from rowmill.llm.support.scratch import ScratchTables
from tests.llm.test_alignment import lcs_length
from tests.llm.texts import (
    apply_random_edits,
    collect_sorted,
    numbered,
    generate_sentence,
)
from tests.support import to_multiset, make_df, max_task_row_fraction, settings


def components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for source, target in edges:
        low, high = sorted((labels[source], labels[target]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_class_ids(texts: list[str]) -> list[int]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        [hash(tuple(words[n : n + 5])) for n in range(len(words) - 4)]
        for words in tokenized
    ]

    def are_near_duplicates(left: list, right: list) -> bool:
        min_overlap = 4 * (len(left) + len(right)) / 9
        return (
            len(set(left) & set(right)) >= min_overlap
            and lcs_length(left, right) >= min_overlap
        )

    pairs = combinations(range(len(texts)), 2)
    return components(
        len(texts),
        [(a, b) for a, b in pairs if are_near_duplicates(shingles[a], shingles[b])],
    )


def compute_class_ids(spark, texts, *minhash) -> list[int]:
    grouped_df = group_near_duplicates(numbered(spark, texts), *minhash)
    return [row.class_id for row in collect_sorted(grouped_df)]


class SingleBucketMinHash(OrderMinHash):
    """Makes every pair a candidate, so most matches must be found between non-pivot documents."""

    def sketches(self, words: np.ndarray) -> np.ndarray:
        return np.zeros(1, np.uint64)


@pytest.mark.parametrize(
    "minhash", [OrderMinHash(), SingleBucketMinHash()], ids=["sketches", "one bucket"]
)
def test_grouping_of_edited_texts_matches_brute_force(spark, minhash):
    rng = random.Random(1)
    texts = [generate_sentence(n, 40 + 15 * n) for n in range(8)]
    for n in range(170):
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(5), n))
    rng.shuffle(texts)
    expected = brute_force_class_ids(texts)
    assert 20 < len(set(expected)) < 120
    assert compute_class_ids(spark, texts, minhash) == expected


def test_grouping_respects_order_repetition_and_short_texts_but_ignores_case_and_whitespace(
    spark,
):
    first = generate_sentence("first", 200)
    second = generate_sentence("second", 200)
    texts = [
        *[f"{first} {second}", f"{second} {first}", f"{first.upper()}\n\t{second} "],
        *["la " * 100, "la " * 104, "la " * 50],
        *["two words", "Two  words", "two others"],
        *[None, "", " \n"],
    ]
    assert compute_class_ids(spark, texts) == [0, 1, 0, 3, 3, 5, 6, 6, 8, 9, 9, 9]


def test_large_groups_need_few_alignments_per_document(spark, monkeypatch):
    original = generate_sentence("original", 150)
    template = generate_sentence("template", 120)
    pair_counts = []
    edited_copies = [apply_random_edits(original, 1, n) for n in range(600)]
    templated_texts = [f"{template} {generate_sentence(n, 30)}" for n in range(600)]
    original_verify = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    texts = [*[original] * 600, *edited_copies, *templated_texts]
    deduplicated_df = drop_near_duplicates(numbered(spark, texts))
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == [
        0,
        *range(1200, 1800),
    ]
    assert sum(pair_counts) < 4 * 1200


def test_sketch_collision_rate_matches_expected_probability():
    minhash = OrderMinHash()
    rng = np.random.default_rng(0)
    collision_rates = []
    for _ in range(300):
        words = rng.integers(2**32, size=1004, dtype=np.uint32)
        collision_rates.append(
            np.mean(minhash.sketches(words[:904]) == minhash.sketches(words[100:]))
        )
    assert min(collision_rates) > 0
    assert np.mean(collision_rates) == pytest.approx(0.8**3, abs=0.03)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(99)] + [(199, n) for n in range(100, 200)]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    with ScratchTables(spark, "components") as scratch:
        actual = connected_components(
            make_df(spark, "doc int, partner int", edges), scratch
        ).collect()
    roots = components(500, edges)
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]


def test_group_aggregates_spread_skewed_key_across_tasks(spark):
    skewed_df = spark.range(9000).withColumn("key", F.greatest("id", F.lit(4499)))
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_aqe_or_broadcast):
        result_df = with_group_aggregates(
            skewed_df, ["key"], [F.count("*").alias("n")], salt_by=["id"]
        )
        assert to_multiset(result_df, "n") == {(4500,): 4500, (1,): 4500}
        assert max_task_row_fraction(result_df) < 0.25
