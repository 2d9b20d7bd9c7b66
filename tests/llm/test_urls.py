"""Tests for URL rules and trust/distrust propagation. All hosts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowmill.llm.link_graph import compute_host_reputation
from rowmill.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_host_edges,
    classify_urls,
    find_seed_hosts,
)
from tests.support import to_multiset, make_df, settings

EDGES = "source string, target string, weight int"
SEEDS = "host string, trusted boolean"
REPUTATION_SCHEMA = "host string, trust double, distrust double, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(BLOCK, "bad.test"),
]


def test_applies_longest_matching_rule_and_falls_back_to_host_reputation(spark):
    expected = {
        "HTTP://M.Example.ORG/en/12?a#b": (
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "x://notexample.org/en/1": ("notexample.org", "/en/1", "org/", ALLOW),
        "x://example.org/EN/1/://a\nb": ("example.org", "/EN/1/://a\nb", "org/", ALLOW),
        "x://example.org?/en/1": ("example.org", "", None, BLOCK),
        "x://Ä.org:80/": ("Ä.org:80", "/", None, ALLOW),
        "example.org/en/1": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = make_df(spark, "url string", [(url,) for url in expected] * 2)
    pages = pages.withColumns(
        {"HOST": F.lit(1), "blocked": F.lit("kept"), "_work0": F.lit(2)}
    )
    reputation_df = make_df(spark, REPUTATION_SCHEMA, [("example.org", 0.0, 1.0, True)])
    classified_df = classify_urls(pages, RULES, reputation_df)
    actual = to_multiset(
        classified_df, "url", "host", "path", "rule", "verdict", "blocked", "_work0"
    )
    assert actual == {
        (url, *outcome, "kept", 2): 2 for url, outcome in expected.items()
    }


def test_edge_weights_count_pages_linking_to_another_host(spark):
    html = """<A class=x HREF="https://B.test/a"> <a href='//b.test'> <a href=http://c.test?q>
        <a href="/own"> <a href="http://a.test/"> <img src="http://d.test"> <a href="mailto:e">"""
    pages = [
        ("http://a.test/1", html),
        ("http://a.test/2", html),
        (None, html),
        ("x://y", None),
    ]
    edges_df = build_host_edges(make_df(spark, "url string, html string", pages))
    assert sorted(edges_df.collect()) == [
        ("a.test", "b.test", 2),
        ("a.test", "c.test", 2),
    ]


def test_seeds_come_from_host_level_rules_and_whole_word_matches(spark):
    hosts = ["a.org", "free-pills.org", "m.bad.test", "spills.test"]
    pages = make_df(spark, "url string", [(f"http://{host}/en/1",) for host in hosts])
    seeds_df = find_seed_hosts(pages, RULES, ["pills"])
    assert dict(seeds_df.collect()) == {
        "a.org": True,
        "free-pills.org": False,
        "m.bad.test": False,
    }


def compute_propagation_errors(
    spark, edges: list[tuple], n_hosts: int, **options
) -> np.ndarray:
    """Return L1 errors against the exact solution for trust (seeds 0, 1) and distrust (seed 2)."""
    weights = np.zeros((n_hosts, n_hosts))
    for source, target, weight in edges:
        weights[source, target] += weight * (source != target)

    def solve_pagerank(weights: np.ndarray, seeds: list[int]) -> np.ndarray:
        restart_probs = np.isin(np.arange(n_hosts), seeds) * 0.15 / len(seeds)
        transition_matrix = weights / np.maximum(weights.sum(1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(n_hosts) - 0.85 * transition_matrix.T, restart_probs
        )

    edges_df = make_df(
        spark, EDGES, [(str(source), str(target), n) for source, target, n in edges]
    )
    seeds_df = make_df(spark, SEEDS, [("0", True), ("1", True), ("2", False)])
    actual = np.zeros((2, n_hosts))
    for row in compute_host_reputation(edges_df, seeds_df, **options).collect():
        actual[:, int(row.host)] = row.trust, row.distrust
    return np.abs(
        actual - [solve_pagerank(weights, [0, 1]), solve_pagerank(weights.T, [2])]
    ).sum(axis=1)


def test_scores_match_exact_solution_when_hubs_are_split(spark):
    rng, n_hosts = random.Random(9), 40
    sources = [0] * 100 + rng.choices(range(n_hosts - 3), k=600)
    edges = [(source, rng.randrange(n_hosts), rng.randrange(4)) for source in sources]
    with settings(spark, {"spark.rowmill.sliceRows": 5}):
        assert (
            compute_propagation_errors(spark, edges, n_hosts, tolerance=1e-6).max()
            <= 1e-6
        )


def test_error_is_within_tolerance_on_slowly_converging_ring_graph(spark):
    ring_edges = [(host, (host + 1) % 30, 1) for host in range(30)]
    assert compute_propagation_errors(spark, ring_edges, 30, tolerance=0.1).max() <= 0.1


def test_ignores_non_finite_weights(spark):
    weights = {"b": 2.0, "c": float("nan"), "d": float("inf")}
    edges_df = make_df(
        spark,
        EDGES.replace("int", "double"),
        [("a", *link) for link in weights.items()],
    )
    reputation_df = compute_host_reputation(
        edges_df, make_df(spark, SEEDS, [("a", True)])
    )
    assert dict(reputation_df["host", "trust"].collect()) == pytest.approx(
        {"a": 0.15, "b": 0.15 * 0.85}
    )


def test_blocking_propagates_to_link_sources_but_not_link_targets(spark):
    links = [
        "good news",
        "news spam",
        "feeder farm",
        "farm spam",
        "farm spam",
        "spam victim",
    ]
    edges = [(*link.split(), 1) for link in links] + [
        (None, "spam", 1),
        ("odd", "spam", None),
    ]
    seeds = [
        ("good", True),
        ("spam", False),
        ("spam", True),
        (None, False),
        ("odd", None),
    ]
    reputation_df = compute_host_reputation(
        make_df(spark, EDGES, edges), make_df(spark, SEEDS, seeds)
    )
    assert {row.host for row in reputation_df.collect() if row.blocked} == {
        "spam",
        "farm",
        "feeder",
    }


def test_empty_input_returns_empty_output(spark):
    pages = make_df(spark, "url string, html string", [])
    reputation_df = compute_host_reputation(
        build_host_edges(pages), find_seed_hosts(pages, [])
    )
    assert classify_urls(pages, [], reputation_df).collect() == []
