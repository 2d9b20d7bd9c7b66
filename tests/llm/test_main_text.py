"""Tests for main text extraction from web pages. All pages are synthetic."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowmill.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    learn_weights,
    extract_page_text,
)
from tests.llm.texts import generate_sentence
from tests.support import to_multiset, make_df

PAGES_SCHEMA = "html string, label string"
MENU = "<ul>" + "<li><a href='/x'>Some section</a>" * 9 + "</ul>"
NOISE = generate_sentence("noise", 80)
SHORT_NOISE = generate_sentence("short", 4)

LAYOUTS = {
    "semantic": f"""<html><head><title>{NOISE}</title><style>p{{{{}}}}</style></head><body>
        <header><h1>Site</h1></header><nav>{MENU}</nav><div>{NOISE}</div><main><article>{{}}
        <section id="comments"><article><p>{NOISE}</article></section></article></main>
        <aside>{NOISE}</aside><footer>{NOISE}""",
    "classes": f"""<body class="sidebar"><div class="cookieNotice">{NOISE}</div>
        <div class="page has-sidebar"><div>{{}}</div><div id=sidebar2><p>{NOISE}</div></div>
        <ol class="comment-list"><li>{NOISE}</ol><form><label>{NOISE}</label></form>""",
    "no hints": f"""<div><div>{MENU}</div></div><div><div>{{}}</div></div>
        <div>{MENU}</div><div><div>{SHORT_NOISE}</div></div>""",
    "teasers": f"<article>{NOISE}</article><article>{{}}<article>{NOISE}</article></article>",
    "named content": f"<table><tr><td>{NOISE}<td class='story-body'>{{}}<td>{SHORT_NOISE}</table>",
    "wrapped in a form": f"<form><div>{MENU}</div><div>{{}}</div></form>",
}


def article(seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic article and its expected extracted text."""
    first = generate_sentence(seed, 30)
    second = generate_sentence(-seed, 5)
    html = f"""<h1>Fish &amp; chips</h1><p>{first}<div class="ad"><div>{NOISE}</div></div>
        <P title="a > b">Un<b>broken</b>   <a href="/">link</a><br>&lt;b&gt; 1 < 2&#x21;</P>
        <script>var end = "</p></article>";</script><!-- <p>{NOISE} --><p hidden>{NOISE}
        <ul><li>one<li>two</ul><p>{second}<br> <br>End."""
    blocks = [
        "Fish & chips",
        first,
        "Unbroken link <b> 1 < 2!",
        "one",
        "two",
        second,
        "End.",
    ]
    return html, "\n\n".join(blocks)


@pytest.fixture(scope="module")
def weights(spark):
    semantic_pages = [
        (LAYOUTS["semantic"].format(article(n)[0]), None) for n in range(30)
    ]
    return learn_weights(make_df(spark, PAGES_SCHEMA, [*semantic_pages, (None, None)]))


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_unseen_pages(weights, layout):
    html, expected = article(99)
    assert extract_page_text(LAYOUTS[layout].format(html), weights) == expected


def test_learns_article_tags_from_labels(spark):
    def make_page(seed: int) -> tuple[str, str]:
        body = generate_sentence(seed, 20)
        return (
            f"<td>Edited by us</td><td><div>{body}</div><div>End.</div></td>",
            f"{body}\n\nEnd.",
        )

    train_df, (html, expected) = make_df(
        spark, PAGES_SCHEMA, list(map(make_page, range(200)))
    ), make_page(-1)
    assert extract_page_text(html, learn_weights(train_df)) != expected
    assert (
        extract_page_text(
            html, learn_weights(train_df, label_column="label", max_pages=150)
        )
        == expected
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", '<p x="', "<div>", "</b>", "<script>", "<p><b>"]
)
def test_malformed_html_is_parsed_in_linear_time(weights, piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000, weights)
    assert time.process_time() - start_time < 10


def test_overlong_character_references_are_replaced(weights):
    assert (
        extract_page_text(f"&#{'9' * 5000}; &#{'0' * 5000}65;", weights) == "\ufffd A"
    )


def test_extracts_text_from_edge_case_pages(spark, weights):
    long_text = "word " * 300_000
    expected = {
        None: "",
        "": "",
        "<nav>menu": "",
        "bare  text": "bare text",
        f"<p>{long_text}": long_text[:-1],
    }
    pages = make_df(spark, "html string", [(html,) for html in expected] * 2)
    pages = pages.withColumn("TEXT", F.lit(1))
    assert to_multiset(extract_main_text(pages, weights)) == dict.fromkeys(
        expected.items(), 2
    )
    assert (
        extract_main_text(pages.limit(0), learn_weights(pages.limit(0))).collect() == []
    )
