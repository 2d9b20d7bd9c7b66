"""Extract article text from HTML by maximum subsequence segmentation (Pasternack and Roth 2009).

Words have positive scores and tags have negative scores, so the highest-scoring token span is the
region with dense text and little markup.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.llm import markup
from rowmill.llm.support.batches import apply_row_udf
from rowmill.llm.support.frames import hash_fraction, text_or_empty, with_struct_fields

Weights = Mapping[str, float]

_BLOCK_BREAK = "\n\n"
_LEAST_WEIGHT, _GREATEST_PENALTY = 0.001, 6.0

# Prior pseudocounts for each token kind, as (inside article, outside article).
# These determine the weight of any kind missing from the labelled pages.
_WORD_PRIORS = {
    markup.MARKED_TEXT: (100, 1),
    markup.PLAIN_TEXT: (100, 10),
    markup.SIDE_TEXT: (1, 1000),
    markup.LINK_TEXT: (1, 1000),
}
_TAG_PRIORS = {
    **dict.fromkeys(markup.TEXT_TAGS, (10, 11)),
    **dict.fromkeys(markup.LAYOUT_TAGS, (1, 20)),
    markup.INLINE_TAG: (10, 11),
    markup.FURNITURE: (10, 20),
}
_COUNTS = pa.list_(
    pa.struct({"kind": pa.string(), "inside": pa.int64(), "outside": pa.int64()})
)


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _count_tokens(html: str, label: str | None) -> list[tuple[str, int, int]]:
    """Count words and tags by kind, inside and outside the page's labelled article."""
    tokens = markup.tokenize_page(html)
    if label is None:
        article_indices = [
            i for i, token in enumerate(tokens) if token.kind == markup.MARKED_TEXT
        ]
    else:
        blocks = {" ".join(block.split()) for block in label.split(_BLOCK_BREAK)}
        article_indices = [
            i for i, token in enumerate(tokens) if token.text and token.text in blocks
        ]
    inside, outside = Counter(), Counter()
    for i, token in enumerate(tokens if article_indices else ()):
        (inside if article_indices[0] <= i <= article_indices[-1] else outside)[
            token.kind
        ] += (token.n_words or 1)
    return [(kind, inside[kind], outside[kind]) for kind in inside | outside]


def _compute_weight(kind: str, inside: int, outside: int) -> float:
    prior_inside, prior_outside = (_WORD_PRIORS | _TAG_PRIORS)[kind]
    inside = inside + prior_inside
    outside = outside + prior_outside
    if kind in _WORD_PRIORS:
        return max(inside / (inside + outside), _LEAST_WEIGHT)
    return -min(max(math.log(outside / inside), _LEAST_WEIGHT), _GREATEST_PENALTY)


def learn_weights(
    pages: DataFrame, *, label_column: str | None = None, max_pages: int = 2000
) -> Weights:
    """Learn a weight for each token kind from the `html` of at most `max_pages` sampled rows.

    `label_column` contains each page's ground-truth main text, with blocks separated by blank lines.
    If it is null or omitted, the content marked up as the article is used as the label. Pages with
    neither are ignored. If no page has a label, the weights come from the priors alone.

    A word's weight is the probability that its kind occurs inside the article. A tag's penalty is
    the log odds that it occurs outside, so `<p>` has almost no penalty while `<div>` may offset
    several words.
    """
    label = F.col(label_column) if label_column else F.lit(None)
    training_pages = pages.select(
        text_or_empty("html").alias("html"), label.cast("string").alias("label")
    )
    counts = apply_row_udf(_count_tokens, _COUNTS, F.col("html"), F.col("label"))
    sample = (
        training_pages.withColumn("draw", hash_fraction("html", "label"))
        .filter(F.col("draw") * training_pages.count() < max_pages)
        .select("draw", counts.alias("counts"))
        .distinct()
        .orderBy("draw")
        .limit(max_pages)
    )
    totals = sample.select(F.inline("counts")).groupBy("kind").sum("inside", "outside")
    counts_by_kind = {
        kind: (inside, outside) for kind, inside, outside in totals.collect()
    }
    return {
        kind: _compute_weight(kind, *counts_by_kind.get(kind, (0, 0)))
        for kind in _WORD_PRIORS | _TAG_PRIORS
    }


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text blocks in the page's highest-scoring token span, joined by blank lines."""
    tokens = markup.tokenize_page(html)
    region = find_max_subarray(
        weights[kind] * (n_words or 1) for kind, _, n_words in tokens
    )
    return _BLOCK_BREAK.join(token.text for token in tokens[region] if token.text)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a `text` column with the article extracted from each full `html` page, without a shuffle.

    Boilerplate is excluded even inside the article. Null, empty and boilerplate-only pages produce
    an empty string. If several spans have the same score, the first is used.
    """
    text = apply_row_udf(
        lambda html: extract_page_text(html, weights),
        pa.string(),
        text_or_empty("html"),
    )
    return with_struct_fields(pages, F.struct(text.alias("text")))
