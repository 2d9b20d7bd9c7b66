"""Synthetic text generators and DataFrame helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Two synthetic languages, each defined as (syllables used to build words, common words).
LANGUAGES = {
    "ka": ("ka ki ku ro ri ta to mu ne sha".split(), "ka no to wa ni".split()),
    "zö": ("zö bl ich sch ß eng ül st pf wer".split(), "zö der ül im es".split()),
}


def generate_sentence(seed: object, n_words: int, lang: str = "ka") -> str:
    """Generate a sentence in a synthetic language, deterministically for a given seed."""
    rng, (syllables, common_words) = random.Random(str(seed)), LANGUAGES[lang]
    words = (
        (
            rng.choice(common_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(n_words)
    )
    return " ".join(words) + "."


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        index, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + n_deleted] = [f"edit{rng.randrange(10**6)}"] * n_inserted
    return " ".join(words)


def numbered(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def collect_sorted(df: DataFrame) -> list[Row]:
    return df.orderBy(df.columns[0]).collect()
