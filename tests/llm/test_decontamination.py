"""Test benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from rowmill.llm import decontamination
from rowmill.llm.decontamination import (
    remove_hit_spans,
    drop_contaminated,
    mark_contamination,
)
from rowmill.llm.inputs import read_table
from rowmill.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.llm.texts import collect_sorted, numbered
from tests.support import assert_equals_sql, make_df, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    text: str, items: list[tuple[int, str]], ngram_size: int
) -> tuple[int, int, list[str]]:
    words = text.split()
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        for start in range(
            max(len(item_words) - ngram_size, 0) + 1 if item_words else 0
        ):
            ngram = item_words[start : start + ngram_size]
            for position in range(len(words)):
                if words[position : position + len(ngram)] == ngram:
                    hit_positions.update(range(position, position + len(ngram)))
                    item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("max_bytes", [10**6, 120], ids=["one block", "several blocks"])
def test_hits_match_brute_force_search(spark, max_bytes):
    rng = random.Random(5)
    items = [
        (n, " ".join(rng.choices("abcdé", k=rng.choice([0, 3, 4, 9]))))
        for n in range(20)
    ]
    texts = [" ".join(rng.choices("abcdé", k=rng.randrange(40))) for _ in range(200)]
    marked = mark_contamination(
        numbered(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        window_words=4,
        max_broadcast_bytes=max_bytes,
    )
    actual = [(row.n_words, row.n_hit, row.item_ids) for row in collect_sorted(marked)]
    assert actual == [brute_force_contamination(text, items, 4) for text in texts]


def test_flags_contamination_at_five_percent_and_removes_hit_spans(spark):
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, "Ünïque one"), (1, "x y"), (2, None), (3, "?!"), (None, "z")],
    )
    texts = ["😀 Ünïque_ONE!" + " w" * 37, "x y" + " w" * 39, "ünïque one", "z", None]
    marked = mark_contamination(numbered(spark, texts), items)
    assert [row[2:] for row in collect_sorted(marked)] == [
        (40, 2, [(2, 12)], ["1"], True),
        (41, 2, [(0, 3)], ["1"], False),
        (2, 0, [], [], False),
        (1, 1, [(0, 1)], [], True),
        (0, 0, [], [], False),
    ]
    assert [row.doc_id for row in collect_sorted(drop_contaminated(marked))] == [
        1,
        2,
        4,
    ]
    expected = ["😀 !" + " w" * 37, " w" * 39, "ünïque one", "", None]
    assert [row.text for row in collect_sorted(remove_hit_spans(marked))] == expected


def test_empty_benchmark_produces_no_hits(spark):
    marked = mark_contamination(
        numbered(spark, ["some words"]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert marked.first()[2:] == (2, 0, [], [], False)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def constant_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
        return np.zeros(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_hashes)
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    index = decontamination._NgramIndex(items, 2)
    (hits,) = index.scan(pa.array(["x c d y"]), pa.nulls(1)).to_pylist()
    assert (hits["item_ids"], hits["word_spans"]) == (["2"], [{"start": 1, "end": 3}])


def test_sample_documents_are_scanned_without_shuffle(spark, sample_dir):
    tables = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    assert "Exchange" not in get_physical_plan(mark_contamination(*tables))


def test_contamination_report_matches_reference_sql(spark, sample_dir):
    result = benchmark_contamination(spark, sample_dir)
    assert_equals_sql(result, BENCHMARK_CONTAMINATION_SQL, sample_dir)
