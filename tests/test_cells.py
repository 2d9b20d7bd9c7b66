"""Tests for building untyped rows from arrays, JSON and typed tables.

All strings are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import math
import random
import struct
from itertools import product

from pyspark.sql import functions as F

from rowmill.functions.cells import zip_to_map, truncate_for_preview
from tests.support import evaluate


def test_zip_to_map_matches_python_dict_for_all_short_lists(spark):
    def generate_lists(elements):
        return [list(items) for n in range(4) for items in product(elements, repeat=n)]

    rows = list(
        product(generate_lists(["a", "A", "", None]), generate_lists(["x", "y", None]))
    )
    map_col = zip_to_map(F.col("names"), F.col("texts"))
    expected = [
        list(
            {name: text for name, text in zip(names, texts) if name is not None}.items()
        )
        for names, texts in rows
    ]
    assert (
        evaluate(spark, "names array<string>, texts array<string>", rows, map_col)
        == expected
    )


def test_preview_truncates_by_code_points(spark):
    expected = {
        None: "null",
        "": "",
        "🧮" * 20: "🧮" * 20,
        "🧮" * 21: "🧮" * 17 + "...",
    }
    previews = evaluate(
        spark,
        "text string",
        [(t,) for t in expected],
        truncate_for_preview(F.col("text"), 20),
    )
    assert previews == list(expected.values())
