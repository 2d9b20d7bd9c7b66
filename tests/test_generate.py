"""Tests for generating rows from a single template and from a table of templates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowmill import Template, numbered_rows
from rowmill.operators.generate import generate_constant_rows, repeat
from rowmill.plans.generation import generate_bounded_rows
from tests.support import (
    add_input_file,
    to_multiset,
    make_df,
    max_task_row_fraction,
    get_physical_plan,
    make_step,
)

TEMPLATE = Template(["label", "qty"], ["String", "Int"], ["crate", "7.9"])


@pytest.mark.parametrize("limit", [-1, 0, 1, 1199, 1200, 1201, 1_000_000])
def test_constant_row_count_matches_limit(spark, limit):
    counts_df = (
        generate_constant_rows(spark, TEMPLATE, limit).groupBy("label", "qty").count()
    )
    assert list(to_multiset(counts_df)) == ([("crate", 7, limit)] if limit > 0 else [])


def test_constant_rows_need_no_runtime_cast_or_shuffle(spark):
    plan = get_physical_plan(generate_constant_rows(spark, TEMPLATE, 10))
    assert "7 AS qty" in plan
    assert "Exchange" not in plan


def test_sum_of_row_limits_can_exceed_32_bits(spark, tmp_path):
    limits = [2**31, 2**31, 5, -9, None]
    add_input_file(
        tmp_path,
        "step_defs",
        [make_step(n, "fed", row_limit=x) for n, x in enumerate(limits)],
    )
    assert generate_bounded_rows(spark, str(tmp_path)).count() == 2**32 + 5


def test_row_numbers_start_at_one(spark):
    assert sorted(to_multiset(numbered_rows(spark, 3))) == [(1,), (2,), (3,)]


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize("spread", [True, False])
def test_repeat_emits_each_row_number_once_per_template(spark, spread):
    counts = [None, -1, 0, 1, 4, 5, 6, 10, 39, 40, 41, 333]
    templates_df = make_df(spark, "n bigint", [(n,) for n in counts])
    repeated_df = repeat(templates_df, F.col("n"), "number", first=10, spread=spread)
    assert to_multiset(repeated_df) == {
        (n, 10 + offset): 1 for n in counts for offset in range(n or 0)
    }


def test_repeat_distributes_skewed_count_across_tasks(spark):
    templates_df = make_df(spark, "n bigint", [(1_000_000,), (3,)])
    assert max_task_row_fraction(repeat(templates_df, F.col("n"), "number")) < 0.2


def test_repeat_memory_does_not_grow_with_count(spark):
    repeated_df = repeat(make_df(spark, "n bigint", [(10**11,)]), F.col("n"), "number")
    assert len(repeated_df.take(3)) == 3
