"""Tests for the as-of join of polls to their step's latest row: edge cases and skew handling."""

from __future__ import annotations

from collections import Counter
from unittest import mock

import pytest

from rowmill.operators import polling
from rowmill.operators.polling import get_latest_rows_per_poll
from rowmill.plans.ticks import poll_latest_row
from tests.support import (
    noon_plus,
    to_multiset,
    get_final_adaptive_plan,
    make_df,
    max_task_row_fraction,
    settings,
)


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_polls_and_rows_are_sorted_in_single_window(spark, sample_dir):
    plan = get_final_adaptive_plan(poll_latest_row(spark, sample_dir))
    assert plan.count("Window") == 1
    # One scan each for the polls, the row IDs and timestamps, and the row cells.
    assert plan.count("Scan parquet") == 3


def test_row_matching_few_polls_is_not_replicated(spark):
    polls_df = make_df(spark, "polls", [(n, 1, noon_plus(n), None) for n in range(50)])
    raw_df = make_df(spark, "raw_rows", [(7, 1, noon_plus(0), {"qty": "1"})])
    with mock.patch.object(polling, "lookup", wraps=polling.lookup) as lookup_spy:
        assert to_multiset(
            get_latest_rows_per_poll(polls_df, raw_df), "raw_id", "cell_values"
        ) == {(7, ("1",)): 50}
    assert [len(row.salts) for row in lookup_spy.call_args.args[1].collect()] == [1]


@pytest.mark.parametrize(("step_id", "answer"), [(1, (7, ("1",))), (2, (None, None))])
def test_skewed_matched_or_unmatched_polls_are_spread_across_tasks(
    spark, step_id, answer
):
    polls_df = make_df(
        spark, "polls", [(n, step_id, noon_plus(n), None) for n in range(16_000)]
    )
    raw_df = make_df(spark, "raw_rows", [(7, 1, noon_plus(0), {"qty": "1"})])
    conf = {
        "spark.rowmill.sliceRows": 500,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, conf):
        result_df = get_latest_rows_per_poll(polls_df, raw_df)
        assert to_multiset(result_df, "raw_id", "cell_values") == {answer: 16_000}
        assert max_task_row_fraction(result_df) < 0.3


def test_handles_nulls_duplicates_and_empty_arrays(spark):
    rows = [(1, 1, noon_plus(0), {"b": "2", "a": None})] * 2
    rows += [
        (None, 1, noon_plus(1), {"a": "x"}),
        (2, 1, noon_plus(5), None),
        (3, None, None, {"a": "3"}),
    ]
    polls = [(1, 1, noon_plus(2), None)] * 2
    polls += [
        (1, 1, noon_plus(5), None),
        (None, 1, noon_plus(0), ["b", None, "c"]),
        (2, 1, noon_plus(0), []),
    ]
    polls += [
        (3, 1, None, ["a"]),
        (4, None, noon_plus(0), ["a"]),
        (5, 9, noon_plus(0), ["a"]),
    ]
    result_df = get_latest_rows_per_poll(
        make_df(spark, "polls", polls), make_df(spark, "raw_rows", rows)
    )
    assert to_multiset(result_df) == Counter(
        [
            (1, 1, 1, ("a", "b"), (None, "2")),
            (1, 1, 2, (), ()),
            (None, 1, 1, ("b", None, "c"), ("2", None, None)),
            (2, 1, 1, (), ()),
            (3, 1, None, None, None),
            (4, None, 3, ("a",), ("3",)),
            (5, 9, None, None, None),
        ]
    )
