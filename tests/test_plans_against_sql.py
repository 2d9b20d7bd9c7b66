"""Every deterministic plan must return exactly the same rows as its reference SQL query."""

from __future__ import annotations

import pytest

from rowmill.cli import PLANS
from rowmill.plans.sql import render_sql, list_sql_plans
from rowmill.sources.inputs import SCHEMAS
from tests.support import add_input_file, assert_equals_sql, settings

NEW_YORK_CONF = {"spark.sql.session.timeZone": "America/New_York"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        add_input_file(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize("name", list_sql_plans())
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []


def test_sql_comparison_detects_extra_duplicate_row(spark, sample_dir):
    result_df = PLANS["row_counts"](spark, sample_dir)
    with pytest.raises(AssertionError, match="surplus"):
        assert_equals_sql(
            result_df.union(result_df.limit(1)), render_sql("row_counts"), sample_dir
        )
