"""Tests for registering step rows as named, typed temporary views."""

from __future__ import annotations

from datetime import date

import pytest

from rowmill import Schema
from rowmill.operators.clock import ticks_from_setup
from rowmill.operators.views import describe_views, open_views
from rowmill.plans.views import step_sql, step_typed_views, step_view_sql
from rowmill.sources.inputs import read_input
from tests.support import (
    NOON,
    add_input_file,
    to_multiset,
    make_df,
    get_physical_plan,
    make_step,
)

EDGE_CASE_COLUMNS = {
    "column_names": ["owner's.tag", "qty", None, "Qty", "odd`name", "qty"],
    "column_types": ["Char(3)", "String", "Int", "Boolean", "Date", "Byte"],
}
STEPS = [
    make_step(1, "fed", step_name="Stock levels", **EDGE_CASE_COLUMNS),
    make_step(2, "continuous", step_name="stock-levels"),
    make_step(3, "bounded", step_name=""),
    make_step(4, "bounded", column_types=["array<int>"]),
    make_step(5, "bounded", step_name="STOCK LEVELS", flow_id=2),
]
FIRST_CELLS = {
    "owner's.tag": "longer",
    "qty": " 7.9",
    "Qty": "y",
    "odd`name": "2025-6",
    "x": "1",
}
RAW_ROWS = [
    *[(1, 1, NOON, FIRST_CELLS)] * 2,
    (2, 1, NOON, {"qty": "128"}),
    (3, 2, NOON, {"now": "then", "before": "null", "qty": "5"}),
    *[(4, 4, NOON, None)] * 4,
    (5, 99, NOON, {}),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("views")
    add_input_file(path, "step_defs", STEPS)
    add_input_file(path, "raw_rows", RAW_ROWS)
    return str(path)


def test_describe_views_lists_view_names_and_rejection_reasons(spark, data_dir):
    views_df = describe_views(read_input(spark, data_dir, "step_defs"))
    assert sorted(views_df["step_id", "view_name", "refusal"].collect()) == [
        (1, "Stock_levels", None),
        (2, "stock_levels_2", None),
        (3, "_3", None),
        (4, "Step_4", "unsupported_type"),
        (5, "STOCK_LEVELS", None),
    ]


def test_rows_of_all_valid_steps_are_cast_to_declared_types(spark, data_dir):
    cells_df = step_typed_views(spark, data_dir)
    assert to_multiset(cells_df, "view_name") == {
        ("Stock_levels",): 3 * 4,
        ("stock_levels_2",): 4,
    }
    assert to_multiset(
        cells_df.filter("column_name = 'qty'"), "raw_id", "position", "long_value"
    ) == {
        (1, 2, 7): 2,
        (2, 2, None): 1,
        (3, 4, 5): 1,
    }


def test_fallback_name_does_not_collide_with_existing_view(spark):
    names = {1: "Load", 2: "load", 3: "load 2"}
    steps_df = make_df(
        spark,
        "step_defs",
        [make_step(n, "fed", step_name=name) for n, name in names.items()],
    )
    raw_df = make_df(spark, "raw_rows", [(n, n, NOON, {"qty": str(n)}) for n in names])
    view_names = open_views(raw_df, steps_df, [1, 3]) | open_views(
        raw_df, steps_df, [2]
    )
    assert view_names == {1: "Load", 2: "load#2", 3: "load_2"}
    for step_id, name in view_names.items():
        assert spark.sql(f"SELECT qty FROM `{name}`").collect() == [(step_id,)]


def test_view_owned_by_step_in_another_flow_is_not_replaced(spark, data_dir):
    session = spark.newSession()
    step_typed_views(session, data_dir, [1])
    with pytest.raises(ValueError, match="belongs to step 1"):
        step_typed_views(session, data_dir, [5])
    assert session.table("Stock_levels").count() == 3
    session.catalog.dropTempView("Stock_levels")
    step_typed_views(session, data_dir, [5])
    assert session.table("Stock_levels").count() == 0


def test_view_has_declared_schema_and_pushes_down_step_filter(spark, data_dir):
    step_typed_views(spark, data_dir, step_ids=[1, 2, 3])
    view_df = spark.table("Stock_levels")
    assert view_df.columns == ["owner's.tag", "qty", "Qty_2", "odd`name"]
    assert [data_type for _, data_type in view_df.dtypes] == [
        "string",
        "tinyint",
        "boolean",
        "date",
    ]
    assert to_multiset(view_df) == {
        ("longer", 7, True, date(2025, 6, 1)): 2,
        (None,) * 4: 1,
    }
    assert "EqualTo(step_id,1)" in get_physical_plan(view_df)
    assert to_multiset(spark.table("stock_levels_2")) == {("then", "null", None, 5): 1}
    assert spark.table("_3").collect() == []


def test_open_views_supports_rows_stored_as_value_arrays(spark, data_dir):
    steps_df = read_input(spark, data_dir, "step_defs")
    view_names = open_views(ticks_from_setup(steps_df, seconds=1), steps_df, [2])
    assert to_multiset(spark.table(view_names[2])) == {
        ("2025/10/27 12:00:00.0", "null", "crate", 7): 1
    }


@pytest.mark.parametrize(
    ("step_ids", "complaint"),
    [
        ([99], "without a definition"),
        ([4], "unsupported_type"),
        ([1, 5], "cannot hold all"),
    ],
)
def test_invalid_view_requests_are_rejected(spark, data_dir, step_ids, complaint):
    with pytest.raises(ValueError, match=complaint):
        step_typed_views(spark, data_dir, step_ids)


def test_views_support_user_supplied_sql(spark, data_dir):
    assert step_sql(
        spark, data_dir, 1, "SELECT sum(qty) FROM Stock_levels"
    ).collect() == [(14,)]
    sql = "SELECT max(qty) FROM all_rows"
    schema = Schema.of({"qty": "Long"})
    assert step_view_sql(spark, data_dir, sql, "all rows", schema).collect() == [(128,)]
