"""Tests for type resolution, view name sanitization, and user-defined schemas and templates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowmill import Schema, Template
from rowmill.functions.names import to_view_name, disambiguate_names, view_name
from rowmill.functions.types import resolve_data_type, to_data_types
from tests.support import to_multiset, evaluate, make_df

DATA_TYPES = {
    "String": "string",
    "VarChar(40)": "string",
    "char( 8 )": "string",
    "Byte": "tinyint",
    "SHORT": "smallint",
    "Integer": "int",
    " Big Int ": "bigint",
    "Real": "float",
    "TimeStamp": "timestamp",
    "Dec": "decimal(10,0)",
    "Numeric(8)": "decimal(8,0)",
    "decimal(010, 02)": "decimal(10,2)",
    "Decimal(38,38)": "decimal(38,38)",
} | dict.fromkeys(
    [
        None,
        "",
        "Number",
        "VarChar",
        "array<int>",
        "int\n",
        "İnt",
        "dec(0)",
        "dec(39)",
        "dec(2,3)",
    ]
)
VIEW_NAMES = {
    "Step One": "Step_One",
    " a--b": "_a__b",
    "größe🧮": "gr__e_",
    "_1": "_1",
    "": "",
}


def test_type_resolution_matches_in_python_and_spark(spark):
    assert {name: resolve_data_type(name) for name in DATA_TYPES} == DATA_TYPES
    resolved_col = to_data_types(F.col("names"))
    (spark_result,) = evaluate(
        spark, "names array<string>", [(list(DATA_TYPES),)], resolved_col
    )
    assert spark_result == list(DATA_TYPES.values())


def test_view_names_match_in_python_and_spark(spark):
    assert {name: view_name(name) for name in VIEW_NAMES} == VIEW_NAMES
    rows = [(name,) for name in VIEW_NAMES]
    spark_result = evaluate(spark, "name string", rows, to_view_name(F.col("name")))
    assert spark_result == list(VIEW_NAMES.values())


def test_case_insensitive_duplicate_names_get_non_colliding_suffixes():
    assert disambiguate_names(["a", "A", "a_2", "b"]) == ["a", "A_3", "a_2", "b"]


@pytest.mark.parametrize(
    ("names", "types", "values", "complaint"),
    [
        ([], [], [], "at least one column"),
        (["a"], ["array<int>"], ["1"], "unsupported type"),
        (["a"], [None], ["1"], "unsupported type"),
        (["a", "b"], ["Int"], ["1", "2"], "2 column names but 1 types"),
        (["a", "b"], ["Int", "Int"], ["1"], "2 column names but 1 values"),
        (["a", "A"], ["Int", "Int"], ["1", "2"], "more than case"),
        ([None], ["Int"], ["1"], "needs a name"),
    ],
)
def test_invalid_template_is_rejected(names, types, values, complaint):
    with pytest.raises(ValueError, match=complaint):
        Template(names, types, values)


def test_by_name_preserves_column_names_and_declared_order(spark):
    names = ["unit cost", "owner's.tag", "odd`name", "select", "größe", "a"]
    cells = {name: str(index) for index, name in reversed(list(enumerate(names)))}
    df = make_df(spark, "cells map<string,string>", [(cells,), ({"A": "1"},), (None,)])
    typed_df = df.select(*Schema(names, ["Int"] * 6).by_name(F.col("cells")))
    assert typed_df.columns == names
    assert to_multiset(typed_df) == {(0, 1, 2, 3, 4, 5): 1, (None,) * 6: 2}


def test_by_position_null_pads_short_arrays_and_truncates_long_arrays(spark):
    df = make_df(
        spark, "texts array<string>", [(["1"],), (["1", "y", "surplus"],), (None,)]
    )
    typed_df = df.select(
        *Schema.of({"a": "Int", "b": "Boolean"}).by_position(F.col("texts"))
    )
    assert to_multiset(typed_df) == {(1, None): 1, (1, True): 1, (None, None): 1}
