"""Helpers for building *cells*: an untyped row stored as a map from column name to string value."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rowmill.functions.names import quoted

# Captures everything before the next JSON number outside a string, then the number itself.
_UP_TO_JSON_NUMBER = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)
_REFORMATTABLE_NUMBER = r"\d[.eE]|-0"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ELLIPSIS = "..."


def to_string_array(columns: Sequence[str]) -> Column:
    """Cast typed columns to an array of strings that round-trip losslessly, preserving nulls."""
    return F.array(*(F.col(quoted(name)).cast("string") for name in columns))


def names_are_unique_and_non_null(names: Column) -> Column:
    """Check that an array of names contains no nulls or duplicates."""
    return F.array_size(_distinct_names(names)) == F.array_size(names)


def _distinct_names(names: Column) -> Column:
    return F.array_except(names, F.array(F.lit(None).cast("string")))


def align_names_and_values(
    names: Column, values: Column, has_valid_names: Column | None = None
) -> tuple[Column, Column]:
    """Return the name and value arrays aligned by position and truncated to the shorter length.

    Pairs with a null name are dropped. A duplicate name keeps its first position and its last
    value. When many rows share the same names, pass a precomputed `names_are_unique_and_non_null`
    result as `has_valid_names` to avoid evaluating it for every row.
    """
    has_valid_names = (
        names_are_unique_and_non_null(names)
        if has_valid_names is None
        else has_valid_names
    )
    n_pairs = F.least(F.array_size(names), F.array_size(values))
    paired_names = F.slice(names, 1, n_pairs)
    unique_names = _distinct_names(paired_names)
    last_values = F.transform(
        unique_names,
        lambda name: values[n_pairs - F.array_position(F.reverse(paired_names), name)],
    )
    return (
        F.when(has_valid_names, paired_names).otherwise(unique_names),
        F.when(has_valid_names, F.slice(values, 1, n_pairs)).otherwise(last_values),
    )


def zip_to_map(names: Column, values: Column) -> Column:
    """Build a map from the result of `align_names_and_values`, in the order of `names`."""
    return F.map_from_arrays(*align_names_and_values(names, values))


def extract_json_fields(json_text: Column, field_names: Sequence[str]) -> Column:
    """Extract the given top-level fields of a JSON object as a struct of strings.

    Numbers keep their original formatting, and duplicate keys take the last value. Returns null
    unless the input is exactly one JSON object.
    """
    # Quote numbers, or the parser would turn 12345678.9 into 1.23456789E7, failing integer casts.
    numbers_quoted = F.regexp_replace(json_text, _UP_TO_JSON_NUMBER, '$1"$2"')
    prepared_json = F.when(
        json_text.rlike(_REFORMATTABLE_NUMBER), numbers_quoted
    ).otherwise(json_text)
    # The parser ignores trailing content, so wrap the object in an array and require the next
    # element to be a sentinel. The sentinel is a hash of the input, so the input cannot spoof it.
    sentinel = F.xxhash64(json_text).cast("string")
    sentinel_prefix = F.lit(f",{{{json.dumps(field_names[0])}:")
    json_array = F.concat(
        F.lit("["), prepared_json, sentinel_prefix, sentinel, F.lit("}]")
    )
    schema = StructType([StructField(name, StringType()) for name in field_names])
    parsed = F.from_json(json_array, ArrayType(schema), _STRICT_JSON)
    return F.get(parsed, F.when(F.get(parsed, 1)[field_names[0]] == sentinel, 0))


def truncate_for_preview(text: Column, width: int) -> Column:
    """Truncate a string to at most `width` characters for display, rendering null as `null`."""
    truncated = F.concat(F.substring(text, 1, width - len(_ELLIPSIS)), F.lit(_ELLIPSIS))
    return F.when(F.length(text) > width, truncated).otherwise(
        F.coalesce(text, F.lit("null"))
    )
