"""Supported column types and their canonical names.

Type names are case-insensitive and spaces are ignored. Nested types are not supported because
strings cannot be cast to them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_TYPES = ("string", "binary")
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
MAX_PRECISION = 38
DEFAULT_PRECISION = 10

# Maps Spark SQL's non-parameterized type names and aliases to their canonical names.
_CANONICAL_TYPE_NAMES = {
    "string": "string",
    "binary": "binary",
    "boolean": "boolean",
    "tinyint": "tinyint",
    "byte": "tinyint",
    "smallint": "smallint",
    "short": "smallint",
    "int": "int",
    "integer": "int",
    "bigint": "bigint",
    "long": "bigint",
    "float": "float",
    "real": "float",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp",
}
_SIZED_TEXT = r"(?:var)?char\([0-9]+\)"
_DECIMAL = r"(?:decimal|dec|numeric)(?:\(0*([0-9]{1,2})(?:,0*([0-9]{1,2}))?\))?"


def resolve_data_type(type_name: str | None) -> str | None:
    """Resolve a type name, such as `Numeric(8)` to `decimal(8,0)`; None if it is unsupported."""
    name = (type_name or "").replace(" ", "").lower()
    if re.fullmatch(_SIZED_TEXT, name):
        return "string"
    if decimal_match := re.fullmatch(_DECIMAL, name):
        precision = int(decimal_match[1] or DEFAULT_PRECISION)
        scale = int(decimal_match[2] or 0)
        if 1 <= precision <= MAX_PRECISION and scale <= precision:
            return f"decimal({precision},{scale})"
    return _CANONICAL_TYPE_NAMES.get(name)


def _decimal_type(name: Column) -> Column:
    """Resolve a decimal type name to its canonical `decimal(p,s)` form."""
    type_params = (
        F.nullif(F.regexp_extract(name, _DECIMAL, group), F.lit("")) for group in (1, 2)
    )
    precision, scale = (
        F.coalesce(digits.cast("int"), F.lit(default))
        for digits, default in zip(type_params, (DEFAULT_PRECISION, 0))
    )
    data_type = F.concat(F.lit("decimal("), precision, F.lit(","), scale, F.lit(")"))
    return F.when(
        precision.between(F.greatest(scale, F.lit(1)), MAX_PRECISION), data_type
    )


def to_data_types(type_names: Column) -> Column:
    """Resolve each type name in an array column using the same rules as `resolve_data_type`."""
    canonical_names = F.str_to_map(
        F.lit(",".join(map(":".join, _CANONICAL_TYPE_NAMES.items())))
    )

    def resolve_name(name: Column) -> Column:
        return F.coalesce(
            canonical_names[name],
            F.when(name.rlike(rf"\A{_SIZED_TEXT}\z"), "string"),
            F.when(name.rlike(rf"\A{_DECIMAL}\z"), _decimal_type(name)),
        )

    normalized_names = F.transform(
        type_names, lambda name: F.lower(F.replace(name, F.lit(" ")))
    )
    return F.transform(normalized_names, resolve_name)


def precision_and_scale(data_type: Column) -> tuple[Column, Column]:
    """Extract the precision and scale from a canonical decimal type name."""
    precision = F.substring_index(F.substring_index(data_type, ",", 1), "(", -1)
    scale = F.substring_index(F.substring_index(data_type, ")", 1), ",", -1)
    return precision.try_cast("int"), scale.try_cast("int")
