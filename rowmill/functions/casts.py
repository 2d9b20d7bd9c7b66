"""Lenient string casts: malformed or out-of-range values become null instead of raising an error.

Each conversion validates the string against its accepted formats before casting. This makes the
accepted formats independent of the session's ANSI mode and avoids slowdowns on dirty data, since
a failing `try_cast` costs an exception per value. Leading and trailing characters up to U+0020 are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmill.functions.times import to_instant
from rowmill.functions.types import (
    INTEGER_BITS,
    MAX_PRECISION,
    TEXT_TYPES,
    precision_and_scale,
)

# Columns that hold a value whose type varies per row; at most one is non-null.
VALUE_COLUMNS = (
    "text_value",
    "long_value",
    "double_value",
    "boolean_value",
    "time_value",
)

# Accepted input formats, as Java regular expressions.
_INTEGER = r"[+-]?\d++(?:\.\d*+)?"
_FRACTION_ONLY = r"[+-]?\.\d*+"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_FLOATING = rf"(?i:{_NUMBER}[df]?|nan|[+-]?inf(?:inity)?)"
_TRUE = "(?i:t|true|y|yes|1)"
_FALSE = "(?i:f|false|n|no|0)"
_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}(?:-\d\d?){{0,2}}"
_DATE_BEFORE_TIME = rf"{_YEAR}-\d\d?-\d\d?[ T]"
_FULL_TIME = r"\d\d?:\d\d?:\d\d?(?:\.\d++)?"
_TIME = rf"(?:{_FULL_TIME}|\d\d?(?::\d\d?)?)"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[\x00-\x20]*+(?:{pattern})[\x00-\x20]*+\z")


def _null_unless(number: Column, condition: Column) -> Column:
    """Return `number` if `condition` holds, otherwise null.

    Using addition keeps both references to the number (the value and the condition on it) outside
    any conditional branch, so Spark evaluates it only once.
    """
    return number + F.when(condition, 0)


def _integer_part(text: Column) -> Column:
    truncated = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(_matches_pattern(text, _INTEGER), truncated).when(
        _matches_pattern(text, _FRACTION_ONLY), 0
    )


def _null_on_overflow(value: Column, bits: Column) -> Column:
    """Return `value` if it fits in a signed integer of width `bits`, otherwise null."""
    return _null_unless(
        value, F.call_function("shiftright", value, bits - 1).isin(0, -1)
    )


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Cast to the given integer type, truncating any fraction. Exponents are not accepted."""
    return _null_on_overflow(_integer_part(text), F.lit(INTEGER_BITS[data_type])).cast(
        data_type
    )


def to_floating(text: Column, data_type: str = "double") -> Column:
    """Cast to the nearest float or double, accepting `NaN`, infinities and a `d` or `f` suffix."""
    return F.when(_matches_pattern(text, _FLOATING), text.try_cast(data_type))


def _branch_on_zero(text: Column, if_nonzero: Column, if_zero: Column) -> Column:
    """Return `if_zero` or `if_nonzero` depending on the value of `text`, or null if not numeric.

    The zero check uses a double because decimal casts fail on extreme exponents.
    """
    is_zero = text.try_cast("double") == 0
    return F.when(
        _matches_pattern(text, _NUMBER), F.when(is_zero, if_zero).otherwise(if_nonzero)
    )


def to_decimal(text: Column, data_type: str) -> Column:
    """Cast to a `decimal(p,s)` type, rounding the exact value half away from zero."""
    return _branch_on_zero(text, text.try_cast(data_type), F.lit(0).cast(data_type))


def to_boolean(text: Column) -> Column:
    """Parse t, true, y, yes and 1 as true, and f, false, n, no and 0 as false."""
    return F.when(_matches_pattern(text, _TRUE), True).when(
        _matches_pattern(text, _FALSE), False
    )


def to_date(text: Column) -> Column:
    """Parse `yyyy[-m[-d]]`. After a full date, anything following a space or `T` is ignored."""
    return F.when(
        _matches_pattern(text, f"{_DATE}|{_DATE_BEFORE_TIME}(?s:.*+)"),
        text.try_cast("date"),
    )


def to_timestamp(text: Column) -> Column:
    """Parse a date with an optional time and zone offset, assuming UTC if there is no offset."""
    without_zone = _matches_pattern(text, f"{_DATE_BEFORE_TIME}{_TIME}|{_DATE}")
    with_zone = _matches_pattern(text, f"{_DATE_BEFORE_TIME}{_FULL_TIME}{_ZONE}")
    utc_timestamp = to_instant(text.try_cast("timestamp_ntz"))
    return F.when(without_zone, utc_timestamp).when(
        with_zone, text.try_cast("timestamp")
    )


def lenient_cast(text: Column, data_type: str) -> Column:
    """Cast a string column to a canonical type, as returned by `resolve_data_type`."""
    if data_type in TEXT_TYPES:
        return text.cast(data_type)
    if data_type in INTEGER_BITS:
        return to_integer(text, data_type)
    if data_type in ("float", "double"):
        return to_floating(text, data_type)
    if data_type.startswith("decimal"):
        return to_decimal(text, data_type)
    return {"boolean": to_boolean, "date": to_date, "timestamp": to_timestamp}[
        data_type
    ](text)


def _to_dynamic_integer(text: Column, data_type: Column) -> Column:
    """Cast like `to_integer` with a per-row bit width, returning a bigint."""
    bit_widths = F.map_from_arrays(
        F.lit(list(INTEGER_BITS)), F.lit(list(INTEGER_BITS.values()))
    )
    return _null_on_overflow(
        F.when(data_type.endswith("int"), _integer_part(text)), bit_widths[data_type]
    )


def _to_dynamic_decimal(text: Column, data_type: Column) -> Column:
    """Cast like `to_decimal` with a per-row precision and scale, returning a double.

    A cast requires a constant scale, so this adds the scale to the number's exponent, rounds to a
    decimal of scale 0, and shifts the exponent back. These steps add no floating-point error.
    """
    is_decimal = data_type.startswith("decimal")
    precision, scale = precision_and_scale(F.when(is_decimal, data_type))
    e = F.lit("e")
    with_exponent = F.concat(F.replace(text, F.lit("E"), e), F.lit("e0"))
    exponent = F.split_part(with_exponent, e, F.lit(2)).try_cast("int").cast("bigint")
    mantissa = F.regexp_extract(text, r"[+\-.\d]+", 0)
    shifted = F.concat(mantissa, e, (exponent + scale).cast("string"))
    rounded = shifted.try_cast(f"decimal({MAX_PRECISION},0)").cast("string")
    unscaled = F.when(is_decimal, _branch_on_zero(text, rounded, F.lit("0")))
    value = F.concat(unscaled, e, (-scale).cast("string")).cast("double")
    return _null_unless(value, F.length(F.replace(unscaled, F.lit("-"))) <= precision)


def to_typed_values(text: Column, data_type: Column) -> dict[str, Column]:
    """Cast `text` to a per-row `data_type`, populating the matching column in `VALUE_COLUMNS`."""
    floating_value = F.when(data_type == "double", to_floating(text)).when(
        data_type == "float", to_floating(text, "float").cast("double")
    )
    midnight = to_instant(to_date(text).cast("timestamp_ntz"))
    time_value = F.when(data_type == "timestamp", to_timestamp(text)).when(
        data_type == "date", midnight
    )
    return {
        "text_value": F.when(data_type.isin(*TEXT_TYPES), text),
        "long_value": _to_dynamic_integer(text, data_type),
        "double_value": F.coalesce(
            _to_dynamic_decimal(text, data_type), floating_value
        ),
        "boolean_value": F.when(data_type == "boolean", to_boolean(text)),
        "time_value": time_value,
    }


def conversion_fails(text: Column, data_type: Column) -> Column:
    """Check whether `to_typed_values` returns only nulls for a non-null `text` and `data_type`."""
    non_null_flags = (
        value.isNotNull().cast("int")
        for value in to_typed_values(text, data_type).values()
    )
    return (sum(non_null_flags) == 0) & text.isNotNull() & data_type.isNotNull()
