"""Tests for lenient casts. All strings are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from rowmill.functions.casts import conversion_fails, lenient_cast, to_typed_values
from tests.odd_tables import TEXTS
from tests.support import evaluate, settings


def utc_datetime(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


def null_cases(*texts: str) -> dict:
    return dict.fromkeys([*texts, None, "", " ", "null", "abc"])


EXPECTED = {
    "tinyint": {"127": 127, "-128.9": -128} | null_cases("128", "-129"),
    "smallint": {"32767": 32767, "-32768": -32768} | null_cases("32768", "-32769"),
    "int": (
        {
            "200": 200,
            "200.9": 200,
            "-200.9": -200,
            "+5": 5,
            "5.": 5,
            ".5": 0,
            ".": 0,
            "-.": 0,
        }
        | {" 7 ": 7, "\x00\t7.9\n\x1f": 7, "2147483647.9": 2**31 - 1, "0" * 30 + "1": 1}
        | null_cases(
            "2147483648", "-", "+", "1e3", "1,000", "200L", "1.a", "1.2.3", "7\x7f", "٧"
        )
    ),
    "bigint": (
        {"9223372036854775807.5": 2**63 - 1, "-9223372036854775808": -(2**63)}
        | null_cases("9223372036854775808", "9" * 20_000)
    ),
    "float": {"0.5": 0.5, "16777217": 16777216.0, "1e39": math.inf} | null_cases(),
    "double": (
        {
            "303.33": 303.33,
            " 1.e1 ": 10.0,
            "-.5": -0.5,
            "1.5D": 1.5,
            "2f": 2.0,
            "1e-400": 0.0,
        }
        | {"1e400": math.inf, "-inf": -math.inf, "+INFINITY": math.inf}
        | null_cases(".", "3,75", "1e", "0x1p3", "+NaN", "infd")
    ),
    "decimal(10,2)": (
        {"12.345": Decimal("12.35"), "-0.005": Decimal("-0.01"), "1.5e2": Decimal(150)}
        | {"99999999.994": Decimal("99999999.99"), "0.00499999999999999999": 0}
        | {"0e99999999999": 0, "1e-999999999": 0, "0" * 50 + "1": 1}
        | null_cases("99999999.995", "1e999999999", "1d", "NaN", "inf", ".")
    ),
    "boolean": (
        dict.fromkeys(["t", "TRUE", "y", " Yes\n", "1"], True)
        | dict.fromkeys(["F", "false", "n", "NO", "0"], False)
        | null_cases("on", "2", "1.0", "tr", "yeſ")
    ),
    "date": (
        {
            "2024": date(2024, 1, 1),
            "2024-2": date(2024, 2, 1),
            " 2024-2-29 ": date(2024, 2, 29),
        }
        | {"2025-06-15 noon": date(2025, 6, 15), "1582-10-10T\nx": date(1582, 10, 10)}
        | null_cases(
            "2025-02-29", "2025-13", "2025/06/15", "20250615", "+2025", "2025-06 08:00"
        )
    ),
    "timestamp": (
        {"2025": utc_datetime(2025, 1, 1), "2025-6-15T8": utc_datetime(2025, 6, 15, 8)}
        | {"2025-03-09 02:30:00.1234569": utc_datetime(2025, 3, 9, 2, 30, 0, 123456)}
        | {"2025-06-15 8:5:1Z": utc_datetime(2025, 6, 15, 8, 5, 1)}
        | {"2025-06-15 23:30:00-05:30": utc_datetime(2025, 6, 16, 5)}
        | null_cases(
            "2025-06-15 noon", "2025-06-15 24:00", "2025-06-15 08:30:60", "10:11:12"
        )
        | null_cases("2025-06-15 08:30Z", "2025-06-15 08:30:00 UTC", "now", "epoch")
    ),
    "string": {" padded ": " padded ", "null": "null", "": "", None: None},
    "binary": {"größe": "größe".encode(), None: None},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", EXPECTED)
def test_lenient_cast_ignores_ansi_mode_and_session_time_zone(spark, data_type, ansi):
    expected = EXPECTED[data_type]
    conf = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, conf):
        rows = [(text,) for text in expected]
        values = evaluate(
            spark, "text string", rows, lenient_cast(F.col("text"), data_type)
        )
    assert dict(zip(expected, values)) == expected


def test_nan_string_casts_to_nan(spark):
    rows = [("NaN",), (" nan ",)]
    values = evaluate(spark, "text string", rows, lenient_cast(F.col("text"), "double"))
    assert all(map(math.isnan, values))


def evaluate_per_row(spark, rows: list[tuple], expr) -> list:
    return evaluate(spark, "text string, data_type string", rows, expr)


@pytest.mark.parametrize(
    ("data_type", "filled", "widened"),
    [
        ("string", "text_value", "string"),
        ("binary", "text_value", "string"),
        ("tinyint", "long_value", "bigint"),
        ("smallint", "long_value", "bigint"),
        ("int", "long_value", "bigint"),
        ("bigint", "long_value", "bigint"),
        ("float", "double_value", "double"),
        ("double", "double_value", "double"),
        ("decimal(10,2)", "double_value", "double"),
        ("boolean", "boolean_value", "boolean"),
        ("date", "time_value", "timestamp"),
        ("timestamp", "time_value", "timestamp"),
    ],
)
def test_per_row_type_cast_matches_constant_type_cast(
    spark, data_type, filled, widened
):
    text_col = F.col("text")
    expected = lenient_cast(text_col, data_type).cast(widened)
    checks = [
        value.eqNullSafe(expected) if name == filled else value.isNull()
        for name, value in to_typed_values(text_col, F.col("data_type")).items()
    ]
    expected_failure = text_col.isNotNull() & expected.isNull()
    checks.append(conversion_fails(text_col, F.col("data_type")) == expected_failure)
    results = evaluate_per_row(
        spark, [(text, data_type) for text in TEXTS], F.array(*checks)
    )
    assert [text for text, result in zip(TEXTS, results) if not all(result)] == []


def reference_round_decimal(text: str, precision: int, scale: int) -> float | None:
    context = Context(prec=200, rounding=ROUND_HALF_UP)
    rounded = context.quantize(Decimal(text), Decimal(f"1e-{scale}"))
    return float(rounded) if rounded.copy_abs() < 10 ** (precision - scale) else None


def test_decimal_rounding_is_exact_for_any_precision_and_scale(spark):
    rng = random.Random(3)

    def generate_digits() -> str:
        return "".join(rng.choices("04599", k=rng.choice([1, 2, 5, 20, 45])))

    cases = []
    for _ in range(5000):
        precision = rng.randint(1, 38)
        exponent = rng.choice(["", f"e{rng.randint(-45, 9)}", "E+2"])
        text = f"{rng.choice(['', '-', '+'])}{generate_digits()}.{generate_digits()}{exponent}"
        cases.append((text, precision, rng.randint(0, precision)))
    rows = [(text, f"decimal({precision},{scale})") for text, precision, scale in cases]
    values = evaluate_per_row(
        spark, rows, to_typed_values(F.col("text"), F.col("data_type"))["double_value"]
    )
    assert values == [reference_round_decimal(*case) for case in cases]
