"""Fuzz tests comparing string casts with pure-Python reference implementations.

All inputs are synthetic and deliberately corrupted.
"""

from __future__ import annotations

import json
import random
import re
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from rowmill.functions.casts import lenient_cast
from rowmill.functions.cells import extract_json_fields
from tests.odd_tables import NUMBER_TEXTS, TIME_TEXTS
from tests.support import evaluate

TRIM_CHARS = "".join(map(chr, range(0x21)))
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def generate_mutations(
    seeds: list[str | None], alphabet: str, count: int = 30_000
) -> list[str]:
    """Return distinct seed variants with up to three characters inserted, replaced or removed."""
    rng, texts = random.Random(13), set()
    for _ in range(count):
        text = rng.choice(seeds) or ""
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(text))
            text = (
                text[:start]
                + rng.choice(["", *alphabet])
                + text[start + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def match_or_raise(pattern: str, text: str) -> re.Match:
    if match := re.fullmatch(pattern, text.strip(TRIM_CHARS), re.ASCII | re.DOTALL):
        return match
    raise ValueError(text)


def as_int(text: str) -> int | None:
    sign, digits, integer_part = match_or_raise(
        r"([+-]?)(?:(\d+)|(\d*)\.\d*)", text
    ).groups()
    value = int(sign + (digits or integer_part or "0"))
    return value if -(2**31) <= value < 2**31 else None


def as_double(text: str) -> float:
    match = match_or_raise(
        rf"(?i)(?P<word>nan|[+-]?inf(inity)?)|(?P<number>{NUMBER_PATTERN})[df]?", text
    )
    return float(match["word"] or match["number"])


def as_price(text: str) -> Decimal:
    number = match_or_raise(NUMBER_PATTERN, text)[0]
    unrounded = Decimal(number) if float(number) else Decimal(0)
    return (
        Context(prec=10, rounding=ROUND_HALF_UP).quantize(unrounded, Decimal("0.01"))
        + 0
    )


def as_date(text: str) -> date:
    fields = match_or_raise(
        r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?", text
    ).groups("1")
    return date(*map(int, fields))


def as_micros(text: str) -> int | None:
    zone_pattern = r"(?:Z|([+-])(\d\d):([0-5]\d))?"
    pattern = (
        rf"[\d-]+(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?)(?:\.(\d+))?{zone_pattern})?)?)?"
    )
    *time_parts, fraction, sign, hours, minutes = match_or_raise(pattern, text).groups(
        "0"
    )
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    if offset > timedelta(hours=18):
        return None
    fields = (
        *as_date(text).timetuple()[:3],
        *map(int, time_parts),
        int(fraction[:6].ljust(6, "0")),
    )
    timestamp = datetime(*fields, tzinfo=timezone(-offset if sign == "-" else offset))
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def member_as_double(text: str) -> float | None:
    parsed = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    value = parsed.get("k") if isinstance(parsed, dict) else None
    return as_double(value) if isinstance(value, str) else None


def assert_matches_reference(
    spark, texts: list[str], expr, reference_fn: Callable[[str], object]
) -> None:
    def get_expected(text: str) -> object:
        try:
            return reference_fn(text)
        except (ValueError, ArithmeticError):
            return None

    actual = evaluate(spark, "text string", [(text,) for text in texts], expr)
    assert 0.02 < actual.count(None) / len(actual) < 0.98
    assert [
        (t, v) for t, v in zip(texts, actual) if repr(v) != repr(get_expected(t))
    ] == []


@pytest.mark.parametrize(
    ("data_type", "plainly"),
    [("int", as_int), ("double", as_double), ("decimal(10,2)", as_price)],
)
def test_numeric_casts_match_reference(spark, data_type, plainly):
    texts = generate_mutations(NUMBER_TEXTS, "00159.+-eEdf \t\x00\x7fé")
    assert_matches_reference(
        spark, texts, lenient_cast(F.col("text"), data_type), plainly
    )


def test_date_and_timestamp_casts_match_reference(spark):
    texts = generate_mutations(TIME_TEXTS, "001236-:.+TZ \t\x00\x7f")
    text_col = F.col("text")
    assert_matches_reference(spark, texts, lenient_cast(text_col, "date"), as_date)
    assert_matches_reference(
        spark, texts, F.unix_micros(lenient_cast(text_col, "timestamp")), as_micros
    )


def test_json_extraction_matches_reference(spark):
    seeds = [
        '{"k": 87}',
        '{"a":"\\"1.5","k":-0.25e1}',
        '{"k":"7","b":[1.5,{"k":2}],"c":null}',
    ]
    texts = generate_mutations(seeds, '{}[]",:k\\01.e- \t\n')
    field_col = extract_json_fields(F.col("text"), ["k"])["k"]
    assert_matches_reference(
        spark, texts, lenient_cast(field_col, "double"), member_as_double
    )
