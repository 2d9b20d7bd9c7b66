"""Timestamp arithmetic, formatting and parsing.

Timestamps are `timestamp_ntz` values in UTC. Nothing here depends on the session time zone.
That rules out `date_format` and casts between the two timestamp types, which use the session time
zone and shift values that fall into one of its daylight saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowmill.functions.numbers import div

# Placeholder for the previous timestamp in a step's first row.
NO_PREVIOUS_TIME = "null"

# Durations in microseconds.
_TENTH = 100_000
_SECOND = 10 * _TENTH
_MINUTE = 60 * _SECOND
_HOUR = 60 * _MINUTE
_DAY = 24 * _HOUR

# Looking up a zero-padded field is several times faster than formatting it.
_TWO_DIGITS = " ".join(f"{number:02}" for number in range(100))

# Matches exactly the format `yyyy/MM/dd HH:mm:ss.S`.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\.\d\z"


def reading(text: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO string."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return div(end - start, F.expr("INTERVAL 1 MICROSECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to microseconds since the Unix epoch."""
    return micros_between(reading("1970-01-01"), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC `timestamp_ntz`."""
    return F.timestamp_add("MICROSECOND", micros, reading("1970-01-01"))


def add_millis(timestamp: Column, millis: Column) -> Column:
    """Add `millis` milliseconds to a timestamp."""
    return F.timestamp_add("MILLISECOND", millis, timestamp)


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the time-zone-aware `timestamp` type."""
    return F.timestamp_micros(epoch_micros(timestamp))


def to_timestamp_ntz(instant: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`."""
    return from_epoch_micros(F.unix_micros(instant))


def format_timestamp(timestamp: Column, zone: str = "UTC") -> Column:
    """Format a timestamp in `zone` as `yyyy/MM/dd HH:mm:ss.S`, truncated to tenths of a second."""
    if zone != "UTC":
        timestamp = to_timestamp_ntz(F.from_utc_timestamp(to_instant(timestamp), zone))
    year = F.year(timestamp)
    micros_of_day = F.pmod(epoch_micros(timestamp), _DAY)
    fields = (
        *(div(year, 100), year % 100, F.month(timestamp), F.day(timestamp)),
        *(div(micros_of_day, unit) % 60 for unit in (_HOUR, _MINUTE, _SECOND)),
    )
    two_digits = F.split(F.lit(_TWO_DIGITS), " ")
    cc, yy, month, day, hour, minute, second = (
        F.get(two_digits, field) for field in fields
    )
    tenth = (div(micros_of_day, _TENTH) % 10).cast("string")
    parts = (
        cc,
        yy,
        "/",
        month,
        "/",
        day,
        " ",
        hour,
        ":",
        minute,
        ":",
        second,
        ".",
        tenth,
    )
    return F.concat(*map(F.lit, parts))


def format_previous_timestamp(timestamp: Column, zone: str = "UTC") -> Column:
    """Apply `format_timestamp` to the previous timestamp, or return the string `null` if absent."""
    return F.coalesce(format_timestamp(timestamp, zone), F.lit(NO_PREVIOUS_TIME))


def parse_timestamp(text: Column) -> Column:
    """Parse the output of `format_timestamp`; other formats and invalid timestamps become null."""
    iso_text = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz"))
