"""Generate a tick every `delay_ms` for continuous steps, with current and previous timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.numbers import div
from rowmill.functions.times import (
    add_millis,
    format_previous_timestamp,
    format_timestamp,
)
from rowmill.operators.definitions import can_tick
from rowmill.operators.generate import repeat

DEFAULT_RUN_SECONDS = 60


def count_ticks_within(duration_micros: Column) -> Column:
    """Count the ticks in an interval that starts with a tick and excludes its end."""
    last_millisecond = div(duration_micros - 1, 1000)
    return F.when(duration_micros <= 0, 0).otherwise(
        div(last_millisecond, F.col("delay_ms")) + 1
    )


def tick_values() -> Column:
    """Return a tick's values as strings: current time, previous time, then the step's constants."""
    return F.concat(F.array("cur_time", "prev_time"), F.col("column_values"))


def explode_tick_spans(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per tick, with `tick_no`, both timestamps and `row_values`.

    A span has `n_ticks` ticks, `delay_ms` apart, starting at `first_at` and numbered from
    `first_no`. `last_before` is the time of the last tick before the span, if any. Previous
    timestamps are computed from these columns, so no window or self-join is needed.
    """
    first_no = F.col("first_no")
    first_at = F.col("first_at")
    delay = F.col("delay_ms")
    tick_offset = F.col("tick_no") - first_no
    previous_at = F.when(tick_offset == 0, F.col("last_before")).otherwise(
        add_millis(first_at, (tick_offset - 1) * delay)
    )
    return (
        repeat(spans, F.col("n_ticks"), "tick_no", first_no, sort_by=["step_id"])
        .withColumn("ticked_at", add_millis(first_at, tick_offset * delay))
        .withColumn("cur_time", format_timestamp(F.col("ticked_at")))
        .withColumn("prev_time", format_previous_timestamp(previous_at))
        .withColumn("row_values", tick_values())
    )


def ticks_from_setup(steps: DataFrame, seconds: int = DEFAULT_RUN_SECONDS) -> DataFrame:
    """Generate each continuous step's ticks for `seconds`, starting at its setup time."""
    spans = steps.filter(can_tick()).select(
        "step_id",
        "delay_ms",
        "column_values",
        F.col("set_up_at").alias("first_at"),
        F.lit(0).alias("first_no"),
        count_ticks_within(F.lit(seconds * 1_000_000)).alias("n_ticks"),
        F.lit(None).cast("timestamp_ntz").alias("last_before"),
    )
    return explode_tick_spans(spans).select(
        "step_id", "tick_no", "cur_time", "prev_time", "row_values"
    )
