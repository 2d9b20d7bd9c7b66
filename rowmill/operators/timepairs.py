"""Build, parse and audit time pairs: a row's timestamp and that of the preceding row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.numbers import div
from rowmill.functions.times import (
    NO_PREVIOUS_TIME,
    micros_between,
    parse_timestamp,
    format_previous_timestamp,
    format_timestamp,
)
from rowmill.operators.definitions import CONTINUOUS, has_mode
from rowmill.operators.skew import lookup
from rowmill.operators.timeline import Timeline, last_before

TIME_ORDER = ("ticked_at", "tick_id")
ARRIVAL_ORDER = ("arrived_at", "tick_id")


def filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a non-null `ticked_at`."""
    return ticks.filter(F.isnotnull("ticked_at"))


def time_pair(current: Column, previous: Column) -> dict[str, Column]:
    """Format two timestamps as the `cur_time` and `prev_time` columns."""
    return {
        "cur_time": format_timestamp(current),
        "prev_time": format_previous_timestamp(previous),
    }


def add_time_pairs(df: DataFrame, key: str, time: str, row_id: str) -> DataFrame:
    """Add `cur_time` and `prev_time` to each row, in timestamp order within each key.

    Rows with a null timestamp are dropped, and duplicate rows count once.
    """
    timeline = Timeline.of(df.filter(F.isnotnull(time)), [time, row_id], key)
    with_previous = timeline.scan(_previous=last_before(F.col(time))).rows
    return with_previous.withColumns(time_pair(F.col(time), F.col("_previous"))).select(
        *df.columns, "cur_time", "prev_time"
    )


def _time_fields(steps: DataFrame) -> DataFrame:
    return steps.filter(has_mode(CONTINUOUS)).select(
        "step_id", "cur_time_field", "prev_time_field"
    )


def _cell(field: str) -> Column:
    return F.col("cells")[F.col(field)]


def parse_time_pairs(raw_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Parse continuous steps' time pairs into timestamps and compute the elapsed milliseconds."""
    timestamps = lookup(raw_rows, _time_fields(steps), salt_by="raw_id").select(
        "raw_id",
        "step_id",
        parse_timestamp(_cell("cur_time_field")).alias("cur_at"),
        parse_timestamp(_cell("prev_time_field")).alias("prev_at"),
    )
    elapsed_micros = micros_between(F.col("prev_at"), F.col("cur_at"))
    return timestamps.withColumn("elapsed_ms", div(elapsed_micros, 1000))


def audit_chains(raw_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Count the rows that start, continue or break each continuous step's time pair chain."""
    order_cols = ["emitted_at", "raw_id"]
    pairs = lookup(raw_rows, _time_fields(steps), salt_by="raw_id").select(
        "step_id",
        *order_cols,
        _cell("cur_time_field").alias("cur_time"),
        _cell("prev_time_field").alias("prev_time"),
    )
    # Wrap in a struct so that a null `cur_time` is not skipped in favor of an earlier row's value.
    cur_time_struct = F.struct("cur_time")
    chain = Timeline.of(pairs, order_cols, shaped_like=raw_rows).scan(
        before=last_before(cur_time_struct)
    )
    prev_time = F.col("prev_time")
    link = F.col("link")
    link_status = (
        F.when(prev_time == NO_PREVIOUS_TIME, "start")
        .when(prev_time == F.col("before.cur_time"), "linked")
        .otherwise("broken")
    )
    return (
        chain.rows.withColumn("link", link_status)
        .groupBy("step_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(link == "start").alias("n_starts"),
            F.count_if(link == "linked").alias("n_linked"),
            F.count_if(link == "broken").alias("n_broken"),
            F.min(F.when(link == "broken", F.struct(*order_cols)))["raw_id"].alias(
                "first_broken_id"
            ),
        )
        .withColumn("intact", (F.col("n_starts") == 1) & (F.col("n_broken") == 0))
    )
