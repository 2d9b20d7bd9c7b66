"""Queries on the stored ticks, commands and polls of continuous steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.times import format_timestamp
from rowmill.operators.pacing import (
    gap_quantiles,
    measure_drains,
    measure_lateness,
    measure_pacing,
)
from rowmill.operators.polling import get_latest_rows_per_poll, count_visible_ticks
from rowmill.operators.runs import count_ticks_per_run, find_runs
from rowmill.operators.timepairs import add_time_pairs, audit_chains, parse_time_pairs
from rowmill.operators.windows import count_per_refresh
from rowmill.sources.inputs import read_input, read_inputs

_DISPLAY_TIME_ZONES = {
    "utc_text": "UTC",
    "tokyo_text": "Asia/Tokyo",
    "new_york_text": "America/New_York",
}


def previous_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's current and previous timestamps as text, in event time order per step."""
    ticks = read_input(spark, data_dir, "clock_ticks")
    paired_ticks = add_time_pairs(
        ticks, key="step_id", time="ticked_at", row_id="tick_id"
    )
    return paired_ticks.select("tick_id", "step_id", "cur_time", "prev_time")


def tick_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each tick's timestamp in the UTC, Tokyo and New York time zones."""
    ticked_at = F.col("ticked_at")
    local_time_cols = (
        format_timestamp(ticked_at, zone).alias(name)
        for name, zone in _DISPLAY_TIME_ZONES.items()
    )
    return read_input(spark, data_dir, "clock_ticks").select(
        "tick_id", *local_time_cols
    )


def time_pair_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time pairs in continuous steps' raw rows and compute the elapsed milliseconds."""
    return parse_time_pairs(*read_inputs(spark, data_dir, "raw_rows", "step_defs"))


def tick_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each continuous step's time pairs form one chain, with no gaps or resets."""
    return audit_chains(*read_inputs(spark, data_dir, "raw_rows", "step_defs"))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each step's late ticks, which get a different previous timestamp when streamed."""
    return measure_lateness(read_input(spark, data_dir, "clock_ticks"))


def tick_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each continuous step's tick interval, excluding pauses, with its configured delay."""
    tables = read_inputs(spark, data_dir, "clock_ticks", "step_commands", "step_defs")
    return measure_pacing(*tables)


def tick_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of the time between ticks, for each delay."""
    return gap_quantiles(*read_inputs(spark, data_dir, "clock_ticks", "step_defs"))


def run_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each step's run intervals, including open-ended ones, from start and stop commands."""
    return find_runs(read_input(spark, data_dir, "step_commands"))


def ticks_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's tick count with the number its delay allows, and count post-stop ticks."""
    tables = read_inputs(spark, data_dir, "step_commands", "clock_ticks", "step_defs")
    return count_ticks_per_run(*tables)


def drain_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of in-flight ticks and the wait time for each drain command."""
    return measure_drains(*read_inputs(spark, data_dir, "step_commands", "clock_ticks"))


def window_progress_3s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each step's cumulative five-second window counts at three-second refresh intervals."""
    return count_per_refresh(read_input(spark, data_dir, "clock_ticks"))


def poll_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the visible tick count, new tick count and latest time pair for each poll."""
    return count_visible_ticks(*read_inputs(spark, data_dir, "polls", "clock_ticks"))


def poll_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested columns of the polled step's latest raw row as of each poll."""
    return get_latest_rows_per_poll(*read_inputs(spark, data_dir, "polls", "raw_rows"))
