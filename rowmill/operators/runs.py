"""Sessionize commands into runs, the intervals between a step's start and stop commands.

A step is running if and only if its latest start or stop command was a start, regardless of
earlier history. Checking the previous command is therefore enough; no state machine is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.times import add_millis, micros_between
from rowmill.operators.clock import (
    DEFAULT_RUN_SECONDS,
    count_ticks_within,
    explode_tick_spans,
)
from rowmill.operators.definitions import CONTINUOUS, can_tick, has_mode
from rowmill.operators.timeline import Timeline, last_before, sum_before

START, STOP, DRAIN = "start", "stop", "drain"


def _start_stop_events(commands: DataFrame) -> DataFrame:
    return commands.filter(F.col("command").isin(START, STOP)).select(
        "step_id",
        F.col("issued_at").alias("at"),
        F.col("command_id").alias("id"),
        (F.col("command") == START).alias("starts"),
    )


def _assign_run_numbers(events: Timeline) -> DataFrame:
    """Assign each event the latest started run's `run_no`, dropping events before the first run."""
    is_run_start = F.col("starts").eqNullSafe(True) & ~F.col("was_running").eqNullSafe(
        True
    )
    numbered = (
        events.scan(was_running=last_before(F.col("starts")))
        .with_columns(opens=is_run_start)
        .scan(runs_before=sum_before(F.col("opens")))
        .with_columns(run_no=F.col("runs_before") + F.col("opens").cast("bigint"))
    )
    return numbered.rows.filter(F.col("run_no") > 0)


def _run_bounds() -> list[Column]:
    return [
        F.min(F.when(F.col("starts"), F.col("at"))).alias("started_at"),
        F.min(F.when(~F.col("starts"), F.col("at"))).alias("stopped_at"),
    ]


def _run_micros() -> Column:
    return micros_between(F.col("started_at"), F.col("stopped_at"))


def find_runs(commands: DataFrame) -> DataFrame:
    """Return one row per run with its redundant start count; `stopped_at` is null for open runs."""
    run_events = _assign_run_numbers(
        Timeline.of(_start_stop_events(commands), ["at", "id"])
    )
    n_extra_starts = (F.count_if("starts") - 1).alias("n_extra_starts")
    return run_events.groupBy("step_id", "run_no").agg(*_run_bounds(), n_extra_starts)


def count_ticks_per_run(
    commands: DataFrame, ticks: DataFrame, steps: DataFrame
) -> DataFrame:
    """Return actual, expected and post-stop tick counts for each run of a continuous step."""
    tick_events = ticks.filter(F.isnotnull("ticked_at")).select(
        "step_id", F.col("ticked_at").alias("at"), F.col("tick_id").alias("id")
    )
    events = _start_stop_events(commands).unionByName(
        tick_events, allowMissingColumns=True
    )
    # A command takes effect before a tick with the same timestamp.
    order = ["at", "is_tick", "id"]
    timeline = Timeline.of(events.withColumn("is_tick", F.isnull("starts")), order)
    delays = steps.filter(has_mode(CONTINUOUS)).select("step_id", "delay_ms")
    return (
        _assign_run_numbers(timeline.join(delays))
        .groupBy("step_id", "run_no", "delay_ms")
        .agg(
            *_run_bounds(),
            F.count_if(F.col("is_tick") & F.col("was_running")).alias("n_ticks"),
            F.count_if(F.col("is_tick") & ~F.col("was_running")).alias("n_after_stop"),
        )
        .withColumn(
            "expected_ticks",
            F.when(F.col("delay_ms") > 0, count_ticks_within(_run_micros())),
        )
        .select("step_id", "run_no", "n_ticks", "expected_ticks", "n_after_stop")
    )


def ticks_from_commands(
    commands: DataFrame, steps: DataFrame, open_run_seconds: int = DEFAULT_RUN_SECONDS
) -> DataFrame:
    """Generate ticks for continuous steps' runs, carrying `tick_no` and `prev_time` across runs."""
    runs = find_runs(commands).withColumns(
        {"at": F.col("started_at"), "id": F.col("run_no")}
    )
    n_ticks = count_ticks_within(
        F.coalesce(_run_micros(), F.lit(open_run_seconds * 1_000_000))
    )
    last_tick_at = add_millis(
        F.col("started_at"), (F.col("n_ticks") - 1) * F.col("delay_ms")
    )
    spans = (
        Timeline.of(runs, ["at", "id"], shaped_like=_start_stop_events(commands))
        .join(steps.filter(can_tick()).select("step_id", "delay_ms", "column_values"))
        .with_columns(first_at=F.col("started_at"), n_ticks=n_ticks)
        .scan(
            first_no=sum_before(F.col("n_ticks")),
            last_before=last_before(F.when(F.col("n_ticks") > 0, last_tick_at)),
        )
    )
    return explode_tick_spans(spans.rows).select(
        "step_id", "tick_no", "run_no", "cur_time", "prev_time", "row_values"
    )
