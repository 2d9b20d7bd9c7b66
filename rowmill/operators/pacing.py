"""Tick timing metrics: gaps between ticks, lateness and out-of-order arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.numbers import div
from rowmill.functions.times import epoch_micros, micros_between
from rowmill.operators.definitions import can_tick
from rowmill.operators.runs import DRAIN, STOP
from rowmill.operators.timeline import Timeline, last_before, max_before, sum_before
from rowmill.operators.timepairs import (
    ARRIVAL_ORDER,
    TIME_ORDER,
    filter_timestamped_ticks,
)

_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _delays(steps: DataFrame) -> DataFrame:
    return steps.filter(can_tick()).select("step_id", "delay_ms")


def measure_pacing(
    ticks: DataFrame, commands: DataFrame, steps: DataFrame
) -> DataFrame:
    """Compare each step's tick gaps with its delay, excluding gaps that contain a stop command."""
    tick_events = filter_timestamped_ticks(ticks).select(
        "step_id", "ticked_at", F.lit(False), "tick_id"
    )
    stop_events = commands.filter(F.col("command") == STOP).select(
        "step_id", "issued_at", F.lit(True), "command_id"
    )
    # A stop sorts after ticks with the same timestamp, so it falls in the gap that follows them.
    order = ["at", "is_stop", "id"]
    events = Timeline.of(tick_events.union(stop_events).toDF("step_id", *order), order)
    lagged = (
        events.join(_delays(steps))
        .with_columns(micros=epoch_micros(F.col("at")))
        .scan(
            micros_before=last_before(F.col("micros")),
            after_stop=last_before(F.col("is_stop")),
        )
    )
    gap = F.col("micros") - F.col("micros_before")
    return (
        lagged.rows.filter(~F.col("is_stop") & ~F.col("after_stop"))
        .groupBy("step_id", "delay_ms")
        .agg(
            F.count("*").alias("n_gaps"),
            F.min(gap).alias("min_gap_us"),
            (F.sum(gap) / F.count("*")).alias("mean_gap_us"),
            F.max(gap).alias("max_gap_us"),
            F.count_if(div(gap, 1000) < F.col("delay_ms")).alias("n_too_fast"),
        )
    )


def gap_quantiles(ticks: DataFrame, steps: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 tick gaps per `delay_ms` across steps, using a mergeable sketch."""
    lagged = (
        Timeline.of(filter_timestamped_ticks(ticks), TIME_ORDER)
        .join(_delays(steps))
        .with_columns(micros=epoch_micros(F.col("ticked_at")))
        .scan(micros_before=last_before(F.col("micros")))
    )
    gap = F.col("micros") - F.col("micros_before")
    estimates = F.percentile_approx(gap, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        lagged.rows.filter(F.isnotnull("micros_before"))
        .groupBy("delay_ms")
        .agg(
            F.count("*").alias("n_gaps"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def measure_lateness(ticks: DataFrame) -> DataFrame:
    """Measure how far each step's tick arrival order deviates from event-time order."""
    tick_events = filter_timestamped_ticks(ticks)
    by_arrival = Timeline.of(tick_events, ARRIVAL_ORDER).scan(
        arrived_after=last_before(F.col("tick_id")),
        newest=max_before(F.col("ticked_at")),
    )
    by_event_time = Timeline.of(
        by_arrival.rows.drop("n_copies"), TIME_ORDER, shaped_like=tick_events
    ).scan(ticked_after=last_before(F.col("tick_id")))
    is_late = F.col("newest") > F.col("ticked_at")
    lateness = F.when(
        is_late, micros_between(F.col("ticked_at"), F.col("newest"))
    ).otherwise(0)
    has_same_predecessor = F.col("arrived_after").eqNullSafe(F.col("ticked_after"))
    return by_event_time.rows.groupBy("step_id").agg(
        F.count("*").alias("n_ticks"),
        F.count_if(is_late).alias("n_late"),
        F.max(lateness).alias("max_behind_us"),
        F.count_if(~has_same_predecessor).alias("n_other_previous"),
    )


def measure_drains(commands: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the in-flight tick count at each drain command and the wait until the last arrives.

    Each tick produces a +1 event when emitted and a -1 event on arrival. A running sum over these
    events avoids joining every command to all ticks of its step.
    """

    def build_event(time_col: str, id_col: str, delta: int) -> Column:
        return F.struct(
            F.col(time_col).alias("at"),
            F.col(id_col).alias("id"),
            F.lit(delta).alias("by"),
        )

    tick_deltas = F.array(
        build_event("ticked_at", "tick_id", 1), build_event("arrived_at", "tick_id", -1)
    )
    delayed_ticks = ticks.filter(F.col("ticked_at") < F.col("arrived_at"))
    drain_events = commands.filter(F.col("command") == DRAIN).select(
        "step_id", F.inline(F.array(build_event("issued_at", "command_id", 0)))
    )
    events = (
        delayed_ticks.select("step_id", "arrived_at", F.inline(tick_deltas))
        .unionByName(drain_events, allowMissingColumns=True)
        .withColumn("is_drain", F.col("by") == 0)
    )
    backlog = Timeline.of(events, ["at", "is_drain", "id"]).scan(
        n_pending=sum_before(F.col("by")), last_arrival=max_before(F.col("arrived_at"))
    )
    return backlog.rows.filter("is_drain").select(
        F.col("id").alias("command_id"),
        "step_id",
        F.col("at").alias("issued_at"),
        "n_pending",
        micros_between(F.col("at"), F.greatest("at", "last_arrival")).alias("wait_us"),
    )
