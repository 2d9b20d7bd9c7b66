"""Row counts over time windows and fixed-size batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.functions.numbers import div
from rowmill.operators.generate import repeat
from rowmill.operators.timeline import Timeline, sum_before

WINDOW_LENGTH = "5 seconds"
REFRESH_INTERVAL = "3 seconds"
FLUSH_ROWS = 1200


def count_per_window(
    df: DataFrame,
    time_col: str,
    per: Sequence[str] = (),
    window_duration: str = WINDOW_LENGTH,
) -> DataFrame:
    """Count rows per tumbling window in a batch or streaming DataFrame."""
    counts = df.groupBy(*per, F.window(time_col, window_duration)).count()
    return counts.select(
        *per,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("count").alias("n_rows"),
    )


def count_per_refresh(
    ticks: DataFrame,
    window_duration: str = WINDOW_LENGTH,
    refresh_interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Compute new and cumulative tick counts per step and window at each output refresh."""
    arrivals = (
        ticks.withColumn(
            "window_start", F.window("ticked_at", window_duration)["start"]
        )
        .withColumn("refreshed_at", F.window("arrived_at", refresh_interval)["end"])
        .groupBy("step_id", "window_start", "refreshed_at")
        .agg(F.count("*").alias("n_new"))
    )
    # After aggregation, each partition has one row per refresh, regardless of tick volume.
    cumulative_window = Window.partitionBy("step_id", "window_start").orderBy(
        "refreshed_at"
    )
    return arrivals.withColumn("n_so_far", F.sum("n_new").over(cumulative_window))


def split_into_batches(
    added_rows: DataFrame, batch_size: int = FLUSH_ROWS
) -> DataFrame:
    """Split each step's rows into consecutive batches of `batch_size`, with first and last ids."""
    timeline = Timeline.of(added_rows.drop("row_values"), ["added_at", "row_id"])
    with_offsets = timeline.scan(start=sum_before(F.col("n_copies"))).rows
    # A row's copies occupy the offset range [start, end), which may span several batches.
    start, end = F.col("start"), F.col("end")
    first_batch = div(start, batch_size) + 1
    last_batch = div(end - 1, batch_size) + 1
    offset_ranges = (
        with_offsets.withColumn("end", start + F.col("n_copies"))
        .groupBy(
            "step_id", first_batch.alias("first_batch"), last_batch.alias("last_batch")
        )
        .agg(
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            *_boundary_aggregates("row_id", "row_id"),
        )
    )
    batch_end = F.col("batch_no") * batch_size
    n_rows = F.sum(F.least(end, batch_end) - F.greatest(start, batch_end - batch_size))
    return (
        repeat(offset_ranges, last_batch - first_batch + 1, "batch_no", first_batch)
        .groupBy("step_id", "batch_no")
        .agg(
            n_rows.alias("n_rows"), *_boundary_aggregates("first_row_id", "last_row_id")
        )
        .withColumnRenamed("added_at", "flushed_at")
    )


def _boundary_aggregates(first_id_col: str, last_id_col: str) -> list[Column]:
    """Return aggregates for the first id, last id and latest `added_at` of consecutive rows."""
    return [
        F.min_by(first_id_col, "start").alias("first_row_id"),
        F.max_by(last_id_col, "start").alias("last_row_id"),
        F.max("added_at").alias("added_at"),
    ]
