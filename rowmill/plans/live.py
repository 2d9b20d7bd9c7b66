"""Jobs that run all continuous steps in wall-clock time."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.times import NO_PREVIOUS_TIME
from rowmill.operators.clock import DEFAULT_RUN_SECONDS
from rowmill.operators.definitions import can_tick
from rowmill.sources.folders import Folder, resolve_work_folder
from rowmill.sources.inputs import read_input
from rowmill.streaming.live import LiveTicker

_SHORT_RUN_SECONDS = 10


def _build_ticker(data_dir: str, name: str, folder: Folder) -> LiveTicker:
    steps = read_input(folder.spark, data_dir, "step_defs").filter(can_tick())
    return LiveTicker(steps, name, folder)


def live_run(
    spark: SparkSession,
    data_dir: str,
    seconds: int = DEFAULT_RUN_SECONDS,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all continuous steps concurrently for `seconds`, with output readable during the run.

    Returns the stored rows.
    """
    ticker = _build_ticker(
        data_dir, "live_run", resolve_work_folder(spark, "live_run", work_dir)
    )
    ticker.run_for(seconds)
    return ticker.table.read()


def live_tick_streams(
    spark: SparkSession, data_dir: str, seconds: int = _SHORT_RUN_SECONDS
) -> DataFrame:
    """Run a short `live_run` from scratch and collect each step's time pairs in tick order.

    A step emits at most one row per millisecond, so `seconds` bounds the array sizes.
    """
    constants = F.slice("row_values", 3, F.size("row_values"))
    ticks = F.sort_array(F.collect_list(F.struct("tick_no", "cur_time", "prev_time")))
    return (
        live_run(spark, data_dir, seconds)
        .groupBy("step_id", "delay_ms", constants.alias("row_values"))
        .agg(
            ticks["cur_time"].alias("cur_times"), ticks["prev_time"].alias("prev_times")
        )
    )


def live_pause_resume(
    spark: SparkSession, data_dir: str, run_seconds: int = 1, pause_seconds: int = 1
) -> DataFrame:
    """Run, pause and resume all continuous steps, and report time pair continuity across the pause.

    The second run uses a new ticker, which relies only on the state saved by the first.
    """
    name = "live_pause_resume"
    folder = resolve_work_folder(spark, name)
    initial_ticker = _build_ticker(data_dir, name, folder)
    initial_ticker.run_for(run_seconds)
    before_pause = initial_ticker.table.read()
    resume_batch_id = initial_ticker.table.next_batch_id()
    time.sleep(pause_seconds)
    resumed_ticker = _build_ticker(data_dir, name, folder)
    resumed_ticker.run_for(run_seconds)
    after_pause = resumed_ticker.table.read_since(resume_batch_id)

    all_rows = before_pause.withColumn("no_before", F.col("tick_no")).unionByName(
        after_pause.withColumn("no_after", F.col("tick_no")), allowMissingColumns=True
    )
    return all_rows.groupBy("step_id").agg(
        F.max_by("cur_time", "no_before").alias("last_before"),
        F.min_by("cur_time", "no_after").alias("cur_after"),
        F.min_by("prev_time", "no_after").alias("prev_after"),
        F.count_if(F.col("prev_time") == NO_PREVIOUS_TIME).alias("n_first_rows"),
    )
