"""Streaming jobs. Each processes its pending input, stops, and returns its stored output.

Rerunning a job with the same `work_dir` processes only new input. With `seconds`, a job keeps
running for that long after clearing the backlog, and processes new files as they arrive.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.times import reading
from rowmill.operators.views import publish
from rowmill.plans.reports import ARGMAX_ORDER_COLUMNS
from rowmill.schema import Schema
from rowmill.sources.folders import Folder, resolve_work_folder
from rowmill.sources.inputs import stream_input
from rowmill.sources.tables import AppendTable
from rowmill.streaming.replay import (
    partition_by_column,
    partition_at_boundaries,
    replay_input,
    replay_ticks,
)
from rowmill.streaming.streams import CallbackStream, TableStream, run_concurrently
from rowmill.streaming.timepairs import LandedTickStream, TimePairStream
from rowmill.streaming.upserts import ArgmaxRowStream, RowTotals
from rowmill.streaming.windows import WindowCountStream, closed_window_counts

IDLE_LIMIT = timedelta(hours=1)
LOAD_BOUNDARIES = ("2025-10-28 00:00:00", "2025-11-01 00:00:00")

# The input tables that are streamed concurrently, mapped to their event time columns.
_EVENT_TIME_COLUMNS = {
    "added_rows": "added_at",
    "raw_rows": "emitted_at",
    "clock_ticks": "arrived_at",
}
_SNAPSHOT_SCHEMA = (
    "snapshot_no int, step_id bigint, n_rows bigint, last_added_at timestamp_ntz"
)


def typed_projection_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Append streamed raw rows to a table and expose it as a named view with a declared schema."""
    name = "typed_projection_stream"
    raw_rows = stream_input(spark, data_dir, "raw_rows")
    stream = TableStream(raw_rows, name, resolve_work_folder(spark, name, work_dir))
    stream.run(seconds)
    schema = Schema.of({"label": "String", "qty": "Int", "amount": "Double"})
    typed_rows = stream.snapshot().select(
        "raw_id", "step_id", *schema.by_name(F.col("cells"))
    )
    return publish(typed_rows, name)


def latest_row_upsert_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Upsert the latest added row per step; late or duplicate rows never overwrite it."""
    name = "latest_row_upsert_stream"
    added_rows = stream_input(spark, data_dir, "added_rows")
    folder = resolve_work_folder(spark, name, work_dir)
    stream = ArgmaxRowStream(added_rows, ["added_at", "row_id"], name, folder)
    stream.run(seconds)
    return stream.table.read().select("step_id", "row_id", "added_at", "row_values")


def argmax_row_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Maintain a table of each step's raw row with the highest `qty` as rows stream in."""
    name = "argmax_row_stream"
    columns = Schema.of({"label": "String", "qty": "Int"}).by_name(F.col("cells"))
    raw_rows = stream_input(spark, data_dir, "raw_rows")
    typed_rows = raw_rows.select("step_id", "raw_id", "emitted_at", *columns)
    stream = ArgmaxRowStream(
        typed_rows,
        ARGMAX_ORDER_COLUMNS,
        name,
        resolve_work_folder(spark, name, work_dir),
    )
    stream.run(seconds)
    return stream.table.read()


def row_counts_callback_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Pass each micro-batch of added rows to a callback that maintains running totals per step."""
    name = "row_counts_callback_stream"
    folder = resolve_work_folder(spark, name, work_dir)
    totals = RowTotals(folder / "totals")
    CallbackStream(
        stream_input(spark, data_dir, "added_rows"), totals, name, folder
    ).run(seconds)
    return totals.table.read()


def window_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Maintain the complete table of added row counts per five-second window, across all steps."""
    name = "window_counts_stream"
    added_rows = stream_input(spark, data_dir, "added_rows")
    stream = WindowCountStream(
        added_rows, "added_at", name, resolve_work_folder(spark, name, work_dir)
    )
    stream.run(seconds)
    return stream.table.read()


def window_counts_closed_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Append each step's tick counts as five-second windows close, and evict their state."""
    name = "window_counts_closed_stream"
    folder = resolve_work_folder(spark, name, work_dir)
    replay = replay_ticks(data_dir, name, folder)
    stream = TableStream(closed_window_counts(replay.rows), name, folder)
    replay.through(stream, seconds)
    return stream.snapshot()


def _run_time_pair_stream(
    data_dir: str,
    name: str,
    folder: Folder,
    seconds: int,
    idle_timeout: timedelta | None = None,
) -> DataFrame:
    replay = replay_ticks(data_dir, name, folder)
    stream = TimePairStream(replay.rows, name, folder, idle_timeout)
    replay.through(stream, seconds)
    return stream.table.read().drop("arrived_at")


def previous_time_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Add the previous tick's timestamp to each streamed tick, in arrival order per step."""
    name = "previous_time_stream"
    return _run_time_pair_stream(
        data_dir, name, resolve_work_folder(spark, name, work_dir), seconds
    )


def previous_time_expiring_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Add previous timestamps to streamed ticks, expiring state for steps idle for over an hour."""
    name = "previous_time_expiring_stream"
    return _run_time_pair_stream(
        data_dir, name, resolve_work_folder(spark, name, work_dir), seconds, IDLE_LIMIT
    )


def ticks_out_of_turn(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Chain time pairs across loads and flag ticks that are loaded out of arrival order."""
    name = "ticks_out_of_turn"
    folder = resolve_work_folder(spark, name, work_dir)
    replay = replay_input(
        data_dir, "landed_ticks", partition_by_column("load_no"), name, folder
    )
    stream = LandedTickStream(replay.rows, name, folder)
    replay.through(stream, seconds)
    return stream.table.read().select(
        "step_id", "tick_id", "load_no", "cur_time", "prev_time", "out_of_turn"
    )


def parallel_streams(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Stream three inputs concurrently into separate tables and count the rows stored in each."""
    folder = resolve_work_folder(spark, "parallel_streams", work_dir)
    streams = [
        TableStream(stream_input(spark, data_dir, source), source, folder / source)
        for source in _EVENT_TIME_COLUMNS
    ]
    run_concurrently(streams, seconds)
    summaries = (
        stream.snapshot()
        .groupBy(F.lit(stream.name).alias("stream_name"), "step_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(_EVENT_TIME_COLUMNS[stream.name]).alias("last_time"),
        )
        for stream in streams
    )
    return reduce(DataFrame.unionByName, summaries)


def stream_snapshots(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_cuts: tuple[str, ...] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Replay loads into a running stream and snapshot the row counts per step after each load.

    `load_cuts` are the ascending timestamps that split the added rows into loads. New rows found by
    a later run in the same `work_dir` form one additional load with its own snapshot.
    """
    name = "stream_snapshots"
    folder = resolve_work_folder(spark, name, work_dir)
    partitioner = partition_at_boundaries("added_at", list(map(reading, load_cuts)))
    replay = replay_input(data_dir, "added_rows", partitioner, name, folder)
    snapshots = AppendTable(folder / "snapshots", _SNAPSHOT_SCHEMA)
    stream = TableStream(replay.rows, name, folder)

    def take_snapshot() -> None:
        if snapshot_no := replay.landing.load_count():
            counts = (
                stream.snapshot()
                .groupBy(F.lit(snapshot_no).alias("snapshot_no"), "step_id")
                .agg(
                    F.count("*").alias("n_rows"),
                    F.max("added_at").alias("last_added_at"),
                )
            )
            snapshots.append(counts, snapshot_no)

    replay.intake.drain()
    stream.start()
    try:
        # A previous run may have crashed after landing a load but before taking its snapshot.
        stream.drain()
        take_snapshot()
        while replay.land_next(stream):
            take_snapshot()
    finally:
        stream.stop()
    return snapshots.read()
