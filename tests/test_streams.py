"""Tests for streaming query behavior during and between micro-batches."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rowmill.sources.folders import Folder
from rowmill.sources.inputs import SCHEMAS, stream_input
from rowmill.sources.landing import LandingZone
from rowmill.streaming.streams import (
    CallbackStream,
    Stream,
    TableStream,
    run_concurrently,
)
from rowmill.streaming.timepairs import TimePairStream
from rowmill.streaming.upserts import ArgmaxRowStream
from rowmill.streaming.windows import WindowCountStream, closed_window_counts
from tests.support import (
    add_input_file,
    noon_plus,
    to_multiset,
    make_df,
    count_rows_outside_files,
    settings,
)

SECONDS_PER_HOUR = 3600


class InputStreamStub:
    """Streaming source for one input table that tests populate one batch at a time."""

    def __init__(self, folder: Folder, table: str) -> None:
        self._spark, self._table = folder.spark, table
        self.landing = LandingZone(folder / "feed", SCHEMAS[table])
        self.rows = self.landing.stream()

    def send(self, stream: Stream, *rows: tuple) -> None:
        self.landing.land(make_df(self._spark, self._table, rows))
        stream.drain()


@pytest.fixture(autouse=True)
def no_stream_is_left_running(spark):
    yield
    for query in spark.streams.active:
        query.stop()


def make_added_row(row_id: int, step_id: int = 1, values: list | None = None) -> tuple:
    return row_id, step_id, noon_plus(row_id), values


def make_tick(tick_id: int, step_id: int, seconds: float) -> tuple:
    return tick_id, step_id, noon_plus(seconds), noon_plus(seconds)


def collect_previous_times(stream: TimePairStream) -> list[str]:
    """Return the time-of-day part of each stored row's `prev_time`, ordered by tick ID."""
    return [
        row.prev_time.split()[-1]
        for row in stream.table.read().orderBy("tick_id").collect()
    ]


def test_snapshots_are_isolated_from_later_batches(folder):
    source = InputStreamStub(folder, "added_rows")
    stream = TableStream(source.rows, "growing", folder)
    stream.start()
    empty_snapshot = stream.snapshot()
    source.send(stream, make_added_row(1))
    first_snapshot = stream.snapshot()
    source.send(stream, make_added_row(2), make_added_row(3))
    stream.stop()
    assert [
        df.count() for df in (empty_snapshot, first_snapshot, stream.snapshot())
    ] == [0, 1, 3]


def test_batch_bytes_limits_micro_batch_size(spark, tmp_path, folder):
    for row_id in range(3):
        add_input_file(tmp_path, "added_rows", [make_added_row(row_id)])
    sizes = {}
    with settings(spark, {"spark.rowmill.batchBytes": 1}):
        input_df = stream_input(spark, str(tmp_path), "added_rows")
    CallbackStream(
        input_df,
        lambda df, batch_id: sizes.update({batch_id: df.count()}),
        "sized",
        folder,
    ).drain()
    assert sizes == {0: 1, 1: 1, 2: 1}


def test_late_file_is_ingested_regardless_of_age(spark, tmp_path, folder):
    add_input_file(tmp_path, "added_rows", [make_added_row(1)])
    stream = TableStream(
        stream_input(spark, str(tmp_path), "added_rows"), "aged", folder
    )
    stream.drain()
    os.utime(add_input_file(tmp_path, "added_rows", [make_added_row(2)]), (0, 0))
    stream.drain()
    assert stream.snapshot().count() == 2


def test_streams_are_independent_and_active_names_must_be_unique(folder):
    sources = {
        name: InputStreamStub(folder / name, "added_rows")
        for name in ("Step One", "Step Two")
    }
    stream_one, stream_two = (
        TableStream(source.rows, name, folder / name)
        for name, source in sources.items()
    )
    stream_one.start()
    stream_two.start()
    with pytest.raises(ValueError, match="Step_One is running already"):
        TableStream(sources["Step One"].rows, "Step-One", folder / "namesake").start()

    stream_one.stop()
    sources["Step Two"].send(stream_two, make_added_row(1))

    assert (stream_one.wait(0.1), stream_two.wait(0.1)) == (True, False)
    assert (stream_one.snapshot().count(), stream_two.snapshot().count()) == (0, 1)


def test_callback_failure_propagates_and_stops_all_streams(spark, tmp_path, folder):
    add_input_file(tmp_path, "added_rows", [make_added_row(1)])
    input_df = stream_input(spark, str(tmp_path), "added_rows")
    failing_stream = CallbackStream(
        input_df, lambda df, batch_id: 1 / batch_id, "failing", folder / "failing"
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_concurrently(
            [failing_stream, TableStream(input_df, "sound", folder / "sound")]
        )
    assert spark.streams.active == []


def test_upsert_keeps_one_row_per_step_after_each_batch(folder):
    source = InputStreamStub(folder, "added_rows")
    stream = ArgmaxRowStream(source.rows, ["added_at", "row_id"], "latest", folder)
    columns = ("step_id", "row_id", "row_values")
    source.send(
        stream,
        make_added_row(5, 1, ["a"]),
        make_added_row(5, 1, ["a"]),
        make_added_row(6, 2, ["b"]),
    )
    assert to_multiset(stream.table.read(), *columns) == {
        (1, 5, ("a",)): 1,
        (2, 6, ("b",)): 1,
    }
    source.send(stream, make_added_row(4, 1, ["late"]), make_added_row(7, 2, None))
    assert to_multiset(stream.table.read(), *columns) == {
        (1, 5, ("a",)): 1,
        (2, 7, None): 1,
    }


def test_live_window_counts_are_complete_and_use_three_second_trigger(spark, folder):
    source = InputStreamStub(folder, "added_rows")
    stream = WindowCountStream(source.rows, "added_at", "counts", folder)
    stream.start()
    source.send(stream, make_added_row(0), make_added_row(9 * SECONDS_PER_HOUR))
    assert dict(stream.table.read().drop("window_end").collect()) == {
        noon_plus(0): 1,
        noon_plus(9 * SECONDS_PER_HOUR): 1,
    }
    source.send(stream, make_added_row(4))
    assert dict(stream.table.read().drop("window_end").collect()) == {
        noon_plus(0): 2,
        noon_plus(9 * SECONDS_PER_HOUR): 1,
    }
    (query,) = spark.streams.active
    assert query._jsq.streamingQuery().trigger().intervalMs() == 3000


def test_window_is_appended_only_when_closed(folder):
    source = InputStreamStub(folder, "clock_ticks")
    stream = TableStream(closed_window_counts(source.rows), "closed", folder)
    future_dated_tick = (9, 1, noon_plus(9 * SECONDS_PER_HOUR), noon_plus(1))
    source.send(
        stream,
        make_tick(1, 1, 0),
        future_dated_tick,
        make_tick(2, 2, SECONDS_PER_HOUR + 4),
    )
    assert stream.snapshot().collect() == []
    tick_within_watermark = (3, 1, noon_plus(4.9), noon_plus(SECONDS_PER_HOUR + 4.5))
    source.send(stream, tick_within_watermark, make_tick(4, 2, SECONDS_PER_HOUR + 5))
    assert to_multiset(stream.snapshot()) == {(1, noon_plus(0), noon_plus(5), 2): 1}


@pytest.mark.parametrize("idle_limit", [None, timedelta(hours=1)])
def test_keeps_out_of_order_ticks_and_drops_duplicates(folder, idle_limit):
    source = InputStreamStub(folder, "clock_ticks")
    stream = TimePairStream(source.rows, "pairs", folder, idle_limit)
    source.send(stream, make_tick(1, 1, 10), make_tick(2, 1, 30))
    source.send(stream, make_tick(1, 1, 10), make_tick(3, 1, 20), make_tick(3, 1, 20))
    source.send(stream, (9, 1, None, noon_plus(35)))
    source.send(stream, make_tick(2, 1, 30), make_tick(4, 1, 40))
    assert collect_previous_times(stream) == [
        "null",
        "12:00:10.0",
        "12:00:30.0",
        "12:00:20.0",
    ]


def test_state_is_evicted_only_for_idle_steps(folder):
    source = InputStreamStub(folder, "clock_ticks")
    stream = TimePairStream(source.rows, "expiring", folder, timedelta(hours=1))
    source.send(
        stream,
        make_tick(1, 1, 0),
        make_tick(2, 2, 1),
        make_tick(3, 3, SECONDS_PER_HOUR + 1),
    )
    assert to_multiset(stream.memory.read(), "step_id") == {(2,): 1, (3,): 1}
    source.send(
        stream,
        make_tick(4, 1, SECONDS_PER_HOUR + 1),
        make_tick(5, 2, SECONDS_PER_HOUR + 1),
    )
    assert collect_previous_times(stream) == [
        "null",
        "null",
        "null",
        "null",
        "12:00:01.0",
    ]


@pytest.mark.parametrize("kind", ["time pairs", "expiring time pairs", "latest rows"])
def test_single_step_batch_rewrites_small_fraction_of_state(spark, folder, kind):
    source = InputStreamStub(folder, "clock_ticks")
    if kind == "latest rows":
        stream = ArgmaxRowStream(source.rows, ["arrived_at"], "latest", folder)
        state = stream.table
    else:
        idle_limit = timedelta(hours=1) if kind.startswith("expiring") else None
        stream = TimePairStream(source.rows, "pairs", folder, idle_limit)
        state = stream.memory
    noon_literal = f"timestamp_ntz'{noon_plus(0)}'"
    initial_df = spark.range(100_000).selectExpr("id", "id", noon_literal, noon_literal)
    source.landing.land(initial_df.toDF(*source.rows.columns))
    stream.drain()
    files_before = state.read().inputFiles()

    source.send(stream, make_tick(-1, 7, 1))

    assert state.read().count() == 100_000
    assert 0 < count_rows_outside_files(state.read(), files_before) < 3_000
