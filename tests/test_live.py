"""Tests for continuous steps in wall-clock time. Timestamps vary, so the tests check invariants."""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from rowmill.plans.live import live_pause_resume, live_tick_streams
from rowmill.streaming import live
from rowmill.streaming.live import LiveTicker
from tests.support import add_input_file, make_df, settings, make_step

DELAYS = {1: 1, 2: 50, 3: 700, 4: 2000, 5: 2**63 - 1}
VALUES = ["crate", None, ""]
TENTH_SECOND = timedelta(milliseconds=100)


@pytest.fixture
def data_dir(spark, tmp_path):
    active_steps = [
        make_step(n, "continuous", delay_ms=d, column_values=VALUES)
        for n, d in DELAYS.items()
    ]
    idle_steps = [
        make_step(10 + n, "continuous", delay_ms=d) for n, d in enumerate([None, -1, 0])
    ]
    add_input_file(
        tmp_path, "step_defs", [*active_steps, *idle_steps, make_step(20, "bounded")]
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        yield str(tmp_path)


def now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def parse_timestamp(text: str) -> datetime:
    return datetime.strptime(text, "%Y/%m/%d %H:%M:%S.%f")


def make_ticker(folder, *step_ids: int) -> LiveTicker:
    steps = [make_step(n, "continuous", delay_ms=100) for n in step_ids]
    return LiveTicker(make_df(folder.spark, "step_defs", steps), "ticker", folder)


def run_until(ticker: LiveTicker, n_beats: int) -> None:
    ticker.start()
    try:
        while ticker.table.next_batch_id() < n_beats:
            assert not ticker.wait(0.1)
    finally:
        ticker.stop()


def assert_ticks_chained(ticker: LiveTicker, step_id: int) -> None:
    rows = sorted(ticker.table.read_step(step_id).collect())
    assert [row.tick_no for row in rows] == list(range(len(rows)))
    assert [row.prev_time for row in rows] == [
        "null",
        *(row.cur_time for row in rows[:-1]),
    ]


def test_each_step_ticks_at_its_own_interval_until_deadline(spark, data_dir):
    start_time = now()
    rows = sorted(live_tick_streams(spark, data_dir, seconds=2).collect())

    assert spark.streams.active == []
    assert [row.step_id for row in rows] == list(DELAYS)
    # The machine may fall behind, so use the 1 ms step to measure the effective run duration.
    effective_ms = len(rows[0].cur_times) - 1
    assert effective_ms <= 2000
    for row in rows:
        timestamps = [parse_timestamp(text) for text in row.cur_times]
        assert (row.delay_ms, row.row_values) == (DELAYS[row.step_id], VALUES)
        assert row.prev_times == ["null", *row.cur_times[:-1]]
        assert timestamps == sorted(timestamps)
        assert start_time - TENTH_SECOND < timestamps[0] and timestamps[-1] < now()
        assert len(timestamps) == 1 + effective_ms // row.delay_ms


def test_stall_leaves_gap_and_missed_ticks_are_not_backfilled(folder, monkeypatch):
    ticker, stall_bounds = make_ticker(folder, 1), []
    original_append = ticker.table.append

    def append_and_stall_once(*args, **kwargs) -> None:
        original_append(*args, **kwargs)
        if not stall_bounds:
            stall_bounds.append(now())
            time.sleep(5)
            stall_bounds.append(now())

    monkeypatch.setattr(ticker.table, "append", append_and_stall_once)
    run_until(ticker, n_beats=2)

    rows = sorted(ticker.rows().collect())
    assert not [
        row for row in rows if stall_bounds[0] < row.ticked_at < stall_bounds[1]
    ]
    assert parse_timestamp(rows[1].cur_time) - parse_timestamp(
        rows[1].prev_time
    ) >= timedelta(seconds=5)
    assert sum(row.ticked_at == rows[1].ticked_at for row in rows) == 10
    assert_ticks_chained(ticker, 1)


def test_many_fast_steps_use_all_cores_and_no_batch_starts_after_deadline(
    spark, folder
):
    steps_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS step_id", "50L AS delay_ms", "array('crate') AS column_values"
    )
    ticker = LiveTicker(steps_df, "many", folder)
    ticker.run_for(3, reader=lambda df: None)

    ticks_df = ticker.rows()
    first_batch_df = ticks_df.filter("tick_no = 0").select(F.input_file_name())
    assert first_batch_df.count() == 50_000
    assert first_batch_df.distinct().count() == spark.sparkContext.defaultParallelism
    assert ticks_df.select(F.max("ticked_at") - F.min("ticked_at")).first()[
        0
    ] < timedelta(seconds=3.1)


def test_tick_chains_survive_schedule_renewal_and_compaction(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(live, "SLOTS_PER_SCHEDULE", 12)
    monkeypatch.setattr(live, "BEAT_INTERVAL", "100 milliseconds")
    steps = [make_step(n, "continuous", delay_ms=delay) for n, delay in DELAYS.items()]
    ticker = LiveTicker(make_df(spark, "step_defs", steps), "long", folder)
    run_until(ticker, n_beats=22)

    assert ticker.table.superseded()
    counts = dict(ticker.rows().groupBy("step_id").count().collect())
    for step_id, delay in DELAYS.items():
        assert counts[step_id] == 1 + (counts[1] - 1) // delay
        assert_ticks_chained(ticker, step_id)


def test_tick_chains_continue_after_pause(spark, data_dir):
    rows = live_pause_resume(spark, data_dir).collect()
    assert sorted(row.step_id for row in rows) == list(DELAYS)
    for row in rows:
        assert (row.prev_after, row.n_first_rows) == (row.last_before, 1)
        assert parse_timestamp(row.cur_after) - parse_timestamp(
            row.last_before
        ) >= timedelta(seconds=1)


def test_run_without_continuous_steps_returns_no_rows(spark, tmp_path):
    add_input_file(tmp_path, "step_defs", [make_step(1, "fed")])
    assert live_pause_resume(spark, str(tmp_path)).collect() == []


def test_reader_sees_increasing_row_counts(folder):
    ticker, counts = make_ticker(folder, 1), []

    def stop_when_count_increases(df) -> None:
        counts.append(df.count())
        if len(set(counts) - {0}) == 2:
            ticker.stop()

    ticker.run_for(60, reader=stop_when_count_increases)
    assert counts == sorted(counts)
    assert 0 < counts[-2] < counts[-1] <= ticker.rows().count() < 600


def test_start_is_idempotent_and_paused_ticker_emits_no_rows(spark, folder):
    ticker = make_ticker(folder, 1)
    ticker.start()
    try:
        ticker.start()
        with pytest.raises(ValueError, match="running already"):
            make_ticker(folder, 1).start()
        assert len(spark.streams.active) == 1
        time.sleep(1)
    finally:
        ticker.stop()

    n_rows = ticker.rows().count()
    time.sleep(1)
    assert ticker.rows().count() == n_rows >= 1
    assert_ticks_chained(ticker, 1)


def test_tick_chain_continues_after_step_skips_a_run(folder):
    for step_ids in [(1, 2), (2,), (1, 2, 3)]:
        ticker = make_ticker(folder, *step_ids)
        ticker.run_for(0.05)
    assert dict(ticker.rows().groupBy("step_id").count().collect()) == {
        1: 2,
        2: 3,
        3: 1,
    }
    for step_id in (1, 2, 3):
        assert_ticks_chained(ticker, step_id)


def test_tick_chain_continues_after_interrupted_run(spark, folder):
    ticker = make_ticker(folder, 1)
    ticker.start(seconds=60)
    while ticker.rows().isEmpty():
        assert not ticker.wait(0.2)
    (query,) = spark.streams.active
    query.stop()
    n_rows_before = ticker.rows().count()

    restarted_ticker = make_ticker(folder, 1)
    restarted_ticker.run_for(0.3)

    assert restarted_ticker.rows().count() > n_rows_before
    assert_ticks_chained(restarted_ticker, 1)
