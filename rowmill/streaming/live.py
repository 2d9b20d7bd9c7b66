"""Continuous steps driven by the wall clock.

All steps share one stream, whose micro-batches act as a heartbeat. Each micro-batch reads the clock
and emits the rows that became due since the previous one, all with the same timestamp. A batch
catches up by at most one second. If the machine stalls or falls behind, the steps therefore tick
more slowly, and their time pairs show the gap.

A batch is a single parallel pass over the cached steps, with no join or shuffle. It writes no
state: each step's last tick is derived from the clock readings of recent batches.
"""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowmill.functions.numbers import div
from rowmill.functions.times import (
    NO_PREVIOUS_TIME,
    from_epoch_micros,
    format_timestamp,
)
from rowmill.operators.clock import DEFAULT_RUN_SECONDS, tick_values
from rowmill.operators.extremes import greatest_row
from rowmill.sources.folders import Folder
from rowmill.sources.tables import AppendTable, SnapshotTable
from rowmill.streaming.streams import CallbackStream

BEAT_INTERVAL = "500 milliseconds"
POLL_SECONDS = 1.0

# Steps are scheduled in slots of run time, which excludes any time skipped by a late batch.
_SLOT_MS = 100
_MAX_SLOTS_PER_BEAT = 10
# After this many slots, each step's last tick is saved and the clock readings are cleared.
SLOTS_PER_SCHEDULE = 600

_LAST_TICK_SCHEMA = "step_id bigint, tick_no bigint, ticked_at timestamp_ntz"
_ROWS = f"{_LAST_TICK_SCHEMA}, delay_ms bigint, cur_time string, prev_time string, row_values array<string>"
_STEP_CONFIG_SCHEMA = "delay_ms bigint, column_values array<string>"
# `due_ms` is the run time from the schedule's first slot to the step's next tick.
_SCHEDULE_SCHEMA = f"{_LAST_TICK_SCHEMA}, {_STEP_CONFIG_SCHEMA}, due_ms bigint"

_log = logging.getLogger(__name__)


def log_row_count(rows: DataFrame) -> None:
    """Log the current row count. This is the default `reader` callback."""
    _log.info("%d rows so far", rows.count())


class _RunClock:
    """Clock for a single run. `readings` holds the wall-clock time of each recent slot."""

    def __init__(self, seconds: float | None) -> None:
        self.readings: list[int] = []
        self._length = math.inf if seconds is None else seconds
        self._is_stopped = False
        self._began: float | None = None
        self._slots_passed = self._reading = 0

    def stop(self) -> None:
        self._is_stopped = True

    @property
    def is_over(self) -> bool:
        """Whether the run has ended. A run with a positive duration always gets its first batch."""
        if self._began is None:
            return self._length <= 0
        return self._is_stopped or time.monotonic() - self._began >= self._length

    def advance(self) -> None:
        """Record readings for new slots. They never decrease, even if the system clock goes back."""
        now = time.monotonic()
        self._began = now if self._began is None else self._began
        self._reading = max(self._reading, time.time_ns() // 1000)
        slots_passed = int(min(now - self._began, self._length) * 1000) // _SLOT_MS + 1
        n_new_slots = min(slots_passed - self._slots_passed, _MAX_SLOTS_PER_BEAT)
        self.readings += [self._reading] * n_new_slots
        self._slots_passed = slots_passed


def _count_due_ticks(n_slots: Column) -> Column:
    """Count a step's ticks that are due by the start of the last of `n_slots` slots."""
    overdue_ms = (n_slots - 1) * _SLOT_MS - F.col("due_ms")
    return F.when(overdue_ms < 0, 0).otherwise(div(overdue_ms, F.col("delay_ms")) + 1)


def _with_clock_readings(
    schedule: DataFrame, readings: list[int], n_old_slots: int
) -> DataFrame:
    readings_array = F.split(F.lit(" ".join(map(str, readings))), " ").cast(
        "array<bigint>"
    )
    clock_state = F.struct(
        readings_array.alias("readings"), F.lit(n_old_slots).alias("n_old_slots")
    )
    # A generator keeps these literals out of the generated code, so all batches can reuse that code.
    return schedule.select("*", F.inline(F.array(clock_state)))


def _advance_schedule() -> dict[str, Column]:
    """Return columns for a step's last tick and next due time after the first `n_old_slots` slots."""
    n_emitted = F.zeroifnull(_count_due_ticks(F.col("n_old_slots")))
    delay = F.col("delay_ms")
    last_slot = div(
        F.col("due_ms") + (n_emitted - 1) * delay + (_SLOT_MS - 1), _SLOT_MS
    )
    last_reading = from_epoch_micros(F.get("readings", last_slot.cast("int")))
    return {
        "tick_no": F.coalesce("tick_no", F.lit(-1)) + n_emitted,
        "ticked_at": F.when(n_emitted > 0, last_reading).otherwise(F.col("ticked_at")),
        "due_ms": F.col("due_ms") - F.col("n_old_slots") * _SLOT_MS + n_emitted * delay,
    }


def _build_row_generator(time_zone: str) -> Callable[[DataFrame], DataFrame]:
    """Build, once per ticker, the transform from `_with_clock_readings` output to new slots' rows."""
    last_tick_no = F.col("tick_no")
    last_ticked_at = F.col("ticked_at")
    now = F.col("now")
    n_new_ticks = _count_due_ticks(F.size("readings") - F.col("n_old_slots"))
    schedule_columns = _advance_schedule() | {
        "now": from_epoch_micros(F.element_at("readings", -1))
    }
    step_columns = {
        "cur_time": format_timestamp(now, time_zone),
        "prev_time": F.coalesce(
            format_timestamp(last_ticked_at, time_zone), F.lit(NO_PREVIOUS_TIME)
        ),
    }
    tick_offset = F.explode(F.sequence(F.lit(1), n_new_ticks))
    tick_columns = {
        "tick_no": last_tick_no + F.col("nth"),
        "ticked_at": now,
        "prev_time": F.when(F.col("nth") == 1, F.col("prev_time")).otherwise(
            F.col("cur_time")
        ),
    }
    is_due = n_new_ticks > 0
    row_values = tick_values()
    return lambda steps: (
        steps.withColumns(schedule_columns)
        .filter(is_due)
        .withColumns(step_columns)
        .withColumn("nth", tick_offset)
        .withColumns(tick_columns)
        .withColumn("row_values", row_values)
    )


class LiveTicker:
    """Runs steps on the wall clock and appends their rows to `table`.

    `steps` has `step_id`, a positive `delay_ms` and `column_values`. All state is stored in `folder`,
    so any ticker using that folder resumes from each step's last tick number and timestamp.
    """

    def __init__(
        self, steps: DataFrame, name: str, folder: Folder, time_zone: str = "UTC"
    ) -> None:
        self.table = AppendTable(folder / "rows", _ROWS)
        self._saved = SnapshotTable(folder / "schedule", _SCHEDULE_SCHEMA)
        self._steps = steps.to(
            StructType.fromDDL(f"step_id bigint, {_STEP_CONFIG_SCHEMA}")
        )
        self._make_rows = _build_row_generator(time_zone)
        self._clock = _RunClock(0)
        self._schedule: DataFrame | None = None
        self._compactor = ThreadPoolExecutor(1)
        self._compaction: Future | None = None
        heartbeats = (
            folder.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        self._stream = CallbackStream(heartbeats, self._beat, name, folder)
        self.name = self._stream.name

    @property
    def is_running(self) -> bool:
        return self._stream.is_running

    def rows(self) -> DataFrame:
        """Return the rows written so far."""
        return self.table.read()

    def start(self, seconds: float | None = None) -> None:
        """Emit a row for each step now and after every delay, for `seconds` or until `stop`.

        Does nothing if the ticker is already running.
        """
        if not self.is_running:
            self._use_schedule(None)
            self._clock = _RunClock(seconds)
            self._stream.start(every=BEAT_INTERVAL)

    def stop(self) -> None:
        """Pause once the current micro-batch has written its rows."""
        self._clock.stop()
        self.wait()

    def wait(self, seconds: float | None = None) -> bool:
        """Wait for the run to end and return whether it has. Raises the error if the run failed."""
        return self._stream.wait(seconds)

    def run_for(
        self,
        seconds: float = DEFAULT_RUN_SECONDS,
        reader: Callable[[DataFrame], None] = log_row_count,
    ) -> None:
        """Run for `seconds`, calling `reader` about once a second with the rows written so far."""
        self.start(seconds)
        try:
            while not self.wait(POLL_SECONDS):
                reader(self.rows())
        finally:
            self.stop()

    def _use_schedule(self, schedule: DataFrame | None) -> None:
        """Replace the cached schedule, repartitioning it across all cores. None clears the cache."""
        if self._schedule is not None:
            self._schedule.unpersist()
        self._schedule = None
        if schedule is not None:
            n_cores = schedule.sparkSession.sparkContext.defaultParallelism
            partitioned = schedule.repartition(
                max(schedule.limit(n_cores).count(), 1), "step_id"
            )
            self._schedule = partitioned.sortWithinPartitions("step_id").persist()
            self._schedule.count()

    def _first_schedule(self) -> DataFrame:
        """Build the initial schedule: each step has its last tick from earlier runs and is due now.

        Only rows written since the last saved schedule are read. Steps that are not part of this
        run are retained with a null delay.
        """
        tick_columns = ["step_id", "tick_no", "ticked_at"]
        recent_rows = self.table.read_since(max(self._saved.versions(), default=0))
        ticks = (
            self._saved.read()
            .select(tick_columns)
            .union(recent_rows.select(tick_columns))
        )
        last_ticks = greatest_row(ticks, by=["tick_no"], per=["step_id"])
        schedule = self._steps.join(last_ticks, "step_id", "full")
        return schedule.withColumn("due_ms", F.lit(0).cast("bigint"))

    def _renew_schedule(self, schedule: DataFrame, batch_id: int) -> None:
        """Save a schedule, versioned by the first batch it does not cover, and switch to it."""
        self._saved.overwrite(schedule, batch_id)
        self._use_schedule(self._saved.read())
        self._clock.readings.clear()

    def _beat(self, _: DataFrame, batch_id: int) -> None:
        clock = self._clock
        if self.table.has_batch(batch_id) or self._saved.has_batch(batch_id):
            return
        if not clock.is_over:
            if self._schedule is None:
                self._renew_schedule(self._first_schedule(), batch_id)
            elif len(clock.readings) >= SLOTS_PER_SCHEDULE:
                with_readings = _with_clock_readings(
                    self._schedule, clock.readings, len(clock.readings)
                )
                self._renew_schedule(
                    with_readings.withColumns(_advance_schedule()), batch_id
                )
            n_old_slots = len(clock.readings)
            clock.advance()
            if len(clock.readings) > n_old_slots:
                rows = self._make_rows(
                    _with_clock_readings(self._schedule, clock.readings, n_old_slots)
                )
                self.table.append(rows, batch_id, compact=False)
                self._compact_aside()
        if clock.is_over:
            self._use_schedule(None)
            # Stopping blocks until this batch finishes, so it must run on another thread.
            threading.Thread(target=self._stream.stop).start()

    def _compact_aside(self) -> None:
        """Compact old batches in the background. A failure ends the run one batch later."""
        if self._compaction is not None:
            if not self._compaction.done():
                return
            finished, self._compaction = self._compaction, None
            finished.result()
        self._compaction = self._compactor.submit(self.table.compact)
