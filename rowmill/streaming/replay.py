"""Replay a stored log of unordered files as a stream of ordered loads."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.times import epoch_micros, from_epoch_micros
from rowmill.settings import LOAD_ROWS
from rowmill.sources.folders import Folder
from rowmill.sources.inputs import stream_input
from rowmill.sources.landing import LandingZone
from rowmill.streaming.streams import CallbackStream, Stream

# Maps a batch and its id to each row's load number and the loads to create even if empty.
LoadPartitioner = Callable[[DataFrame, int], tuple[Column, Sequence[int]]]

_SAMPLES_PER_LOAD = 1000


class Replay:
    """Replays the `log` stream as the `rows` stream, split into loads by `partitioner`.

    Each batch of `log` is ordered independently, so a batch should hold all pending files. Each file
    is read once: a later replay in the same folder only emits rows from new files. The file source
    does not guarantee file order, so a load is moved to the landing zone only after the consumer of
    `rows` has processed the previous one.
    """

    def __init__(
        self, log: DataFrame, partitioner: LoadPartitioner, name: str, folder: Folder
    ) -> None:
        self._cut = partitioner
        self._waiting = folder / "waiting"
        self._follower: Stream | None = None
        self.intake = CallbackStream(log, self._take, name, folder)
        self.landing = LandingZone(folder / "landing", log.schema)
        self.rows = self.landing.stream(whole_loads=True)

    def through(self, stream: Stream, seconds: float | None = 0) -> None:
        """Send all pending loads through `stream`, then tail the log as `Stream.run` does.

        The stream is restarted once, after the first load, and keeps running for the rest.
        """
        self.intake.drain()
        try:
            self.land_next(stream)
            while self._loads():
                stream.start()
                self.land_next(stream)
            if seconds != 0:
                self.follow(stream)
                self.intake.wait(seconds)
        finally:
            self.stop()
            stream.stop()

    def land_next(self, stream: Stream) -> bool:
        """Process the next pending load with `stream` and return whether there was one."""
        loads = self._loads()
        # A load that landed just before a crash must not share a batch with the next load.
        if not loads or (self.landing.load_count() and not stream.is_running):
            stream.drain()
        if loads:
            self.landing.admit(loads[0])
            stream.drain()
        return bool(loads)

    def follow(self, stream: Stream) -> None:
        """Start `stream` and feed it the log's files as they arrive, until `stop` is called."""
        stream.start()
        stream.drain()
        while self.land_next(stream):
            pass
        self._follower = stream
        self.intake.start()

    def stop(self) -> None:
        self._follower = None
        self.intake.stop()

    def _loads(self) -> list[Folder]:
        """List the pending loads in order. Only the most recent batches can contain any."""
        loads: list[Folder] = []
        for batch_dir in reversed(self._waiting.numbered("batch").values()):
            if not (pending := list(batch_dir.numbered("load").values())):
                break
            loads = pending + loads
        return loads

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch partitioned by load, without a shuffle."""
        target = self._waiting / f"batch={batch_id}"
        if not target.exists():
            load_column, required_loads = self._cut(batch, batch_id)
            staged = self._waiting.stage(
                batch.withColumn("load", load_column), ["load"]
            )
            for load_no in required_loads:
                (staged / f"load={load_no}").create()
            if staged.numbered("load"):
                staged.publish(target)
            else:
                staged.remove()
        while (consumer := self._follower) and self.land_next(consumer):
            pass


def replay_input(
    data_dir: str, table: str, partitioner: LoadPartitioner, name: str, folder: Folder
) -> Replay:
    """Create a replay of an input table in `data_dir` for job `name`, with its state in `folder`."""
    log = stream_input(folder.spark, data_dir, table, all_at_once=True)
    return Replay(log, partitioner, f"{name}_replay", folder / "replay")


def replay_ticks(data_dir: str, name: str, folder: Folder) -> Replay:
    """Create a replay of the clock ticks in `data_dir`, in arrival order."""
    return replay_input(
        data_dir, "clock_ticks", partition_by_time("arrived_at"), name, folder
    )


def partition_by_column(load_column: str) -> LoadPartitioner:
    """Return a partitioner that reads each row's load number from `load_column`."""
    return lambda batch, batch_id: (F.col(load_column), ())


def partition_by_time(time_column: str) -> LoadPartitioner:
    """Return a partitioner that splits rows by `time_column` range into loads of bounded size."""
    return lambda batch, batch_id: (
        _count_boundaries_below(
            F.col(time_column), _compute_load_boundaries(batch, F.col(time_column))
        ),
        (),
    )


def partition_at_boundaries(
    time_column: str, boundaries: Sequence[Column]
) -> LoadPartitioner:
    """Split the first batch into loads at ascending `boundaries`. Each later batch is one load."""

    def assign_loads(batch: DataFrame, batch_id: int) -> tuple[Column, Sequence[int]]:
        boundary_flags = [
            (F.col(time_column) >= boundary).cast("int")
            for boundary in boundaries
            if batch_id == 0
        ]
        return sum(boundary_flags, F.lit(0)), range(len(boundary_flags) + 1)

    return assign_loads


def _compute_load_boundaries(log: DataFrame, timestamp: Column) -> list[Column]:
    """Estimate the timestamps that split a log into two or more loads of roughly equal size."""
    n_rows = max(log.count(), 1)
    n_loads = max(2, math.ceil(n_rows / LOAD_ROWS.of(log.sparkSession)))
    sample = log.sample(min(1.0, n_loads * _SAMPLES_PER_LOAD / n_rows), seed=0)
    quantiles = [n / n_loads for n in range(1, n_loads)]
    (boundaries,) = sample.select(
        F.percentile_approx(epoch_micros(timestamp), quantiles)
    ).first()
    return [from_epoch_micros(F.lit(micros)) for micros in boundaries or ()]


def _count_boundaries_below(
    value: Column, boundaries: Sequence[Column], offset: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted `boundaries` less than `value`."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    lower = _count_boundaries_below(value, boundaries[:middle], offset)
    upper = _count_boundaries_below(
        value, boundaries[middle + 1 :], offset + middle + 1
    )
    return F.when(value <= boundaries[middle], lower).otherwise(upper)
