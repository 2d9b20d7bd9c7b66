"""Named streaming queries that checkpoint to a folder and resume from it on restart."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowmill.functions.names import view_name
from rowmill.sources.folders import Folder

# Called with each micro-batch and its id. After a failure, the last batch may be redelivered.
BatchCallback = Callable[[DataFrame, int], None]


class Stream:
    """A streaming query that can be drained, left running, stopped and restarted."""

    def __init__(self, writer: DataStreamWriter, name: str, folder: Folder) -> None:
        self.name = view_name(name)
        self._spark = folder.spark
        checkpoint_dir = folder / "progress"
        self._writer = writer.queryName(self.name).option(
            "checkpointLocation", checkpoint_dir.path
        )
        self._query: StreamingQuery | None = None

    @property
    def is_running(self) -> bool:
        return self._query is not None and self._query.isActive

    def start(self, every: str | None = "0 seconds") -> None:
        """Start with trigger interval `every`; if None, process the available input and stop.

        Does nothing if the stream is already running. Raises ValueError if another active query in
        the session has the same name.
        """
        if self.is_running:
            return
        if any(query.name == self.name for query in self._spark.streams.active):
            raise ValueError(f"a stream named {self.name} is running already")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        self._query = self._writer.trigger(**trigger).start()

    def drain(self) -> None:
        """Process all pending input. A stream that was not running is stopped again afterwards."""
        if self.is_running:
            self._query.processAllAvailable()
        else:
            self.start(every=None)
            self.wait()

    def run(self, seconds: float | None = 0) -> None:
        """Process all pending input, keep processing new input for `seconds`, then stop.

        If `seconds` is None, run until the stream is stopped or the caller is interrupted.
        """
        self.drain()
        if seconds != 0:
            self.start()
            try:
                self.wait(seconds)
            finally:
                self.stop()

    def wait(self, seconds: float | None = None) -> bool:
        """Wait for the stream to stop and return whether it has. Raises the error if it failed."""
        if self._query is not None:
            self._query.awaitTermination(seconds)
        return not self.is_running

    def stop(self) -> None:
        """Stop the stream. Its output remains readable."""
        if self._query is not None:
            self._query.stop()


class CallbackStream(Stream):
    """A stream that passes each micro-batch to a callback, so consumers do not need to poll."""

    def __init__(
        self, df: DataFrame, callback: BatchCallback, name: str, folder: Folder
    ) -> None:
        super().__init__(df.writeStream.foreachBatch(callback), name, folder)


class TableStream(Stream):
    """A stream that appends every row exactly once to its own Parquet table."""

    def __init__(self, df: DataFrame, name: str, folder: Folder) -> None:
        self._table = (folder / "rows").create()
        self._schema = df.schema
        writer = df.writeStream.format("parquet").option("path", self._table.path)
        super().__init__(writer, name, folder)

    def snapshot(self) -> DataFrame:
        """Return an immutable snapshot of the rows written so far. Call again to see newer rows."""
        return self._spark.read.schema(self._schema).parquet(self._table.path)


def run_concurrently(streams: Iterable[Stream], seconds: float = 0) -> None:
    """Run several streams concurrently, each as in `Stream.run`.

    If any stream fails or cannot start, all started streams are stopped.
    """
    started = []
    try:
        for stream in streams:
            stream.start(every=None)
            started.append(stream)
        for stream in started:
            stream.wait()
            if seconds:
                stream.start()
        deadline = time.monotonic() + seconds
        for stream in started:
            stream.wait(max(deadline - time.monotonic(), 0.001))
    finally:
        for stream in started:
            stream.stop()
