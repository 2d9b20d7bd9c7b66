"""Row counts per time window, kept in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.times import to_instant, to_timestamp_ntz
from rowmill.operators.windows import REFRESH_INTERVAL, count_per_window
from rowmill.sources.folders import Folder
from rowmill.sources.tables import SnapshotTable
from rowmill.streaming.streams import Stream

ALLOWED_LATENESS = "1 hour"


class WindowCountStream(Stream):
    """Maintains counts for all windows in `table`. With no watermark, late rows are never dropped.

    The state has one row per window, so it grows with the time range rather than the row volume.
    """

    def __init__(self, df: DataFrame, time: str, name: str, folder: Folder) -> None:
        counts = count_per_window(df, time)
        self.table = SnapshotTable(folder / "counts", counts.schema)
        writer = counts.writeStream.outputMode("complete").foreachBatch(self._publish)
        super().__init__(writer, name, folder)

    def start(self, every: str | None = REFRESH_INTERVAL) -> None:
        super().start(every)

    def _publish(self, counts: DataFrame, _batch_id: int) -> None:
        # Write retried batches too: the overwrite is idempotent, and it commits Spark's state.
        self.table.overwrite(counts)


def closed_window_counts(
    ticks: DataFrame, lateness: str = ALLOWED_LATENESS
) -> DataFrame:
    """Return a stream of final window counts per step, given ticks in arrival order.

    A tick is counted only if it arrived at or after its event time, with a delay under `lateness`.
    Clock skew therefore cannot push the watermark ahead, and the watermark never drops such a tick,
    regardless of batch boundaries.
    """
    ticked_at = F.col("ticked_at")
    arrived_at = F.col("arrived_at")
    lateness_cutoff = arrived_at - F.expr(f"INTERVAL {lateness}")
    on_time_ticks = ticks.filter(
        (ticked_at <= arrived_at) & (ticked_at > lateness_cutoff)
    )
    # Watermarks require TIMESTAMP rather than TIMESTAMP_NTZ.
    watermarked = on_time_ticks.withColumn(
        "instant", to_instant(ticked_at)
    ).withWatermark("instant", lateness)
    counts = count_per_window(watermarked, "instant", per=["step_id"])
    bounds = {
        name: to_timestamp_ntz(F.col(name)) for name in ("window_start", "window_end")
    }
    return counts.withColumns(bounds)
