"""Tuning settings read from the Spark session config. None of them affects results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden with `--conf` or `spark.conf.set`."""

    key: str
    default: Callable[[SparkSession], int]

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, None) or self.default(spark))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


def _get_core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work whose size Spark cannot estimate from its input."""
    return max(
        _get_core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


# Skew threshold: keys with more rows than this are split across tasks in joins and ordered scans.
SLICE_ROWS = Setting("spark.rowmill.sliceRows", lambda _: 200_000)

# Rows per block when generating copies of a template. Larger counts are distributed across tasks.
BLOCK_ROWS = Setting("spark.rowmill.blockRows", lambda _: 50_000)

# Maximum total input size per micro-batch. A batch always includes at least one file.
BATCH_BYTES = Setting(
    "spark.rowmill.batchBytes", lambda spark: get_task_count(spark) * 128 * 2**20
)

# Approximate rows per load when replaying a stored log in arrival order.
LOAD_ROWS = Setting(
    "spark.rowmill.loadRows", lambda spark: get_task_count(spark) * 1_000_000
)

# Minimum number of step buckets for a table that is updated in place.
STEP_BUCKETS = Setting("spark.rowmill.stepBuckets", lambda _: 1)

# Retention period for superseded data, so that existing readers can still access it.
RETAIN_SECONDS = Setting("spark.rowmill.retainSeconds", lambda _: 600)
