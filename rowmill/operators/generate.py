"""Generate rows by replicating a single template or each row of a template DataFrame."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.numbers import div
from rowmill.schema import Template
from rowmill.settings import BLOCK_ROWS, get_task_count

_NUMBERS_PER_TASK = 50_000_000


def numbered_rows(spark: SparkSession, limit: int) -> DataFrame:
    """Generate `row_no` from 1 to `limit` as a base for derived columns; empty if `limit` < 1."""
    limit = max(limit, 0)
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(limit / _NUMBERS_PER_TASK)
    )
    return spark.range(1, limit + 1, numPartitions=n_partitions).toDF("row_no")


def generate_constant_rows(
    spark: SparkSession, template: Template, limit: int
) -> DataFrame:
    """Generate `limit` identical typed rows; empty if `limit` < 1."""
    return numbered_rows(spark, limit).select(*template.constants())


def _cut(ranges: DataFrame, max_length: Column) -> DataFrame:
    """Split each inclusive `_first` to `_last` range into chunks of at most `max_length` values."""
    chunk_end = F.col("_first") + F.least(
        F.col("_length") - 1, F.col("_last") - F.col("_first")
    )
    return (
        ranges.withColumn("_length", max_length)
        .withColumn("_first", F.explode(F.sequence("_first", "_last", "_length")))
        .withColumn("_last", chunk_end)
    )


def repeat(
    templates: DataFrame,
    count: Column,
    index_column: str,
    first: Column | int = 1,
    *,
    sort_by: Sequence[str] = (),
    spread: bool = True,
) -> DataFrame:
    """Replicate each row `count` times, numbering the copies from `first` in `index_column`.

    A null or non-positive count yields no rows. Large counts are split into one index range per
    task, and only the ranges are shuffled, never the generated rows. Tasks explode their ranges in
    blocks, so memory use does not grow with the count. `sort_by` sorts within each partition at no
    extra cost. `spread=False` skips the shuffle, which suits small counts.
    """
    spark = templates.sparkSession
    block_rows = F.lit(BLOCK_ROWS.of(spark))
    first = F.lit(first).cast("bigint")
    ranges = templates.filter(count > 0).withColumns(
        {"_first": first, "_last": first + (count - 1)}
    )
    if spread:
        n_tasks = get_task_count(spark)
        # Set the partition count explicitly, or AQE would coalesce the small, unexploded ranges.
        ranges = _cut(
            ranges, F.greatest(block_rows, div(count, n_tasks) + 1)
        ).repartition(n_tasks)
    # Whole-stage codegen buffers all output from one input row in memory. Sorting between the two
    # generators limits that buffer to one block instead of a whole range.
    blocks = _cut(ranges, block_rows).sortWithinPartitions(*sort_by, "_first")
    indices = F.explode(F.sequence("_first", "_last"))
    return blocks.withColumn(index_column, indices).drop("_first", "_last", "_length")
