"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a sample, which affects only partitioning and never the results.
Detection costs one scan of the key columns and runs eagerly when the operator is called.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowmill.settings import SLICE_ROWS, get_task_count

# Maximum number of fixed-width hot key entries to collect and broadcast (a few megabytes).
# Any key outside the top MAX_SLICES accounts for at most 1 / MAX_SLICES of the input.
MAX_SLICES = 65_536
_SAMPLED_PER_SLICE = 20


def slice_sample(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a uniform sample and the number of sampled rows that represent one slice."""
    slice_rows = SLICE_ROWS.of(rows.sparkSession)
    samples_per_slice = min(_SAMPLED_PER_SLICE, slice_rows)
    return rows.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice


def hot_keys(
    sample: DataFrame,
    samples_per_slice: int,
    on: Sequence[str],
    row_id: Sequence[str] = (),
) -> pa.Table:
    """Collect `_key_hash` and `_n_slices` for each key that spans more than one slice.

    `_has_copies` flags keys where the duplicates of a single `row_id` alone exceed one slice.
    """
    return (
        sample.groupBy(F.xxhash64(*on).alias("_key_hash"), *row_id)
        .agg(F.count("*").alias("_n"))
        .groupBy("_key_hash")
        .agg(
            F.ceil(F.sum("_n") / samples_per_slice).alias("_n_slices"),
            (F.max("_n") > samples_per_slice).alias("_has_copies"),
        )
        .where(F.col("_n_slices") > 1)
        .orderBy(F.desc("_n_slices"))
        .limit(MAX_SLICES)
        .toArrow()
    )


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def broadcast_hot_keys(spark: SparkSession, findings: pa.Table) -> DataFrame:
    """Convert collected hot key metadata to a broadcast DataFrame, stable across task retries."""
    schema = from_arrow_schema(findings.schema, prefer_timestamp_ntz=True)
    return F.broadcast(spark.createDataFrame(findings, schema))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    *,
    salt_by: str,
    on: Sequence[str] = ("step_id",),
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup table with one row per join key; `how` is inner, left or left_anti.

    Rows with a hot key are salted by the ID column `salt_by`, and the matching lookup row is
    replicated per salt. AQE alone is not enough, because it skips skew join optimization when an
    aggregation on the same key follows. The lookup table can be any size. If it is small enough to
    broadcast, there is no shuffle and hot key detection is skipped.
    """
    spark = rows.sparkSession
    unsalted_join = rows.join(table, list(on), how)
    if _is_broadcastable(table):
        return unsalted_join
    hot_key_stats = hot_keys(
        *slice_sample(rows.select(*dict.fromkeys([*on, salt_by]))), on, [salt_by]
    )
    if hot_key_stats.num_rows == 0:
        return unsalted_join
    broadcast_stats = broadcast_hot_keys(spark, hot_key_stats)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast_stats, F.xxhash64(*on) == F.col("_key_hash"), "left")
        return joined.withColumn("_salt", salt).drop(*broadcast_stats.columns)

    n_salts = F.least(F.coalesce("_n_slices", F.lit(1)), F.lit(get_task_count(spark)))
    salt = F.pmod(F.xxhash64(salt_by), n_salts)
    if any(hot_key_stats["_has_copies"].to_pylist()):
        # Duplicate rows differ only by input partition ID. It is stable across retries, but is a
        # last resort because it blocks predicate pushdown.
        salt = (salt + F.spark_partition_id()) % n_salts
    table = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return add_salt(rows, salt).join(table, [*on, "_salt"], how).drop("_salt")
