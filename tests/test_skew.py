"""Joins and ordered scans must distribute a hot key across tasks without changing the result."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmill.operators import skew, timeline
from rowmill.operators.skew import hot_keys, lookup, slice_sample
from rowmill.operators.timeline import Timeline, last_before, max_before, sum_before
from tests.support import to_multiset, max_task_row_fraction, settings

N_ROWS = 12_000


@pytest.fixture(autouse=True)
def small_slices_and_no_help_from_spark(spark):
    conf = {
        "spark.rowmill.sliceRows": 100,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, conf):
        yield


@pytest.fixture(params=["steady", "all at one moment", "copies of one row"])
def log(spark, request) -> DataFrame:
    """Return a skewed log in which step 0 has half of all rows."""
    id_col = F.col("id")
    is_hot = id_col % 2 == 0
    has_same_id = is_hot & F.lit(request.param == "copies of one row") & (id_col > 20)
    has_same_time = is_hot & F.lit(request.param != "steady")
    return (
        spark.range(N_ROWS, numPartitions=16)
        .select(
            F.when(is_hot, 0).otherwise(id_col % 500).alias("step_id"),
            F.when(has_same_time, 0)
            .otherwise(F.pmod(F.hash(id_col), 1000))
            .alias("at"),
            F.when(has_same_id, 10).otherwise(id_col).alias("row_id"),
        )
        .withColumn("value", F.when(F.col("row_id") % 701 < 350, F.hash("row_id") % 50))
    )


def scan_with_timeline(log: DataFrame) -> DataFrame:
    value = F.col("value")
    return (
        Timeline.of(log, ["at", "row_id"])
        .scan(
            last=last_before(value), greatest=max_before(value), total=sum_before(value)
        )
        .scan(last_total=last_before(F.col("total")))
        .rows.select(
            *log.columns, "n_copies", "last", "greatest", "total", "last_total"
        )
    )


def scan_with_window(log: DataFrame) -> DataFrame:
    step_window = Window.partitionBy("step_id").orderBy("at", "row_id")
    preceding_window = step_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        log.groupBy(log.columns)
        .count()
        .withColumn("last", F.last("value", ignorenulls=True).over(preceding_window))
        .withColumn("greatest", F.max("value").over(preceding_window))
        .withColumn("total", F.zeroifnull(F.sum("value").over(preceding_window)))
        .withColumn("last_total", F.lag("total").over(step_window))
    )


def test_timeline_matches_standard_window_without_task_skew(log):
    result_df = scan_with_timeline(log)
    assert to_multiset(result_df) == to_multiset(scan_with_window(log))
    assert max_task_row_fraction(result_df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_matches_standard_join_without_task_skew(spark, log, how):
    min_step_id = 1 if how == "left_anti" else 0
    lookup_df = spark.range(min_step_id, 300).select(
        F.col("id").alias("step_id"), F.hash("id")
    )
    salted_df = lookup(log, lookup_df, salt_by="row_id", how=how)
    unsalted_df = log.join(lookup_df, "step_id", how)
    assert to_multiset(salted_df) == to_multiset(unsalted_df)
    assert (
        max_task_row_fraction(salted_df)
        < 0.2
        < 0.5
        <= max_task_row_fraction(unsalted_df)
    )


def test_hot_key_in_single_input_partition_is_salted(spark):
    log = spark.range(N_ROWS, numPartitions=1).withColumn("step_id", F.col("id") % 2)
    assert (
        max_task_row_fraction(lookup(log, spark.range(2).toDF("step_id"), salt_by="id"))
        < 0.2
    )


def test_max_slices_caps_collected_keys_without_changing_result(
    spark, log, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_SLICES", 4)
    monkeypatch.setattr(timeline, "MAX_SLICES", 4)
    with settings(spark, {"spark.rowmill.sliceRows": 5}):
        assert hot_keys(*slice_sample(log), ["step_id"]).num_rows == 4
        assert to_multiset(scan_with_timeline(log)) == to_multiset(
            scan_with_window(log)
        )


def test_planning_scales_to_tens_of_thousands_of_slice_boundaries(spark):
    log = spark.range(40_000).withColumn("step_id", F.col("id") % 1)
    with settings(spark, {"spark.rowmill.sliceRows": 1}):
        result_df = Timeline.of(log, ["id"]).scan(n_before=sum_before(F.lit(1))).rows
    assert result_df.filter("n_before = id").count() == 40_000


def test_broadcast_join_skips_hot_key_detection(spark, log, monkeypatch):
    monkeypatch.setattr(skew, "hot_keys", None)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert (
            lookup(log, spark.range(1).toDF("step_id"), salt_by="row_id").count()
            == N_ROWS // 2
        )


def test_uniformly_distributed_keys_are_not_hot(spark):
    log = spark.range(N_ROWS).select((F.col("id") % 2000).alias("step_id"))
    assert hot_keys(*slice_sample(log), ["step_id"]).num_rows == 0


def test_slice_rows_setting_must_be_positive(spark):
    with settings(spark, {"spark.rowmill.sliceRows": 0}), pytest.raises(
        ValueError, match="not 0"
    ):
        slice_sample(spark.range(1))
