"""Tests for individual steps defined through the Python API."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from rowmill import ContinuousStep, FedStep, Template, bounded_step, numbered_rows
from rowmill.operators.extremes import greatest_row
from tests.support import to_multiset, settings

TEMPLATE = Template(
    ["label", "qty", "amount"], ["String", "Int", "Double"], ["crate", "100", "1.5"]
)


def test_bounded_step_creates_typed_view_of_identical_rows(spark):
    df = bounded_step(spark, "Step One", TEMPLATE, limit=1000)
    assert df.dtypes == [("label", "string"), ("qty", "int"), ("amount", "double")]
    assert to_multiset(spark.sql("SELECT * FROM Step_One")) == {
        ("crate", 100, 1.5): 1000
    }


def test_fed_step_accepts_default_row_and_dataframe(spark, tmp_path):
    step = FedStep(spark, "Fed Step", TEMPLATE, str(tmp_path))
    assert step.rows().count() == 0

    step.add_row()
    step.add_rows(
        numbered_rows(spark, 100).selectExpr("'varied'", "row_no", "row_no + 0.25")
    )
    step.drain()

    assert step.rows().count() == spark.table("Fed_Step").count() == 101
    assert greatest_row(step.rows(), by=["qty", "amount"]).collect() == [
        ("varied", 100, 100.25)
    ]


def test_fed_step_recovers_stored_and_pending_rows_on_restart(spark, tmp_path):
    step = FedStep(spark, "Fed Step", TEMPLATE, str(tmp_path))
    step.start()
    step.add_rows([["short"], ["long", "7.9", "x", "surplus"], []])
    step.drain()
    step.stop()
    step.add_row([None, "1"])

    restarted_step = FedStep(spark, "Fed Step", TEMPLATE, str(tmp_path))
    restarted_step.drain()

    expected = [
        ("short", None, None),
        ("long", 7, None),
        (None, None, None),
        (None, 1, None),
    ]
    assert to_multiset(restarted_step.rows()) == dict.fromkeys(expected, 1)


def test_fed_step_registers_live_view_on_creation(spark, tmp_path):
    step = FedStep(spark, "Live Orders", TEMPLATE, str(tmp_path))
    counts = []
    for _ in range(3):
        counts += spark.sql("SELECT count(qty) FROM Live_Orders").first()
        step.add_row()
        step.drain()
    assert counts == [0, 1, 2]


def test_insertion_order_is_preserved_across_size_limited_batches(spark, tmp_path):
    with settings(spark, {"spark.rowmill.batchBytes": 1}):
        step = FedStep(spark, "Fed Step", TEMPLATE, str(tmp_path))
    step.add_rows([["z", "2"], ["y", "0"]])
    step.add_rows(spark.range(1, 3, numPartitions=2).selectExpr("'table'", "id"))
    step.add_row(["a", "1"])
    step.drain()

    df = step.rows(order_column="added")
    assert step.table.next_batch_id() == 4
    assert [row.qty for row in df.orderBy("added").collect()] == [2, 0, 1, 2, 1]
    assert greatest_row(df, by=["qty", "added"]).first().label == "table"


def test_rows_can_be_added_concurrently(spark, tmp_path):
    step = FedStep(spark, "Fed Step", TEMPLATE, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(step.add_row, ([None, str(n)] for n in range(24))))
    step.drain()
    assert sorted(row.qty for row in step.rows().collect()) == list(range(24))


def test_continuous_steps_run_concurrently_in_session_time_zone(spark, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        fast_step = ContinuousStep(
            spark, "Fast", TEMPLATE, "now", "just now", 500, str(tmp_path)
        )
        slow_step = ContinuousStep(
            spark, "Slow", TEMPLATE, "now", "a second ago", 1000, str(tmp_path)
        )
    assert spark.sql("SELECT now FROM Fast").collect() == []
    fast_step.start(seconds=2)
    slow_step.start(seconds=2)
    assert fast_step.is_running and slow_step.is_running
    assert fast_step.wait(60) and slow_step.wait(60)

    assert slow_step.rows().columns == ["now", "a second ago", "label", "qty", "amount"]
    for step, max_rows in ((fast_step, 5), (slow_step, 3)):
        rows = step.rows(order_column="n").orderBy("n").drop("n").collect()
        assert 1 <= len(rows) == spark.table(step.name).count() <= max_rows
        assert {row[2:] for row in rows} == {("crate", 100, 1.5)}
        assert [row[1] for row in rows] == ["null", *(row.now for row in rows[:-1])]
        tokyo_now = datetime.now(ZoneInfo("Asia/Tokyo")).replace(tzinfo=None)
        age = tokyo_now - datetime.strptime(rows[0].now, "%Y/%m/%d %H:%M:%S.%f")
        assert timedelta(0) < age < timedelta(minutes=5)


@pytest.mark.parametrize(
    ("fields", "delay_ms", "complaint"),
    [(("now", "before"), -1, "negative"), (("now", "QTY"), 1000, "more than case")],
)
def test_invalid_continuous_step_is_rejected(spark, fields, delay_ms, complaint):
    with pytest.raises(ValueError, match=complaint):
        ContinuousStep(spark, "Faulty", TEMPLATE, *fields, delay_ms)
