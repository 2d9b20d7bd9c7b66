"""Tests for physical plan properties that results and runtimes on small inputs would not reveal."""

from __future__ import annotations

import inspect
import re

import pytest

from rowmill.cli import PLANS
from rowmill.plans import definitions, generation, reports
from tests.support import get_final_adaptive_plan, get_physical_plan, settings


@pytest.mark.parametrize("name", ["row_counts", "window_counts_5s", "flush_batches"])
def test_count_plans_prune_row_values_column(spark, sample_dir, name):
    assert "row_values" not in get_physical_plan(PLANS[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("declared_schemas", 0),
        ("validate_steps", 0),
        ("ticks_for_steps", 1),
        ("previous_time", 1),
        ("run_intervals", 1),
        ("late_tick_report", 1),
        ("poll_snapshots", 1),
    ],
)
def test_plan_has_expected_shuffle_count(spark, sample_dir, name, n_shuffles):
    plan = get_physical_plan(PLANS[name](spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles


def test_step_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(generation.ticks_for_steps(spark, sample_dir))
    assert "EqualTo(step_mode,continuous)" in plan


def test_preview_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        reports.preview_rows(spark, sample_dir)
    )


def test_schemas_are_resolved_once(spark, sample_dir):
    assert (
        get_physical_plan(
            definitions.find_invalid_template_values(spark, sample_dir)
        ).count("lower(")
        == 1
    )


@pytest.fixture
def hot_steps_split(spark):
    conf = {"spark.rowmill.sliceRows": 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(spark, conf):
        yield


@pytest.mark.parametrize("name", ["tick_chain_audit", "poll_latest_row"])
def test_window_shuffle_excludes_cell_columns(spark, sample_dir, hot_steps_split, name):
    plan = get_physical_plan(PLANS[name](spark, sample_dir))
    shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(.*_slice", plan
    )
    assert shuffle_inputs and not any("cells" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("previous_time", 1),
        ("poll_snapshots", 2),
        ("ticks_per_run", 4),
        ("flush_batches", 1),
        ("late_tick_report", 1),
    ],
)
def test_skewed_log_is_scanned_once(spark, sample_dir, hot_steps_split, name, n_scans):
    plan = get_final_adaptive_plan(PLANS[name](spark, sample_dir))
    assert "ReusedExchange" in plan
    assert plan.count("Scan parquet") <= n_scans
