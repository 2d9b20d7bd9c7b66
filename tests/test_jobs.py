"""Tests for the side outputs that jobs persist and how reruns affect them."""

from __future__ import annotations

import pytest

from rowmill.plans import jobs, streams
from rowmill.plans.views import step_sql
from rowmill.sources.tables import open_table
from tests.support import (
    NOON,
    add_input_file,
    noon_plus,
    to_multiset,
    count_rows_outside_files,
    make_step,
)

CRATE_VALUES = ("crate", 7)
FIRST_TICK = ("2025/10/27 12:00:00.0", "null", *CRATE_VALUES)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job with the test's input tables and work directory."""
    return lambda job: job(spark, str(tmp_path), work_dir=str(tmp_path / "work"))


@pytest.mark.parametrize(
    ("job", "mode", "expected"),
    [
        (
            jobs.bounded_steps_job,
            "bounded",
            {(2, "no_columns"), (3, "unsupported_type")},
        ),
        (jobs.continuous_steps_job, "continuous", {(3, "unsupported_type")}),
    ],
)
def test_rejected_steps_are_recorded_and_produce_no_rows(
    folder, tmp_path, run, job, mode, expected
):
    invalid_steps = [
        make_step(2, mode, column_names=[]),
        make_step(3, mode, column_types=["Int", "map<int,int>"]),
    ]
    add_input_file(tmp_path, "step_defs", [make_step(1, mode), *invalid_steps])
    add_input_file(tmp_path, "clock_ticks", [(n, n, NOON, NOON) for n in (1, 2, 3)])

    output_step_ids = {row.step_id for row in run(job).collect()}

    rejected_df = open_table(folder / job.__name__ / "refused").read()
    assert to_multiset(rejected_df, "step_id", "reason").keys() == expected
    assert output_step_ids == {1, 2, 3} - {step_id for step_id, _ in expected}


def test_rerun_requests_overwrite_only_requested_steps(tmp_path, run):
    steps = [
        make_step(n, "bounded", column_values=["first"], row_limit=1) for n in (1, 2, 3)
    ]
    add_input_file(
        tmp_path, "step_defs", [*steps, make_step(4, "bounded", row_limit=0)]
    )
    add_input_file(tmp_path, "step_reruns", [(10, 1, noon_plus(0), ["second"], 3)])
    files = run(jobs.bounded_rerun_job).inputFiles()
    assert sorted(run(jobs.bounded_rerun_job).inputFiles()) == sorted(files)

    requests = [
        (11, 1, noon_plus(1), ["third"], 1),
        (12, 2, noon_plus(1), [], 0),
        (13, 4, noon_plus(1), ["filled"], 1),
    ]
    add_input_file(tmp_path, "step_reruns", requests)
    add_input_file(
        tmp_path,
        "step_defs",
        [make_step(5, "bounded", column_values=["new"], row_limit=1)],
    )

    assert sorted(run(jobs.bounded_rerun_job).collect()) == [
        (1, 1, 11, ["third"]),
        (3, 1, None, ["first"]),
        (4, 1, 13, ["filled"]),
        (5, 1, None, ["new"]),
    ]


def test_single_rerun_request_rewrites_small_fraction_of_table(tmp_path, run):
    add_input_file(
        tmp_path,
        "step_defs",
        [make_step(n, "bounded", row_limit=1) for n in range(100_000)],
    )
    add_input_file(tmp_path, "step_reruns", [])
    files_before = run(jobs.bounded_rerun_job).inputFiles()
    add_input_file(tmp_path, "step_reruns", [(1, 7, NOON, ["again"], 2)])
    result_df = run(jobs.bounded_rerun_job)
    assert result_df.count() == 100_001
    assert 0 < count_rows_outside_files(result_df, files_before) < 3_000


def test_quarantined_row_is_hidden_from_views_and_released_once_accepted(
    spark, tmp_path, run
):
    early_row = (1, 2, NOON, ["box", "1"])
    orphan_row = (2, 3, NOON, None)
    add_input_file(tmp_path, "step_defs", [make_step(1, "fed")])
    add_input_file(tmp_path, "added_rows", [early_row, orphan_row])
    assert to_multiset(run(jobs.fed_rows_set_aside), "reason") == {("unknown_step",): 2}

    add_input_file(tmp_path, "step_defs", [make_step(2, "fed")])
    table_dir = str(tmp_path / "work" / "fed_steps_job" / "rows")
    assert step_sql(spark, str(tmp_path), 2, table_dir=table_dir).collect() == []

    add_input_file(tmp_path, "added_rows", [early_row])
    assert run(jobs.fed_rows_set_aside).collect() == [(*orphan_row, "unknown_step")]
    assert step_sql(spark, str(tmp_path), 2, table_dir=table_dir).collect() == [
        ("box", 1)
    ]


def test_file_added_after_three_loads_creates_fourth_snapshot(tmp_path, run):
    add_input_file(tmp_path, "added_rows", [(1, 1, NOON, None)])
    initial_rows = sorted(run(streams.stream_snapshots).collect())
    assert initial_rows == [(snapshot_no, 1, 1, NOON) for snapshot_no in (1, 2, 3)]
    assert sorted(run(streams.stream_snapshots).collect()) == initial_rows
    add_input_file(tmp_path, "added_rows", [(2, 1, noon_plus(1), None)])
    assert sorted(run(streams.stream_snapshots).collect()) == [
        *initial_rows,
        (4, 1, 2, noon_plus(1)),
    ]


def test_late_tick_continues_chain_after_restart_and_is_flagged_out_of_order(
    tmp_path, run
):
    def make_landed_tick(
        landing_id: int, load_no: int, tick_id: int, arrival_seconds: float
    ) -> tuple:
        return (
            landing_id,
            load_no,
            tick_id,
            1,
            noon_plus(tick_id),
            noon_plus(arrival_seconds),
        )

    add_input_file(
        tmp_path,
        "landed_ticks",
        [make_landed_tick(1, 1, 1, 10), make_landed_tick(2, 1, 4, 40)],
    )
    run(streams.ticks_out_of_turn)
    duplicate_tick = make_landed_tick(3, 2, 1, 99)
    tied_tick = make_landed_tick(6, 3, 5, 40)
    late_ticks = [make_landed_tick(4, 2, 2, 20), make_landed_tick(5, 3, 3, 30)]
    add_input_file(tmp_path, "landed_ticks", [duplicate_tick, tied_tick, *late_ticks])

    rows = sorted(run(streams.ticks_out_of_turn).collect())

    assert [(row.load_no, row.prev_time[-4:], row.out_of_turn) for row in rows] == [
        (1, "null", False),
        (2, "04.0", True),
        (3, "02.0", True),
        (1, "01.0", False),
        (3, "03.0", False),
    ]


def test_step_defined_between_runs_gets_one_default_row(tmp_path, run):
    add_input_file(tmp_path, "step_defs", [make_step(1, "fed")])
    add_input_file(tmp_path, "added_rows", [(10, 1, NOON, ["tie", "7.9"])])
    run(jobs.fed_max_row_job)
    add_input_file(tmp_path, "step_defs", [make_step(2, "fed")])
    assert sorted(run(jobs.fed_max_row_job).collect()) == [
        (1, 2, 7, 10, ["tie", "7.9"]),
        (2, 1, 7, None, ["crate", "7"]),
    ]


@pytest.mark.parametrize(
    ("job", "step_id", "expected"),
    [
        (jobs.bounded_steps_job, 1, {CRATE_VALUES: 2}),
        (jobs.bounded_rerun_job, 1, {("again", 8): 1}),
        (jobs.fed_steps_job, 2, {CRATE_VALUES: 1, ("box", None): 1}),
        (jobs.live_fed_steps_job, 2, {CRATE_VALUES: 1, ("box", None): 1}),
        (jobs.fed_max_row_job, 2, {CRATE_VALUES: 2, ("box", None): 1}),
        (jobs.continuous_steps_job, 3, {FIRST_TICK: 1}),
        (jobs.timed_run_job, 3, {FIRST_TICK: 1}),
        (jobs.pause_resume_job, 3, {FIRST_TICK: 1}),
    ],
)
def test_job_is_idempotent_and_output_is_readable_from_new_session(
    spark, tmp_path, run, job, step_id, expected
):
    steps = [
        make_step(1, "bounded"),
        make_step(2, "fed"),
        make_step(3, "continuous", delay_ms=60_000),
    ]
    add_input_file(tmp_path, "step_defs", [*steps, make_step(4, "bounded")])
    add_input_file(tmp_path, "step_reruns", [(1, 1, NOON, ["again", "8"], 1)])
    add_input_file(
        tmp_path,
        "added_rows",
        [(1, 2, NOON, None), (2, 2, NOON, ["box"]), (3, 9, NOON, [])],
    )
    add_input_file(tmp_path, "clock_ticks", [(1, 3, NOON, NOON)])
    add_input_file(tmp_path, "step_commands", [(1, 3, NOON, "start")])
    run(job)
    run(job)

    table_dir = str(tmp_path / "work" / job.__name__ / "rows")
    result_df = step_sql(
        spark.newSession(), str(tmp_path), step_id, table_dir=table_dir
    )

    assert result_df.dtypes[-2:] == [("label", "string"), ("qty", "int")]
    assert to_multiset(result_df) == expected


def test_timed_run_respects_duration_and_row_count(spark, tmp_path):
    add_input_file(
        tmp_path,
        "step_defs",
        [make_step(1, "bounded", row_limit=None), make_step(2, "continuous")],
    )
    assert sorted(jobs.timed_run_job(spark, str(tmp_path), 3, 5).collect()) == [
        (1, "bounded", False, 5, None, None),
        (2, "continuous", False, 3, "2025/10/27 12:00:02.0", "2025/10/27 12:00:01.0"),
    ]


@pytest.mark.parametrize("arguments", [("60",), (1.5,), (60, None), (60, True)])
def test_timed_run_rejects_non_integer_arguments(spark, tmp_path, arguments):
    with pytest.raises(TypeError, match="must be integers"):
        jobs.timed_run_job(spark, str(tmp_path), *arguments)
