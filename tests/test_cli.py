"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from rowmill.cli import PLANS, main
from tests.support import add_input_file, make_step


@pytest.fixture
def data_dir(spark, tmp_path):
    add_input_file(
        tmp_path,
        "step_defs",
        [make_step(1, "bounded", row_limit=None), make_step(2, "continuous")],
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("arguments", "n_bounded", "n_ticks"),
    [([], 1000, 60), (["3"], 1000, 3), (["3", "5"], 5, 3)],
)
def test_duration_and_row_count_arguments_are_optional(
    spark, data_dir, arguments, n_bounded, n_ticks
):
    output_path = f"{data_dir}/report"
    main(["timed_run_job", data_dir, *arguments, "--output", output_path])
    counts = spark.read.parquet(output_path).select("step_id", "n_rows").collect()
    assert dict(counts) == {1: n_bounded, 2: n_ticks}


@pytest.mark.parametrize("arguments", [["soon"], ["1.5"], ["60", "many"]])
def test_rejects_non_integer_arguments(data_dir, capsys, arguments):
    with pytest.raises(SystemExit):
        main(["timed_run_job", data_dir, *arguments])
    assert "invalid int value" in capsys.readouterr().err


def test_prints_result_when_no_output_path_is_given(data_dir, capsys):
    main(["step_view_names", data_dir])
    assert "Step_2" in capsys.readouterr().out


def test_help_lists_all_plans(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(PLANS) <= set(capsys.readouterr().out.split())
