"""Jobs that run all steps of a given mode, store their rows by step and report on the output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators import bounded
from rowmill.operators.cells import explode_typed_cells
from rowmill.operators.clock import DEFAULT_RUN_SECONDS, ticks_from_setup
from rowmill.operators.definitions import (
    BOUNDED,
    CONTINUOUS,
    DEFAULT_ROW_LIMIT,
    get_valid_steps,
    can_tick,
    has_mode,
    refusal,
    get_rejected_steps,
    with_schemas,
)
from rowmill.operators.runs import ticks_from_commands
from rowmill.sources.folders import resolve_work_folder
from rowmill.sources.inputs import read_input, read_inputs, stream_input
from rowmill.sources.tables import save_snapshot
from rowmill.streaming.fed import (
    DefaultFirstStream,
    FedStepStream,
    LiveFedSteps,
    find_invalid_rows,
)
from rowmill.streaming.replay import replay_ticks
from rowmill.streaming.timepairs import ContinuousStepStream


def bounded_steps_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write identical typed rows up to each bounded step's limit and return their cells.

    Steps without a valid schema are written to the `refused` table. A rerun overwrites the output.
    """
    folder = resolve_work_folder(spark, "bounded_steps_job", work_dir)
    steps = read_input(spark, data_dir, "step_defs").filter(has_mode(BOUNDED))
    save_snapshot(get_rejected_steps(steps), folder / "refused")
    table = save_snapshot(bounded.generate_typed_bounded_rows(steps), folder / "rows")
    return explode_typed_cells(table.read(), keep=["step_id", "row_no"])


def bounded_rerun_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply each bounded step's latest rerun request, overwriting only that step's rows."""
    folder = resolve_work_folder(spark, "bounded_rerun_job", work_dir)
    steps, requests = read_inputs(spark, data_dir, "step_defs", "step_reruns")
    table = bounded.RerunTable(folder)
    table.store_first_run(steps)
    table.apply(steps, requests)
    return table.rows.read()


def continuous_steps_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Run every continuous step from its streamed ticks and return the typed cells.

    Each row contains the tick's timestamp, the previous timestamp and the step's constants. Steps
    without a valid schema are written to the `refused` table.
    """
    name = "continuous_steps_job"
    folder = resolve_work_folder(spark, name, work_dir)
    steps = read_input(spark, data_dir, "step_defs").filter(has_mode(CONTINUOUS))
    save_snapshot(get_rejected_steps(steps), folder / "refused")
    replay = replay_ticks(data_dir, name, folder)
    stream = ContinuousStepStream(replay.rows, steps, name, folder)
    replay.through(stream, seconds)
    return explode_typed_cells(
        stream.table.read(), keep=["tick_id", "step_id", "position"]
    )


def _build_fed_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> FedStepStream:
    name = "fed_steps_job"
    added_rows = stream_input(spark, data_dir, "added_rows")
    steps = read_input(spark, data_dir, "step_defs")
    return FedStepStream(
        added_rows, steps, name, resolve_work_folder(spark, name, work_dir)
    )


def fed_steps_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Stream added rows into their fed steps and return the values cast to each step's types."""
    stream = _build_fed_stream(spark, data_dir, work_dir)
    stream.run(seconds)
    return stream.typed_cells()


def fed_rows_set_aside(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the added rows rejected by `fed_steps_job`, with reasons, so they can be resubmitted.

    With the job's `work_dir`, return the quarantined rows that have not since been accepted.
    Without it, return the rows a fresh run would quarantine, and write nothing.
    """
    if work_dir is None:
        return find_invalid_rows(
            *read_inputs(spark, data_dir, "added_rows", "step_defs")
        )
    stream = _build_fed_stream(spark, data_dir, work_dir)
    stream.drain()
    return stream.rows_set_aside()


def live_fed_steps_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    seconds: int = 0,
    step_ids: Collection[int] = (),
) -> DataFrame:
    """Keep all fed steps running and store added rows, numbered in call order.

    The job processes pending rows, then any added within `seconds`. The views for `step_ids` are
    registered up front and show the typed rows stored so far. To run until stopped, or to wait for
    rows mid-run, use `LiveFedSteps`.
    """
    name = "live_fed_steps_job"
    live_steps = LiveFedSteps(
        data_dir, name, resolve_work_folder(spark, name, work_dir)
    )
    live_steps.open_views(step_ids)
    live_steps.run(seconds)
    return live_steps.table.read()


def fed_max_row_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seconds: int = 0
) -> DataFrame:
    """Ingest each step's default and added rows; return the row with the largest second value."""
    name = "fed_max_row_job"
    added_rows = stream_input(spark, data_dir, "added_rows")
    steps = read_input(spark, data_dir, "step_defs")
    stream = DefaultFirstStream(
        added_rows, steps, name, resolve_work_folder(spark, name, work_dir)
    )
    stream.run(seconds)
    return stream.best_rows()


def timed_run_job(
    spark: SparkSession,
    data_dir: str,
    seconds: int = DEFAULT_RUN_SECONDS,
    row_count: int = DEFAULT_ROW_LIMIT,
    work_dir: str | None = None,
) -> DataFrame:
    """Run bounded and continuous steps on a logical clock and summarize each step's output.

    Continuous steps run for `seconds`; bounded steps without a limit generate `row_count` rows.
    """
    if type(seconds) is not int or type(row_count) is not int:
        raise TypeError(
            f"seconds and row_count must be integers: {seconds!r}, {row_count!r}"
        )
    steps = read_input(spark, data_dir, "step_defs").filter(
        has_mode(BOUNDED, CONTINUOUS)
    )
    bounded_rows = bounded.generate_bounded_rows(
        get_valid_steps(steps.filter(has_mode(BOUNDED))), default_limit=row_count
    )
    ticks = ticks_from_setup(get_valid_steps(steps.filter(can_tick())), seconds)
    numbered_ticks = ticks.withColumn("row_no", F.col("tick_no") + 1).drop("tick_no")
    all_rows = bounded_rows.unionByName(numbered_ticks, allowMissingColumns=True)
    stored_rows = save_snapshot(
        all_rows, resolve_work_folder(spark, "timed_run_job", work_dir) / "rows"
    ).read()
    last_pair = F.max_by(F.struct("cur_time", "prev_time"), "row_no")
    totals = stored_rows.groupBy("step_id").agg(
        F.count("*").alias("n_rows"), last_pair.alias("last")
    )
    return (
        with_schemas(steps)
        .join(totals, "step_id", "left")
        .select(
            "step_id",
            "step_mode",
            refusal().isNotNull().alias("refused"),
            F.zeroifnull("n_rows").alias("n_rows"),
            F.col("last.cur_time").alias("last_cur_time"),
            F.col("last.prev_time").alias("last_prev_time"),
        )
    )


def pause_resume_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Generate continuous steps' rows from start/stop commands, chaining time pairs across pauses.

    Uses a logical clock. A run with no stop command lasts one minute.
    """
    ticks = ticks_from_commands(
        *read_inputs(spark, data_dir, "step_commands", "step_defs")
    )
    table = save_snapshot(
        ticks, resolve_work_folder(spark, "pause_resume_job", work_dir) / "rows"
    )
    return table.read().drop("row_values")
