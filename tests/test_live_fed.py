"""Tests for streaming queries that keep running as new input files arrive."""

from __future__ import annotations

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from rowmill.cli import PLANS
from rowmill.operators import timeline
from rowmill.sources.folders import Folder
from rowmill.sources.inputs import read_input, stream_input
from rowmill.streaming.fed import LiveFedSteps, NumberingStream
from tests.support import (
    add_input_file,
    noon_plus,
    to_multiset,
    get_physical_plan,
    settings,
    make_step,
)


def make_added_row(row_id: int, seconds: float, step_id: int = 1) -> tuple:
    return row_id, step_id, noon_plus(seconds), ["box", str(row_id)]


@pytest.fixture
def data_dir(spark, tmp_path):
    steps = [
        make_step(1, "fed", step_name="Live stock"),
        make_step(2, "fed", column_types=["map<int,int>"]),
    ]
    add_input_file(tmp_path, "step_defs", steps)
    add_input_file(tmp_path, "added_rows", [])
    yield tmp_path
    for query in spark.streams.active:
        query.stop()


def test_rows_are_numbered_and_visible_across_batches_and_restarts(
    spark, data_dir, folder
):
    def read_quantities() -> list[int]:
        return sorted(
            row.qty for row in spark.sql("SELECT qty FROM Live_stock").collect()
        )

    stream = LiveFedSteps(str(data_dir), "fed", folder)
    stream.open_views([1])
    stream.start()
    stream.start()
    assert read_quantities() == []

    add_input_file(
        data_dir,
        "added_rows",
        [
            make_added_row(3, 1),
            make_added_row(9, 0),
            make_added_row(2, 1),
            make_added_row(3, 1),
        ],
    )
    stream.drain()
    assert read_quantities() == [2, 3, 3, 9]
    add_input_file(
        data_dir,
        "added_rows",
        [(4, 1, noon_plus(2), None), make_added_row(5, 2, step_id=2)],
    )
    stream.drain()
    assert len(spark.streams.active) == 2
    stream.stop()
    assert (read_quantities(), spark.streams.active) == ([2, 3, 3, 7, 9], [])

    add_input_file(data_dir, "added_rows", [make_added_row(1, -60)])
    restarted_stream = LiveFedSteps(str(data_dir), "fed", folder)
    restarted_stream.drain()
    numbered_rows = sorted(
        restarted_stream.table.read().select("row_no", "row_id").collect()
    )
    assert numbered_rows == list(enumerate([9, 2, 3, 3, 4, 1], start=1))


@pytest.mark.parametrize("name", ["live_fed_steps_job", "latest_row_upsert_stream"])
def test_timed_job_ingests_file_added_while_running(spark, data_dir, name):
    def get_processing_time_queries() -> list:
        triggers = (
            (q, q._jsq.streamingQuery().trigger().toString())
            for q in spark.streams.active
        )
        return [
            query for query, trigger in triggers if trigger.startswith("ProcessingTime")
        ]

    n_streams = 2 if name == "live_fed_steps_job" else 1
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(PLANS[name], spark, str(data_dir), seconds=120)
        while (
            len(queries := get_processing_time_queries()) < n_streams
            and not future.done()
        ):
            time.sleep(0.1)
        add_input_file(data_dir, "added_rows", [make_added_row(8, 0)])
        ingest_query = max(queries, key=lambda query: len(query.name))
        ingest_query.processAllAvailable()
        ingest_query.stop()
        assert [row.row_id for row in future.result().collect()] == [8]
    assert spark.streams.active == []


def run_numbering_batch(data_dir, folder: Folder, rows: list[tuple]) -> Counter:
    """Process rows as one micro-batch and return (step_id, row_no, row_id) for all stored rows."""
    add_input_file(data_dir, "added_rows", rows)
    steps_df = read_input(folder.spark, str(data_dir), "step_defs")
    added_rows_df = stream_input(folder.spark, str(data_dir), "added_rows")
    stream = NumberingStream(added_rows_df, steps_df, "numbering", folder)
    stream.drain()
    return to_multiset(stream.table.read(), "step_id", "row_no", "row_id")


def test_row_count_update_does_not_read_stored_rows(data_dir, folder, monkeypatch):
    original_stage, files_read = Folder.stage, []

    def record_files_and_stage(target: Folder, df, *args):
        files_read.extend(df.inputFiles())
        return original_stage(target, df, *args)

    monkeypatch.setattr(Folder, "stage", record_files_and_stage)
    run_numbering_batch(data_dir, folder, [make_added_row(7, 0), make_added_row(7, 0)])
    assert run_numbering_batch(data_dir, folder, [make_added_row(8, 1)]) == Counter(
        [(1, 1, 7), (1, 2, 7), (1, 3, 8)]
    )
    assert files_read and not any(f"{folder.path}/rows/" in file for file in files_read)


def test_row_count_update_scans_previous_counts_once(data_dir, folder, monkeypatch):
    original_stage, plans = Folder.stage, {}

    def record_plan_and_stage(target: Folder, df, *args):
        plans[target.path] = get_physical_plan(df)
        return original_stage(target, df, *args)

    run_numbering_batch(data_dir, folder, [make_added_row(7, 0)])
    monkeypatch.setattr(Folder, "stage", record_plan_and_stage)
    assert run_numbering_batch(data_dir, folder, [make_added_row(8, 1)]) == Counter(
        [(1, 1, 7), (1, 2, 8)]
    )
    plan = plans[(folder / "row_counts").path]
    assert plan.count("ReadSchema: struct<step_id:bigint,n_rows:bigint>") == 1


def test_row_counts_handle_idle_steps_null_ids_and_duplicate_definitions(
    data_dir, folder
):
    add_input_file(data_dir, "step_defs", [make_step(3, "fed")] * 2)
    run_numbering_batch(
        data_dir,
        folder,
        [make_added_row(1, 0), make_added_row(1, 0), make_added_row(2, 0, step_id=3)],
    )
    run_numbering_batch(
        data_dir, folder, [(None, 3, noon_plus(1), None), (4, None, noon_plus(1), [])]
    )
    assert run_numbering_batch(
        data_dir, folder, [make_added_row(5, 2), make_added_row(6, 2, step_id=3)]
    ) == Counter(
        [(1, 1, 1), (1, 2, 1), (1, 3, 5)] + [(3, 1, 2), (3, 2, None), (3, 3, 6)] * 2
    )


@pytest.mark.parametrize(
    ("step_id", "n_rows", "n_read"), [(1, 5, 0), (1, 6, 6), (99, 6, 6)]
)
def test_batch_is_sampled_only_when_it_has_a_hot_key(
    data_dir, folder, step_id, n_rows, n_read
):
    with (
        settings(folder.spark, {"spark.rowmill.sliceRows": 5}),
        mock.patch.object(
            timeline, "slice_sample", wraps=timeline.slice_sample
        ) as sample_spy,
    ):
        run_numbering_batch(
            data_dir, folder, [make_added_row(n, n, step_id) for n in range(n_rows)]
        )
    assert sample_spy.call_args.args[0].count() == n_read


def test_row_numbers_stay_contiguous_with_nulls_duplicates_and_empty_batches(
    data_dir, folder
):
    add_input_file(data_dir, "step_defs", [make_step(3, "fed")] * 2)
    rows_with_nulls = [
        (None, 1, noon_plus(1), None),
        (None, 1, noon_plus(1), None),
        (6, 1, None, []),
        (7, None, noon_plus(0), []),
    ]
    assert not run_numbering_batch(data_dir, folder, [])
    run_numbering_batch(
        data_dir,
        folder,
        [
            *rows_with_nulls,
            make_added_row(4, 0, step_id=2),
            make_added_row(5, 0, step_id=3),
        ],
    )
    assert run_numbering_batch(
        data_dir, folder, [make_added_row(8, 2), make_added_row(9, 2, step_id=3)]
    ) == Counter(
        [(1, 1, 6), (1, 2, None), (1, 3, None), (1, 4, 8)] + [(3, 1, 5), (3, 2, 9)] * 2
    )


def test_step_defined_after_crash_starts_numbering_at_one(
    data_dir, folder, monkeypatch
):
    original_move_to = Folder.move_to

    def move_then_fail(source: Folder, target: Folder) -> None:
        original_move_to(source, target)
        if target.path.endswith("rows/batch=0"):
            raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "move_to", move_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_numbering_batch(
                data_dir,
                folder,
                [make_added_row(1, 0), make_added_row(2, 0, step_id=3)],
            )

    add_input_file(data_dir, "step_defs", [make_step(3, "fed")])
    stored_rows = run_numbering_batch(
        data_dir, folder, [make_added_row(3, 1), make_added_row(4, 1, step_id=3)]
    )
    assert stored_rows == Counter([(1, 1, 1), (1, 2, 3), (3, 1, 4)])
