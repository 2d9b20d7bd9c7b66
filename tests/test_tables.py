"""Tests for table storage and work folder resolution."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowmill.sources.folders import resolve_work_folder
from rowmill.sources.tables import AppendTable, BucketedTable, SnapshotTable, open_table
from tests.support import to_multiset, make_df, get_physical_plan, settings

SCHEMA = "step_id bigint, label string"


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


@pytest.mark.parametrize("kind", [AppendTable, SnapshotTable, BucketedTable])
def test_unwritten_table_is_empty(folder, kind):
    table = kind(folder, SCHEMA)
    assert table.read().dtypes == [("step_id", "bigint"), ("label", "string")]
    assert table.read_step(1).collect() == []


def test_append_is_idempotent_per_batch_id(folder, rows):
    table = AppendTable(folder, SCHEMA)
    table.append(rows((1, "a"), (1, "a")), 0)
    snapshot_df = table.read()
    table.append(rows((1, "handed over again")), 0)
    table.append(rows((2, "b")), 1)
    assert to_multiset(table.read()) == {(1, "a"): 2, (2, "b"): 1}
    assert (
        to_multiset(snapshot_df) == to_multiset(table.read_before(1)) == {(1, "a"): 2}
    )
    assert (
        to_multiset(table.read_since(1))
        == to_multiset(table.read_step(2))
        == {(2, "b"): 1}
    )
    assert "EqualTo(step_id,2)" in get_physical_plan(table.read_step(2))


@pytest.mark.parametrize("kind", [SnapshotTable, BucketedTable])
def test_failed_overwrite_leaves_table_unchanged_and_retry_succeeds(folder, rows, kind):
    table = kind(folder, SCHEMA)
    table.overwrite(rows((1, "old")))
    failing_df = rows((2, "new")).withColumn(
        "label", F.raise_error("broken off").cast("string")
    )
    with pytest.raises(PySparkException, match="broken off"):
        table.overwrite(failing_df)
    assert to_multiset(table.read()) == {(1, "old"): 1}
    table.overwrite(rows((2, "new")))
    assert to_multiset(table.read()) == {(2, "new"): 1}


@pytest.mark.parametrize("kind", [SnapshotTable, BucketedTable])
def test_reads_are_isolated_from_later_overwrites(folder, rows, kind):
    table = kind(folder, SCHEMA)
    table.overwrite(rows((1, "opened")))
    snapshot_df = table.read()
    for _ in range(3):
        table.overwrite(rows((1, "later")))
    assert to_multiset(snapshot_df) == {(1, "opened"): 1}


def test_cleanup_only_removes_versions_from_current_run(spark, folder, rows):
    SnapshotTable(folder, SCHEMA).overwrite(rows((0, "earlier run")))
    table = SnapshotTable(folder, SCHEMA)
    for version in (1, 2):
        table.overwrite(rows((version, "this run")))
    time.sleep(1)
    with settings(spark, {"spark.rowmill.retainSeconds": 1}):
        table.overwrite(rows((3, "this run")))
    assert list(table.versions()) == [0, 2, 3]
    assert table.superseded() == [folder / "version=0", folder / "version=2"]
    table.clean_up(retain_seconds=0)
    assert list(table.versions()) == [0, 3]


def test_small_batches_are_compacted_and_keep_batch_ids(folder, rows):
    table = AppendTable(folder, SCHEMA)
    batch_ids = [0, 1, 15, 16, 40, 255, 256, 300, 1999, 2000]
    for batch_id in batch_ids:
        table.append(rows((batch_id, "kept")), batch_id)
        if batch_id == 1:
            snapshot_df = table.read()
    table.append(rows((40, "handed over again")), 40)

    assert snapshot_df.count() == 2
    table.clean_up(retain_seconds=0)
    assert set(folder.labelled()) == {
        "batch=0_255",
        "batch=256_300",
        "batch=1999",
        "batch=2000",
    }
    assert to_multiset(open_table(folder).read()) == {(n, "kept"): 1 for n in batch_ids}
    assert (table.read_before(16).count(), table.read_since(300).count()) == (3, 3)


def test_large_batches_are_not_compacted(spark, folder, rows):
    table = AppendTable(folder, SCHEMA)
    with settings(spark, {"spark.rowmill.batchBytes": 1}):
        for batch_id in (0, 15):
            table.append(rows((1, "large")), batch_id)
    assert table.superseded() == []


def test_folder_listing_handles_special_characters_in_path(folder, rows):
    table = AppendTable(folder / "run=7, of ä b", SCHEMA)
    for batch_id in (0, 1):
        table.append(rows((1, "a")), batch_id)
    assert (table.next_batch_id(), table.read().count()) == (2, 2)


def test_bucket_count_grows_with_table_size(spark, folder, rows):
    table = BucketedTable(folder, SCHEMA)
    large_df = spark.range(1, 10_000).selectExpr("id", "'many'")
    table.overwrite(rows((0, "first")))
    table.rewrite(
        large_df.toDF("step_id", "label"),
        lambda existing_df: existing_df.union(large_df),
    )
    table.rewrite(rows((0, None)), lambda existing_df: existing_df)
    assert (table.read().count(), len(table.read().inputFiles())) == (10_000, 13)
    assert to_multiset(open_table(folder).read_step(77)) == {(77, "many"): 1}


def test_updating_step_rewrites_only_its_bucket(spark, folder, rows):
    with settings(spark, {"spark.rowmill.stepBuckets": 4}):
        BucketedTable(folder, SCHEMA).overwrite(rows(*((n, "old") for n in range(40))))
    with settings(spark, {"spark.rowmill.stepBuckets": 9}):
        table = BucketedTable(folder, SCHEMA)
    files_before = set(table.read().inputFiles())
    updates_df = rows((7, "new"))

    table.rewrite(
        updates_df,
        lambda existing_df: existing_df.filter("step_id != 7").union(updates_df),
    )

    assert to_multiset(table.read()) == {
        (n, "new" if n == 7 else "old"): 1 for n in range(40)
    }
    assert len(files_before) == 4
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert len(table.read_step(7).inputFiles()) == 1


def test_emptied_bucket_stays_empty_after_reopening(folder, rows):
    table = BucketedTable(folder, SCHEMA)
    table.overwrite(rows((1, "old")))
    table.rewrite(rows((1, None)), lambda existing_df: existing_df.limit(0))
    assert BucketedTable(folder, SCHEMA).read().collect() == []


def fake_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a stub of a SparkSession running on a YARN cluster."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": "hdfs:///warehouse",
    }
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_each_run_gets_unique_work_folder_under_checkpoint_dir():
    session = fake_cluster_session("hdfs:///shared")
    first_path, second_path = (
        resolve_work_folder(session, "job").path for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/")


def test_work_folder_falls_back_to_warehouse_without_checkpoint_dir():
    assert resolve_work_folder(fake_cluster_session(None), "job").path.startswith(
        "hdfs:///warehouse/"
    )


def test_explicit_work_folder_is_used_unchanged(spark, tmp_path):
    assert (
        Path(resolve_work_folder(spark, "job", str(tmp_path)).path) == tmp_path / "job"
    )
