"""Bounded steps, which generate a fixed number of identical rows that a rerun can replace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.operators.barrier import persisted
from rowmill.operators.cells import cast_templates
from rowmill.operators.definitions import (
    BOUNDED,
    DEFAULT_ROW_LIMIT,
    has_mode,
    row_limit,
)
from rowmill.operators.extremes import greatest_row
from rowmill.operators.generate import repeat
from rowmill.operators.skew import lookup
from rowmill.sources.folders import Folder
from rowmill.sources.tables import BucketedTable


def generate_bounded_rows(
    templates: DataFrame, *extra_cols: str, default_limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Generate `row_limit` numbered copies of each template's `column_values`.

    Rows are sorted by step within each partition.
    """
    projected = templates.select(
        "step_id", "row_limit", F.col("column_values").alias("row_values"), *extra_cols
    )
    copies = repeat(projected, row_limit(default_limit), "row_no", sort_by=["step_id"])
    return copies.select("step_id", "row_no", *extra_cols, "row_values")


def generate_typed_bounded_rows(steps: DataFrame) -> DataFrame:
    """Generate rows with `typed_columns` for all runnable bounded steps."""
    return generate_bounded_rows(
        cast_templates(steps.filter(has_mode(BOUNDED))), "typed_columns"
    )


def _initial_runs(steps: DataFrame) -> DataFrame:
    return steps.filter(has_mode(BOUNDED)).withColumn(
        "rerun_id", F.lit(None).cast("bigint")
    )


def _get_current_runs(steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each bounded step's latest requested values and limit, defaulting to its definition."""
    run = F.struct("rerun_id", "column_values", "row_limit")
    latest_requests = greatest_row(
        requests, by=["requested_at", "rerun_id"], per=["step_id"]
    )
    return (
        _initial_runs(steps)
        .select("step_id", run.alias("defined"))
        .join(
            latest_requests.select("step_id", run.alias("requested")), "step_id", "left"
        )
        .withColumn("run", F.coalesce("requested", "defined"))
        .select("step_id", "run.*")
    )


class RerunTable:
    """Output `rows` of bounded steps, plus a metadata table tracking each step's stored run.

    Rows are always written before the metadata. If the metadata write fails, a retry simply
    rewrites the same run.
    """

    _ROWS = "step_id bigint, row_no bigint, rerun_id bigint, row_values array<string>"

    def __init__(self, folder: Folder) -> None:
        self.rows = BucketedTable(folder / "rows", self._ROWS)
        self._runs = BucketedTable(folder / "runs", "step_id bigint, rerun_id bigint")

    def store_first_run(self, steps: DataFrame) -> None:
        """Write the initial rows for all bounded steps, unless the table is already initialized."""
        if not self._runs.versions():
            self.rows.overwrite(generate_bounded_rows(_initial_runs(steps), "rerun_id"))
            self._runs.overwrite(_initial_runs(steps))

    def apply(self, steps: DataFrame, requests: DataFrame) -> None:
        """Replace each bounded step's rows with those from its latest rerun request.

        Rows are also inserted for steps added since the first run. Only buckets containing changed
        steps are read and rewritten, and they are committed atomically. Requests that are already
        applied cause no writes, so replaying the full log is idempotent.
        """
        stored_runs = self._runs.read().select(
            "step_id", F.struct("rerun_id").alias("stored")
        )
        pending = (
            _get_current_runs(steps, requests)
            .join(stored_runs, "step_id", "left")
            .filter(~F.col("stored").eqNullSafe(F.struct("rerun_id")))
        )

        def make_upsert(
            updates: DataFrame, salt_by: str
        ) -> Callable[[DataFrame], DataFrame]:
            changed_ids = pending.select("step_id")
            return lambda existing: lookup(
                existing, changed_ids, salt_by=salt_by, how="left_anti"
            ).union(updates)

        with persisted(pending):
            self.rows.rewrite(
                pending,
                make_upsert(generate_bounded_rows(pending, "rerun_id"), "row_no"),
            )
            self._runs.rewrite(
                pending, make_upsert(pending["step_id", "rerun_id"], "step_id")
            )
