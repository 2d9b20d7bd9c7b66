"""Streaming ingestion of caller-supplied rows into one table shared by all fed steps."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.casts import to_integer
from rowmill.operators.barrier import persisted
from rowmill.operators.cells import (
    cast_cell_texts,
    given_or_default_values,
    named_values,
    naming_columns,
)
from rowmill.operators.definitions import (
    FED,
    get_valid_steps,
    has_mode,
    refusal,
    with_schemas,
)
from rowmill.operators.generate import repeat
from rowmill.operators.skew import lookup
from rowmill.operators.timeline import Timeline, sum_before
from rowmill.operators.views import open_live_views
from rowmill.settings import SLICE_ROWS
from rowmill.sources.folders import Folder
from rowmill.sources.inputs import SCHEMAS, read_input
from rowmill.sources.tables import AppendTable, BucketedTable, save_snapshot
from rowmill.streaming.replay import partition_by_time, replay_input
from rowmill.streaming.streams import CallbackStream


def _validate_steps(steps: DataFrame) -> DataFrame:
    """Build the lookup table joined to each batch: fed step schemas and any rejection reasons."""
    fed_df = with_schemas(steps.filter(has_mode(FED))).select(
        "step_id", *naming_columns(), "declared", refusal().alias("reason")
    )
    non_fed_df = steps.filter(~has_mode(FED)).select(
        "step_id", F.lit("not_a_fed_step").alias("reason")
    )
    return fed_df.unionByName(non_fed_df, allowMissingColumns=True)


def _with_rejection_reasons(
    added_rows: DataFrame, validated_steps: DataFrame
) -> DataFrame:
    """Join added rows to their step's columns. `reason` is null exactly for accepted rows."""
    known_df = validated_steps.withColumn("is_known", F.lit(True))
    reason = F.when(F.col("is_known"), F.col("reason")).otherwise("unknown_step")
    return lookup(added_rows, known_df, salt_by="row_id", how="left").withColumn(
        "reason", reason
    )


def _get_rejected_rows(added_rows: DataFrame, validated_steps: DataFrame) -> DataFrame:
    validated_df = _with_rejection_reasons(
        added_rows, validated_steps.select("step_id", "reason")
    )
    return validated_df.filter(F.isnotnull("reason")).select(
        *added_rows.columns, "reason"
    )


def find_invalid_rows(added_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the rows that a `FedStepStream` would quarantine, without writing anything."""
    return _get_rejected_rows(added_rows, _validate_steps(steps))


class FedStepStream(CallbackStream):
    """Writes each added row to `table` as `cells`, or quarantines it unchanged with a `reason`.

    Each cell stores its column name and type with its string value, so reads need no join. The
    reason is `unknown_step`, `not_a_fed_step`, or the step's validation error.
    """

    _SCHEMA = (
        "row_id bigint, step_id bigint, added_at timestamp_ntz, "
        "cells array<struct<column_name: string, data_type: string, text: string>>"
    )

    def __init__(
        self, added_rows: DataFrame, steps: DataFrame, name: str, folder: Folder
    ) -> None:
        self.table = AppendTable(folder / "rows", self._SCHEMA)
        self._aside = AppendTable(
            folder / "set_aside", f"{SCHEMAS['added_rows']}, reason string"
        )
        self._steps = save_snapshot(_validate_steps(steps), folder / "steps").read()
        super().__init__(added_rows, self._take, name, folder)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        # Declared columns and named values are both ordered by each name's first occurrence.
        _, values = named_values()
        cells = F.arrays_zip(
            F.map_keys("declared").alias("column_name"),
            F.map_values("declared").alias("data_type"),
            F.slice(values, 1, F.size("declared")).alias("text"),
        )
        valid_df = lookup(
            batch, self._steps.filter(F.isnull("reason")), salt_by="row_id"
        )
        self._aside.append(_get_rejected_rows(batch, self._steps), batch_id)
        self.table.append(valid_df.withColumn("cells", cells), batch_id)

    def typed_cells(self) -> DataFrame:
        """Return one row per accepted row and declared column, with the value cast to its type."""
        return cast_cell_texts(
            self.table.read().select("row_id", "step_id", F.inline("cells"))
        )

    def rows_set_aside(self) -> DataFrame:
        """Return quarantined rows that have not since been accepted, with the rejection reason."""
        rejected_df = self._aside.read()
        accepted_ids = self.table.read().select("row_id").distinct()
        return lookup(
            rejected_df, accepted_ids, salt_by="row_id", on=["row_id"], how="left_anti"
        )


class NumberingStream(CallbackStream):
    """Appends the rows of valid fed steps to `table`, with a per-step `row_no` starting at 1.

    Each batch continues the numbering in order of `added_at` and `row_id` and is committed
    atomically, so readers always see a gapless sequence from 1 for each step.
    """

    _SCHEMA = (
        "step_id bigint, row_no bigint, row_id bigint, added_at timestamp_ntz, "
        "row_values array<string>"
    )

    def __init__(
        self, added_rows: DataFrame, steps: DataFrame, name: str, folder: Folder
    ) -> None:
        self.table = AppendTable(folder / "rows", self._SCHEMA)
        self._counts = BucketedTable(
            folder / "row_counts", "step_id bigint, n_rows bigint"
        )
        defaults = get_valid_steps(steps.filter(has_mode(FED))).select(
            "step_id", "column_values"
        )
        self._defaults = save_snapshot(defaults, folder / "steps").read()
        super().__init__(added_rows, self._take, name, folder)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        # Count invalid steps too, because their rows are sorted with the rest of the batch.
        valid_steps = self._defaults.withColumn("is_usable", F.lit(True))
        batch_counts = (
            batch.groupBy("step_id").count().join(valid_steps, "step_id", "left")
        )
        new_counts = batch_counts.filter("is_usable").drop("is_usable")

        # Rows are committed before counts. If a batch failed in between, recover its counts from
        # its stored rows, since the valid steps may have changed. A new batch has no stored rows.
        def append_and_update_counts(old_counts: DataFrame) -> DataFrame:
            stored = old_counts.union(
                self.table.read_since(batch_id).select("step_id", "row_no")
            )
            deltas = (
                new_counts.limit(0) if self.table.has_batch(batch_id) else new_counts
            )
            steps = new_counts.drop("count").join(old_counts, "step_id", "left")
            (max_step_rows,) = batch_counts.select("count").orderBy(
                F.desc("count")
            ).first() or (0,)
            self.table.append(self._numbered(batch, steps, max_step_rows), batch_id)
            counts = stored.unionByName(
                deltas.select("step_id", "count"), allowMissingColumns=True
            )
            # Use max rather than sum, because duplicate step definitions duplicate the counts.
            last_row_no = F.zeroifnull(F.max("n_rows")) + F.zeroifnull(F.max("count"))
            return counts.groupBy("step_id").agg(last_row_no.alias("n_rows"))

        if not self._counts.has_batch(batch_id):
            with persisted(batch_counts):
                self._counts.rewrite(new_counts, append_and_update_counts, batch_id)

    @staticmethod
    def _numbered(batch: DataFrame, steps: DataFrame, max_step_rows: int) -> DataFrame:
        # Skip skew detection if the largest step fits in one slice.
        skew_input = (
            batch
            if max_step_rows > SLICE_ROWS.of(batch.sparkSession)
            else batch.limit(0)
        )
        timeline = Timeline.of(batch, ["added_at", "row_id"], shaped_like=skew_input)
        offsets_df = (
            timeline.scan(n_before=sum_before(F.col("n_copies"))).join(steps).rows
        )
        first_row_no = F.zeroifnull("n_rows") + F.col("n_before") + 1
        filled_df = offsets_df.withColumn("row_values", given_or_default_values()).drop(
            "column_values"
        )
        redistribute = timeline.has_heavy_copies
        return repeat(
            filled_df, F.col("n_copies"), "row_no", first_row_no, spread=redistribute
        )


class LiveFedSteps:
    """Continuously ingests new `added_rows` files for all valid fed steps in a data directory.

    Pending rows are numbered in order of `added_at` and `row_id`, in size-limited loads. All state
    is stored in `folder`, so another instance using the same folder resumes the numbering.
    """

    def __init__(self, data_dir: str, name: str, folder: Folder) -> None:
        self._steps = read_input(folder.spark, data_dir, "step_defs")
        self._replay = replay_input(
            data_dir, "added_rows", partition_by_time("added_at"), name, folder
        )
        self._stream = NumberingStream(self._replay.rows, self._steps, name, folder)
        self.table = self._stream.table

    def open_views(self, step_ids: Collection[int]) -> dict[int, str]:
        """Register a live view of typed rows under each step's name and return the view names."""
        return open_live_views(self.table, self._steps, step_ids)

    def start(self) -> None:
        """Ingest rows as they arrive until `stop` is called. No-op if already running."""
        if not self._replay.intake.is_running:
            self._replay.follow(self._stream)

    def drain(self) -> None:
        """Block until all rows added so far are stored. Running steps keep running."""
        if self._replay.intake.is_running:
            self._replay.intake.drain()
        else:
            self.run()

    def run(self, seconds: float | None = 0) -> None:
        """Ingest pending rows, keep running for `seconds` (indefinitely if None), then stop."""
        self._replay.through(self._stream, seconds)

    def stop(self) -> None:
        """Stop ingestion. The table and views remain readable."""
        self._replay.stop()
        self._stream.stop()


class DefaultFirstStream(CallbackStream):
    """Writes one default row per fed step, with a null id and timestamp, then its added rows."""

    def __init__(
        self, added_rows: DataFrame, steps: DataFrame, name: str, folder: Folder
    ) -> None:
        self.table = AppendTable(folder / "rows", SCHEMAS["added_rows"])
        self._defaults = steps.filter(has_mode(FED)).select("step_id", "column_values")
        super().__init__(added_rows, self._take, name, folder)

    def start(self, every: str | None = "0 seconds") -> None:
        if not self.is_running:
            self._store_missing_defaults()
        super().start(every)

    def _store_missing_defaults(self) -> None:
        existing_defaults = self.table.read().filter(F.isnull("row_id"))
        missing_defaults = self._defaults.join(
            existing_defaults, "step_id", "left_anti"
        ).select(
            F.lit(None).cast("bigint").alias("row_id"),
            "step_id",
            F.lit(None).cast("timestamp_ntz").alias("added_at"),
            F.col("column_values").alias("row_values"),
        )
        # Streaming batch ids count up from 0, so batches of default rows count down from -1.
        self.table.append(missing_defaults, min(self.table.first_batch_id(), 0) - 1)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        fed_df = lookup(batch, self._defaults, salt_by="row_id")
        self.table.append(
            fed_df.withColumn("row_values", given_or_default_values()), batch_id
        )

    def best_rows(self, score_index: int = 1) -> DataFrame:
        """Return each step's row count and the row with the highest integer at `score_index`.

        Ties go to the latest row. The default row sorts earliest because its timestamp is null.
        """
        score = to_integer(F.get("row_values", score_index))
        candidate = F.struct("max_score", "added_at", "row_id", "row_values")
        top_row = F.max(F.when(F.isnotnull("max_score"), candidate))
        return (
            self.table.read()
            .withColumn("max_score", score)
            .groupBy("step_id")
            .agg(F.count("*").alias("n_rows"), top_row.alias("best"))
            .select(
                "step_id", "n_rows", "best.max_score", "best.row_id", "best.row_values"
            )
        )
