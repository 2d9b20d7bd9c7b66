"""Individual steps, declared in code, that return DataFrames with regular typed columns.

On creation, each step is also registered as a session view under its name, with special characters
replaced by `_`. Each new SQL query on the view sees all rows stored so far.

To run a whole table of step definitions at once, see `rowmill.plans.jobs`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.cells import to_string_array
from rowmill.functions.names import view_name
from rowmill.operators.generate import generate_constant_rows
from rowmill.operators.views import publish
from rowmill.schema import Schema, Template
from rowmill.sources.folders import Folder, resolve_work_folder
from rowmill.sources.landing import LandingZone
from rowmill.sources.tables import AppendTable
from rowmill.streaming.live import LiveTicker
from rowmill.streaming.streams import CallbackStream

Texts = Sequence[str | None]

_ROW_VALUES_SCHEMA = "row_values array<string>"
_ADDED_ROWS_SCHEMA = f"{_ROW_VALUES_SCHEMA}, call_no bigint, place bigint"


def _create_row_values_df(spark: SparkSession, rows: Iterable[Texts]) -> DataFrame:
    arrays = pa.array([list(row) for row in rows], pa.list_(pa.string()))
    return spark.createDataFrame(
        pa.table({"row_values": arrays}), _ROW_VALUES_SCHEMA
    ).coalesce(1)


def _resolve_step_folder(
    spark: SparkSession, step_name: str, work_dir: str | None
) -> Folder:
    return resolve_work_folder(spark, f"step-{view_name(step_name)}", work_dir)


def bounded_step(
    spark: SparkSession, step_name: str, template: Template, limit: int
) -> DataFrame:
    """Return `limit` identical rows. They are generated lazily, so nothing is stored."""
    return publish(generate_constant_rows(spark, template, limit), step_name)


def _select_typed_columns(
    df: DataFrame, columns: list[Column], sort_key: Column, order_column: str | None
) -> DataFrame:
    return df.select(
        *columns, *([sort_key.alias(order_column)] if order_column else [])
    )


class FedStep(CallbackStream):
    """A step with caller-supplied rows, which become readable once the stream has ingested them.

    Call `drain` after adding rows, or `start` the step to ingest them as they arrive. Either way,
    rows are written in size-limited batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        step_name: str,
        template: Template,
        work_dir: str | None = None,
    ) -> None:
        folder = _resolve_step_folder(spark, step_name, work_dir)
        self.template = template
        self.table = AppendTable(folder / "rows", _ADDED_ROWS_SCHEMA)
        self._landing = LandingZone(folder / "landing", _ADDED_ROWS_SCHEMA)
        self._columns = template.by_position(F.col("row_values"))
        super().__init__(self._landing.stream(), self.table.append, step_name, folder)
        self.table.watch(lambda df: publish(df.select(*self._columns), self.name))

    def add_row(self, values: Texts | None = None) -> None:
        """Add one row of strings, defaulting to the template's values. Each call writes a file."""
        self.add_rows([self.template.values if values is None else values])

    def add_rows(self, rows: DataFrame | Iterable[Texts]) -> None:
        """Add a DataFrame of any size, or lists of strings. Values map to columns by position."""
        if isinstance(rows, DataFrame):
            values_df = rows.select(to_string_array(rows.columns).alias("row_values"))
        else:
            values_df = _create_row_values_df(self._spark, rows)
        call_no = F.lit(self._landing.load_count()).cast("bigint")
        position = F.monotonically_increasing_id()
        self._landing.land(
            values_df.withColumns({"call_no": call_no, "place": position})
        )

    def rows(self, order_column: str | None = None) -> DataFrame:
        """Return the typed rows stored so far, in no guaranteed order.

        If set, `order_column` names an extra column for sorting the rows in insertion order.
        """
        return _select_typed_columns(
            self.table.read(), self._columns, F.struct("call_no", "place"), order_column
        )


class ContinuousStep(LiveTicker):
    """A step that emits a row every `delay_ms` while running: two timestamps, then its constants.

    The timestamps are the wall-clock times of the current and previous rows in the session time
    zone. A delay of 0 selects the maximum rate of one row per millisecond.
    """

    def __init__(
        self,
        spark: SparkSession,
        step_name: str,
        template: Template,
        cur_time_field: str,
        prev_time_field: str,
        delay_ms: int,
        work_dir: str | None = None,
    ) -> None:
        if delay_ms < 0:
            raise ValueError(f"delay_ms must not be negative, not {delay_ms}")
        self.schema = Schema(
            [cur_time_field, prev_time_field, *template.names],
            ["string", "string", *template.data_types],
        )
        step_df = _create_row_values_df(spark, [template.values]).select(
            F.lit(0).alias("step_id"),
            F.lit(max(delay_ms, 1)).alias("delay_ms"),
            F.col("row_values").alias("column_values"),
        )
        tz = spark.conf.get("spark.sql.session.timeZone")
        super().__init__(
            step_df, step_name, _resolve_step_folder(spark, step_name, work_dir), tz
        )
        self._columns = self.schema.by_position(F.col("row_values"))
        self.table.watch(lambda df: publish(df.select(*self._columns), self.name))

    def rows(self, order_column: str | None = None) -> DataFrame:
        """Return the typed rows stored so far, in no guaranteed order.

        If set, `order_column` names an extra column numbering the rows from 0 in emission order.
        """
        return _select_typed_columns(
            self.table.read(), self._columns, F.col("tick_no"), order_column
        )
