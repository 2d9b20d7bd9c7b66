"""Queries that expose step rows as named, typed SQL views."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.names import quoted
from rowmill.operators.views import open_views, publish, view_cells
from rowmill.schema import Schema
from rowmill.sources.folders import Folder
from rowmill.sources.inputs import read_input, read_inputs
from rowmill.sources.tables import open_table

STOCK_STEP = "Stock rows"
STOCK_SCHEMA = Schema.of({"label": "String", "qty": "Int", "price": "Decimal(10,2)"})
STOCK_SUMMARY_SQL = """
    SELECT label, count(*) AS n_rows, sum(qty) AS sum_qty, max(price) AS max_price
    FROM Stock_rows
    GROUP BY label
"""


def step_view_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = STOCK_SUMMARY_SQL,
    step_name: str = STOCK_STEP,
    schema: Schema = STOCK_SCHEMA,
) -> DataFrame:
    """Register all raw rows as a typed view named after a step and run SQL against it."""
    raw_rows = read_input(spark, data_dir, "raw_rows")
    publish(raw_rows.select(*schema.by_name(F.col("cells"))), step_name)
    return spark.sql(sql)


def step_typed_views(
    spark: SparkSession, data_dir: str, step_ids: Collection[int] = ()
) -> DataFrame:
    """Cast each valid step's raw rows to its view schema and register the requested views.

    The result has one row per cell across all views, labeled with the view name. Only the views for
    `step_ids` are registered for `spark.sql`, since a session cannot hold millions of views.
    """
    raw_rows, steps = read_inputs(spark, data_dir, "raw_rows", "step_defs")
    open_views(raw_rows, steps, step_ids)
    return view_cells(raw_rows, steps)


def step_sql(
    spark: SparkSession,
    data_dir: str,
    step_id: int,
    sql: str | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """Register one step's view and run `sql` against it, or return its typed rows if omitted.

    The view reads the step's raw rows, or the rows a job has written to `table_dir`
    (WORK_DIR/JOB/rows) if given.
    """
    if table_dir is None:
        df = read_input(spark, data_dir, "raw_rows")
    else:
        df = open_table(Folder(spark, table_dir)).read_step(step_id)
    view_names = open_views(df, read_input(spark, data_dir, "step_defs"), [step_id])
    return spark.sql(sql) if sql else spark.table(quoted(view_names[step_id]))
