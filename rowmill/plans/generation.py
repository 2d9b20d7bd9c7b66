"""Queries that generate rows from templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.clock import ticks_from_setup
from rowmill.operators.definitions import BOUNDED, has_mode, row_limit
from rowmill.operators.generate import generate_constant_rows, repeat
from rowmill.schema import Template
from rowmill.sources.inputs import read_input

# Sample values: a constant row template, plus the text and fractional offset for indexed rows.
SAMPLE_TEMPLATE = Template(
    names=["column_one", "column_two", "column_three"],
    type_names=["String", "Int", "Double"],
    values=["Value", "200", "303.33"],
)
_INDEXED_TEXT = "This is a modified data set."
_INDEXED_FRACTION = 0.9998


def generate_bounded_rows(
    spark: SparkSession, data_dir: str, template: Template = SAMPLE_TEMPLATE
) -> DataFrame:
    """Generate identical typed rows from a template, up to the sum of all steps' row limits."""
    steps = read_input(spark, data_dir, "step_defs")
    (total_rows,) = steps.select(F.zeroifnull(F.sum(row_limit(default=0)))).first()
    return generate_constant_rows(spark, template, total_rows)


def repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each `part` row `p_size` times, as an example of using table rows as templates."""
    copies = repeat(read_input(spark, data_dir, "part"), F.col("p_size"), "copy_no")
    return copies.select("p_partkey", "copy_no", "p_name", "p_brand", "p_retailprice")


def generate_indexed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rows with values derived from the row number, up to each bounded step's limit."""
    bounded_steps = read_input(spark, data_dir, "step_defs").filter(has_mode(BOUNDED))
    return repeat(bounded_steps, row_limit(), "column_two").select(
        "step_id",
        F.lit(_INDEXED_TEXT).alias("column_one"),
        "column_two",
        (F.col("column_two") + _INDEXED_FRACTION).alias("column_three"),
    )


def ticks_for_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each continuous step's first minute of rows on a logical clock, time pair first."""
    return ticks_from_setup(read_input(spark, data_dir, "step_defs"))
