"""Reports on the rows that steps received: counts, maximums, previews and silent data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.cells import truncate_for_preview
from rowmill.operators import quality
from rowmill.operators.extremes import top_n_per_group, greatest_row
from rowmill.operators.windows import count_per_window, split_into_batches
from rowmill.schema import Schema
from rowmill.sources.inputs import read_input, read_inputs

# Rank by quantity, breaking ties in favor of the latest row.
ARGMAX_ORDER_COLUMNS = ("qty", "emitted_at", "raw_id")

_MEASURES_SCHEMA = Schema.of({"label": "String", "qty": "Int", "amount": "Double"})
_PREVIEW_ROWS = 20
_PREVIEW_WIDTH = 20


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each step's added rows, steps without rows and steps without a definition included."""
    return quality.count_rows_per_step(
        *read_inputs(spark, data_dir, "added_rows", "step_defs")
    )


def row_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each step's added rows with too few or too many values, and the values dropped."""
    return quality.audit_row_lengths(
        *read_inputs(spark, data_dir, "added_rows", "step_defs")
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are missing or silently cast to null, per step and column."""
    return quality.count_conversion_failures(
        *read_inputs(spark, data_dir, "raw_rows", "step_defs")
    )


def undeclared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw row keys that are not in the step's schema and so are omitted from typed reads."""
    return quality.find_undeclared_keys(
        *read_inputs(spark, data_dir, "raw_rows", "step_defs")
    )


def bounded_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bounded step's row count equals its limit and all rows match its template."""
    return quality.audit_deliveries(
        *read_inputs(spark, data_dir, "raw_rows", "step_defs")
    )


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_rows = read_input(spark, data_dir, "raw_rows")
    return raw_rows.select(
        "step_id", "raw_id", "emitted_at", *_MEASURES_SCHEMA.by_name(F.col("cells"))
    )


def argmax_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row with the highest `qty` overall; ties go to the latest row."""
    return greatest_row(_read_measures(spark, data_dir), by=ARGMAX_ORDER_COLUMNS)


def argmax_row_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row with the highest `qty` per step; ties go to the latest row."""
    return greatest_row(
        _read_measures(spark, data_dir), by=ARGMAX_ORDER_COLUMNS, per=["step_id"]
    )


def window_counts_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added to each step in every five-second window."""
    return count_per_window(
        read_input(spark, data_dir, "added_rows"), "added_at", per=["step_id"]
    )


def flush_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each step's added rows into the 1200-row batches in which they are flushed."""
    return split_into_batches(read_input(spark, data_dir, "added_rows"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each step's first 20 added rows, with both full and truncated values."""
    added_rows = read_input(spark, data_dir, "added_rows")
    first_rows = top_n_per_group(
        added_rows, _PREVIEW_ROWS, by=["added_at", "row_id"], per=["step_id"]
    )
    truncated_values = F.transform(
        "row_values", lambda text: truncate_for_preview(text, _PREVIEW_WIDTH)
    )
    return first_rows.select(
        "step_id",
        "row_no",
        "row_id",
        "row_values",
        truncated_values.alias("short_values"),
    )
