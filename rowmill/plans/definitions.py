"""Step definition checks to run before generating any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowmill.operators.definitions import (
    declared_columns,
    find_definition_errors,
    find_value_errors,
    resolve_view_owners,
)
from rowmill.sources.inputs import read_input


def declared_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each step's field names and types into a schema, one row per column.

    Continuous steps have their two time columns prepended. Unsupported types resolve to null.
    """
    return declared_columns(read_input(spark, data_dir, "step_defs"))


def validate_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all step definition errors and flag those that cause a step to be rejected."""
    return find_definition_errors(read_input(spark, data_dir, "step_defs"))


def find_invalid_template_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find template values that would be silently cast to null in every generated row."""
    return find_value_errors(read_input(spark, data_dir, "step_defs"))


def step_view_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each step's view name and flag steps whose name is already taken in their flow."""
    return resolve_view_owners(read_input(spark, data_dir, "step_defs"))
