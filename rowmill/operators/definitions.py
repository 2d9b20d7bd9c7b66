"""Schema resolution and validation for step definitions.

Functions that return a Column build expressions over a single row of `step_defs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.casts import conversion_fails
from rowmill.functions.cells import zip_to_map, align_names_and_values
from rowmill.functions.names import ascii_lower, to_view_name
from rowmill.functions.types import to_data_types
from rowmill.operators.barrier import with_column_barrier
from rowmill.operators.skew import lookup

BOUNDED = "bounded"
CONTINUOUS = "continuous"
FED = "fed"
DEFAULT_ROW_LIMIT = 1000


def has_mode(*modes: str) -> Column:
    return F.col("step_mode").isin(*modes)


def can_tick() -> Column:
    """Return whether a step is continuous and has a positive delay."""
    return has_mode(CONTINUOUS) & (F.col("delay_ms") > 0)


def row_limit(default: int = DEFAULT_ROW_LIMIT) -> Column:
    """Return the number of rows a bounded step generates."""
    return F.greatest(F.coalesce("row_limit", F.lit(default)), F.lit(0))


def prepend_time_pair(current: Column, previous: Column, array_column: str) -> Column:
    """Prepend `current` and `previous` to the names, types or values array of a continuous step."""
    extended = F.concat(F.array(current, previous), F.col(array_column))
    return F.when(has_mode(CONTINUOUS), extended).otherwise(F.col(array_column))


def field_names() -> Column:
    """Return a step's field names in order, including nulls and duplicates."""
    return prepend_time_pair(
        F.col("cur_time_field"), F.col("prev_time_field"), "column_names"
    )


def template_values() -> Column:
    """Return a step's constant strings in order, with nulls for the two timestamp fields."""
    null_string = F.lit(None).cast("string")
    return prepend_time_pair(null_string, null_string, "column_values")


def with_schemas(steps: DataFrame) -> DataFrame:
    """Add `declared`, an ordered map of column name to data type (null if unsupported)."""
    type_names = prepend_time_pair(F.lit("string"), F.lit("string"), "column_types")
    names, raw_types = align_names_and_values(field_names(), type_names)
    schema_map = F.map_from_arrays(names, to_data_types(raw_types))
    return with_column_barrier(steps.withColumn("declared", schema_map), "declared")


def refusal() -> Column:
    """Return a step's rejection reason, or null if its `declared` schema is valid."""
    has_unsupported_type = F.exists(F.map_values("declared"), F.isnull)
    return F.when(F.size("declared") == 0, "no_columns").when(
        has_unsupported_type, "unsupported_type"
    )


def get_valid_steps(steps: DataFrame) -> DataFrame:
    """Return the steps with a valid schema, including the `declared` column."""
    return with_schemas(steps).filter(refusal().isNull())


def get_rejected_steps(steps: DataFrame) -> DataFrame:
    """Return the steps with an invalid schema, each with its rejection `reason`."""
    reasons = with_schemas(steps).select(
        "step_id", "step_name", refusal().alias("reason")
    )
    return reasons.filter(F.col("reason").isNotNull())


def declared_columns(steps: DataFrame) -> DataFrame:
    """Return one row per step and declared column, with its 1-based position and resolved type."""
    columns = F.posexplode("declared").alias("position", "column_name", "data_type")
    exploded = with_schemas(steps).select("step_id", columns)
    return exploded.withColumn("position", F.col("position") + 1)


def find_definition_errors(steps: DataFrame) -> DataFrame:
    """Return one row per step and error; `refused` flags errors that prevent it from running."""
    n_names = F.size("column_names")
    lowercase_names = F.transform(F.array_compact("names"), ascii_lower)
    nonfatal_checks = {
        "unequal_lists": (F.size("column_types") != n_names)
        | (F.size("column_values") != n_names),
        "null_name": F.exists("names", F.isnull),
        "repeated_name": F.size(F.array_distinct(lowercase_names))
        < F.size(lowercase_names),
        "bad_delay": has_mode(CONTINUOUS)
        & (F.isnull("delay_ms") | (F.col("delay_ms") < 0)),
    }
    errors = F.array(
        refusal(), *(F.when(failed, code) for code, failed in nonfatal_checks.items())
    )
    return (
        with_schemas(steps)
        .withColumn("names", field_names())
        .select("step_id", F.explode(F.array_compact(errors)).alias("fault"))
        .withColumn("refused", ~F.col("fault").isin(*nonfatal_checks))
    )


def find_value_errors(steps: DataFrame) -> DataFrame:
    """Return the template values that cannot be cast to their column's type."""
    checked_values = (
        with_schemas(steps)
        .withColumn("cells", zip_to_map(field_names(), template_values()))
        .select(
            "step_id", "cells", F.explode("declared").alias("column_name", "data_type")
        )
        .withColumn("raw_text", F.col("cells")[F.col("column_name")])
        .withColumn("fails", conversion_fails(F.col("raw_text"), F.col("data_type")))
    )
    return (
        with_column_barrier(checked_values, "fails")
        .filter("fails")
        .drop("cells", "fails")
    )


def resolve_view_owners(steps: DataFrame) -> DataFrame:
    """Return each step's view name and its owner, the flow's earliest step with that view name."""
    views = steps.select(
        "step_id",
        "flow_id",
        "set_up_at",
        to_view_name(F.col("step_name")).alias("view_name"),
    ).withColumn("claim", ascii_lower(F.col("view_name")))
    earliest_step_id = F.min_by("step_id", F.struct("set_up_at", "step_id"))
    owners = views.groupBy("flow_id", "claim").agg(
        earliest_step_id.alias("owner_step_id")
    )
    has_conflict = F.col("owner_step_id") != F.col("step_id")
    return lookup(views, owners, salt_by="step_id", on=["flow_id", "claim"]).select(
        "step_id",
        "flow_id",
        "view_name",
        "owner_step_id",
        has_conflict.alias("clashes"),
    )
