"""Apply each step's column names and types to rows from multiple steps.

Schemas differ between steps, so typed results use long format: one row per cell, with the value in
one of `VALUE_COLUMNS`. See `rowmill.operators.views` for a single step's rows in wide format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.casts import VALUE_COLUMNS, to_typed_values
from rowmill.functions.cells import (
    names_are_unique_and_non_null,
    zip_to_map,
    align_names_and_values,
)
from rowmill.functions.types import TEXT_TYPES
from rowmill.operators.definitions import (
    get_valid_steps,
    field_names,
    template_values,
    with_schemas,
)
from rowmill.operators.skew import lookup

# Schema of a step's columns with their constants already cast. Strings need no cast and can vary
# by row, so a text column stores only its index into the row's `row_values`.
TYPED_COLUMNS = (
    "array<struct<column_name: string, data_type: string, text_index: int, long_value: bigint, "
    "double_value: double, boolean_value: boolean, time_value: timestamp>>"
)


def given_or_default_values() -> Column:
    """Return an added row's values, falling back to the step's defaults if the array is null."""
    return F.coalesce("row_values", "column_values")


def naming_columns() -> list[Column]:
    """Return the step definition columns required by `named_values`."""
    has_valid_names = names_are_unique_and_non_null(F.col("column_names"))
    return [
        F.col("column_names"),
        F.col("column_values"),
        has_valid_names.alias("names_are_plain"),
    ]


def named_values() -> tuple[Column, Column]:
    """Return aligned names and values for an added row joined to its step's `naming_columns`."""
    return align_names_and_values(
        F.col("column_names"), given_or_default_values(), F.col("names_are_plain")
    )


def with_named_cells(added_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Add `cell_names` and `cell_values` arrays to added rows, dropping rows of undefined steps."""
    names, values = named_values()
    joined = lookup(
        added_rows, steps.select("step_id", *naming_columns()), salt_by="row_id"
    )
    return joined.select(
        *added_rows.columns, names.alias("cell_names"), values.alias("cell_values")
    )


def explode_cell_texts(raw_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Explode each raw row into one row per supported step column, with `text` from `cells`."""
    return (
        lookup(
            raw_rows,
            with_schemas(steps).select("step_id", "declared"),
            salt_by="raw_id",
        )
        .select(
            *raw_rows.columns, F.explode("declared").alias("column_name", "data_type")
        )
        .filter(F.isnotnull("data_type"))
        .withColumn("text", F.col("cells")[F.col("column_name")])
        .drop("cells")
    )


def cast_cell_texts(cells: DataFrame) -> DataFrame:
    """Cast each cell's `text` to its `data_type`, replacing it with the `VALUE_COLUMNS`."""
    return cells.withColumns(to_typed_values(F.col("text"), F.col("data_type"))).drop(
        "text"
    )


def cast_templates(steps: DataFrame) -> DataFrame:
    """Return valid steps with `typed_columns`, so constants are cast only once per step."""

    def build_typed_column(schema_entry: Column) -> Column:
        name = schema_entry["key"]
        data_type = schema_entry["value"]
        value_index = F.col("_places")[name]
        values = to_typed_values(F.get("_texts", value_index), data_type)
        return F.struct(
            name.alias("column_name"),
            data_type.alias("data_type"),
            F.when(data_type.isin(*TEXT_TYPES), value_index).alias("text_index"),
            *(
                value.alias(column)
                for column, value in values.items()
                if column != "text_value"
            ),
        )

    indices = F.transform("_texts", lambda _, index: index)
    return (
        get_valid_steps(steps)
        .withColumn("_texts", template_values())
        .withColumn("_places", zip_to_map(field_names(), indices))
        .withColumn(
            "typed_columns", F.transform(F.map_entries("declared"), build_typed_column)
        )
        .drop("_texts", "_places", "declared")
    )


def explode_typed_cells(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode rows with `row_values` and `typed_columns` into one row per cell.

    `keep` lists the input columns to retain and may also include the cell's 1-based `position`.
    """
    return (
        rows.select("*", F.posexplode("typed_columns").alias("_index", "_cell"))
        .select("*", "_cell.*", (F.col("_index") + 1).alias("position"))
        .withColumn("text_value", F.get("row_values", "text_index"))
        .select(*keep, "column_name", "data_type", *VALUE_COLUMNS)
    )
