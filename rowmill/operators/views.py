"""Expose each step's rows as a named SQL view with its declared columns, order and types."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowmill.functions.cells import zip_to_map
from rowmill.functions.names import ascii_lower, quoted, disambiguate_names, view_name
from rowmill.operators.cells import cast_cell_texts
from rowmill.operators.definitions import (
    field_names,
    refusal,
    resolve_view_owners,
    with_schemas,
)
from rowmill.operators.skew import lookup
from rowmill.schema import Schema
from rowmill.sources.tables import StoredTable

# Prefix of the per-view session config key that stores the id of the step that owns the view.
_VIEW_OWNER_CONF_PREFIX = "spark.rowmill.viewOwner."


def publish(df: DataFrame, step_name: str) -> DataFrame:
    """Register a DataFrame as a step's temporary view and return the view."""
    name = quoted(view_name(step_name))
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _assign_unique_view_names(steps: DataFrame) -> DataFrame:
    name = F.col("view_name")
    step_id_str = F.col("step_id").cast("string")
    candidates = (
        resolve_view_owners(steps)
        .withColumn("is_own", ~F.col("clashes") & (name != ""))
        .withColumn(
            "numbered", F.concat_ws("_", name, F.translate(step_id_str, "-", "_"))
        )
        .withColumn(
            "wish",
            ascii_lower(F.when(F.col("is_own"), name).otherwise(F.col("numbered"))),
        )
    )
    # A candidate is one step's own name or ends in a step id, so at most three steps share it.
    is_unique = F.count("*").over(Window.partitionBy("flow_id", "wish")) == 1
    fallback = F.when(is_unique, F.col("numbered")).otherwise(
        F.concat_ws("#", name, step_id_str)
    )
    resolved_name = F.when(F.col("is_own"), name).otherwise(fallback)
    return candidates.select("step_id", resolved_name.alias("view_name"))


def describe_views(steps: DataFrame) -> DataFrame:
    """Return each step's view name, `declared` columns and rejection reason (`refusal`), if any.

    Names are unique within a flow. If a name is empty or taken, the step id is appended, as in
    `load_2`. If that is also taken, the fallback is `load#2`, which no step name can produce.
    """
    return (
        with_schemas(steps)
        .join(_assign_unique_view_names(steps), "step_id")
        .select(
            "step_id",
            "flow_id",
            "view_name",
            "declared",
            field_names().alias("field_names"),
            refusal().alias("refusal"),
        )
    )


def view_cells(raw_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the view contents of all valid steps, one row per cell with a 1-based `position`."""
    views = (
        describe_views(steps).filter(F.isnull("refusal")).drop("field_names", "refusal")
    )
    columns = F.posexplode("declared").alias("position", "column_name", "data_type")
    raw_cells = (
        lookup(raw_rows, views, salt_by="raw_id")
        .select("flow_id", "view_name", "step_id", "raw_id", columns, "cells")
        .withColumn("position", F.col("position") + 1)
        .withColumn("text", F.col("cells")[F.col("column_name")])
    )
    return cast_cell_texts(raw_cells.drop("cells"))


def open_views(
    df: DataFrame, steps: DataFrame, step_ids: Collection[int]
) -> dict[int, str]:
    """Register a typed view for each given step and return the view names by step id.

    `df` is any multi-step table with string values in `cells` or `row_values`. No data is copied:
    each view is a `step_id` filter, pushed down to the file scan, plus a projection. Raises
    ValueError if a step is unknown or rejected, or if a step in another flow already has a view
    registered under the same name.
    """
    views = _claim_views(df.sparkSession, steps, step_ids)
    for view in views:
        _make_view_publisher(df, view)(df)
    return {view.step_id: view.view_name for view in views}


def open_live_views(
    table: StoredTable, steps: DataFrame, step_ids: Collection[int]
) -> dict[int, str]:
    """Like `open_views`, but refresh the views on writes so new queries see all stored rows."""
    views = _claim_views(table.folder.spark, steps, step_ids)
    for view in views:
        table.watch(_make_view_publisher(table.read(), view))
    return {view.step_id: view.view_name for view in views}


def _claim_views(
    spark: SparkSession, steps: DataFrame, step_ids: Collection[int]
) -> list[Row]:
    if not step_ids:
        return []
    view_metadata = describe_views(steps).filter(F.col("step_id").isin(list(step_ids)))
    views = view_metadata.withColumn("declared", F.map_entries("declared")).collect()
    if unknown_ids := set(step_ids) - {view.step_id for view in views}:
        raise ValueError(f"steps without a definition: {sorted(unknown_ids)}")
    if rejection_reasons := {
        view.step_id: view.refusal for view in views if view.refusal
    }:
        raise ValueError(f"refused steps: {rejection_reasons}")
    step_id_by_view = {view.view_name.lower(): str(view.step_id) for view in views}
    if len(step_id_by_view) < len(views):
        raise ValueError(
            f"one session cannot hold all the views of steps {sorted(step_ids)}"
        )
    for name, step_id in step_id_by_view.items():
        owner = spark.conf.get(_VIEW_OWNER_CONF_PREFIX + name, step_id)
        if owner != step_id and spark.catalog.tableExists(quoted(name)):
            raise ValueError(f"the view {name} belongs to step {owner}; drop it first")
    for name, step_id in step_id_by_view.items():
        spark.conf.set(_VIEW_OWNER_CONF_PREFIX + name, step_id)
    return views


def _to_cell_map(df: DataFrame, names: list[str | None]) -> Column:
    """Build a map of column name to string value from `cells` (map or array) or `row_values`."""
    if "cells" not in df.columns:
        return zip_to_map(F.lit(names).cast("array<string>"), F.col("row_values"))
    if isinstance(df.schema["cells"].dataType, ArrayType):
        return F.map_from_arrays("cells.column_name", "cells.text")
    return F.col("cells")


def _make_view_publisher(
    reference_df: DataFrame, view: Row
) -> Callable[[DataFrame], None]:
    """Return a callback that registers a step's view over any data with `reference_df`'s schema."""
    names, data_types = zip(*view.declared)
    cells = _to_cell_map(reference_df, view.field_names).alias("cells")
    typed_cols = Schema(disambiguate_names(names), data_types).convert(
        [F.col("cells")[name] for name in names]
    )

    def register_view(df: DataFrame) -> None:
        step_rows = (
            df.filter(F.col("step_id") == view.step_id)
            .select(cells)
            .select(*typed_cols)
        )
        step_rows.createOrReplaceTempView(quoted(view.view_name))

    return register_view
