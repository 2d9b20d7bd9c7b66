"""Data quality reports on silent data loss from positional column matching and lenient casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.casts import conversion_fails
from rowmill.functions.cells import zip_to_map
from rowmill.operators.cells import explode_cell_texts
from rowmill.operators.definitions import BOUNDED, field_names, has_mode, row_limit
from rowmill.operators.skew import lookup


def count_rows_per_step(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Count rows per step, including steps with no rows or no definition."""
    counts = rows.groupBy("step_id").count()
    return steps.join(counts, "step_id", "full").select(
        "step_id", "step_name", F.zeroifnull("count").alias("n_rows")
    )


def audit_row_lengths(added_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Compare the lengths of each step's added rows with its number of column names."""
    length_counts = added_rows.groupBy(
        "step_id", F.array_size("row_values").alias("length")
    ).count()
    length_diff = F.col("length") - F.col("width")

    def sum_counts_if(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("count") * weight).otherwise(0))

    return (
        length_counts.join(
            steps.select("step_id", F.size("column_names").alias("width")), "step_id"
        )
        .groupBy("step_id")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_counts_if(F.isnull("length")).alias("n_default"),
            sum_counts_if(length_diff == 0).alias("n_exact"),
            sum_counts_if(length_diff < 0).alias("n_short"),
            sum_counts_if(length_diff > 0).alias("n_long"),
            sum_counts_if(length_diff > 0, length_diff).alias("n_dropped_values"),
        )
    )


def count_conversion_failures(raw_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Count missing values and cast failures per step and column."""
    failure = F.when(F.col("failed"), F.struct("emitted_at", "raw_id", "text"))
    return (
        explode_cell_texts(raw_rows, steps)
        .withColumn("failed", conversion_fails(F.col("text"), F.col("data_type")))
        .groupBy("step_id", "column_name", "data_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("text")).alias("n_missing"),
            F.count_if("failed").alias("n_failed"),
            F.min(failure)["text"].alias("first_bad_text"),
        )
    )


def find_undeclared_keys(raw_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the `cells` keys not declared by their step, with first and last seen times."""
    declared_keys = steps.select("step_id", F.explode(field_names()).alias("cell_key"))
    observed_keys = raw_rows.withColumn("cell_key", F.explode(F.map_keys("cells")))
    key_stats = observed_keys.groupBy("step_id", "cell_key").agg(
        F.count("*").alias("n_rows"),
        F.min("emitted_at").alias("first_seen"),
        F.max("emitted_at").alias("last_seen"),
    )
    return key_stats.join(declared_keys, ["step_id", "cell_key"], "left_anti")


def _sorted_entries(cells: Column) -> Column:
    return F.sort_array(F.map_entries(cells))


def audit_deliveries(raw_rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Reconcile each bounded step's delivered rows against its row limit and template."""
    bounded_steps = steps.filter(has_mode(BOUNDED))
    template = _sorted_entries(
        zip_to_map(F.col("column_names"), F.col("column_values"))
    )
    is_mismatch = ~_sorted_entries(F.col("cells")).eqNullSafe(F.col("template"))
    delivery_counts = (
        lookup(
            raw_rows,
            bounded_steps.select("step_id", template.alias("template")),
            salt_by="raw_id",
        )
        .select("step_id", "raw_id", is_mismatch.alias("differs"))
        .distinct()
        .groupBy("step_id")
        .agg(F.count("*").alias("n_rows"), F.count_if("differs").alias("n_different"))
    )
    is_complete = (F.col("n_rows") == F.col("expected_rows")) & (
        F.col("n_different") == 0
    )
    return (
        bounded_steps.select("step_id", row_limit().alias("expected_rows"))
        .join(delivery_counts, "step_id", "left")
        .fillna(0, ["n_rows", "n_different"])
        .withColumn("complete", is_complete)
    )
