"""Select the maximum row or the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowmill.functions.names import quoted


def greatest_row(
    rows: DataFrame, by: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the maximum `by` values, overall or within each `per` group.

    Rows with a null in the first `by` column are ignored. The remaining columns break ties and
    should end with an ID. Each task shuffles one candidate per group, so group size is irrelevant.
    """
    max_row = F.max_by(F.struct(*map(quoted, rows.columns)), F.struct(*map(quoted, by)))
    return (
        rows.filter(F.col(quoted(by[0])).isNotNull())
        .groupBy(*map(quoted, per))
        .agg(max_row.alias("_winner"))
        .filter(F.col("_winner").isNotNull())
        .select("_winner.*")
    )


def top_n_per_group(
    rows: DataFrame, n: int, by: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows of each group in ascending `by` order, with a 1-based `row_no`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default), Spark applies
    the limit in each task before the shuffle, so no task receives an entire skewed group.
    """
    row_no = F.row_number().over(
        Window.partitionBy(*map(quoted, per)).orderBy(*map(quoted, by))
    )
    return rows.withColumn("row_no", row_no).filter(F.col("row_no") <= n)
