"""Optimizer barriers and caching helpers that prevent expensive recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_column_barrier(rows: DataFrame, col_name: str) -> DataFrame:
    """Return the same rows with a barrier that stops Spark from inlining a column's expression.

    Spark otherwise copies the expression into every pushed-down filter and every join key derived
    from it. The optimizer cannot inline through a generator, and a generator adds no shuffle.
    """
    return rows.withColumn(col_name, F.explode(F.array(col_name)))


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows with a barrier that blocks predicate and projection pushdown.

    Use this when a second consumer of a shuffle needs only some of its rows or columns. Pushdown
    would otherwise prevent exchange reuse, recomputing the shuffle and all upstream stages.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
