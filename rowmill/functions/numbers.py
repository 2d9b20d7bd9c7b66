"""Exact 64-bit integer arithmetic, avoiding the cast to double that `/` applies to columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))
