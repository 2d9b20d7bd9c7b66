"""Row generation and typed streams on Spark.

A *step* generates rows from three lists of strings: column names, SQL type names and values. A
bounded step emits a fixed number of identical rows, a continuous step emits one row per clock
tick, and a fed step receives its rows from callers.
"""

from rowmill.operators.generate import numbered_rows
from rowmill.schema import Schema, Template
from rowmill.steps import ContinuousStep, FedStep, bounded_step

__all__ = [
    "ContinuousStep",
    "FedStep",
    "Schema",
    "Template",
    "bounded_step",
    "numbered_rows",
]
