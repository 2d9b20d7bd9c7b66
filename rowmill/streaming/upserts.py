"""Streaming upserts into tables with one row per step.

The table holds all of the stream's state. It is stored in Parquet rather than executor memory, so
it scales with the number of steps and can be queried between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.operators.barrier import persisted
from rowmill.operators.extremes import greatest_row
from rowmill.sources.folders import Folder
from rowmill.sources.tables import BucketedTable
from rowmill.streaming.streams import CallbackStream


def upsert(
    table: BucketedTable,
    batch: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Idempotently upsert a batch into `table`; `merge` reduces its input to one row per step."""
    if not table.has_batch(batch_id):
        with persisted(merge(batch)) as updates:
            table.rewrite(
                updates, lambda existing: merge(existing.unionByName(updates)), batch_id
            )


class ArgmaxRowStream(CallbackStream):
    """Maintains each step's greatest row by the `by` columns in `table`, in any input order."""

    def __init__(
        self, df: DataFrame, by: Sequence[str], name: str, folder: Folder
    ) -> None:
        self.table = BucketedTable(folder / "rows", df.schema)
        self._merge = partial(greatest_row, by=by, per=["step_id"])
        super().__init__(df, self._take, name, folder)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        upsert(self.table, batch, self._merge, batch_id)


class RowTotals:
    """A batch callback that keeps running counts of each step's added rows in `table`."""

    _SCHEMA = (
        "step_id bigint, n_rows bigint, n_default bigint, "
        "first_added_at timestamp_ntz, last_added_at timestamp_ntz"
    )

    def __init__(self, folder: Folder) -> None:
        self.table = BucketedTable(folder, self._SCHEMA)

    def __call__(self, added_rows: DataFrame, batch_id: int) -> None:
        increments = added_rows.select(
            "step_id",
            F.lit(1).alias("n_rows"),
            F.isnull("row_values").cast("int").alias("n_default"),
            F.col("added_at").alias("first_added_at"),
            F.col("added_at").alias("last_added_at"),
        )
        upsert(self.table, increments, self._add_up, batch_id)

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("step_id").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_default").alias("n_default"),
            F.min("first_added_at").alias("first_added_at"),
            F.max("last_added_at").alias("last_added_at"),
        )
