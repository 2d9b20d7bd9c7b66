"""Streaming time pairs: each tick gets the timestamp of its step's previous tick in arrival order.

Spark's keyed state would send all of a step's ticks in a batch to one task. Instead, the state is
a bucketed table of each step's last tick, and a batch only touches the buckets of its own steps.
The batch is ordered after those ticks on a `Timeline`, which spreads a hot key across many tasks,
and no row leaves the JVM.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.functions.times import epoch_micros, from_epoch_micros
from rowmill.operators.barrier import persisted
from rowmill.operators.cells import TYPED_COLUMNS, cast_templates
from rowmill.operators.clock import tick_values
from rowmill.operators.definitions import CONTINUOUS, has_mode
from rowmill.operators.extremes import greatest_row
from rowmill.operators.skew import lookup
from rowmill.operators.timeline import Timeline, last_before, max_before
from rowmill.operators.timepairs import (
    ARRIVAL_ORDER,
    time_pair,
    filter_timestamped_ticks,
)
from rowmill.sources.folders import Folder
from rowmill.sources.tables import AppendTable, BucketedTable, save_snapshot
from rowmill.streaming.streams import CallbackStream

_TICK_SCHEMA = "tick_id bigint, step_id bigint, arrived_at timestamp_ntz"
_CHAIN_ORDER = ("is_new", *ARRIVAL_ORDER)


class TimePairStream(CallbackStream):
    """Appends time pairs to `table` and tracks each step's last tick in the state table `memory`.

    Within a batch, ticks are chained in arrival order. Output is append-only, so a late tick is
    paired with its step's last processed tick. Redelivered ticks are skipped. If `idle_limit` is
    set, a step's state expires once it has been idle for longer than that, measured in arrival
    time, and its next tick starts a new chain.
    """

    _SCHEMA = f"{_TICK_SCHEMA}, cur_time string, prev_time string"
    _MEMORY = f"{_TICK_SCHEMA}, ticked_at timestamp_ntz"

    def __init__(
        self,
        ticks: DataFrame,
        name: str,
        folder: Folder,
        idle_limit: timedelta | None = None,
    ) -> None:
        self.table = AppendTable(folder / "rows", self._SCHEMA)
        self.memory = BucketedTable(folder / "last_ticks", self._MEMORY)
        self._idle_limit = idle_limit
        super().__init__(filter_timestamped_ticks(ticks), self._take, name, folder)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        if self.memory.has_batch(batch_id):
            return
        with persisted(batch):
            arrival_micros = epoch_micros(F.col("arrived_at"))
            arrival_range = batch.select(
                F.min(arrival_micros), F.max(arrival_micros)
            ).first()
            if arrival_range[0] is not None:
                min_arrival, max_arrival = (
                    from_epoch_micros(F.lit(micros)) for micros in arrival_range
                )
                self._chain_on(
                    self._not_stored(batch, batch_id, min_arrival),
                    batch_id,
                    max_arrival,
                )

    def _chain_on(
        self, new_ticks: DataFrame, batch_id: int, max_arrival: Column
    ) -> None:
        last_ticks, is_idle = self._last_ticks(new_ticks), F.lit(False)
        affected_steps = active_steps = last_ticks.select("step_id")
        if self._idle_limit is not None:
            is_idle = F.col("arrived_at") < max_arrival - F.lit(self._idle_limit)
            affected_steps = active_steps.union(
                self.memory.read().filter(is_idle).select("step_id")
            )

        # Write the output before updating the state, so a batch that fails in between is retried
        # from the same state and its rows are recognised as already written.
        def append_and_update_state(state: DataFrame) -> DataFrame:
            state = state.withColumn("is_new", F.lit(False))
            new_flag = {"is_new": F.lit(True)}
            ticks = state.join(active_steps, "step_id", "left_semi").unionByName(
                new_ticks.withColumns(new_flag), allowMissingColumns=True
            )
            self.table.append(
                self._rows(self._chained(ticks)).filter("is_new"), batch_id
            )
            candidates = state.unionByName(last_ticks.withColumns(new_flag))
            return self._merged(candidates).filter(~is_idle)

        with persisted(last_ticks):
            self.memory.rewrite(affected_steps, append_and_update_state, batch_id)

    def _not_stored(
        self, batch: DataFrame, batch_id: int, min_arrival: Column
    ) -> DataFrame:
        """Deduplicate the batch against ticks written by earlier batches.

        A duplicate has the same arrival time as its original, so only stored rows that overlap the
        batch in time are compared. There are none when batches arrive in order.
        """
        stored = self.table.read_before(batch_id).filter(
            F.col("arrived_at") >= min_arrival
        )
        if stored.isEmpty():
            return batch
        stored_ids = stored.select("tick_id")
        return lookup(
            batch, stored_ids, salt_by="tick_id", on=["tick_id"], how="left_anti"
        )

    def _chained(self, ticks: DataFrame) -> Timeline:
        prev_ticked_at = F.col("ticked_before")
        if self._idle_limit is not None:
            idle_time = F.col("arrived_at") - F.col("arrived_before")
            prev_ticked_at = F.when(
                idle_time <= F.lit(self._idle_limit), prev_ticked_at
            )
        lagged = Timeline.of(
            ticks, _CHAIN_ORDER, shaped_like=ticks.filter("is_new")
        ).scan(
            ticked_before=last_before(F.col("ticked_at")),
            arrived_before=last_before(F.col("arrived_at")),
        )
        return lagged.with_columns(**time_pair(F.col("ticked_at"), prev_ticked_at))

    def _rows(self, ticks: Timeline) -> DataFrame:
        """Build the output rows from ticks that already have their time pair."""
        return ticks.rows

    def _last_ticks(self, new_ticks: DataFrame) -> DataFrame:
        """Return the batch's state updates: the last tick of each step."""
        return greatest_row(
            new_ticks.select(self.memory.schema.names),
            by=ARRIVAL_ORDER,
            per=["step_id"],
        )

    def _merged(self, candidates: DataFrame) -> DataFrame:
        """Merge existing and new state into one row per step, preferring the new row."""
        return greatest_row(candidates, by=["is_new"], per=["step_id"])


class ContinuousStepStream(TimePairStream):
    """Appends a complete typed row for each tick of a runnable continuous step."""

    _SCHEMA = f"{_TICK_SCHEMA}, row_values array<string>, typed_columns {TYPED_COLUMNS}"

    def __init__(
        self, ticks: DataFrame, steps: DataFrame, name: str, folder: Folder
    ) -> None:
        templates = cast_templates(steps.filter(has_mode(CONTINUOUS)))
        projected = templates.select("step_id", "column_values", "typed_columns")
        self._templates = save_snapshot(projected, folder / "templates").read()
        super().__init__(ticks, name, folder)

    def _rows(self, ticks: Timeline) -> DataFrame:
        return ticks.join(self._templates).rows.withColumn("row_values", tick_values())


class LandedTickStream(TimePairStream):
    """Chains ticks delivered as one load per batch, where loads overlap in time.

    Ticks are deduplicated by step and tick id, keeping the first delivery. A tick is `out_of_turn`
    if an earlier load held a tick of the same step with a later arrival time.
    """

    _SCHEMA = f"{_TICK_SCHEMA}, load_no int, cur_time string, prev_time string, out_of_turn boolean"
    _MEMORY = f"{TimePairStream._MEMORY}, newest_arrival timestamp_ntz"

    def _not_stored(
        self, batch: DataFrame, batch_id: int, min_arrival: Column
    ) -> DataFrame:
        # A tick may be redelivered with different timestamps, so compare against all stored ids.
        dedup_keys = ["step_id", "tick_id"]
        first_delivery = F.min(
            F.struct("arrived_at", "landing_id", "ticked_at", "load_no")
        )
        return (
            batch.groupBy(dedup_keys)
            .agg(first_delivery.alias("first"))
            .join(self.table.read_before(batch_id), dedup_keys, "left_anti")
            .select(*dedup_keys, "first.arrived_at", "first.ticked_at", "first.load_no")
        )

    def _chain_on(
        self, new_ticks: DataFrame, batch_id: int, max_arrival: Column
    ) -> None:
        with persisted(new_ticks):
            super()._chain_on(new_ticks, batch_id, max_arrival)

    def _rows(self, ticks: Timeline) -> DataFrame:
        df = ticks.scan(newest_before=max_before(F.col("newest_arrival"))).rows
        is_out_of_order = F.col("newest_before") > F.col("arrived_at")
        return df.withColumn("out_of_turn", F.coalesce(is_out_of_order, F.lit(False)))

    def _last_ticks(self, new_ticks: DataFrame) -> DataFrame:
        columns = {"is_new": F.lit(True), "newest_arrival": F.col("arrived_at")}
        return self._merged(new_ticks.withColumns(columns))

    def _merged(self, candidates: DataFrame) -> DataFrame:
        last_tick = F.max(F.struct(*_CHAIN_ORDER, "ticked_at")).alias("last")
        return (
            candidates.groupBy("step_id")
            .agg(last_tick, F.max("newest_arrival").alias("newest_arrival"))
            .select("step_id", "last.*", "newest_arrival")
            .drop("is_new")
        )
