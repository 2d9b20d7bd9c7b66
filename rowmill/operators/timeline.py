"""Running aggregates over each key's ordered rows, without sorting a hot key in a single task.

A window partitioned only by key sends all of a key's rows to one task. `Timeline` instead
range-partitions hot keys into slices at sampled boundaries, so bursts and tied timestamps split as
evenly as steady traffic. Windows run within each slice, and one summary row per slice carries the
aggregate state across boundaries. All other keys use a single slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowmill.operators.barrier import with_column_barrier, persisted
from rowmill.operators.skew import (
    MAX_SLICES,
    hot_keys,
    broadcast_hot_keys,
    slice_sample,
)

_HOT = "_hot"
_SLICE = "_slice"
_BOUNDARIES = "_cuts"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows, excluding the current row."""

    value: Column
    fold: Callable[[Column | str], Column]
    slice_total: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def last_before(value: Column) -> RunningAggregate:
    """Return the last non-null value in the preceding rows, or null if there is none."""
    return RunningAggregate(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        slice_total=lambda sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum value in the preceding rows, or null if there is none."""
    return RunningAggregate(
        value, fold=F.max, slice_total=lambda _: F.max(value), merge=F.greatest
    )


def sum_before(value: Column) -> RunningAggregate:
    """Sum integers, or count true values, over the preceding rows; 0 for the first row."""
    long_value = value.cast("bigint")
    return RunningAggregate(
        long_value,
        fold=F.sum,
        slice_total=lambda _: F.sum(long_value),
        merge=lambda current, prior: F.coalesce(current, F.lit(0))
        + F.coalesce(prior, F.lit(0)),
    )


def _repartition_for_reuse(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by non-null columns so that all downstream consumers reuse one shuffle.

    Spark reuses an exchange only if its consumers push down identical filters and projections.
    Wrapping the non-key columns in a generator blocks all pushdown except null checks on the keys.
    """
    non_key_columns = [name for name in rows.columns if name not in by]
    for name in by:
        rows = rows.filter(F.isnotnull(name))
    return rows.repartition(*by).select(
        *by, F.inline(F.array(F.struct(*non_key_columns)))
    )


def _preceding_rows_window(
    partition: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*partition).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class _SliceBoundaries:
    """The ordered sort key values at which each hot key starts a new slice."""

    by_key: DataFrame
    most_per_key: int
    has_heavy_copies: bool

    @staticmethod
    def find(log: DataFrame, key: str, order: Sequence[str]) -> _SliceBoundaries | None:
        sample, samples_per_slice = slice_sample(log.select(key, *order))
        with persisted(sample):
            return _SliceBoundaries._in_sample(sample, samples_per_slice, key, order)

    @staticmethod
    def _in_sample(
        sample: DataFrame, samples_per_slice: int, key: str, order: Sequence[str]
    ) -> _SliceBoundaries | None:
        spark = sample.sparkSession
        stats = hot_keys(sample, samples_per_slice, [key])
        if stats.num_rows == 0:
            return None
        # Use larger slices beyond MAX_SLICES to cap the sample size and the number of boundaries.
        scale_factor = math.ceil(sum(stats["_n_slices"].to_pylist()) / MAX_SLICES)
        sample = sample.sample(1 / scale_factor, seed=1)
        rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        by_key = (
            sample.join(
                broadcast_hot_keys(spark, stats),
                F.xxhash64(key) == F.col("_key_hash"),
                "left_semi",
            )
            .withColumn("_rank", rank)
            .filter(F.col("_rank") % samples_per_slice == 0)
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias(_BOUNDARIES))
            .toArrow()
        )
        if not (boundaries := by_key[_BOUNDARIES].to_pylist()):
            return None
        # A repeated boundary means the duplicates of a single row fill an entire slice.
        has_duplicates = any(
            lower == upper for bounds in boundaries for lower, upper in pairwise(bounds)
        )
        return _SliceBoundaries(
            broadcast_hot_keys(spark, by_key), max(map(len, boundaries)), has_duplicates
        )

    def _attach(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.join(self.by_key, key, "left").withColumn(
            _HOT, F.isnotnull(_BOUNDARIES)
        )

    def assign(self, rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
        """Assign slice indices by binary search, counting the key's boundaries up to each row."""
        rows = self._attach(rows, key).withColumn(_SLICE, F.lit(0))
        for bit in reversed(range(self.most_per_key.bit_length())):
            probe = F.col(_SLICE) + 2**bit
            boundary_reached = F.try_element_at(_BOUNDARIES, probe) <= F.struct(*order)
            rows = rows.withColumn(
                _SLICE, F.when(boundary_reached, probe).otherwise(F.col(_SLICE))
            )
        # If inlined into one expression, the search would triple in size with each iteration.
        return with_column_barrier(rows.drop(_BOUNDARIES), _SLICE)

    def copy_per_slice(self, table: DataFrame, key: str) -> DataFrame:
        slices = F.sequence(F.lit(0), F.coalesce(F.array_size(_BOUNDARIES), F.lit(0)))
        return (
            self._attach(table, key)
            .withColumn(_SLICE, F.explode(slices))
            .drop(_BOUNDARIES, _HOT)
        )


@dataclass(frozen=True)
class Timeline:
    """An event log ordered within each key, whose joins and scans share one partitioning."""

    _rows: DataFrame
    _key: str
    _order: Sequence[str]
    _cuts: _SliceBoundaries | None

    @staticmethod
    def of(
        log: DataFrame,
        order: Sequence[str],
        key: str = "step_id",
        shaped_like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline from a log. The key and order columns must be fixed-width and non-null.

        Rows are deduplicated on those columns, with the original row count in `n_copies`. If `log`
        is expensive to compute, pass `shaped_like` to detect hot keys from a cheaper DataFrame
        with a similar distribution of key and order values.
        """
        boundaries = _SliceBoundaries.find(
            log if shaped_like is None else shaped_like, key, order
        )
        timeline = Timeline(
            boundaries.assign(log, key, order) if boundaries else log,
            key,
            order,
            boundaries,
        )
        return timeline._without_copies()

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_HOT, _SLICE)

    @property
    def has_heavy_copies(self) -> bool:
        """Whether any row had enough duplicates to fill a slice."""
        return self._cuts is not None and self._cuts.has_heavy_copies

    @property
    def _partition(self) -> list[str]:
        return [self._key, _SLICE] if self._cuts else [self._key]

    def _without_copies(self) -> Timeline:
        rows, dedup_keys = self._rows, [*self._partition, *self._order]
        # Duplicates never span slices, so large groups need their own shuffle with map-side combine.
        if not self._cuts:
            rows = rows.repartition(*self._partition)
        elif not self.has_heavy_copies:
            rows = _repartition_for_reuse(rows, self._partition)
        first_values = [
            F.first(name).alias(name) for name in rows.columns if name not in dedup_keys
        ]
        deduplicated = rows.groupBy(*dedup_keys).agg(
            F.count("*").alias("n_copies"), *first_values
        )
        return replace(self, _rows=deduplicated)

    def join(self, table: DataFrame) -> Timeline:
        """Inner join a lookup table with one row per key."""
        if self._cuts:
            table = self._cuts.copy_per_slice(table, self._key)
        return replace(self, _rows=self._rows.join(table, self._partition))

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns using row-level expressions."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def scan(self, **aggregates: RunningAggregate) -> Timeline:
        """Add one column per running aggregate, computed over preceding rows with the same key."""
        slice_window = _preceding_rows_window(self._partition, self._order)
        rows = self._rows.withColumns(
            {
                name: agg.fold(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        prior_state = dict.fromkeys(aggregates, F.lit(None))
        if self._cuts:
            rows = rows.join(
                self._carried(aggregates).hint("shuffle_hash"), self._partition, "left"
            )
            prior_state = {name: F.col("_carried")[name] for name in aggregates}
        merged = {
            name: agg.merge(F.col(name), prior_state[name])
            for name, agg in aggregates.items()
        }
        return replace(self, _rows=rows.withColumns(merged).drop("_carried"))

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice of a hot key, with each aggregate over all preceding slices."""
        sort_key = F.struct(*self._order)
        slice_totals = (
            self._rows.filter(_HOT)
            .groupBy(*self._partition)
            .agg(
                *(
                    agg.slice_total(sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        window = _preceding_rows_window([self._key], [_SLICE])
        prior_totals = (
            agg.fold(name).over(window).alias(name) for name, agg in aggregates.items()
        )
        return slice_totals.select(
            *self._partition, F.struct(*prior_totals).alias("_carried")
        )
