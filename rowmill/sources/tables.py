"""Parquet tables with atomic, retry-safe writes.

Each write is staged in a hidden folder, then committed by renaming it to include its batch id.
Readers never see a partial write, and a stream can detect that a replayed batch is already stored.
`batch=N` folders are appended to a table, whereas a `version=N` folder supersedes earlier versions.
"""

from __future__ import annotations

import math
import re
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowmill.functions.names import quoted
from rowmill.settings import BATCH_BYTES, RETAIN_SECONDS, STEP_BUCKETS
from rowmill.sources.folders import Folder, StagedFolder

_BATCH = "batch"
_VERSION = "version"
_BUCKET = "step_bucket"
_BUCKET_COUNT = "buckets"
_BATCH_ID = "_batch_id"
_BATCH_DIR_PATTERN = re.compile(rf"{_BATCH}=(-?\d+)(?:_(\d+))?")

# Small batches are compacted in aligned batch id ranges of these sizes.
_COMPACTION_SIZES = (16**4, 16**3, 16**2, 16)
# Limits the number of bucket ids collected to the driver.
_MAX_BUCKETS = 65_536


class StoredTable(ABC):
    """A folder of numbered commits that share a schema. With no commits, the table is empty.

    Superseded commits are retained for `spark.rowmill.retainSeconds` so that DataFrames returned by
    `read` stay valid. After that they are deleted, but only if this instance wrote them.
    """

    def __init__(self, folder: Folder, schema: StructType | str) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._lock = threading.RLock()
        self._watchers: list[Callable[[DataFrame], object]] = []
        # Folders written by this instance, mapped to when they were superseded (inf while active).
        self._own: dict[StagedFolder, float] = {}

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current snapshot. To see later writes, read again or use `watch`."""

    @abstractmethod
    def next_batch_id(self) -> int:
        """Return the id that follows the highest committed batch id."""

    @abstractmethod
    def superseded(self) -> list[Folder]:
        """List folders that are no longer part of the table, including those from earlier runs."""

    def read_step(self, step_id: int) -> DataFrame:
        """Read the current rows for one step."""
        return self.read().filter(F.col("step_id") == step_id)

    def watch(self, callback: Callable[[DataFrame], object]) -> None:
        """Call `callback` with the table's rows now and after every write by this instance."""
        with self._lock:
            callback(self.read())
            self._watchers.append(callback)

    def clean_up(self, retain_seconds: float | None = None) -> None:
        """Delete superseded folders written by this instance once their retention has expired."""
        if retain_seconds is None:
            retain_seconds = RETAIN_SECONDS.of(self.folder.spark)
        with self._lock:
            superseded_paths = {folder.path for folder in self.superseded()}
            now = time.monotonic()
            for folder in [
                owned for owned in self._own if owned.path in superseded_paths
            ]:
                self._own[folder] = min(self._own[folder], now)
                if now - self._own[folder] >= retain_seconds:
                    folder.remove()
                    del self._own[folder]

    def _publish(self, staged: StagedFolder, name: str) -> None:
        with self._lock:
            self._own[staged.publish(self.folder / name)] = math.inf
            if self._watchers:
                df = self.read()
                for callback in self._watchers:
                    callback(df)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.select(*map(quoted, self.schema.names))

    def _scan(self, folders: Iterable[Folder], *extra_fields: StructField) -> DataFrame:
        spark = self.folder.spark
        paths = [folder.path for folder in folders]
        schema = StructType([*self.schema, *extra_fields])
        if not paths:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return spark.range(0).select(*nulls).limit(0)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


class _BatchRange(NamedTuple):
    """A folder containing batches `first` through `last`, inclusive."""

    first: int
    last: int
    folder: Folder


class AppendTable(StoredTable):
    """An append-only table. Files are sorted by step to enable data skipping on `step_id`."""

    def _all_runs(self) -> list[_BatchRange]:
        return [
            _BatchRange(int(match[1]), int(match[2] or match[1]), self.folder / name)
            for name in self.folder.labelled()
            if (match := _BATCH_DIR_PATTERN.fullmatch(name))
        ]

    def _runs(self) -> list[_BatchRange]:
        """Return the active batch ranges in ascending batch id order."""
        active: list[_BatchRange] = []
        for batch_range in sorted(self._all_runs(), key=lambda r: (r.first, -r.last)):
            if not active or batch_range.first > active[-1].last:
                active.append(batch_range)
        return active

    def _with_batch_ids(self, ranges: Iterable[_BatchRange]) -> DataFrame:
        return self._scan(
            (r.folder for r in ranges), StructField(_BATCH_ID, LongType())
        )

    def superseded(self) -> list[Folder]:
        all_ranges = self._all_runs()
        active = set(self._runs())
        return [r.folder for r in all_ranges if r not in active]

    def first_batch_id(self) -> int:
        return min((r.first for r in self._all_runs()), default=0)

    def next_batch_id(self) -> int:
        return max((r.last for r in self._all_runs()), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        return any(r.first <= batch_id <= r.last for r in self._all_runs())

    def append(self, df: DataFrame, batch_id: int, *, compact: bool = True) -> None:
        """Append a batch idempotently, skipping the write if `batch_id` is already committed."""
        if not self.has_batch(batch_id):
            batch_df = self._own_columns(df).withColumn(
                _BATCH_ID, F.lit(batch_id).cast("bigint")
            )
            self._write(batch_df, f"{_BATCH}={batch_id}")
        if compact:
            self.compact()

    def _write(self, df: DataFrame, name: str) -> None:
        sorted_df = (
            df.sortWithinPartitions("step_id") if "step_id" in df.columns else df
        )
        self._publish(self.folder.stage(sorted_df), name)

    def compact(self) -> None:
        """Compact the latest complete range of batches if it fits within `BATCH_BYTES`.

        Running this after every batch limits reads to a few dozen folders, whatever the batch count.
        """
        ranges = [r for r in self._runs() if r.first >= 0]
        for length in _COMPACTION_SIZES:
            complete = [
                r for r in ranges if r.last // length < (ranges[-1].last + 1) // length
            ]
            group = [
                r for r in complete if r.first // length == complete[-1].last // length
            ]
            if len(group) < 2:
                continue
            if sum(r.folder.size() for r in group) <= BATCH_BYTES.of(self.folder.spark):
                compacted_df = self._with_batch_ids(group).hint("rebalance")
                self._write(compacted_df, f"{_BATCH}={group[0].first}_{group[-1].last}")
                self.clean_up()
                return

    def read(self) -> DataFrame:
        return self._scan(r.folder for r in self._runs())

    def read_before(self, batch_id: int) -> DataFrame:
        """Read all batches with an id less than `batch_id`."""
        df = self._with_batch_ids(r for r in self._runs() if r.first < batch_id)
        return df.filter(F.col(_BATCH_ID) < batch_id).drop(_BATCH_ID)

    def read_since(self, batch_id: int) -> DataFrame:
        """Read all batches with an id greater than or equal to `batch_id`."""
        df = self._with_batch_ids(r for r in self._runs() if r.last >= batch_id)
        return df.filter(F.col(_BATCH_ID) >= batch_id).drop(_BATCH_ID)


class _VersionedTable(StoredTable):
    """A table in which a write supersedes earlier ones."""

    @abstractmethod
    def _versions_in_use(self) -> set[Folder]:
        """Return the versions that make up the current snapshot."""

    def versions(self) -> dict[int, Folder]:
        """Return the committed versions, keyed by batch id in ascending order."""
        return self.folder.numbered(_VERSION)

    def next_batch_id(self) -> int:
        return max(self.versions(), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        return batch_id < self.next_batch_id()

    def superseded(self) -> list[Folder]:
        versions = self.versions()
        active = self._versions_in_use()
        return [folder for folder in versions.values() if folder not in active]

    def _supersede(self, staged: StagedFolder, batch_id: int | None) -> None:
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        self._publish(staged, f"{_VERSION}={batch_id}")
        self.clean_up()


class SnapshotTable(_VersionedTable):
    """A table that is fully overwritten on every write."""

    def _versions_in_use(self) -> set[Folder]:
        return set(list(self.versions().values())[-1:])

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._supersede(self.folder.stage(self._own_columns(df)), batch_id)

    def read(self) -> DataFrame:
        return self._scan(self._versions_in_use())


def _bucket_id(step_id: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(step_id.cast("bigint")), F.lit(n_buckets))


class BucketedTable(_VersionedTable):
    """A table hash-bucketed by `step_id`, so reading or updating a step touches only one bucket.

    Each bucket is read from the latest version that has a folder for it, even an empty one. Bucket
    count and size scale with the square root of the row count: 40 buckets for 100,000 rows, 4,000
    for a billion. A table that has outgrown its bucket count is rebucketed on its next update.
    """

    def __init__(self, folder: Folder, schema: StructType | str) -> None:
        super().__init__(folder, schema)
        self._buckets_in: dict[Folder, Collection[int]] = {}

    def _buckets_for(self, n_rows: float) -> int:
        n_buckets = math.ceil(math.sqrt(n_rows) / 8)
        return min(max(STEP_BUCKETS.of(self.folder.spark), n_buckets), _MAX_BUCKETS)

    def _holders(self) -> dict[int, Folder]:
        """Map each bucket to the latest version containing it. Empty before the first write."""
        bucket_versions: dict[int, Folder] = {}
        versions = list(self.versions().values())
        n_buckets = min(versions[-1].numbered(_BUCKET_COUNT)) if versions else 0
        while len(bucket_versions) < n_buckets:
            version = versions.pop()
            if version not in self._buckets_in:
                self._buckets_in[version] = list(version.numbered(_BUCKET))
            for bucket in self._buckets_in[version]:
                bucket_versions.setdefault(bucket, version)
        return bucket_versions

    def _versions_in_use(self) -> set[Folder]:
        active = set(self._holders().values())
        self._buckets_in = {version: self._buckets_in[version] for version in active}
        return active

    def _read_buckets(self, buckets: Iterable[int] | None = None) -> DataFrame:
        bucket_versions = self._holders()
        selected = bucket_versions if buckets is None else buckets
        return self._scan(
            bucket_versions[bucket] / f"{_BUCKET}={bucket}" for bucket in selected
        )

    def _write_buckets(
        self,
        df: DataFrame,
        buckets: Iterable[int],
        n_buckets: int,
        batch_id: int | None,
    ) -> None:
        # Rebalancing writes few files per bucket while splitting skewed buckets across tasks.
        clustered_df = (
            self._own_columns(df)
            .withColumn(_BUCKET, _bucket_id(F.col("step_id"), n_buckets))
            .hint("rebalance", _BUCKET)
            .sortWithinPartitions(_BUCKET, "step_id")
        )
        staged = self.folder.stage(clustered_df, [_BUCKET])
        (staged / f"{_BUCKET_COUNT}={n_buckets}").create()
        for empty_bucket in set(buckets) - staged.numbered(_BUCKET).keys():
            (staged / f"{_BUCKET}={empty_bucket}").create()
        self._supersede(staged, batch_id)

    def read(self) -> DataFrame:
        return self._read_buckets()

    def read_step(self, step_id: int) -> DataFrame:
        step_df = self.folder.spark.range(1).select(F.lit(step_id).alias("step_id"))
        return self._read_buckets(self._buckets_of(step_df)).filter(
            F.col("step_id") == step_id
        )

    def _buckets_of(self, steps: DataFrame) -> list[int]:
        if not (n_buckets := len(self._holders())):
            return []
        buckets_df = steps.select(_bucket_id(F.col("step_id"), n_buckets)).distinct()
        return [bucket for (bucket,) in buckets_df.collect()]

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table. Counts the rows first to choose the number of buckets."""
        n_buckets = self._buckets_for(df.count())
        self._write_buckets(df, range(n_buckets), n_buckets, batch_id)

    def rewrite(
        self,
        steps: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the buckets for the `step_id` values in `steps` by applying `transform`.

        `transform` is called at most once and must pass through rows of other steps unchanged.
        """
        if not (n_buckets := len(self._holders())):
            self.overwrite(transform(self.read()), batch_id)
        elif affected := self._buckets_of(steps):
            existing_df = self._read_buckets(affected)
            # A skewed step inflates the estimate, so count the whole table before rebucketing.
            if (
                self._buckets_for(existing_df.count() * n_buckets / len(affected))
                >= 3 * n_buckets
            ):
                if (
                    n_required := self._buckets_for(self.read().count())
                ) >= 3 * n_buckets:
                    existing_df = self.read()
                    affected = range(n_required)
                    n_buckets = n_required
            self._write_buckets(transform(existing_df), affected, n_buckets, batch_id)


def save_snapshot(df: DataFrame, folder: Folder) -> SnapshotTable:
    """Overwrite the snapshot table in `folder` with `df` and return the table."""
    table = SnapshotTable(folder, df.schema)
    table.overwrite(df)
    return table


def open_table(folder: Folder) -> StoredTable:
    """Open the table stored in `folder`, inferring its type and schema from its files."""
    df = folder.spark.read.option("recursiveFileLookup", True).parquet(folder.path)
    schema = df.drop(_BATCH_ID).schema
    versions = folder.numbered(_VERSION)
    if not versions:
        return AppendTable(folder, schema)
    if versions[max(versions)].numbered(_BUCKET_COUNT):
        return BucketedTable(folder, schema)
    return SnapshotTable(folder, schema)
