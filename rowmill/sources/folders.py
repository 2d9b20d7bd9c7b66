"""Folder operations on the cluster's shared file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

# Matches each path's last segment in a listing such as `{hdfs:/rows/batch=0,hdfs:/rows/batch=1}`.
_PARTITION_DIR_PATTERN = re.compile(r"/(\w+=[\w-]+)(?=,\w[\w+.-]*:/|\}\Z)")


@cache
def _get_java_class(jvm, name: str):
    """Look up a Java class. Cached because each segment of the name costs a JVM call."""
    return attrgetter(name)(jvm)


@dataclass(frozen=True)
class Folder:
    """A folder on any file system that Spark can access. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, name: str):
        return _get_java_class(self.spark._jvm, name)

    def _locate(self):
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        file_system, hadoop_path = self._locate()
        return file_system.exists(hadoop_path)

    def create(self) -> Folder:
        file_system, hadoop_path = self._locate()
        file_system.mkdirs(hadoop_path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        file_system, hadoop_path = self._locate()
        return file_system.getContentSummary(hadoop_path).getLength()

    def labelled(self) -> list[str]:
        """List the partition-style (`label=value`) entry names in the folder."""
        file_system, hadoop_path = self._locate()
        if not file_system.exists(hadoop_path):
            return []
        # Fetching the listing as a single string takes one JVM call instead of three per entry.
        statuses = file_system.listStatus(hadoop_path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return _PARTITION_DIR_PATTERN.findall(listing)

    def numbered(self, label: str) -> dict[int, Folder]:
        """Return the subfolders named `label=N`, keyed by N in ascending order."""
        partitions = (name.split("=") for name in self.labelled())
        numbers = sorted(int(value) for key, value in partitions if key == label)
        return {number: self / f"{label}={number}" for number in numbers}

    def move_to(self, target: Folder) -> None:
        """Rename the folder so that all its files appear at `target` atomically."""
        file_system, hadoop_path = self._locate()
        if target.exists() or not file_system.rename(hadoop_path, target._locate()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StagedFolder:
        """Write `df` to a new staging subfolder, hidden from this folder's readers and streams."""
        staged = StagedFolder(self.spark, f"{self.path}/_staged-{uuid.uuid4().hex}")
        df.write.partitionBy(*partition_by).parquet(staged.path)
        return staged


class StagedFolder(Folder):
    """A folder written by the current run, and therefore the only kind that may be deleted."""

    def publish(self, target: Folder) -> StagedFolder:
        self.move_to(target)
        return StagedFolder(self.spark, target.path)

    def remove(self) -> None:
        file_system, hadoop_path = self._locate()
        file_system.delete(hadoop_path, True)


def _get_shared_root(spark: SparkSession) -> str:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def resolve_work_folder(
    spark: SparkSession, job: str, work_dir: str | None = None
) -> Folder:
    """Return the folder for a job's tables and checkpoints.

    Reusing a `work_dir` resumes the job. Without one, the job starts from scratch in a new folder
    under `spark.checkpoint.dir`, falling back to the warehouse directory.
    """
    return (
        Folder(
            spark, work_dir or f"{_get_shared_root(spark)}/rowmill-{uuid.uuid4().hex}"
        )
        / job
    )
