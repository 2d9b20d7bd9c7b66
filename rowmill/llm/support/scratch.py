"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowmill.sources.folders import StagedFolder, resolve_work_folder


class ScratchTables:
    """Temporary tables for one operator call, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, job_name: str) -> None:
        self._folder = resolve_work_folder(spark, job_name)
        self._temporary: list[StagedFolder] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *_) -> None:
        while self._temporary:
            self._temporary.pop().remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and truncate its lineage. The result is valid until the context exits."""
        self._temporary.append(self._folder.stage(df))
        return df.sparkSession.read.schema(df.schema).parquet(self._temporary[-1].path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Like `store`, but the result remains readable after the context exits."""
        materialized_df = self.store(df)
        self._temporary.pop()
        return materialized_df
