"""Landing zones that accept batch loads and expose them as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowmill.sources.folders import Folder
from rowmill.sources.inputs import file_stream_reader


class LandingZone:
    """A folder of loads that supports concurrent writers."""

    def __init__(self, folder: Folder, schema: StructType | str) -> None:
        self._folder = folder.create()
        self._schema = schema

    def load_count(self) -> int:
        return len(self._folder.numbered("load"))

    def stream(self, *, whole_loads: bool = False) -> DataFrame:
        """Stream rows in size-limited batches or, with `whole_loads`, without splitting a load."""
        reader = file_stream_reader(
            self._folder.spark, self._schema, all_at_once=whole_loads
        )
        return reader.option("recursiveFileLookup", True).parquet(self._folder.path)

    def land(self, df: DataFrame) -> None:
        """Write `df` as one load."""
        self.admit(self._folder.stage(df))

    def admit(self, load_folder: Folder) -> None:
        """Move a folder of Parquet files into the landing zone as one load."""
        load_folder.move_to(self._folder / f"load={uuid.uuid4().int}")
