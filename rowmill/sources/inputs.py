"""Readers for the input tables, each a `NAME.parquet` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rowmill.settings import BATCH_BYTES

SCHEMAS = {
    "step_defs": (
        "step_id bigint, flow_id bigint, step_name string, step_mode string, "
        "column_names array<string>, column_types array<string>, column_values array<string>, "
        "row_limit bigint, delay_ms bigint, cur_time_field string, prev_time_field string, "
        "set_up_at timestamp_ntz"
    ),
    "step_commands": "command_id bigint, step_id bigint, issued_at timestamp_ntz, command string",
    "step_reruns": (
        "rerun_id bigint, step_id bigint, requested_at timestamp_ntz, "
        "column_values array<string>, row_limit bigint"
    ),
    "added_rows": "row_id bigint, step_id bigint, added_at timestamp_ntz, row_values array<string>",
    "raw_rows": "raw_id bigint, step_id bigint, emitted_at timestamp_ntz, cells map<string,string>",
    "clock_ticks": (
        "tick_id bigint, step_id bigint, ticked_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "landed_ticks": (
        "landing_id bigint, load_no int, tick_id bigint, step_id bigint, "
        "ticked_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "polls": (
        "poll_id bigint, step_id bigint, polled_at timestamp_ntz, wanted_columns array<string>"
    ),
    "events": "event_id bigint, event_type string, value double, props string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_size bigint, p_retailprice double",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, all_at_once: bool
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those over a week old."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "100000d")
    return (
        reader
        if all_at_once
        else reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, *, all_at_once: bool = False
) -> DataFrame:
    """Read an input table's existing and newly arriving files as a stream.

    Micro-batches are size-limited unless `all_at_once` is set, when each reads all pending files.
    """
    reader = file_stream_reader(spark, SCHEMAS[name], all_at_once)
    # A plain streaming path must be a folder, so use a glob, which can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
