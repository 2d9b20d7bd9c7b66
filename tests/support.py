"""Shared test helpers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowmill.sources.inputs import SCHEMAS

NOON = datetime(2025, 10, 27, 12)

# Low thresholds so that a few hundred rows exercise the code paths meant for large inputs.
SMALL_PARTITION_CONF = {
    "spark.rowmill.sliceRows": 7,
    "spark.rowmill.blockRows": 5,
    "spark.rowmill.loadRows": 200,
    "spark.rowmill.batchBytes": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def noon_plus(seconds: float) -> datetime:
    """Return `NOON` offset by the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Sequence[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def add_input_file(data_dir: Path, table: str, rows: Sequence[tuple | dict]) -> Path:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), file_path)
    return file_path


def make_step(step_id: int, mode: str, **overrides) -> dict:
    """Build a valid step definition with optional field overrides."""
    return {
        "step_id": step_id,
        "flow_id": 1,
        "step_name": f"Step {step_id}",
        "step_mode": mode,
        "column_names": ["label", "qty"],
        "column_types": ["String", "Int"],
        "column_values": ["crate", "7"],
        "row_limit": 2,
        "delay_ms": 1000,
        "cur_time_field": "now",
        "prev_time_field": "before",
        "set_up_at": NOON,
    } | overrides


def evaluate(
    spark: SparkSession, schema: str, rows: Sequence[tuple], expr: Column
) -> list:
    """Evaluate a column expression on each row and return the results in input order."""
    return (
        make_df(spark, schema, rows)
        .select(expr.alias("value"))
        .toArrow()["value"]
        .to_pylist()
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, converting list values to tuples."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain` in formatted mode."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_final_adaptive_plan(df: DataFrame) -> str:
    """Execute the query and return the final adaptive query execution (AQE) plan tree."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def max_task_row_fraction(df: DataFrame) -> float:
    """Return the largest fraction of rows output by a single task in the final stage."""
    partition_counts = Counter(
        df.select(F.spark_partition_id(), F.hash("*")).toArrow()[0].to_pylist()
    )
    return max(partition_counts.values()) / partition_counts.total()


def count_rows_outside_files(df: DataFrame, excluded_files: Sequence[str]) -> int:
    """Count the rows in a stored table's files, skipping `excluded_files`."""
    return df.sparkSession.read.parquet(
        *set(df.inputFiles()) - set(excluded_files)
    ).count()


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert actual.columns == expected.columns
        actual_types = [str(t).removesuffix(" WITH TIME ZONE") for t in actual.types]
        assert actual_types == [str(t) for t in expected.types]
        unexpected = connection.sql(
            "FROM actual EXCEPT ALL FROM expected LIMIT 3"
        ).fetchall()
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual LIMIT 3"
        ).fetchall()
        assert (
            not unexpected and not missing
        ), f"surplus: {unexpected}\nmissing: {missing}"
