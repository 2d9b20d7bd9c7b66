"""Helpers for adding result columns to DataFrames with arbitrary schemas and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowmill.operators.barrier import with_column_barrier

_NULL_ID_SENTINEL = 2**63 - 1
_NUM_SALTS = 64


def document_key() -> Column:
    """Build the key that identifies and orders documents: `doc_id` (nulls last), then text hash.

    Rows that match on both count as one document. Different texts with the same ID are distinct.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
            "id"
        ),
        F.xxhash64("text").alias("text_hash"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the `doc_id` from a document key."""
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def bind_once(
    values: Column | tuple[Column, ...], func: Callable[..., Column]
) -> Column:
    """Apply `func` to one or more values, evaluating each once even if used inside a lambda."""
    if isinstance(values, Column):
        return F.transform(F.array(values), lambda x: func(x))[0]
    fields = {f"_{i}": value for i, value in enumerate(values)}
    packed = F.struct(*(value.alias(name) for name, value in fields.items()))
    return bind_once(packed, lambda x: func(*(x[name] for name in fields)))


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_work{i}") not in existing_names)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    packed = with_column_barrier(df.withColumn(temp_col, struct_col), temp_col)
    new_columns = {
        field: F.col(temp_col)[field]
        for field in packed.schema[temp_col].dataType.names
    }
    return packed.withColumns(new_columns).drop(temp_col)


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join `lookup_df` and add the struct fields returned by `build_fields` as columns.

    `join_key` is matched against the first column of `lookup_df`. `build_fields` receives the
    matching row as a struct, or null if there is no match.

    `lookup_df` must be materialized and have one row per key. Both sides of the join are then
    plain shuffles, so adaptive query execution (AQE) can split a hot key across tasks.
    """
    key_col = unused_column_name(df)
    keyed = df.withColumn(key_col, join_key)
    match_col = unused_column_name(keyed)
    packed = lookup_df.select(F.struct("*").alias(match_col))
    joined = keyed.join(
        packed, F.col(key_col) == F.col(match_col)[lookup_df.columns[0]], "left"
    )
    return with_struct_fields(joined, build_fields(F.col(match_col))).drop(
        key_col, match_col
    )


def with_group_aggregates(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Sequence[Column],
    *,
    salt_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, dropping groups that do not satisfy `having`.

    Unlike a window function, this never collects a whole group in one task. It uses partial
    aggregation before the shuffle, then a salted join. Each group tracks its rows' salts in a
    bitmask and is replicated only to those salts, so salting adds no cost for small groups. The
    input is read twice, and the `by` columns must not be null.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_by), F.lit(_NUM_SALTS)))
    groups = salted.groupBy(*by).agg(
        *aggregates, F.expr("bit_or(shiftleft(1L, _salt)) AS _salt")
    )
    if having is not None:
        groups = groups.filter(having)
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.getbit("_salt", salt) == 1)
    return salted.join(
        groups.withColumn("_salt", F.explode(used_salts)), [*by, "_salt"]
    ).drop("_salt")


def hash_fraction(*columns: str) -> Column:
    """Hash columns to a deterministic pseudorandom value in [0, 1), stable across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52
