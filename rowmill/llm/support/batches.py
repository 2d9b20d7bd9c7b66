"""Utilities for running Python UDFs on size-bounded slices of Arrow batches."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_PACKAGE = Path(__file__).parents[2]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it when only the driver has the sources."""
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE.name}-sources.zip"
    )
    if _PACKAGE.is_dir() and not archive.exists():
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in _PACKAGE.rglob("*.py"):
                zip_file.write(module, module.relative_to(_PACKAGE.parent))
        spark.sparkContext.addPyFile(str(archive))


def _iter_slices(values: pa.Array, slice_size: int) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // slice_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def apply_batch_udf(
    func: Callable[..., pa.Array],
    result_type: pa.DataType,
    *columns: Column,
    slice_size: int = 2**20,
) -> Column:
    """Apply `func` to the given columns as a vectorized Arrow UDF.

    Each call receives about `slice_size` bytes or list elements of the first column, so memory
    use scales with the largest value rather than the batch size. Values are never split.
    """
    ship_package(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in _iter_slices(arrays[0], slice_size):
                yield func(*(array[row_slice] for array in arrays))

    arguments = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    return F.arrow_udf(process_batches, from_arrow_type(result_type))(arguments)


def apply_row_udf(func: Callable, result_type: pa.DataType, *columns: Column) -> Column:
    """Like `apply_batch_udf`, but call `func` once per row with plain Python values."""

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), result_type
        )

    return apply_batch_udf(map_rows, result_type, *columns)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of `values`, which must be non-null."""
    large_binary = values.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )
