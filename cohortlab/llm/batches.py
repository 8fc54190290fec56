"""Helpers for processing Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

BATCH_BYTES = 2**21
ROWS_PER_BATCH = 256
# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class OutputSchema:
    """The output schema of a task, with helpers to build matching Arrow batches and tables."""

    def __init__(self, **columns: pa.DataType) -> None:
        self.arrow = pa.schema(columns)

    @property
    def spark(self) -> StructType:
        """The equivalent Spark schema."""
        return from_arrow_schema(self.arrow)

    def batch(self, *columns: Any) -> pa.RecordBatch:
        """Build a record batch from one sequence per column."""
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, self.arrow, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self.arrow)

    def table(self, *columns: Any) -> pa.Table:
        """Build a table from one sequence per column."""
        return pa.Table.from_batches([self.batch(*columns)])

    def batches(self, rows: Iterable[Sequence[Any]]) -> Iterator[pa.RecordBatch]:
        """Convert a stream of rows to record batches of a few megabytes each."""
        for chunk in batch_by_size(rows, _estimate_row_bytes, BATCH_BYTES):
            yield self.batch(*zip(*chunk))

    def table_of_rows(self, rows: Iterable[Sequence[Any]]) -> pa.Table:
        """Build a table from rows."""
        return pa.Table.from_batches(self.batches(rows), self.arrow)


def _estimate_row_bytes(row: Sequence[Any]) -> int:
    return 16 * len(row) + sum(
        [len(value) for value in row if isinstance(value, (bytes, str))]
    )


def values_of(column: pa.Array | pa.ChunkedArray) -> Iterator[Any]:
    """Yield a column's values as Python objects, converting one slice at a time to limit memory use."""
    for start in range(0, len(column), ROWS_PER_BATCH):
        yield from column.slice(start, ROWS_PER_BATCH).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple]:
    """Yield the rows of a stream of batches as tuples."""
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def decode_binary_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: Any
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of raw arrays, returning the flattened elements and the row index of each."""
    buffers = column.to_pylist()
    counts = (
        np.fromiter(map(len, buffers), np.int64, len(buffers))
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(buffers), dtype), np.repeat(
        np.arange(len(buffers), dtype=np.int32), counts
    )


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:]


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    product = values * GOLDEN_RATIO_64
    product ^= product >> np.uint64(32)
    return product
