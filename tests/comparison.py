"""Compare query results with DuckDB results and with each other, ignoring row order."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(statement))


def run_queries(
    spark: SparkSession,
    queries: Iterable[Callable[[SparkSession, str], DataFrame]],
    folder: str,
) -> dict[str, Future[pa.Table]]:
    """Run queries concurrently and return futures by query name, so an error surfaces in the test that reads it."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query.__name__: pool.submit(
                lambda query: query(spark, folder).toArrow(), query
            )
            for query in queries
        }


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted by their string representation."""
    return sorted(map(tuple, df.collect()), key=str)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows are equal. Floating-point values are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next(
                    f"{a} != {b}"
                    for a, b in row_pairs
                    if a[field.name] != b[field.name]
                )
            )
