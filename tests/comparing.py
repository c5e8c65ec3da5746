"""Helpers for comparing tables as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardledger.queries.statements import load_sql
from wardledger.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error rarely changes the order."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    rounded_floats = [
        float(f"{value * math.pi:.7e}") for value in row if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `input_dir`."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(input_dir, f"{table_name}.parquet")
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{parquet_glob}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, query_name: str, input_dir: str) -> None:
    """Assert that the result has the same schema and rows as the named SQL query run in DuckDB."""
    expected = connect_duckdb(input_dir).sql(load_sql(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(result_df, expected.fetchall())
