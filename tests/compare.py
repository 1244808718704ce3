"""Helpers for comparing Spark results against DuckDB or pure-Python reference results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tripmart.sources.dataset import TABLES


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each dataset table registered as a view."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.7g}"))
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    return (2, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point error."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_match(row, expected_row), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that the schema and rows match those of ``sql`` run on the dataset in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        actual = connection.from_arrow(result_df.toArrow())
        assert list(zip(actual.columns, actual.types, strict=True)) == list(
            zip(expected.columns, expected.types, strict=True)
        )
        assert_rows(actual.fetchall(), expected.fetchall())
