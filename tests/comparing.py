"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as plain tuples."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `result` matches the column names, types and rows that DuckDB returns for `query`."""
    expected = connect_duckdb(data_dir).sql(query)
    expected_types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"found {result.dtypes}"
    assert_same_rows(result, expected.fetchall())
