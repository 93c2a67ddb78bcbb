"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(folder: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB, with each table in a data folder registered as a view."""
    with duckdb.connect() as connection:
        for entry in Path(folder).glob("*.parquet"):
            files = entry / "*.parquet" if entry.is_dir() else entry
            connection.execute(
                f"CREATE VIEW {entry.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
):
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"got {tuple(actual_row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, statement: str):
    """Assert that the column names, types and rows match the result of a DuckDB statement."""
    sql_schema = run_sql(folder, f"DESCRIBE {statement}")
    columns = [
        (name, _SPARK_TYPES.get(sql_type, sql_type))
        for name, sql_type, *_ in sql_schema
    ]
    assert df.dtypes == columns, f"got {df.dtypes}, expected {columns}"
    assert_same_rows(df, run_sql(folder, statement))


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value)
        for value in row
    ]
