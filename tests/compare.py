"""Helpers for comparing a Spark result with a DuckDB result or another Spark result."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(extract_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in an extract."""
    connection = duckdb.connect()
    for table_path in Path(extract_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_formatted_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output without capturing the shared stdout."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys, float_keys


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        collect_tuples(expected) if isinstance(expected, DataFrame) else expected,
        key=_sort_key,
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, extract_dir: str | Path) -> None:
    """Assert that the columns and rows match the result of a DuckDB query over an extract."""
    expected = connect_duckdb(extract_dir).sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
