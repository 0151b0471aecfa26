"""Helpers for comparing a job's output with its reference SQL, run in DuckDB on the same tables."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from airledger.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in ``data_dir`` loaded by name."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the SQL result, ignoring row order. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.dtypes == [
            (name, _SPARK_TYPES[str(data_type)])
            for name, data_type in zip(expected.columns, expected.types)
        ]
        expected_rows = expected.fetchall()
    assert_same_rows(actual_df, expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual = _row_counts(actual)
    expected = _row_counts(expected)
    assert (
        actual.total() == expected.total()
    ), f"{actual.total()} rows instead of {expected.total()}"
    for actual_row, expected_row in zip(
        _sort_rows(actual - expected), _sort_rows(expected - actual), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _row_counts(rows: DataFrame | list) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def _sort_rows(row_counts: Counter) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, "" if isinstance(value, float) else str(value))
            for value in row
        ]
        return exact_values, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(row_counts.elements(), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return found == wanted


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
