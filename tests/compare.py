"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.model import TABLES


def query_folder(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = (
        zip(*(column.to_pylist() for column in result.columns))
        if isinstance(result, pa.Table)
        else result
    )

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 9) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance and other values exactly."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"\n{row} is not\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, sql: str
) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query_folder(data_dir, sql)
    schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert schema == expected_schema, f"\n{schema} is not\n{expected_schema}"
    assert_same_rows(actual, expected)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-15)
    return actual == expected
