"""Helpers for comparing Spark results against DuckDB reference queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from stopboard.sources import landed

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the landed tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in landed.TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{landed.path(data_dir, name)}')"
        )
    return connection


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def floats_last_sort_key(row: tuple) -> list[str]:
        return sorted(
            (
                (
                    f"~{index}:{value:.6f}"
                    if isinstance(value, float)
                    else f"{index:03}:{value!r}"
                )
                for index, value in enumerate(row)
            )
        )

    return sorted(map(tuple, rows), key=floats_last_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `result` has the same column names, types and rows as the output of `sql`. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{result.dtypes} is not {list(zip(expected.columns, expected_types))}"
        rows = result.collect()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)
