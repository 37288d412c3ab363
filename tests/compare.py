"""Helpers for comparing results in any row order, with floating-point tolerance."""

import math
from collections.abc import Iterable

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from starcast.schema import TABLES
from starcast.sources.tables import table_path


def connect(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def query_rows(sql: str, data_dir: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def query_frame(sql: str, data_dir: str) -> pd.DataFrame:
    result = connect(data_dir).sql(sql)
    return pd.DataFrame(result.fetchall(), columns=list(result.columns))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect(data_dir).sql(sql)
    assert result.columns == list(expected.columns)
    assert_rows_equal(result, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_order)


def _order(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{round(value, 6) + 0.0}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return actual == expected
