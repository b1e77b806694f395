"""Helpers for comparing tables regardless of row order."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tests.samples import TABLES


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_records(sql: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(sql, data_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    rel: float = 1e-9,
    tol: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates, within the given float tolerances."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        for a, b in zip(actual_row, expected_row):
            if isinstance(a, float) and b is not None:
                assert math.isclose(
                    a, b, rel_tol=rel, abs_tol=tol
                ), f"{actual_row} != {expected_row}"
            else:
                assert a == b, f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert rows, "an empty result proves nothing"
    assert_rows_equal(df, rows)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        non_numeric = [
            repr(value) for value in row if not isinstance(value, float | int | None)
        ]
        return non_numeric + [
            f"{v + 0.0:.6e}" if isinstance(v, float | int) else "" for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
