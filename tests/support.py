"""Test helpers for reading and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def _row_sort_key(row):
    def value_sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets, with a rounding tolerance for floats only."""
    actual, expected = (
        sorted(
            data if isinstance(data, list) else collect_rows(data), key=_row_sort_key
        )
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over a directory of Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
