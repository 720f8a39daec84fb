"""Helpers for comparing a job's output with a reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def plain(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds so that comparisons don't depend on the time zone."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    return plain(connect(data_dir).sql(sql).to_arrow_table()).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows in the same format as `run_duckdb_query`."""
    return plain(df.toArrow()).to_pylist()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = plain(result.toArrow())
    expected = plain(connect(data_dir).sql(sql).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        is_equal = row.keys() == expected_row.keys() and all(
            _values_equal(row[name], expected_row[name]) for name in row
        )
        assert is_equal, f"{row} != {expected_row}"


def _sort_key(row: dict) -> tuple:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
