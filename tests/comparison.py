"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airtime.queries.statements import build_statement
from tests.builders import INPUT_TABLES


def query_sql_table(data_dir: str, query_name: str) -> pa.Table:
    """Run a named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(build_statement(query_name)))


def query_sql_rows(data_dir: str, query_name: str) -> list[dict]:
    return query_sql_table(data_dir, query_name).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the local time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or as sorted scalars if a single column is given. Nulls sort first."""
    rows = [
        tuple(row.values()) for row in collect_rows(df.select(*columns or df.columns))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(row: dict) -> tuple:
    row_values = [row[name] for name in sorted(row)]
    strings = [
        str(value.timestamp() if hasattr(value, "timestamp") else value)
        for value in row_values
    ]
    return [
        text for text, value in zip(strings, row_values) if not isinstance(value, float)
    ], strings


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = left.keys() == right.keys() and all(
            _same_value(left[name], right[name]) for name in right
        )
        assert (
            rows_match
        ), f"{left} != {right} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the result of a named SQL statement."""
    actual = df.toArrow()
    expected = query_sql_table(data_dir, query_name)

    def get_dtypes(table: pa.Table) -> list[tuple]:
        return [
            (field.name, str(field.type).removeprefix("large_").partition("[")[0])
            for field in table.schema
        ]

    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"{get_dtypes(actual)} != {get_dtypes(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
