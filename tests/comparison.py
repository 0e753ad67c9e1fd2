"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from treelens.sources.tables import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def fetch(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return (
            exact_values,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, (float, int)):
        return (
            got == 0
            if expected == 0
            else math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-11)
        )
    return got == expected


def assert_same_rows(got, expected) -> None:
    """Assert that rows match in any order, including duplicates. Doubles use a tolerance unless zero is expected."""
    got = _sort_rows(got.collect() if isinstance(got, DataFrame) else got)
    expected = _sort_rows(expected)
    for got_row, expected_row in zip(got, expected, strict=False):
        assert len(got_row) == len(expected_row) and all(
            map(_values_match, got_row, expected_row)
        ), (got_row, expected_row)
    assert len(got) == len(expected), f"{len(got)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    cursor = connect(data_dir).execute(sql)
    columns = [
        (name, SPARK_TYPES.get(str(sql_type), str(sql_type)))
        for name, sql_type, *_ in cursor.description
    ]
    assert result_df.dtypes == columns, (result_df.dtypes, columns)
    assert_same_rows(result_df, cursor.fetchall())
