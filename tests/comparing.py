"""Helpers for running DuckDB SQL over a folder of tables and comparing DataFrames to the result."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cohortkit.plain_sql import prepend_shared_ctes
from cohortkit.sources.layouts import ALL_TABLES

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for layout in ALL_TABLES:
        path = Path(folder) / f"{layout.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {layout.name} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(folder, query: str) -> list[tuple]:
    """Run a query and return its rows. The query may reference shared CTEs such as ``cohort``."""
    with connect_duckdb(folder) as connection:
        return connection.sql(prepend_shared_ctes(query)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted by value."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, allowing nulls in any column."""
    return sorted(
        rows, key=lambda row: [str(v) for v in row if not isinstance(v, float)]
    )


def _values_match(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected


def assert_matches_sql(df: DataFrame, folder, query: str) -> None:
    """Assert that ``df`` has the same schema and rows as the query result, including duplicates."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(query)
        types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (n, _SPARK_TYPE_NAMES.get(t, t)) for n, t in zip(relation.columns, types)
        ]
        expected = sort_rows(relation.fetchall())
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    actual = collect_sorted_rows(df)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
