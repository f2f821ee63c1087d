"""Compare a job's result against its reference SQL query, run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

import starhouse
from starhouse.crosscheck import with_star_tables

# Maps each job that has a reference SQL query to its package.
PACKAGES = {
    path.stem: path.parents[1].name
    for path in sorted(Path(starhouse.__file__).parent.glob("*/sql/*.sql"))
    if path.stem != "star_tables"
}


def connect_duckdb(feed_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file in ``feed_dir``."""
    connection = duckdb.connect()
    for path in Path(feed_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def query(feed_dir: str, sql: str) -> list[tuple]:
    """Run a query against the star schema tables that DuckDB builds from the feeds, and return its rows."""
    with connect_duckdb(feed_dir) as connection:
        return connection.sql(with_star_tables(sql)).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, feed_dir: str) -> None:
    with connect_duckdb(feed_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{tuple(left)} instead of {right}"


def _sort_key(row) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
