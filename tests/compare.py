"""Helpers for comparing DataFrames with DuckDB reference results over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from estate_analytics.catalog import Query, load_reference_sql
from estate_analytics.sources.schemas import SCHEMAS
from tests.tables import read_stored_table


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so floating-point error cannot reorder distinct rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small float tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and optionally selecting a subset of columns."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def fetch_sql_rows(sql: str, input_dir: str | Path) -> list[tuple]:
    return _to_tuples(run_sql(sql, input_dir))


def assert_stored_rows(
    spark: SparkSession, target: str, table: str, expected: list[tuple]
) -> None:
    """Assert that a stored table has the expected rows, comparing only its schema columns."""
    assert_same_rows(
        collect_rows(read_stored_table(spark, target, table), *SCHEMAS[table].names),
        expected,
    )


def assert_matches_sql(
    result_df: DataFrame, query: Query, input_dir: str | Path
) -> None:
    """Assert that a result matches the columns, types and rows of the query's reference SQL."""
    actual = result_df.toArrow()
    expected = run_sql(load_reference_sql(query), input_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
