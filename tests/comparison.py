"""Helpers to build small DataFrames and compare results with expected rows or DuckDB query output."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import create_literal_df
from starmart.sources.schemas import SOURCE_COLUMNS

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def run_sql(source_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the source tables with DuckDB and return the schema (using Spark type names) and rows."""
    with duckdb.connect() as conn:
        for table in SOURCE_COLUMNS:
            conn.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return (
            list(
                zip(
                    result.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes)
                )
            ),
            result.fetchall(),
        )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        if tuple(actual_row) != tuple(expected_row):
            assert tuple(actual_row) == tuple(map(_approx_if_float, expected_row))


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as a DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(source_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
