"""Helpers for comparing Spark results with DuckDB reference results."""

import re
from collections.abc import Callable, Sequence
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillfare.crosscheck import build_statement


def collect_dicts(df: DataFrame) -> list[dict]:
    """Return a DataFrame's rows as dictionaries, in order."""
    return df.toArrow().to_pylist()


def typed_rows(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> list[dict]:
    """Return a query's rows, after asserting that it has the columns and types that ``result_types.txt`` lists."""
    schemas = dict(
        line.split(": ")
        for line in Path(__file__)
        .with_name("result_types.txt")
        .read_text()
        .splitlines()
    )
    result = query(spark, data_dir)
    assert (
        ", ".join(map(" ".join, result.dtypes))
        == schemas[f"{query.__module__.split('.')[-2]}.{query.__name__}"]
    )
    return collect_dicts(result)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with one view per table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def get_expected_rows(data_dir: str, sql_name: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB against a data directory and return its rows."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(build_statement(sql_name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _sort_rows(
    rows: list[dict], columns: Sequence[str], float_columns: Sequence[str]
) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(row[name]) for name in columns if name not in float_columns
        ]
        return exact_values, [
            (row[name] is None, row[name] or 0.0) for name in float_columns
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two results contain the same rows in any order, comparing doubles to about nine digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    columns = list(actual[0])
    assert sorted(columns) == sorted(
        expected[0]
    ), f"columns {columns} instead of {list(expected[0])}"
    float_columns = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns, float_columns),
        _sort_rows(expected, columns, float_columns),
    ):
        for name in columns:
            a, b = actual_row[name], expected_row[name]
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            )
            assert (
                a == b or is_close
            ), f"{name} is {a!r} instead of {b!r} in {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql_name: str) -> None:
    """Assert that a DataFrame matches the result of running a reference SQL file against a data directory."""
    assert_same_rows(collect_dicts(df), get_expected_rows(data_dir, sql_name))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the given columns (default: all) of a DataFrame as tuples, sorted deterministically by ``repr``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("\n+- == Initial Plan ==", 1)[0]
    )


def get_scanned_tables(df: DataFrame) -> list[str]:
    """Execute a DataFrame and return the catalog table name of each scan in its plan."""
    return re.findall(r"FileScan parquet [\w.]+\.(\w+)\[", get_executed_plan(df))
