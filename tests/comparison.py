"""Assertions for comparing results with each other and with their reference SQL definitions."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tokensieve.definitions import definition
from tokensieve.schemas import EXPORTED_TABLES, FEEDS

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(directory: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each feed and exported table in ``directory``."""
    connection = duckdb.connect()
    for table_name in (*FEEDS, *EXPORTED_TABLES):
        path = Path(directory, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(table_name)
    return connection


def assert_matches_definition(
    df: DataFrame, query_name: str, directory: str | Path
) -> None:
    with connect(directory) as connection:
        expected = connection.sql(definition(query_name))
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        differences = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert not differences, f"{differences} differ in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return ["" if isinstance(value, float) else repr(value) for value in row], floats
