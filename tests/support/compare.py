"""Helpers for collecting Spark results and comparing them with DuckDB results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows (nulls last) as tuples, or as scalars if one column is requested."""
    rows = sorted(
        to_multiset(df, *columns).elements(),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(data_type).lower() for data_type in expected.types]
        expected_dtypes = list(
            zip(expected.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in types))
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(to_multiset(df), Counter(expected.fetchall()))
