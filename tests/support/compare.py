"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.statements import PACKAGE_FOLDER, load_statements

STATEMENTS = load_statements(PACKAGE_FOLDER)


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "[0-9a-z]*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"create view {table_path.stem} as select * from read_parquet('{files}')"
        )
    return connection


def query_reference_rows(
    data_dir: str, name: str, select: str = "*", rest: str = ""
) -> list[tuple]:
    """Run ``select <select> from (<named statement>) <rest>`` against the tables in ``data_dir``."""
    return (
        _connect_duckdb(data_dir)
        .execute(f"select {select} from ({STATEMENTS[name]}) {rest}")
        .fetchall()
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return value.timestamp() if isinstance(value, datetime) else value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return a multiset of normalized rows for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:4]}, lacking {missing[:4]}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> int:
    """Assert that column names and rows match the SQL result, and return the row count."""
    cursor = _connect_duckdb(data_dir).execute(statement)
    assert result_df.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert_rows_equal(result_df, expected)
    return len(expected)
