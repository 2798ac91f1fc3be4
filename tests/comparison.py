"""Compare a DataFrame with what DuckDB makes of the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hireledger.sources.feeds import DELIVERIES, FEEDS, UPLOADS


def query_duckdb_table(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for feed in (*FEEDS, DELIVERIES, UPLOADS):
            path = Path(data_dir, f"{feed.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {feed.name} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(statement))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """The rows as sorted tuples, with timestamps in UTC and without a zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(
            *(column.to_pylist() for column in _normalize_timestamps(table)),
            strict=True,
        ),
        key=_sort_key,
    )


def query_duckdb_rows(data_dir: str, statement: str) -> list[tuple]:
    return to_sorted_rows(query_duckdb_table(data_dir, statement))


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """The same rows in any order; floating-point values may differ in their last digits."""
    actual = (
        to_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected, strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    expected = query_duckdb_table(data_dir, statement)
    assert sorted(result.columns) == sorted(expected.column_names)
    assert_same_rows(result, to_sorted_rows(expected.select(result.columns)))


def _normalize_timestamps(table: pa.Table) -> list[pa.ChunkedArray]:
    return [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    inexact = [
        math.inf if math.isnan(value) else float(f"{value:.9g}")
        for value in row
        if isinstance(value, float)
    ]
    return exact, inexact, repr(row)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
