"""Assertions that compare DataFrames with expected rows or SQL results, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from lapledger.sources.schemas import RAW_SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@cache
def database(data_dir: str):
    """Return an in-process DuckDB connection loaded with the raw tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in RAW_SCHEMAS:
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_rows(
    df: DataFrame, expected_rows: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly these rows, including duplicates. Floats use a relative tolerance."""
    actual = Counter(map(_normalise_row, collect_rows(df)))
    expected = Counter(map(_normalise_row, expected_rows))
    extra, missing = (
        sorted(diff.elements(), key=_order)
        for diff in (actual - expected, expected - actual)
    )
    summary = f"{len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
    assert len(extra) == len(missing), summary
    for row, expected_row in zip(extra, missing, strict=True):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _is_close(left, right, tolerance) for left, right in pairs
        ), f"{row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the columns, types and rows of a SQL query over the raw tables."""
    result = database(data_dir).execute(sql)
    dtypes = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in result.description
    ]
    assert df.dtypes == dtypes
    assert_rows(df, result.fetchall())


def _normalise_row(row: tuple) -> tuple:
    return tuple(
        "not a number" if isinstance(value, float) and math.isnan(value) else value
        for value in row
    )


def _order(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right
