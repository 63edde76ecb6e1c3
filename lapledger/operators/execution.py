"""Helpers for jobs that run more than one Spark action."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

# About 50 MB as a broadcast hash table of 64-bit IDs.
MAX_BROADCAST_IDS = 1_000_000
# Maximum number of literals in an IN predicate. Longer lists slow down query planning.
MAX_LISTED_VALUES = 1000


@contextmanager
def meanwhile(
    spark: SparkSession, *actions: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Run independent actions in background threads, so that small stages do not leave executors idle.

    On exit, the ``with`` block waits for all actions to finish and then raises the first failure.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    with meanwhile(spark, *actions) as futures:
        return [future.result() for future in futures]


def build_pushdown_filter(
    keys_df: DataFrame, columns: Sequence[str], limit: int = MAX_LISTED_VALUES
) -> Column:
    """Build a predicate on integer ``columns`` that lets a scan skip files and pages with no values from ``keys_df``.

    This is a prefilter and does not replace the join. Columns with over ``limit`` distinct values are not filtered.
    """
    queries = (
        keys_df.select(lit(name), col(name).cast("long")).distinct().limit(limit + 1)
        for name in columns
    )
    rows = reduce(DataFrame.union, queries).collect() if columns else []
    values_by_col = {
        name: [value for column, value in rows if column == name] for name in columns
    }
    predicates = (
        _build_in_predicate(name, values)
        for name, values in values_by_col.items()
        if len(values) <= limit
    )
    return reduce(lambda acc, predicate: acc & predicate, predicates, lit(True))


def build_id_prefilter(
    ids: DataFrame, limit: int = MAX_BROADCAST_IDS
) -> Callable[[DataFrame], DataFrame]:
    """Build a pre-shuffle filter that drops rows with no match in a later join on an integer ID.

    Small ID sets are pushed down to the scan. Larger ones are counted and applied as a broadcast semi join.
    Above ``limit`` the filter is a no-op, leaving the later join to drop the rows.
    """
    max_literals = min(limit, MAX_LISTED_VALUES)
    first_ids = [row[0] for row in ids.orderBy(*ids.columns).take(max_literals + 1)]
    if len(first_ids) <= max_literals:
        return lambda df: df.filter(_build_in_predicate(ids.columns[0], first_ids))
    if ids.count() > limit:
        return lambda df: df
    return lambda df: df.join(broadcast(ids), ids.columns, "left_semi")


def _build_in_predicate(column: str, values: Sequence[int | None]) -> Column:
    """Build an ``IN`` predicate as a single SQL expression, since ``isin`` makes one JVM call per value."""
    in_list = ", ".join(str(value) for value in values if value is not None)
    return expr(f"{column} IN ({in_list})") if in_list else lit(False)
