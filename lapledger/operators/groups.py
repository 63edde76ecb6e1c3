"""Skew-resistant per-group deduplication, aggregates, ranks and medians.

The usual window-based versions send all rows of a group to one task. These operators use partial aggregation
before the shuffle instead, and join the results back in a way that lets Spark split skewed partitions. Ranks and
medians still sort a group's distinct values, with their counts, in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc, max_by, struct, when

from lapledger.operators.joins import lookup_join


def get_latest_per_key(
    frame: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. Tied rows must be exact duplicates."""
    value_cols = [name for name in frame.columns if name not in key]
    latest_row = max_by(struct(*value_cols), struct(*order_by))
    return (
        frame.groupBy(*key).agg(latest_row.alias("_winner")).select(*key, "_winner.*")
    )


def with_group_totals(
    frame: DataFrame, group: Sequence[str], *totals: Column
) -> DataFrame:
    """Join each group's aggregates back onto its rows. The group columns must not be null."""
    return lookup_join(frame, frame.groupBy(*group).agg(*totals), group)


def with_shared_rank(
    frame: DataFrame,
    group: Sequence[str],
    measure: str,
    name: str,
    *,
    highest_first: bool = False
) -> DataFrame:
    """Add column ``name`` with each row's rank by ``measure`` in its group. Ties share a rank, as in SQL ``RANK``.

    A null measure gets a null rank. The measure must be deterministic.
    """
    counts = _compute_cumulative_counts(frame, group, measure, highest_first)
    ranks = counts.select(*group, measure, (col("_before") + 1).cast("int").alias(name))
    return frame.join(ranks, [*group, measure], "left").select(*frame.columns, name)


def compute_median_summary(
    frame: DataFrame, group: Sequence[str], measure: str
) -> DataFrame:
    """Return the ``count``, minimum (``least``) and exact ``median`` of each group's non-null measures."""
    counts = _compute_cumulative_counts(frame, group, measure, highest_first=False)
    counts = counts.withColumn(
        "_half", F.sum("_rows").over(Window.partitionBy(*group)) / 2
    )
    spans_midpoint = col("_half").between(col("_before"), col("_before") + col("_rows"))
    return counts.groupBy(*group).agg(
        F.sum("_rows").alias("count"),
        F.min(measure).alias("least"),
        avg(when(spans_midpoint, col(measure))).alias("median"),
    )


def _compute_cumulative_counts(
    frame: DataFrame, group: Sequence[str], measure: str, highest_first: bool
) -> DataFrame:
    """Return the row count (``_rows``) and preceding row count (``_before``) for each distinct value in a group."""
    counts = (
        frame.groupBy(*group, measure)
        .agg(count(measure).alias("_rows"))
        .filter(col("_rows") > 0)
    )
    window = Window.partitionBy(*group).orderBy(
        desc(measure) if highest_first else asc(measure)
    )
    return counts.withColumn("_before", F.sum("_rows").over(window) - col("_rows"))
