"""Deduplication, lag and run detection (gaps and islands) over ordered rows.

Each key's rows are split into ranges of the ordering column (*slices*), and each slice is packed into one array.
A single shuffle thus deduplicates rows, co-locates adjacent ones and spreads a long sequence across tasks. Only
slice boundaries need to be combined afterwards. Rows with the same key and ordering value must be exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    element_at,
    get,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    when,
)

from lapledger.functions.times import integer_divide


def pack(
    df: DataFrame, key: Sequence[str], order_by: str, slice_id: Column
) -> DataFrame:
    """Collect the distinct rows of each key and ``_slice`` into ``_rows``, a sorted array of structs.

    Even for a hot key, the array size is bounded by the number of ordering values in one slice, and
    partial aggregation removes duplicates before the shuffle.
    """
    row = struct(
        order_by, *(name for name in df.columns if name not in (*key, order_by))
    )
    return df.groupBy(*key, slice_id.alias("_slice")).agg(
        sort_array(collect_set(row)).alias("_rows")
    )


def deduplicate_in_slices(
    df: DataFrame, key: Sequence[str], order_by: str, slice_width: int
) -> DataFrame:
    """Deduplicate rows. Unlike ``distinct``, this preserves locality, so rows still compress and aggregate well."""
    return pack(df, key, order_by, integer_divide(order_by, slice_width)).select(
        *key, inline("_rows")
    )


def with_previous_row(
    df: DataFrame, key: Sequence[str], order_by: str, slice_width: int
) -> DataFrame:
    """Deduplicate rows and add a ``previous`` struct holding the preceding row, or null for a key's first row."""
    slices = pack(df, key, order_by, integer_divide(order_by, slice_width))
    subsequent_rows = (
        slices.select("*", posexplode("_rows").alias("_index", "_row"))
        .filter(col("_index") > 0)
        .select(*key, "_row.*", get("_rows", col("_index") - 1).alias("previous"))
    )
    window = Window.partitionBy(*key).orderBy("_slice")
    first_rows = slices.select(
        *key,
        "_slice",
        get("_rows", 0).alias("_row"),
        element_at("_rows", -1).alias("_last"),
    ).select(*key, "_row.*", lag("_last").over(window).alias("previous"))
    return subsequent_rows.unionByName(first_rows)


def find_runs(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    condition: Column,
    *,
    max_step: int,
    at_ends: Column,
    peak_of: Column,
    slice_width: int,
) -> DataFrame:
    """Find maximal runs of consecutive distinct rows that satisfy ``condition``, with gaps of at most ``max_step``.

    Returns one row per run, with its ``start`` and ``end`` ordering values, its row count (``rows``), the
    ``first`` and ``last`` values of ``at_ends``, and the maximum of ``peak_of`` (``peak``).
    """
    if slice_width <= max_step:
        raise ValueError("slices must be wider than the largest step within a run")
    rows = df.select(
        *key,
        col(order_by).alias("at"),
        condition.alias("meets"),
        at_ends.alias("value"),
        peak_of.alias("height"),
    )
    slices = pack(rows, key, "at", integer_divide("at", slice_width))
    return _merge_runs_across_slices(
        _find_runs_within_slices(slices, key, max_step), key, max_step
    )


def _find_runs_within_slices(
    slices: DataFrame, key: Sequence[str], max_step: int
) -> DataFrame:
    """Split each slice before every row that does not continue a run, and keep segments that satisfy the condition."""

    def is_boundary(index: Column) -> Column:
        previous = get("_rows", index - 1)
        row = get("_rows", index)
        return ~coalesce(
            row["meets"] & previous["meets"] & (row["at"] - previous["at"] <= max_step),
            lit(False),
        )

    next_boundary = get("_cuts", col("_cut_no") + 1)
    segments = (
        slices.withColumn(
            "_cuts", F.filter(sequence(lit(0), array_size("_rows")), is_boundary)
        )
        .select("*", posexplode_outer("_cuts").alias("_cut_no", "_cut"))
        .filter(get("_rows", col("_cut"))["meets"])
        .withColumn(
            "_run", F.slice("_rows", col("_cut") + 1, next_boundary - col("_cut"))
        )
    )
    first = get("_run", 0)
    last = element_at("_run", -1)
    return segments.select(
        *key,
        "_slice",
        first["at"].alias("start"),
        last["at"].alias("end"),
        array_size("_run").alias("rows"),
        first["value"].alias("first"),
        last["value"].alias("last"),
        array_max("_run.height").alias("peak"),
        (col("_cut") == 0).alias("_opens"),
        (next_boundary == array_size("_rows")).alias("_closes"),
    )


def _merge_runs_across_slices(
    segments: DataFrame, key: Sequence[str], max_step: int
) -> DataFrame:
    """Merge runs that span slice boundaries. Interior runs stay partitioned by their own slice."""
    segments = segments.withColumn(
        "_slice", when(~(col("_opens") | col("_closes")), col("_slice"))
    )
    window = Window.partitionBy(*key, "_slice").orderBy("start")
    gap = col("start") - lag("end").over(window)
    continues_run = col("_opens") & lag("_closes").over(window) & (gap <= max_step)
    return (
        segments.withColumn("_starts", ~coalesce(continues_run, lit(False)))
        .withColumn("_run", F.max(when(col("_starts"), col("start"))).over(window))
        .groupBy(*key, "_slice", "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("rows").alias("rows"),
            min_by("first", "start").alias("first"),
            max_by("last", "start").alias("last"),
            F.max("peak").alias("peak"),
        )
        .drop("_slice", "_run")
    )
