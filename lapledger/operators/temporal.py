"""Temporal joins. Each adds a time slice to the join key to avoid a Cartesian product within a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    inline_outer,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from lapledger.functions.times import MINUTE_US, integer_divide
from lapledger.operators.sequences import pack

# Slice IDs wrap around at this value, which caps how many rows an interval with extreme bounds
# explodes into. With the default widths, a key must span days before two of its slice IDs collide,
# and the exact range predicate filters out any false matches caused by a collision.
_SLICE_CYCLE = 4096


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    bounds: tuple[str, str],
    slice_width: int = 2 * MINUTE_US,
    *,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join each distinct point to every interval with the same key where ``start <= time_col < end``.

    Null bounds never match. The DataFrames must share only the key columns. Points are packed by the
    join key, so a single shuffle covers both deduplication and the join. ``slice_width`` only affects
    performance and works best near the typical interval length. With ``keep_unmatched``, each unmatched
    point is returned once, with null interval columns.
    """
    start, end = bounds
    # Force a sort-merge join: points compress so well that Spark might broadcast them based on file size.
    packed_points = pack(
        points, key_cols, time_col, cyclic_slice_id(col(time_col), slice_width)
    ).hint("merge")
    sliced_intervals = explode_to_slices(intervals, bounds, slice_width)
    join_key = [*key_cols, "_slice"]
    if not keep_unmatched:
        candidates = packed_points.join(sliced_intervals, join_key).select(
            *intervals.columns, inline("_rows")
        )
        return candidates.filter(
            (col(start) <= col(time_col)) & (col(time_col) < col(end))
        )
    intervals_by_slice = sliced_intervals.groupBy(join_key).agg(
        collect_list(struct(*intervals.drop(*key_cols).columns)).alias("_intervals")
    )
    unpacked = packed_points.join(intervals_by_slice, join_key, "left").select(
        *key_cols, "_intervals", inline("_rows")
    )
    matches = F.filter(
        "_intervals", lambda x: (x[start] <= col(time_col)) & (col(time_col) < x[end])
    )
    return unpacked.select(*points.columns, inline_outer(matches))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
    slice_width: int = 10 * MINUTE_US,
) -> DataFrame:
    """Join intervals with the same key where each starts before the other ends, returning each pair once."""
    (left_start, left_end), (right_start, right_end) = left_bounds, right_bounds
    overlap_start = greatest(least(*left_bounds), least(*right_bounds))
    return (
        explode_to_slices(left, left_bounds, slice_width)
        .join(
            explode_to_slices(right, right_bounds, slice_width), [*key_cols, "_slice"]
        )
        .filter((col(left_start) < col(right_end)) & (col(right_start) < col(left_end)))
        .filter(col("_slice") == cyclic_slice_id(overlap_start, slice_width))
        .drop("_slice")
    )


def asof_join(
    probes: DataFrame,
    readings: DataFrame,
    key_cols: Sequence[str],
    probe_time_col: str,
    reading_time_col: str,
    slice_width: int = 10 * MINUTE_US,
) -> DataFrame:
    """Join each probe row to the latest reading with the same key at or before its time, with no lookback limit.

    Unmatched probes are kept, with nulls. Readings with the same key and time must be exact duplicates.

    Readings are aggregated into a lookup table with one row per key and time slice, containing that slice's
    readings and the latest earlier one. Probes are never sorted by time and match one lookup row each.
    """
    reading_cols = [
        reading_time_col,
        *(
            name
            for name in readings.columns
            if name not in (*key_cols, reading_time_col)
        ),
    ]
    sliced_probes = probes.withColumn(
        "_slice", integer_divide(coalesce(probe_time_col, lit(0)), slice_width)
    )
    sliced_readings = readings.filter(col(reading_time_col).isNotNull()).select(
        *key_cols,
        integer_divide(reading_time_col, slice_width).alias("_slice"),
        struct(*reading_cols).alias("_reading"),
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookup = (
        sliced_readings.unionByName(
            sliced_probes.select(*key_cols, "_slice"), allowMissingColumns=True
        )
        .groupBy(*key_cols, "_slice")
        .agg(collect_set("_reading").alias("_inside"))
        .withColumn(
            "_carried",
            last(array_max("_inside"), ignorenulls=True).over(preceding_window),
        )
    )
    candidates = array_append("_inside", col("_carried"))
    latest_reading = array_max(
        F.filter(
            candidates, lambda reading: reading[reading_time_col] <= col(probe_time_col)
        )
    )
    return (
        sliced_probes.join(lookup, [*key_cols, "_slice"], "left")
        .withColumn("_match", latest_reading)
        .select(*probes.columns, "_match.*")
    )


def cyclic_slice_id(time_col: Column, slice_width: int) -> Column:
    """Return the ID of the time slice containing ``time_col``, modulo ``_SLICE_CYCLE``."""
    return pmod(integer_divide(time_col, slice_width), lit(_SLICE_CYCLE))


def explode_to_slices(
    intervals: DataFrame, bounds: tuple[str, str], slice_width: int
) -> DataFrame:
    """Explode each interval into one row per ``_slice`` it spans, dropping intervals with a null bound."""
    first_slice = integer_divide(least(*bounds), slice_width)
    last_slice = least(
        integer_divide(greatest(*bounds), slice_width), first_slice + _SLICE_CYCLE - 1
    )
    return (
        intervals.dropna(subset=list(bounds))
        .withColumn("_slice", explode(sequence(first_slice, last_slice)))
        .withColumn("_slice", pmod("_slice", lit(_SLICE_CYCLE)))
    )
