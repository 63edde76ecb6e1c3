"""Pre-load completeness and data quality checks on the timing feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from lapledger.domain import CAR_KEY, SAMPLE_KEY, SESSION_KEY
from lapledger.functions.numbers import finite
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.groups import with_group_totals
from lapledger.operators.sequences import with_previous_row
from lapledger.operators.temporal import overlap_join
from lapledger.plans.driving import MAX_SAMPLE_GAP_US
from lapledger.plans.feeds import (
    LAP_BOUNDS,
    SAMPLE_SLICE_US,
    deduplicate_laps,
    deduplicate_samples,
    get_latest_results,
)
from lapledger.sources.tables import RawTables

PROFILED_CHANNELS = ("rpm", "speed", "n_gear", "throttle", "distance_m", "gap_ahead_m")

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def count_feed_rows(
    results: DataFrame, laps: DataFrame, weather: DataFrame, samples: DataFrame
) -> DataFrame:
    """Count each session's drivers and distinct rows per feed, and flag whether all three feeds are present."""
    weather_reports = weather.select(*SESSION_KEY, "session_time_us").distinct()
    combined_feeds = union_by_name(
        results.select(CAR_KEY).distinct(),
        deduplicate_laps(laps).groupBy(CAR_KEY).agg(count("*").alias("lap_rows")),
        weather_reports.groupBy(SESSION_KEY).agg(count("*").alias("weather_rows")),
        deduplicate_samples(samples)
        .groupBy(CAR_KEY)
        .agg(count("*").alias("sample_rows")),
    )
    row_count_cols = ("lap_rows", "weather_rows", "sample_rows")
    session_counts = combined_feeds.groupBy(SESSION_KEY).agg(
        count_distinct("driver_number").alias("drivers"),
        count("lap_rows").alias("drivers_with_laps"),
        count("sample_rows").alias("drivers_with_telemetry"),
        *(zeroifnull(F.sum(name)).alias(name) for name in row_count_cols),
    )
    return session_counts.withColumn("loadable", least(*row_count_cols) > 0)


def find_cars_without_telemetry(
    results: DataFrame, laps: DataFrame, samples: DataFrame
) -> DataFrame:
    """Find cars with no telemetry in sessions where other cars have it."""
    combined_feeds = union_by_name(
        get_latest_results(results, "full_name"),
        deduplicate_laps(laps).groupBy(CAR_KEY).agg(count("*").alias("laps")),
        samples.select(CAR_KEY).distinct().withColumn("sends", lit(True)),
    )
    cars = combined_feeds.groupBy(CAR_KEY).agg(
        F.max("full_name").alias("driver_name"),
        zeroifnull(F.max("laps")).alias("laps_driven"),
        (count("sends") > 0).alias("sends"),
    )
    return (
        with_group_totals(cars, SESSION_KEY, bool_or("sends").alias("others_send"))
        .filter(col("others_send") & ~col("sends"))
        .select(*CAR_KEY, "driver_name", "laps_driven")
    )


def find_dropouts(samples: DataFrame, laps: DataFrame) -> DataFrame:
    """Find gaps in a car's telemetry that overlap at least one lap by more than ``MAX_SAMPLE_GAP_US``."""
    gaps = (
        with_previous_row(
            samples.select(SAMPLE_KEY), CAR_KEY, "session_time_us", SAMPLE_SLICE_US
        )
        .select(
            *CAR_KEY,
            col("previous.session_time_us").alias("from_us"),
            col("session_time_us").alias("to_us"),
        )
        .withColumn("gap_us", col("to_us") - col("from_us"))
        .filter(col("gap_us") > MAX_SAMPLE_GAP_US)
    )
    overlap_us = least("to_us", "lap_end_us") - greatest("from_us", "lap_start_us")
    return (
        overlap_join(
            gaps,
            deduplicate_laps(laps, *LAP_BOUNDS),
            CAR_KEY,
            ("from_us", "to_us"),
            LAP_BOUNDS,
        )
        .groupBy(*CAR_KEY, "from_us", "to_us", "gap_us")
        .agg(
            count("*").alias("laps_touched"),
            F.min("lap_number").alias("first_lap"),
            F.max(overlap_us).alias("lost"),
        )
        .filter(col("lost") > MAX_SAMPLE_GAP_US)
        .drop("lost")
    )


def profile_channels_by_month(samples: DataFrame) -> DataFrame:
    """Profile each channel by fetch month: missing count, min, max and approximate distinct count.

    Row counts include duplicates. All channels are profiled in a single pass.
    """
    cleaned_samples = samples.withColumns(
        {channel: finite(col(channel).cast("double")) for channel in PROFILED_CHANNELS}
    )
    by_month = cleaned_samples.groupBy(
        trunc(col("fetched_at").cast("date"), "month").alias("fetch_month")
    )
    profiles = by_month.agg(
        array(*map(_build_channel_profile, PROFILED_CHANNELS)).alias("channels")
    )
    return profiles.select("fetch_month", inline("channels"))


def _build_channel_profile(channel: str) -> Column:
    reading = col(channel)
    sketch = hll_sketch_agg(when(reading.isNotNull(), xxhash64(reading)), _SKETCH_BITS)
    return struct(
        lit(channel).alias("channel"),
        count("*").alias("row_count"),
        (count("*") - count(reading)).alias("missing"),
        F.min(reading).alias("min_value"),
        F.max(reading).alias("max_value"),
        hll_sketch_estimate(sketch).alias("distinct_values"),
    )


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's feed coverage and whether its telemetry can be loaded."""
    raw = RawTables(spark, data_dir)
    return count_feed_rows(
        raw.session_results, raw.laps, raw.weather_samples, raw.car_samples
    )


def drivers_without_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars that sent no telemetry in sessions where other cars did."""
    raw = RawTables(spark, data_dir)
    return find_cars_without_telemetry(raw.session_results, raw.laps, raw.car_samples)


def telemetry_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return telemetry dropouts that occurred during a lap."""
    raw = RawTables(spark, data_dir)
    return find_dropouts(raw.car_samples, raw.laps)


def telemetry_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly profile of each channel to help detect dead or stuck sensors."""
    return profile_channels_by_month(RawTables(spark, data_dir).car_samples)
