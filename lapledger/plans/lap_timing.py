"""Lap timing analytics: fastest laps, gaps, running order and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from lapledger.domain import CAR_KEY, ENTRY_KEY, LAP_KEY, QUALIFYING, RACE, SESSION_KEY
from lapledger.functions.numbers import positive
from lapledger.functions.times import clock_text
from lapledger.operators.groups import with_group_totals, with_shared_rank
from lapledger.operators.joins import lookup_join
from lapledger.operators.sequences import with_previous_row
from lapledger.plans.feeds import (
    LAP_BOUNDS,
    SECTORS,
    WEATHER_READINGS,
    deduplicate_laps,
    in_session,
    with_weather,
)
from lapledger.sources.tables import RawTables

# Each of the three sectors is timed to the millisecond.
SECTOR_TOLERANCE_US = 3000

_LAPS_PER_SLICE = 1000


def join_weather_to_laps(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each lap to the latest weather reading as of the lap's end, and add the reading's age."""
    weather_age = col("lap_end_us") - col("weather_time_us")
    return with_weather(
        deduplicate_laps(laps, "lap_end_us"), weather, *WEATHER_READINGS
    ).select(
        *LAP_KEY,
        "weather_time_us",
        weather_age.alias("weather_age_us"),
        *WEATHER_READINGS,
    )


def get_best_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Return each car's fastest timed lap with the given columns. Ties go to the earliest lap."""
    best_lap = F.min(struct("lap_time_us", "lap_number", *columns))
    return (
        laps.filter(col("lap_time_us") > 0)
        .groupBy(CAR_KEY)
        .agg(best_lap.alias("best"))
        .select(*CAR_KEY, "best.*")
    )


def rank_best_laps(laps: DataFrame) -> DataFrame:
    """Rank each car's fastest lap within its session, including tyre details."""
    best_laps = get_best_laps(laps, "compound", "tyre_life").select(
        *LAP_KEY,
        "lap_time_us",
        clock_text("lap_time_us").alias("fastest_lap"),
        "compound",
        "tyre_life",
    )
    return with_shared_rank(best_laps, SESSION_KEY, "lap_time_us", "session_rank")


def compute_gaps_to_pole(laps: DataFrame) -> DataFrame:
    """Compute each qualifying lap's gap to the session's fastest lap. Ties for pole go to the lap set first."""
    qualifying_laps = laps.filter(in_session(QUALIFYING))
    best_lap = F.min(
        struct(
            "lap_time_us",
            col("lap_end_us").isNull(),
            "lap_end_us",
            "driver_number",
            "lap_number",
        )
    )
    pole_laps = (
        qualifying_laps.filter(col("lap_time_us") > 0)
        .groupBy("weekend_id")
        .agg(best_lap.alias("pole"))
    )
    pole = col("pole")
    gap = positive("lap_time_us") - pole["lap_time_us"]
    is_pole_car = col("driver_number").eqNullSafe(pole["driver_number"])
    return (
        deduplicate_laps(qualifying_laps, "lap_time_us")
        .transform(lookup_join, pole_laps, "weekend_id", "left")
        .select(
            *ENTRY_KEY,
            "lap_number",
            pole["lap_time_us"].alias("pole_lap_us"),
            pole["driver_number"].alias("pole_car"),
            gap.alias("gap_us"),
            (100.0 * gap / pole["lap_time_us"]).alias("gap_percent"),
            (is_pole_car & col("lap_number").eqNullSafe(pole["lap_number"])).alias(
                "is_pole"
            ),
        )
    )


def combine_best_sectors(laps: DataFrame) -> DataFrame:
    """Sum the best sector times into an ideal lap time for each car and for its session."""
    best_sector_columns = ["best_s1_us", "best_s2_us", "best_s3_us"]
    car_best_times = (
        laps.groupBy(CAR_KEY)
        .agg(
            *(
                F.min(positive(sector)).alias(name)
                for sector, name in zip(SECTORS, best_sector_columns, strict=True)
            ),
            F.min(positive("lap_time_us")).alias("best_lap_us"),
        )
        .withColumn("ideal_us", _sum_columns(best_sector_columns))
        .withColumn("lost_us", col("best_lap_us") - col("ideal_us"))
    )
    session_ideal = sum(F.min(name) for name in best_sector_columns)
    return with_group_totals(
        car_best_times, SESSION_KEY, session_ideal.alias("session_ideal_us")
    )


def build_lap_chart(laps: DataFrame) -> DataFrame:
    """Compute the running order of each race at the end of each lap."""
    lap_ends = deduplicate_laps(
        laps.filter(in_session(RACE) & col("lap_end_us").isNotNull()), "lap_end_us"
    )
    # Pre-aggregate so the window sorts only distinct lap end times, however many cars are tied.
    lap_end_key = ["weekend_id", "lap_number", "lap_end_us"]
    lap_window = Window.partitionBy("weekend_id", "lap_number").orderBy("lap_end_us")
    car_counts = lap_ends.groupBy(lap_end_key).count()
    positions = car_counts.select(
        *lap_end_key,
        (F.sum("count").over(lap_window) - col("count") + 1)
        .cast("int")
        .alias("running_position"),
        (col("lap_end_us") - F.min("lap_end_us").over(lap_window)).alias(
            "gap_to_leader_us"
        ),
        (col("lap_end_us") - lag("lap_end_us").over(lap_window)).alias("gap_ahead_us"),
    )
    chart = lap_ends.join(positions, lap_end_key).select(
        *ENTRY_KEY, "lap_number", *positions.drop(*lap_end_key).columns
    )
    entry_window = Window.partitionBy(ENTRY_KEY).orderBy("lap_number")
    is_consecutive_lap = lag("lap_number").over(entry_window) + 1 == col("lap_number")
    places_gained = lag("running_position").over(entry_window) - col("running_position")
    return chart.withColumn("places_gained", when(is_consecutive_lap, places_gained))


def audit_timing(laps: DataFrame) -> DataFrame:
    """Return laps flagged for duplicates, missing times, sector mismatches, overlaps or lap number gaps."""
    untimed = positive("lap_time_us").isNull()
    mismatch = F.abs(_sum_columns(SECTORS) - col("lap_time_us")) > SECTOR_TOLERANCE_US
    lap_counts = laps.groupBy(
        *LAP_KEY,
        *LAP_BOUNDS,
        untimed.alias("untimed"),
        mismatch.alias("sector_mismatch"),
    ).agg(count("*").alias("copies"))
    flags = ["untimed", "sector_mismatch", "overlaps_previous"]
    missing_lap_count = greatest(
        col("lap_number") - zeroifnull("previous.lap_number") - 1, lit(0)
    )
    return (
        with_previous_row(lap_counts, CAR_KEY, "lap_number", _LAPS_PER_SLICE)
        .withColumn(
            "overlaps_previous", col("lap_start_us") < col("previous.lap_end_us")
        )
        .select(
            *LAP_KEY, "copies", *flags, missing_lap_count.alias("laps_missing_before")
        )
        .fillna(False)
        .filter(
            (col("copies") > 1) | greatest(*flags) | (col("laps_missing_before") > 0)
        )
    )


def _sum_columns(columns: Sequence[str]) -> Column:
    return sum(col(name) for name in columns)


def lap_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather as of the end of each lap."""
    raw = RawTables(spark, data_dir)
    return join_weather_to_laps(raw.laps, raw.weather_samples)


def fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's fastest lap per session."""
    return rank_best_laps(RawTables(spark, data_dir).laps)


def pole_lap_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap to pole for each qualifying lap."""
    return compute_gaps_to_pole(RawTables(spark, data_dir).laps)


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's ideal lap time and the gap to its actual best lap."""
    return combine_best_sectors(RawTables(spark, data_dir).laps)


def race_positions_by_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap chart for each race."""
    return build_lap_chart(RawTables(spark, data_dir).laps)


def lap_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps with timing issues to review before loading."""
    return audit_timing(RawTables(spark, data_dir).laps)
