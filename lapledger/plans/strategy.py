"""Race strategy: pit stops, safety cars, tyre stints, and wet versus dry pace."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    row_number,
    try_divide,
    try_subtract,
    when,
)

from lapledger.domain import ENTRY_KEY, LAP_KEY, RACE, SEASON_KEY
from lapledger.functions.numbers import positive
from lapledger.functions.racing import known_compound
from lapledger.functions.text import is_filled
from lapledger.operators.groups import compute_median_summary, with_shared_rank
from lapledger.operators.joins import lookup_join
from lapledger.plans.feeds import (
    deduplicate_laps,
    in_session,
    is_clean_lap,
    race_entries,
    with_weather,
)
from lapledger.sources.tables import RawTables

# ``track_status`` contains one digit for each status that was active during the lap.
SAFETY_CAR_STATUS = "4"


def find_pit_visits(laps: DataFrame) -> DataFrame:
    """Join each race in-lap to the pit exit time and tyres of the following lap (``lap_number + 1``).

    ``pit_duration`` is null unless that lap exists and its pit exit is later than the pit entry.
    """
    race_laps = laps.filter(in_session(RACE))
    in_laps = race_laps.filter(col("pit_in_us").isNotNull()).select(
        *LAP_KEY,
        col("pit_in_us").alias("time_in"),
        col("compound").alias("old_compound"),
    )
    out_laps = race_laps.withColumn(
        "lap_number", try_subtract("lap_number", lit(1))
    ).select(
        *LAP_KEY,
        col("pit_out_us").alias("time_out"),
        col("compound").alias("new_compound"),
        col("fresh_tyre").alias("fresh_set"),
    )
    visits = in_laps.distinct().join(out_laps.distinct(), LAP_KEY, "left")
    return visits.withColumn("pit_duration", positive(col("time_out") - col("time_in")))


def is_pit_lap() -> Column:
    """Return a predicate matching in-laps and out-laps, the few laps that can be part of a completed stop."""
    return col("pit_in_us").isNotNull() | col("pit_out_us").isNotNull()


def find_completed_stops(laps: DataFrame) -> DataFrame:
    """Return pit visits with a positive duration."""
    return find_pit_visits(laps.filter(is_pit_lap())).filter(
        col("time_out") > col("time_in")
    )


def number_pit_visits(laps: DataFrame) -> DataFrame:
    """Number each car's pit visits in lap order, starting at 1."""
    stop_no = row_number().over(Window.partitionBy(ENTRY_KEY).orderBy("lap_number"))
    detail_columns = (
        "time_in",
        "time_out",
        "pit_duration",
        "old_compound",
        "new_compound",
    )
    return find_pit_visits(laps).select(
        *ENTRY_KEY, "lap_number", stop_no.alias("stop_no"), *detail_columns
    )


def rank_pit_crews(
    laps: DataFrame, results: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Rank teams within each season by median pit lane time."""
    teams = race_entries(results, schedule, "team_ref").filter(is_filled("team_ref"))
    pit_stats = compute_median_summary(
        find_completed_stops(laps).join(teams, ENTRY_KEY),
        [*SEASON_KEY, "team_ref"],
        "pit_duration",
    )
    pit_stats = pit_stats.withColumnsRenamed(
        {"count": "stops", "least": "fastest_us", "median": "median_us"}
    )
    return with_shared_rank(pit_stats, SEASON_KEY, "median_us", "pit_rank")


def summarise_stints(laps: DataFrame) -> DataFrame:
    """Summarise compound, length, pace and tyre wear per car and race stint. Pace and wear use clean laps only."""
    columns = ("stint", "compound", "tyre_life", "lap_time_us", "is_accurate")
    stint_laps = deduplicate_laps(
        laps.filter(in_session(RACE) & col("stint").isNotNull()), *columns
    )
    is_clean = is_clean_lap() & col("tyre_life").isNotNull()
    clean_lap_time = when(is_clean, col("lap_time_us"))
    clean_tyre_age = when(is_clean, col("tyre_life"))
    compound = known_compound("compound")
    return stint_laps.groupBy(*ENTRY_KEY, "stint").agg(
        min_by(compound, when(compound.isNotNull(), col("lap_number"))).alias(
            "compound"
        ),
        F.min("lap_number").alias("first_lap"),
        F.max("lap_number").alias("last_lap"),
        count("*").alias("lap_count"),
        count(clean_lap_time).alias("clean_laps"),
        avg(clean_lap_time).alias("mean_lap_us"),
        F.round(_least_squares_slope(clean_lap_time, clean_tyre_age), 3).alias(
            "wear_us_per_lap"
        ),
    )


def _least_squares_slope(y: Column, x: Column) -> Column:
    """Return a least-squares slope aggregate for integer columns. Exact sums keep rounding deterministic."""
    x = x.cast("decimal(10,0)")
    y = y.cast("decimal(19,0)")
    numerator = count(x) * F.sum(x * y) - F.sum(x) * F.sum(y)
    denominator = count(x) * F.sum(x * x) - F.sum(x) * F.sum(x)
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def compute_pace_by_weather(
    laps: DataFrame, weather: DataFrame, results: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Average the ratio of clean race lap times to the field's per-lap median, by season, driver and rainfall."""
    clean_laps = deduplicate_laps(
        laps.filter(in_session(RACE) & is_clean_lap()), "lap_time_us", "lap_end_us"
    )
    lap_medians = compute_median_summary(
        clean_laps, ["weekend_id", "lap_number"], "lap_time_us"
    )
    drivers = race_entries(results, schedule, "driver_ref").filter(
        is_filled("driver_ref")
    )
    return (
        with_weather(clean_laps, weather, "rainfall")
        .filter(col("rainfall").isNotNull())
        .transform(lookup_join, lap_medians, ["weekend_id", "lap_number"])
        .join(drivers, ENTRY_KEY)
        .groupBy(*SEASON_KEY, "driver_ref", "rainfall")
        .agg(
            count("*").alias("lap_count"),
            count_distinct("weekend_id").alias("races"),
            avg(col("lap_time_us") / col("median")).alias("pace_ratio"),
        )
    )


def find_safety_car_periods(laps: DataFrame) -> DataFrame:
    """Group consecutive race laps with most cars under the safety car into periods, and count their pit entries."""
    safety_car_laps = (
        deduplicate_laps(laps.filter(in_session(RACE)), "track_status", "pit_in_us")
        .groupBy("weekend_id", "lap_number")
        .agg(
            count("*").alias("cars"),
            count_if(col("track_status").contains(SAFETY_CAR_STATUS)).alias("held_up"),
            count("pit_in_us").alias("pit_entries"),
        )
        .filter(2 * col("held_up") > col("cars"))
    )
    period_id = col("lap_number") - row_number().over(
        Window.partitionBy("weekend_id").orderBy("lap_number")
    )
    return (
        safety_car_laps.withColumn("period", period_id)
        .groupBy("weekend_id", "period")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.max("cars").alias("cars"),
            F.sum("pit_entries").alias("pit_entries"),
        )
        .drop("period")
    )


def pit_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all race pit stops with their duration and old and new tyre compounds."""
    return number_pit_visits(RawTables(spark, data_dir).laps)


def team_pit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's teams ranked by median pit lane time."""
    raw = RawTables(spark, data_dir)
    return rank_pit_crews(raw.laps, raw.session_results, raw.race_schedule)


def safety_car_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's safety car periods with their pit entry counts."""
    return find_safety_car_periods(RawTables(spark, data_dir).laps)


def tyre_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race stint with its tyre degradation, measured as time lost per lap."""
    return summarise_stints(RawTables(spark, data_dir).laps)


def wet_dry_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's pace relative to the field in wet and dry conditions."""
    raw = RawTables(spark, data_dir)
    return compute_pace_by_weather(
        raw.laps, raw.weather_samples, raw.session_results, raw.race_schedule
    )
