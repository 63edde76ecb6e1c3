"""Output tables at telemetry grain: car samples enriched with lap, tyre and weather data.

Lap attributes are joined, formatted and cleaned at lap grain. Samples far outnumber laps,
so they are joined last and shuffled only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    when,
    zeroifnull,
)

from lapledger.domain import CAR_KEY, LAP_KEY, SESSION_KEY
from lapledger.functions.numbers import positive
from lapledger.functions.times import clock_text
from lapledger.operators.cleaning import union_by_name, fill_blanks_with_zero
from lapledger.operators.joins import lookup_join
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import (
    CHANNELS,
    LAP_BOUNDS,
    WEATHER_READINGS,
    deduplicate_laps,
    deduplicate_samples,
    get_latest_results,
    join_samples_to_laps,
    with_weather,
)
from lapledger.plans.strategy import find_completed_stops
from lapledger.sources.tables import RawTables

# Maps source column names to their published names.
BUSINESS_NAMES = {
    "driver_number": "car_no",
    "lap_number": "lap_no",
    "pit_out_us": "time_out",
    "pit_in_us": "time_in",
    "fresh_tyre": "fresh_set",
    "stint": "race_stint",
    "driver_code": "driver_identifier",
    "full_name": "driver_name",
    "event_name": "race_name",
    "rpm": "revs_per_min",
    "speed": "car_speed",
    "n_gear": "gear_no",
    "throttle": "throttle_pressure",
}
_FORMATTED_TIME_COLUMNS = {
    "lap_time": "lap_time_us",
    "s1_time": "sector1_us",
    "s2_time": "sector2_us",
    "s3_time": "sector3_us",
}
_LAP_DETAIL_COLUMNS = (
    *_FORMATTED_TIME_COLUMNS.values(),
    "compound",
    "tyre_life",
    "stint",
    "team_name",
    "is_accurate",
)
_REQUIRED_FEEDS = ("laps", "weather", "telemetry")

# The columns of each published table, in order.
QUALIFYING_LAYOUT = """
    weekend_id session_time_us car_no lap_time lap_no s1_time s2_time s3_time compound tyre_life race_stint
    team_name driver_identifier is_accurate season_year race_name pole_lap
    humidity occur_of_rain_quali track_temp revs_per_min car_speed gear_no throttle_pressure
""".split()
NAMED_QUALIFYING_LAYOUT = """
    weekend_id session_time_us car_no lap_time lap_no s1_time s2_time s3_time compound tyre_life fresh_set
    race_stint team_name is_accurate season_year race_name driver_name
    humidity occur_of_rain_quali track_temp revs_per_min car_speed gear_no throttle_pressure
""".split()
RACE_LAYOUT = """
    weekend_id session_time_us car_no lap_time lap_no time_out time_in s1_time s2_time s3_time is_personal_best
    compound tyre_life race_stint team_name driver_identifier is_accurate season_year race_name fastest_lap
    pit_duration humidity occur_of_rain_race track_temp revs_per_min car_speed gear_no throttle_pressure
""".split()
LAP_LAYOUT = """
    weekend_id session_code car_no lap_no season_year race_name driver_name driver_identifier team_name
    lap_time s1_time s2_time s3_time compound tyre_life race_stint is_accurate
""".split()


@dataclass(frozen=True)
class SessionFeeds:
    """The scheduled sessions to load and their input feeds, which may also contain other sessions."""

    sessions: DataFrame
    laps: DataFrame
    weather: DataFrame
    samples: DataFrame


def build_qualifying_telemetry(feeds: SessionFeeds) -> DataFrame:
    """Build qualifying telemetry with each session's pole lap time."""
    laps = lookup_join(
        _enrich_laps(feeds, "driver_code"),
        _compute_best_time(feeds.laps, SESSION_KEY, "pole_lap"),
        SESSION_KEY,
    )
    return _expand_to_sample_grain(feeds, laps, "occur_of_rain_quali").select(
        QUALIFYING_LAYOUT
    )


def build_named_qualifying_telemetry(
    feeds: SessionFeeds, results: DataFrame
) -> DataFrame:
    """Build qualifying telemetry for incremental loads, with fresh tyre flags and driver names."""
    # Hint a sort-merge join: the files are small enough to broadcast, but there is a row for every car and session.
    driver_names = get_latest_results(results, "full_name").hint("merge")
    laps = lookup_join(_enrich_laps(feeds, "fresh_tyre"), driver_names, CAR_KEY, "left")
    return _expand_to_sample_grain(feeds, laps, "occur_of_rain_quali").select(
        NAMED_QUALIFYING_LAYOUT
    )


def build_race_telemetry(feeds: SessionFeeds) -> DataFrame:
    """Build race telemetry with each lap's pit times and each car's fastest lap."""
    laps = (
        _enrich_laps(
            feeds, "driver_code", "pit_out_us", "pit_in_us", "is_personal_best"
        )
        .transform(
            lookup_join, _compute_best_time(feeds.laps, CAR_KEY, "fastest_lap"), CAR_KEY
        )
        .join(
            find_completed_stops(feeds.laps).select(*LAP_KEY, "pit_duration"),
            LAP_KEY,
            "left",
        )
    )
    return _expand_to_sample_grain(feeds, laps, "occur_of_rain_race").select(
        RACE_LAYOUT
    )


def compute_car_totals(feeds: SessionFeeds) -> DataFrame:
    """Compute feed presence flags and output row counts per session and car, for the session and skipped reports.

    Each session also gets a row with a null car number, which holds its weather flag.
    """
    lap_samples = join_samples_to_laps(
        feeds.samples, deduplicate_laps(feeds.laps, *LAP_BOUNDS), keep_others=True
    )
    feed_coverage = union_by_name(
        lap_samples.groupBy(CAR_KEY)
        .agg(F.count("lap_number").alias("rows"))
        .withColumn("telemetry", lit(True)),
        feeds.laps.select(*CAR_KEY, lit(True).alias("laps")),
        feeds.weather.select(*SESSION_KEY, lit(True).alias("weather")),
        feeds.sessions.select(SESSION_KEY),
    )
    presence_flags = ((F.count(feed) > 0).alias(feed) for feed in _REQUIRED_FEEDS)
    totals = feed_coverage.groupBy(CAR_KEY).agg(
        *presence_flags, zeroifnull(F.sum("rows")).alias("rows")
    )
    return totals.join(feeds.sessions, SESSION_KEY, "left_semi")


def build_session_report(car_totals: DataFrame) -> DataFrame:
    """Report each session's ``outcome`` from ``compute_car_totals``: the first missing feed, or ``loaded`` with counts."""
    skip_reason = coalesce(
        *(when(~bool_or(feed), f"no_{feed}") for feed in _REQUIRED_FEEDS)
    )
    counts = {
        "rows_written": F.sum("rows"),
        "cars_loaded": count_if(col("rows") > 0),
        "cars_skipped": count_if(col("laps") & (col("rows") == 0)),
    }
    metrics = (
        when(skip_reason.isNull(), count).otherwise(0).alias(name)
        for name, count in counts.items()
    )
    return car_totals.groupBy(SESSION_KEY).agg(
        coalesce(skip_reason, lit("loaded")).alias("outcome"), *metrics
    )


def build_skipped_report(car_totals: DataFrame) -> DataFrame:
    """Report skipped sessions and cars from the output of ``compute_car_totals``.

    Skipped sessions have a null car number. For loaded sessions, cars with laps but no telemetry are listed.
    """
    outcomes = build_session_report(car_totals).select(*SESSION_KEY, "outcome")
    is_loaded = col("outcome") == "loaded"
    skipped_cars = car_totals.filter(col("laps") & ~col("telemetry")).select(
        *CAR_KEY, lit("no_telemetry").alias("outcome")
    )
    return union_by_name(
        lookup_join(skipped_cars, outcomes.filter(is_loaded), SESSION_KEY, "left_semi"),
        outcomes.filter(~is_loaded),
    )


def build_business_laps(
    laps: DataFrame, schedule: DataFrame, results: DataFrame
) -> DataFrame:
    """Enrich championship laps with season, race and driver, format their times and fill missing values."""
    enriched_laps = (
        deduplicate_laps(laps, *_LAP_DETAIL_COLUMNS, "driver_code")
        .join(filter_scheduled_races(schedule), "weekend_id")
        .transform(
            lookup_join, get_latest_results(results, "full_name"), CAR_KEY, "left"
        )
    )
    return (
        _format_laps(enriched_laps)
        .withColumnsRenamed(BUSINESS_NAMES)
        .select(LAP_LAYOUT)
    )


def build_business_samples(samples: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return deduplicated samples for scheduled weekends, with season, race and raw ``CHANNELS`` values."""
    enriched_samples = deduplicate_samples(samples, *CHANNELS).join(
        schedule, "weekend_id"
    )
    projected = enriched_samples.select(
        *CAR_KEY, "session_time_us", "season_year", "event_name", *CHANNELS
    )
    return projected.withColumnsRenamed(BUSINESS_NAMES)


def union_feeds(laps: DataFrame, weather: DataFrame, samples: DataFrame) -> DataFrame:
    """Union the three feeds with a common session time column, tagging each row with its ``record_kind``."""
    timestamped_laps = laps.withColumnRenamed("lap_end_us", "session_time_us")
    feeds = {
        "lap": deduplicate_laps(
            timestamped_laps, "session_time_us", "lap_time_us", "compound", "tyre_life"
        ),
        "weather": weather.select(
            *SESSION_KEY, "session_time_us", *WEATHER_READINGS
        ).distinct(),
        "telemetry": deduplicate_samples(samples, *CHANNELS),
    }
    combined = union_by_name(
        *(df.select(lit(kind).alias("record_kind"), "*") for kind, df in feeds.items())
    )
    return combined.withColumnsRenamed(BUSINESS_NAMES | {"rainfall": "occur_of_rain"})


def _enrich_laps(feeds: SessionFeeds, *columns: str) -> DataFrame:
    """Add weather, season and race name to laps, keeping only sessions with weather data."""
    weather_sessions = feeds.weather.select(SESSION_KEY).distinct()
    sessions = feeds.sessions.join(weather_sessions, SESSION_KEY).select(
        *SESSION_KEY, "season_year", "event_name"
    )
    laps = deduplicate_laps(feeds.laps, *LAP_BOUNDS, *_LAP_DETAIL_COLUMNS, *columns)
    return lookup_join(
        with_weather(laps, feeds.weather, *WEATHER_READINGS), sessions, SESSION_KEY
    )


def _compute_best_time(
    laps: DataFrame, group_key: Sequence[str], output_column: str
) -> DataFrame:
    return laps.groupBy(*group_key).agg(
        clock_text(F.min(positive("lap_time_us"))).alias(output_column)
    )


def _format_laps(laps: DataFrame) -> DataFrame:
    formatted_times = {
        name: clock_text(source_column)
        for name, source_column in _FORMATTED_TIME_COLUMNS.items()
    }
    return fill_blanks_with_zero(laps, except_in=CAR_KEY).withColumns(formatted_times)


def _expand_to_sample_grain(
    feeds: SessionFeeds, laps: DataFrame, rain_column: str
) -> DataFrame:
    lap_samples = join_samples_to_laps(feeds.samples, _format_laps(laps), *CHANNELS)
    return lap_samples.withColumnsRenamed(BUSINESS_NAMES | {"rainfall": rain_column})


def telemetry_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps, weather and car samples in a single table, tagged by record type."""
    raw = RawTables(spark, data_dir)
    return union_feeds(raw.laps, raw.weather_samples, raw.car_samples)
