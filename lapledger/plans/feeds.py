"""Remove duplicates and superseded fetches from the timing feeds, the first step of most plans.

Each function takes the non-key columns that its caller needs, so that only those are read and
shuffled. Deduplication uses aggregation, so duplicates are combined map-side before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lapledger.domain import CAR_KEY, LAP_KEY, RACE, SAMPLE_KEY, SESSION_KEY
from lapledger.functions.times import MINUTE_US
from lapledger.operators.groups import get_latest_per_key
from lapledger.operators.sequences import deduplicate_in_slices
from lapledger.operators.temporal import asof_join, interval_join
from lapledger.plans.calendar import filter_scheduled_races

LAP_BOUNDS = ("lap_start_us", "lap_end_us")
SECTORS = ("sector1_us", "sector2_us", "sector3_us")

# Sensor columns retained on load; all other readings are dropped.
CHANNELS = ("rpm", "speed", "n_gear", "throttle")
WEATHER_READINGS = ("humidity", "rainfall", "track_temp")

# Width of the time slices used to partition a car's samples in shuffles.
SAMPLE_SLICE_US = 10 * MINUTE_US


def in_session(session_code: str) -> Column:
    """Return a predicate matching the given session type (qualifying or race)."""
    return col("session_code") == session_code


def is_clean_lap() -> Column:
    """Return a predicate matching fully timed laps with no pit lane visit or safety car."""
    return col("is_accurate") & (col("lap_time_us") > 0)


def get_latest_results(results: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently fetched result for each car."""
    return get_latest_per_key(
        results.select(*CAR_KEY, "fetched_at", *columns), CAR_KEY, ["fetched_at"]
    ).drop("fetched_at")


def get_session_entries(
    results: DataFrame, session_code: str, *columns: str
) -> DataFrame:
    """Return the latest results for a session type, one row per weekend and car number."""
    return get_latest_results(results.filter(in_session(session_code)), *columns).drop(
        "session_code"
    )


def race_entries(results: DataFrame, schedule: DataFrame, *columns: str) -> DataFrame:
    """Return the latest race results for championship rounds, joined to the schedule."""
    return get_session_entries(results, RACE, *columns).join(
        filter_scheduled_races(schedule), "weekend_id"
    )


def deduplicate_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Select the lap key and ``columns``, dropping duplicate rows."""
    return laps.select(*LAP_KEY, *columns).distinct()


def deduplicate_samples(samples: DataFrame, *columns: str) -> DataFrame:
    """Select the sample key and ``columns``, dropping duplicate samples."""
    return deduplicate_in_slices(
        samples.select(*SAMPLE_KEY, *columns),
        CAR_KEY,
        "session_time_us",
        SAMPLE_SLICE_US,
    )


def with_weather(laps: DataFrame, weather: DataFrame, *weather_cols: str) -> DataFrame:
    """Add ``weather_time_us`` and the session's latest weather readings as of the end of each lap."""
    weather_reports = weather.select(
        *SESSION_KEY, col("session_time_us").alias("weather_time_us"), *weather_cols
    )
    return asof_join(
        laps, weather_reports, SESSION_KEY, "lap_end_us", "weather_time_us"
    )


def join_samples_to_laps(
    samples: DataFrame, laps: DataFrame, *columns: str, keep_others: bool = False
) -> DataFrame:
    """Join each distinct sample to its car's laps that contain the sample time. Laps must already be deduplicated.

    With ``keep_others``, unmatched samples are kept, with null lap columns.
    """
    points = samples.select(*SAMPLE_KEY, *columns)
    return interval_join(
        points, laps, CAR_KEY, "session_time_us", LAP_BOUNDS, keep_unmatched=keep_others
    )
