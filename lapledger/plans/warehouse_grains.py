"""Typed warehouse staging grains, with numeric durations and entities referenced by identifier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains

from lapledger.domain import CAR_KEY, ENTRY_KEY, LAP_KEY, RACE, ROUND_KEY
from lapledger.functions.numbers import whole_number
from lapledger.functions.racing import known_compound, place
from lapledger.functions.times import calendar_day, lap_text_ms, without_zone_mark
from lapledger.operators.execution import build_id_prefilter
from lapledger.operators.joins import lookup_join
from lapledger.plans.feeds import (
    CHANNELS,
    LAP_BOUNDS,
    SECTORS,
    WEATHER_READINGS,
    deduplicate_laps,
    get_latest_results,
    join_samples_to_laps,
    get_session_entries,
    with_weather,
)
from lapledger.plans.qualifying import SEGMENTS
from lapledger.plans.result_changes import get_last_entry_per_car
from lapledger.sources.documents import (
    QUALIFYING_ENDPOINT,
    RESULTS_ENDPOINT,
    get_latest_documents,
    get_latest_entries,
    flatten_races,
    parse_documents,
    merge_split_races,
)
from lapledger.sources.tables import RawTables

# Raw source tables for each grain.
GRAIN_SOURCES = {
    "season": ("result_docs",),
    "qualifying": ("qualifying_docs",),
    "results": ("session_results",),
    "laps": ("laps", "weather_samples", "session_results"),
    "samples": ("car_samples", "laps"),
}


def build_warehouse_grains(raw: RawTables, weekends: DataFrame) -> dict[str, DataFrame]:
    """Build the grains, keyed by staging name. Each covers the weekends that list it in ``grains``."""

    def get_grain_inputs(grain: str) -> tuple[DataFrame, ...]:
        rounds = weekends.filter(array_contains("grains", grain)).select(
            "weekend_id", *ROUND_KEY
        )
        return rounds, *map(
            build_id_prefilter(rounds.select("weekend_id")),
            (getattr(raw, n) for n in GRAIN_SOURCES[grain]),
        )

    quali_rounds = weekends.filter(array_contains("grains", "qualifying")).select(
        "weekend_id", *ROUND_KEY
    )
    return {
        "season": _build_season_grain(
            weekends, raw.result_docs.join(weekends, ROUND_KEY, "left_semi")
        ),
        "qualifying": _build_qualifying_grain(
            raw.qualifying_docs.join(quali_rounds, ROUND_KEY, "left_semi")
        ).join(quali_rounds, ROUND_KEY),
        "results": _build_result_grain(*get_grain_inputs("results")),
        "laps": _build_lap_grain(*get_grain_inputs("laps")),
        "samples": _build_sample_grain(*get_grain_inputs("samples")),
    }


def _build_season_grain(weekends: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one row per weekend, with the start time and circuit from its results document."""
    latest_documents = get_latest_documents(
        parse_documents(documents, RESULTS_ENDPOINT.only("position"))
    )
    races = merge_split_races(flatten_races(latest_documents)).select(
        *ROUND_KEY,
        without_zone_mark("race_time").alias("start_time"),
        "circuit_ref",
        "track_name",
        "city",
        "country",
    )
    return weekends.drop("country").join(races, ROUND_KEY, "left")


def _build_result_grain(rounds: DataFrame, results: DataFrame) -> DataFrame:
    entrant_cols = ("driver_ref", "full_name", "team_ref", "team_name")
    result_cols = ("grid_position", "race_time_us", "status_text", "points")
    entries = get_session_entries(
        results, RACE, *entrant_cols, "finish_position", *result_cols
    )
    car_results = entries.select(
        *ENTRY_KEY,
        *entrant_cols,
        place("finish_position").alias("finish_pos"),
        *result_cols,
    )
    return lookup_join(car_results, rounds, "weekend_id")


def _build_qualifying_grain(documents: DataFrame) -> DataFrame:
    entrant_cols = (
        "driver_number",
        "driver_ref",
        "driver_nationality",
        "team_ref",
        "team_nationality",
    )
    entries = get_latest_entries(
        documents,
        QUALIFYING_ENDPOINT.only(*entrant_cols, "date_of_birth", "position", *SEGMENTS),
    )
    typed_entries = entries.select(
        *ROUND_KEY,
        "entry_no",
        *entrant_cols,
        calendar_day("date_of_birth").alias("date_of_birth"),
        whole_number("position").alias("quali_pos"),
        *(lap_text_ms(segment).alias(f"{segment}_ms") for segment in SEGMENTS),
    )
    return get_last_entry_per_car(typed_entries).drop("entry_no")


def _build_lap_grain(
    rounds: DataFrame, laps: DataFrame, weather: DataFrame, results: DataFrame
) -> DataFrame:
    lap_cols = (
        "lap_time_us",
        *SECTORS,
        *LAP_BOUNDS,
        "pit_in_us",
        "pit_out_us",
        "stint",
        "tyre_life",
        "is_accurate",
    )
    normalized_laps = laps.withColumn("compound", known_compound("compound"))
    laps_with_weather = with_weather(
        deduplicate_laps(normalized_laps, *lap_cols, "compound"),
        weather,
        *WEATHER_READINGS,
    )
    enriched_laps = lookup_join(
        laps_with_weather,
        get_latest_results(results, "driver_ref", "team_ref"),
        CAR_KEY,
        "left",
    )
    return lookup_join(enriched_laps, rounds, "weekend_id")


def _build_sample_grain(
    rounds: DataFrame, samples: DataFrame, laps: DataFrame
) -> DataFrame:
    """Return every sample, with a null ``lap_number`` for those that fall outside all laps."""
    samples_with_laps = join_samples_to_laps(
        samples, deduplicate_laps(laps, *LAP_BOUNDS), *CHANNELS, keep_others=True
    )
    return lookup_join(samples_with_laps, rounds, "weekend_id").select(
        *LAP_KEY, "session_time_us", *CHANNELS, "season_year"
    )
