"""Approximate speed and lap time distributions, using mergeable sketches to avoid sorting each group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
)

from lapledger.domain import RACE
from lapledger.functions.racing import MAX_SPEED, known_compound
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import (
    deduplicate_laps,
    deduplicate_samples,
    in_session,
    is_clean_lap,
)
from lapledger.sources.tables import RawTables

UNKNOWN = "UNKNOWN"
ALL_COMPOUNDS = "ALL"

SPEED_QUANTILES = {
    "speed_p10": 0.1,
    "speed_p50": 0.5,
    "speed_p90": 0.9,
    "speed_p99": 0.99,
}
LAP_QUANTILES = {"lap_p25_us": 0.25, "lap_p50_us": 0.5, "lap_p75_us": 0.75}

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def compute_speed_distribution(samples: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute speed quantiles per venue, season and session type, excluding zero and out-of-range speeds."""
    valid_samples = deduplicate_samples(
        samples.filter((col("speed") > 0) & (col("speed") <= MAX_SPEED)), "speed"
    )
    return (
        valid_samples.join(
            filter_scheduled_races(schedule).fillna({"venue": UNKNOWN}), "weekend_id"
        )
        .groupBy("venue", "season_year", "session_code")
        .agg(
            count("*").alias("samples"),
            F.max("speed").alias("top_speed"),
            *_build_quantile_columns("speed", SPEED_QUANTILES),
        )
    )


def compute_lap_time_distribution(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute lap time quantiles of clean race laps per venue and compound, plus an all-compound rollup per venue."""
    clean_laps = deduplicate_laps(
        laps.filter(in_session(RACE) & is_clean_lap()), "lap_time_us", "compound"
    )
    compound_groups = array(
        coalesce(known_compound("compound"), lit(UNKNOWN)), lit(ALL_COMPOUNDS)
    )
    return (
        clean_laps.join(
            filter_scheduled_races(schedule).filter(col("venue").isNotNull()),
            "weekend_id",
        )
        .withColumn("compound", explode(compound_groups))
        .groupBy("venue", "compound")
        .agg(
            count("*").alias("lap_count"),
            F.min("lap_time_us").alias("fastest_us"),
            *_build_quantile_columns("lap_time_us", LAP_QUANTILES),
        )
    )


def _build_quantile_columns(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    values = percentile_approx(
        value_col, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return [values[index].alias(name) for index, name in enumerate(quantiles)]


def circuit_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return telemetry speed percentiles per venue, season and session type."""
    raw = RawTables(spark, data_dir)
    return compute_speed_distribution(raw.car_samples, raw.race_schedule)


def compound_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lap time quartiles per venue and tyre compound."""
    raw = RawTables(spark, data_dir)
    return compute_lap_time_distribution(raw.laps, raw.race_schedule)
