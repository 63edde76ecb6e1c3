"""Drivers' and constructors' championship standings.

``entrant_column`` identifies a competitor: ``driver_ref`` or ``team_ref``. Points are taken
from the source as is, and entrants tied on points share a rank.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from lapledger.domain import ENTRY_KEY, RACE, SEASON_KEY
from lapledger.functions.numbers import to_decimal_amount, overflow_amount
from lapledger.functions.racing import place, round_points, total_points
from lapledger.functions.text import is_filled
from lapledger.operators.groups import with_shared_rank
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import in_session, race_entries
from lapledger.sources.tables import RawTables


def championship(entries: DataFrame, entrant_column: str) -> DataFrame:
    """Compute race count, wins, points and standing per entrant and season."""
    totals = (
        entries.filter(is_filled(entrant_column))
        .groupBy(*SEASON_KEY, entrant_column)
        .agg(
            count_distinct("weekend_id").alias("races"),
            count_if(place("finish_position") == 1).alias("wins"),
            total_points("points").alias("points"),
        )
    )
    return _with_standing(totals, SEASON_KEY, "points")


def build_points_table(entries: DataFrame, entrant_column: str) -> DataFrame:
    """Build the championship summary maintained by loads: entry count, points and standing."""
    totals = (
        entries.filter(is_filled(entrant_column))
        .groupBy(*SEASON_KEY, entrant_column)
        .agg(count("*").alias("entries"), total_points("points").alias("points"))
    )
    return _with_standing(totals, SEASON_KEY, "points")


def compute_standings_by_race(entries: DataFrame, entrant_column: str) -> DataFrame:
    """Compute cumulative championship standings after each race date.

    Every entrant in a season gets a row for each of its race dates, whether or not they raced.
    """
    scores = (
        entries.filter(is_filled(entrant_column) & col("event_date").isNotNull())
        .groupBy(*SEASON_KEY, col("event_date").alias("race_date"), entrant_column)
        .agg(
            F.sum(to_decimal_amount("points")).alias("scored"),
            F.sum(overflow_amount("points")).alias("excess"),
        )
    )
    entrants = scores.select(*SEASON_KEY, entrant_column).distinct()
    race_dates = scores.select(*SEASON_KEY, "race_date").distinct()
    points = zeroifnull("scored")
    overflow = zeroifnull("excess")
    entrant_window = Window.partitionBy(*SEASON_KEY, entrant_column).orderBy(
        "race_date"
    )
    cumulative_points = round_points(F.sum(points).over(entrant_window)) + F.sum(
        overflow
    ).over(entrant_window)
    totals = (
        entrants.join(race_dates, SEASON_KEY)
        .join(scores, [*SEASON_KEY, "race_date", entrant_column], "left")
        .withColumns(
            {
                "points": round_points(points) + overflow,
                "cumulative_points": cumulative_points,
            }
        )
        .drop("scored", "excess")
    )
    return _with_standing(totals, [*SEASON_KEY, "race_date"], "cumulative_points")


def compute_revision_impact(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return drivers whose points or standing differ between the first and latest fetched results."""
    outcome = struct("driver_ref", "points")
    result_versions = (
        results.filter(in_session(RACE))
        .groupBy(ENTRY_KEY)
        .agg(
            min_by(outcome, "fetched_at").alias("provisional"),
            max_by(outcome, "fetched_at").alias("final"),
        )
        .join(filter_scheduled_races(schedule), "weekend_id")
    )
    provisional, final = (
        build_points_table(
            result_versions.select(*SEASON_KEY, f"{version}.*"), "driver_ref"
        ).select(*SEASON_KEY, "driver_ref", struct("points", "standing").alias(version))
        for version in ("provisional", "final")
    )
    return (
        provisional.join(final, [*SEASON_KEY, "driver_ref"], "full")
        .filter(~col("provisional").eqNullSafe(col("final")))
        .select(
            *SEASON_KEY,
            "driver_ref",
            col("provisional.points").alias("provisional_points"),
            col("provisional.standing").alias("provisional_standing"),
            "final.*",
        )
    )


def _with_standing(
    totals: DataFrame, group_key: Sequence[str], points_column: str
) -> DataFrame:
    return with_shared_rank(
        totals, group_key, points_column, "standing", highest_first=True
    )


def driver_championship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver standings for each series and season."""
    raw = RawTables(spark, data_dir)
    entries = race_entries(
        raw.session_results,
        raw.race_schedule,
        "driver_ref",
        "finish_position",
        "points",
    )
    return championship(entries, "driver_ref")


def constructor_championship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constructor standings for each series and season."""
    raw = RawTables(spark, data_dir)
    entries = race_entries(
        raw.session_results, raw.race_schedule, "team_ref", "finish_position", "points"
    )
    return championship(entries, "team_ref")


def revision_standings_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of penalties and corrections on the driver standings."""
    raw = RawTables(spark, data_dir)
    return compute_revision_impact(raw.session_results, raw.race_schedule)
