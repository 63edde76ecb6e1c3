"""Driver and team history: entry cards, team spells, season reports and career statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    trim,
    try_divide,
    when,
)

from lapledger.domain import CAR_KEY, SEASON_KEY
from lapledger.functions.numbers import finite, positive
from lapledger.functions.racing import PODIUM_PLACES, UNCLASSIFIED, place, total_points
from lapledger.functions.text import (
    blank_to_null,
    is_blank,
    is_filled,
    concat_matching_labels,
)
from lapledger.operators.cleaning import fill_blanks_with_zero
from lapledger.plans.feeds import get_latest_results, race_entries
from lapledger.sources.tables import RawTables

# Maps output column names to entry card field names.
CARD_FIELDS = {
    "driver_ref": "DriverId",
    "driver_identifier": "Abbreviation",
    "forename": "FirstName",
    "surname": "LastName",
    "driver_name": "FullName",
    "team_ref": "TeamId",
    "team_name": "TeamName",
}


def pivot_cards(cards: DataFrame) -> DataFrame:
    """Pivot entry cards to one row per car and season, using each field's latest value even if it is null."""
    latest_values = (
        max_by(
            "field_value", when(col("field_name") == field, col("fetched_at"))
        ).alias(name)
        for name, field in CARD_FIELDS.items()
    )
    return cards.groupBy(*SEASON_KEY, "driver_number").agg(*latest_values)


def resolve_car_entrants(
    results: DataFrame, laps: DataFrame, cards: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Resolve the driver and team for each car in each session.

    The car's latest result takes precedence. Null or blank values fall back to the season's entry card for
    that car number, and ``from_card`` lists the columns filled this way.
    """
    entrant_cols = ("driver_ref", "driver_name", "team_ref")
    card_lookup = pivot_cards(cards).select(
        *SEASON_KEY, "driver_number", struct(*entrant_cols).alias("card")
    )
    result_values = {name: blank_to_null(name) for name in entrant_cols}
    card_values = {name: blank_to_null(f"card.{name}") for name in entrant_cols}
    from_card = concat_matching_labels(
        {
            name: result_values[name].isNull() & card_values[name].isNotNull()
            for name in entrant_cols
        }
    )
    return (
        get_latest_results(
            results.withColumnRenamed("full_name", "driver_name"), *entrant_cols
        )
        .join(laps.select(CAR_KEY).distinct(), CAR_KEY, "full")
        .join(schedule, "weekend_id", "left")
        .join(card_lookup, [*SEASON_KEY, "driver_number"], "left")
        .select(
            *CAR_KEY,
            *(
                coalesce(result_values[name], card_values[name]).alias(name)
                for name in entrant_cols
            ),
            from_card.alias("from_card"),
        )
    )


def compute_team_spells(entries: DataFrame) -> DataFrame:
    """Compute each driver's continuous spells with a team in a series. Only a team change ends a spell.

    Races are merged into spells within each season first, so no task has to sort a whole career's races.
    """
    career_key = ["series_id", "driver_ref"]
    race_sort_key = struct("season_year", "race_round", "weekend_id", "driver_number")
    valid_entries = entries.filter(is_filled("driver_ref") & is_filled("team_ref"))
    single_race_spells = valid_entries.withColumns(
        {"first": race_sort_key, "last": race_sort_key, "entries": lit(1)}
    )
    spells = _merge_adjacent_spells(
        _merge_adjacent_spells(single_race_spells, [*career_key, "season_year"]),
        career_key,
    )
    return spells.select(
        *career_key,
        "spell_no",
        "team_ref",
        col("first.season_year").alias("from_season"),
        col("first.race_round").alias("from_round"),
        col("last.season_year").alias("to_season"),
        col("last.race_round").alias("to_round"),
        "entries",
        lead("spell_no")
        .over(Window.partitionBy(career_key).orderBy("spell_no"))
        .isNull()
        .alias("is_latest"),
    )


def _merge_adjacent_spells(spells: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge consecutive spells with the same team and number the merged spells from 1."""
    window = Window.partitionBy(partition_cols).orderBy("first")
    return (
        spells.withColumn(
            "moved", ~col("team_ref").eqNullSafe(lag("team_ref").over(window))
        )
        .withColumn("spell_no", count_if("moved").over(window).cast("int"))
        .groupBy(*partition_cols, "spell_no", "team_ref")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("entries").alias("entries"),
        )
    )


def summarise_teams(entries: DataFrame) -> DataFrame:
    """Summarise each team's season: positions gained (excluding pit-lane starts), retirements and their top cause."""
    is_retired = trim("finish_position") == UNCLASSIFIED
    positions_gained = positive(finite("grid_position")) - place("finish_position")
    stats_by_cause = (
        entries.filter(is_filled("team_ref"))
        .groupBy(
            *SEASON_KEY,
            "team_ref",
            when(is_retired & ~is_blank("status_text"), col("status_text")).alias(
                "cause"
            ),
        )
        .agg(
            count("*").alias("entries"),
            count(place("finish_position")).alias("classified"),
            F.sum(positions_gained).alias("gained"),
            count(positions_gained).alias("comparable"),
            count_if(is_retired).alias("retirements"),
        )
    )
    cause_sort_key = when(
        col("cause").isNotNull(), struct(-col("retirements"), "cause")
    )
    return stats_by_cause.groupBy(*SEASON_KEY, "team_ref").agg(
        F.sum("entries").alias("entries"),
        F.sum("classified").alias("classified"),
        try_divide(F.sum("gained"), F.sum("comparable")).alias("mean_pos_change"),
        F.sum("retirements").alias("retirements"),
        min_by("cause", cause_sort_key).alias("top_cause"),
    )


def summarise_careers(entries: DataFrame) -> DataFrame:
    """Aggregate each driver's career totals across all series and seasons."""
    return (
        entries.filter(is_filled("driver_ref"))
        .withColumn("place", place("finish_position"))
        .groupBy("driver_ref")
        .agg(
            count("*").alias("entries"),
            count_if(col("place") == 1).alias("wins"),
            count_if(col("place").between(1, PODIUM_PLACES)).alias("podiums"),
            F.min("place").alias("best_place"),
            total_points("points").alias("points"),
            count_distinct("series_id").alias("series_count"),
            F.min("event_date").alias("first_race"),
            F.max("event_date").alias("last_race"),
        )
    )


def driver_card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key-value entry cards pivoted to one row per car and season."""
    return fill_blanks_with_zero(
        pivot_cards(RawTables(spark, data_dir).driver_cards),
        except_in=["driver_number"],
    )


def session_entry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's cars with their driver and team, filling missing values from the entry cards."""
    raw = RawTables(spark, data_dir)
    return resolve_car_entrants(
        raw.session_results, raw.laps, raw.driver_cards, raw.race_schedule
    )


def driver_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's team spells with their first and last rounds."""
    raw = RawTables(spark, data_dir)
    return compute_team_spells(
        race_entries(raw.session_results, raw.race_schedule, "driver_ref", "team_ref")
    )


def team_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race performance and reliability metrics per team and season."""
    raw = RawTables(spark, data_dir)
    columns = ("team_ref", "finish_position", "grid_position", "status_text")
    return summarise_teams(
        race_entries(raw.session_results, raw.race_schedule, *columns)
    )
