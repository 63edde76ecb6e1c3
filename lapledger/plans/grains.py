"""Build the output rows that extracts publish at the season and race grains.

Rows sourced from documents include ``rejected_for``, a comma-separated list of required columns that
are missing or unparseable. It is empty for valid rows.

Names and codes are not unique, and cleaning alters text, so each output schema is followed by
*passthrough* columns: the additional source columns that staging needs.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lapledger.domain import ROUND_KEY, SEASON_KEY
from lapledger.functions.numbers import plain_decimal, whole_number
from lapledger.functions.racing import (
    NO_FASTEST_LAP,
    NO_QUALIFYING_TIME,
    UNCLASSIFIED,
    cascade_missing_segment_times,
    place,
    format_places_gained,
)
from lapledger.functions.text import blank_to_zero, concat_matching_labels
from lapledger.functions.times import calendar_day, clock_text, without_zone_mark
from lapledger.operators.groups import with_shared_rank
from lapledger.operators.joins import lookup_join
from lapledger.plans.document_checks import REQUIRED_QUALIFYING_FIELDS
from lapledger.plans.load_planning import is_after_watermark
from lapledger.plans.qualifying import SEGMENTS
from lapledger.sources.documents import DOCUMENT_ORDER

_REQUIRED_RACE_COLUMNS = (
    "race_name",
    "track_name",
    "race_date",
    "race_time",
    "country",
    "city",
)
_REQUIRED_INCREMENTAL_ENTRY_COLUMNS = (
    "race_name",
    "race_date",
    "surname",
    "driver_code",
    "position",
    "team_ref",
)
_REQUIRED_INCREMENTAL_QUALIFYING_COLUMNS = (
    *_REQUIRED_INCREMENTAL_ENTRY_COLUMNS,
    "driver_number",
)
_REQUIRED_INCREMENTAL_RESULT_COLUMNS = (
    *_REQUIRED_INCREMENTAL_ENTRY_COLUMNS,
    "track_name",
    "permanent_number",
    "grid",
    "points",
    "status",
)

# Timing feed columns required by ``build_result_rows``.
RESULT_INPUT_COLUMNS = (
    "driver_ref",
    "team_ref",
    "team_name",
    "first_name",
    "last_name",
    "finish_position",
    "grid_position",
    "race_time_us",
    "status_text",
    "points",
)

_LINEAGE_COLUMNS = ("circuit_ref", *DOCUMENT_ORDER)
SEASON_PASSTHROUGH = (*_LINEAGE_COLUMNS, "race_no")
QUALIFYING_PASSTHROUGH = ("driver_ref", "team_ref", *_LINEAGE_COLUMNS, "entry_no")
RESULTS_PASSTHROUGH = ("driver_ref", "team_ref", "finish_position", "status_text")
INCREMENTAL_QUALIFYING_PASSTHROUGH = (
    *(
        "track_name",
        "quali_time",
        "country",
        "city",
        "car_no",
        "forename",
        "driver_nationality",
        "date_of_birth",
    ),
    *("team_name", "team_nationality", "driver_ref", *_LINEAGE_COLUMNS, "entry_no"),
)
INCREMENTAL_RESULTS_PASSTHROUGH = (
    "weekend_id",
    "car_number",
    "driver_ref",
    "forename",
    "team_name",
    "finish_position",
)


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return rows that passed validation, without the ``rejected_for`` column."""
    return df.filter(col("rejected_for") == "").drop("rejected_for")


def filter_rejected_rows(df: DataFrame) -> DataFrame:
    """Return rows that failed validation and should be quarantined."""
    return df.filter(col("rejected_for") != "")


def build_season_rows(races: DataFrame) -> DataFrame:
    """Build calendar rows from the flattened races in results documents, flagging invalid rows."""
    return races.withColumn("race_date", calendar_day("race_date")).select(
        *SEASON_KEY,
        "race_name",
        "track_name",
        "race_round",
        "race_date",
        without_zone_mark("race_time").alias("race_time"),
        "country",
        "city",
        *SEASON_PASSTHROUGH,
        _build_rejection_reason(_REQUIRED_RACE_COLUMNS),
    )


def with_race_ordinal(calendar: DataFrame) -> DataFrame:
    """Number each season's rounds consecutively from 1, with no gaps for rejected or missing rounds."""
    ordinals = with_shared_rank(
        calendar.select(ROUND_KEY).distinct(), SEASON_KEY, "race_round", "race_ordinal"
    )
    output_cols = calendar.drop(*SEASON_PASSTHROUGH).columns
    return calendar.join(ordinals, ROUND_KEY).select(
        *output_cols, "race_ordinal", *SEASON_PASSTHROUGH
    )


def build_qualifying_rows(entries: DataFrame) -> DataFrame:
    """Map flattened qualifying entries to the full load schema, flagging invalid rows."""
    typed_entries = entries.withColumns(
        {
            "race_date": calendar_day("race_date"),
            "date_of_birth": calendar_day("date_of_birth"),
            "position": whole_number("position"),
            "permanent_number": whole_number("permanent_number"),
        }
    )
    return typed_entries.select(
        *SEASON_KEY,
        "race_name",
        "track_name",
        "race_round",
        col("race_date").alias("quali_date"),
        without_zone_mark("race_time").alias("quali_time"),
        "country",
        "city",
        col("position").alias("quali_pos"),
        col("permanent_number").alias("car_no"),
        col("driver_code").alias("driver_id"),
        "forename",
        "surname",
        "driver_nationality",
        "date_of_birth",
        "team_name",
        "team_nationality",
        *(
            coalesce(segment, lit(NO_QUALIFYING_TIME)).alias(f"best_{segment}")
            for segment in SEGMENTS
        ),
        *QUALIFYING_PASSTHROUGH,
        _build_rejection_reason(REQUIRED_QUALIFYING_FIELDS.values()),
    )


def build_result_rows(entries: DataFrame) -> DataFrame:
    """Map race entries from the timing feed to the full load schema."""
    return entries.select(
        "series_id",
        "weekend_id",
        col("driver_number").alias("car_number"),
        blank_to_zero("team_name").alias("team_name"),
        blank_to_zero("first_name").alias("forename"),
        blank_to_zero("last_name").alias("surname"),
        place("finish_position").alias("finish_pos"),
        col("grid_position").alias("start_pos"),
        clock_text("race_time_us").alias("race_time"),
        blank_to_zero("status_text").alias("driver_status_update"),
        col("points").alias("race_points"),
        format_places_gained("grid_position", place("finish_position")).alias(
            "pos_change"
        ),
        "season_year",
        blank_to_zero("event_name").alias("race_name"),
        *RESULTS_PASSTHROUGH,
    )


def new_qualifying_rows(entries: DataFrame) -> DataFrame:
    """Map flattened qualifying entries to the incremental load schema, flagging invalid rows."""
    column_exprs = {
        "race_date": calendar_day("race_date"),
        "date_of_birth": calendar_day("date_of_birth"),
        "quali_time": without_zone_mark("race_time"),
        "car_no": whole_number("permanent_number"),
    }
    return entries.withColumns(column_exprs).select(
        *ROUND_KEY,
        "race_name",
        col("race_date").alias("quali_date"),
        col("surname").alias("driver_name"),
        whole_number("driver_number").alias("driver_no"),
        col("driver_code").alias("driver_identifier"),
        whole_number("position").alias("quali_pos"),
        col("team_ref").alias("team_id"),
        *cascade_missing_segment_times(*SEGMENTS),
        *INCREMENTAL_QUALIFYING_PASSTHROUGH,
        _build_rejection_reason(_REQUIRED_INCREMENTAL_QUALIFYING_COLUMNS),
    )


def build_incremental_result_rows(
    entries: DataFrame, parse_points: Callable[[str], Column] = plain_decimal
) -> DataFrame:
    """Map flattened result entries with a ``weekend_id`` to the incremental load schema, flagging invalid rows."""
    # Documents give every car a numeric position; only ``position_text`` identifies unclassified cars.
    is_unclassified = col("position_text").isNotNull() & place("position_text").isNull()
    column_exprs = {
        "race_date": calendar_day("race_date"),
        "car_number": col("driver_number"),
        "finish_position": when(is_unclassified, UNCLASSIFIED).otherwise(
            col("position")
        ),
    }
    return entries.withColumns(column_exprs).select(
        *ROUND_KEY,
        "race_name",
        "track_name",
        "race_date",
        col("surname").alias("driver_name"),
        whole_number("permanent_number").alias("driver_no"),
        col("driver_code").alias("driver_identifier"),
        col("team_ref").alias("team_id"),
        whole_number("grid").alias("start_pos"),
        whole_number("position").alias("finishing_pos"),
        coalesce("fastest_lap", lit(NO_FASTEST_LAP)).alias("fastest_lap"),
        parse_points("points").alias("points"),
        col("status").alias("race_status"),
        *INCREMENTAL_RESULTS_PASSTHROUGH,
        _build_rejection_reason(_REQUIRED_INCREMENTAL_RESULT_COLUMNS),
    )


def filter_after_watermark(entries: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep entries dated after the watermark, plus those with an unparseable date so they can be rejected later."""
    with_watermarks = lookup_join(
        entries.withColumn("race_day", calendar_day("race_date")),
        watermarks,
        "series_id",
    )
    return with_watermarks.filter(
        col("race_day").isNull() | is_after_watermark("race_day")
    )


def _build_rejection_reason(required_cols: Iterable[str]) -> Column:
    return concat_matching_labels(
        {name: col(name).isNull() for name in required_cols}
    ).alias("rejected_for")
