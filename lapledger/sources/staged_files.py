"""Parse staged CSV files into typed records, using the schema of the table each file is named after."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lit,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lapledger.functions.columns import with_pushdown_barrier
from lapledger.functions.csv_fields import split_fields, try_cast_text, unquote
from lapledger.functions.text import empty_to_null
from lapledger.sources.landing import extract_block_records, summarise_file_blocks

# Deduplication order: the last record for each key takes precedence.
RECORD_ORDER = ["extract_date", "written_at", "file_id", "record_no"]

# Rejection reasons.
FIELD_COUNT = "field_count"
MISSING_KEY = "missing_key"

_RECORD_LOCATION_DDL = """series_id bigint, folder string, file_id bigint, written_at timestamp_ntz,
    table_name string, extract_date date, record_no bigint"""
REJECTED_RECORD_SCHEMA = f"{_RECORD_LOCATION_DDL}, rejected_for string, record string"

_FILE_COLUMNS = [
    "series_id",
    "folder",
    "file_id",
    "written_at",
    "table_name",
    "extract_date",
]


@dataclass(frozen=True)
class StagedTable:
    """Schema and key columns for one table's staged files."""

    name: str
    schema: str
    key: tuple[str, ...] = ()

    @property
    def fields(self) -> StructType:
        """The declared columns with their types."""
        return StructType.fromDDL(self.schema)

    @property
    def record_schema(self) -> str:
        """The DDL schema of a valid record: lineage columns followed by data columns."""
        return f"{_RECORD_LOCATION_DDL}, {self.schema}, season_text string"


# The five staged file types. Column names match the CSV headers.
SEASON_FILES = StagedTable(
    "Season",
    """season_year int, race_name string, track_name string, race_round int, race_date date,
    race_time string, country string, city string""",
)
QUALIFYING_FILES = StagedTable(
    "Qualifying",
    """season_year int, race_name string, track_name string, race_round int, quali_date date,
    quali_time string, country string, city string, quali_pos int, car_no string, driver_id string,
    forename string, surname string, driver_nationality string, date_of_birth date, team_name string,
    team_nationality string, best_q1 string, best_q2 string, best_q3 string""",
    key=("season_year", "race_round", "car_no"),
)
RESULT_FILES = StagedTable(
    "Results",
    """season_year int, race_name string, car_number string, team_name string, forename string,
    surname string, finish_pos string, start_pos double, race_time string, driver_status_update string,
    race_points double, pos_change string""",
    key=("season_year", "race_name", "car_number"),
)
QUALIFYING_TELEMETRY_FILES = StagedTable(
    "QualifyingTelem",
    """car_no string, lap_time string, lap_no int, s1_time string, s2_time string, s3_time string,
    compound string, tyre_life int, race_stint int, team_name string, driver_identifier string,
    IsAccurate boolean, season_year int, race_name string, pole_lap string, humidity double,
    occur_of_rain_quali boolean, track_temp double, revs_per_min double, car_speed double, gear_no int,
    throttle_pressure double""",
)
RACE_TELEMETRY_FILES = StagedTable(
    "RaceTelem",
    """car_no string, lap_time string, lap_no int, time_out string, time_in string, s1_time string,
    s2_time string, s3_time string, IsPersonalBest boolean, compound string, tyre_life int, race_stint int,
    team_name string, driver_identifier string, IsAccurate boolean, season_year int, race_name string,
    fastest_lap string, pit_duration string, humidity double, occur_of_rain_race boolean,
    track_temp double, revs_per_min double, car_speed double, gear_no int, throttle_pressure double""",
)
STAGED_TABLES = (
    SEASON_FILES,
    QUALIFYING_FILES,
    RESULT_FILES,
    QUALIFYING_TELEMETRY_FILES,
    RACE_TELEMETRY_FILES,
)


def build_path_prefilter(table: StagedTable) -> Column:
    """Build a cheap ``path`` predicate that prunes other tables' files before they are opened."""
    return col("path").contains(f"{table.name}-")


def read_records(
    lines_df: DataFrame,
    table: StagedTable,
    *,
    need_key: bool,
    files: DataFrame | None = None,
) -> DataFrame:
    """Parse a table's files, optionally limited to ``files``, into typed records, matching columns by header name.

    ``rejected_for`` is ``field_count``, ``missing_key`` (only with ``need_key``), or empty for valid records.
    ``record`` holds the raw text of rejected records, and ``season_text`` holds every record's uncast season.
    """
    schema = table.fields
    lines_df = lines_df.filter(build_path_prefilter(table))
    blocks_df = summarise_file_blocks(lines_df).filter(col("table_name") == table.name)
    if files is not None:
        blocks_df = blocks_df.join(files, "file_id", "left_semi")
    records_df = _split_into_fields(lines_df, blocks_df, schema.names)
    raw_values = {name: get("cells", index) for index, name in enumerate(schema.names)}
    typed_values = {
        field.name: try_cast_text(raw_values[field.name], field.dataType)
        for field in schema
    }
    typed_df = records_df.withColumns(
        typed_values | {"season_text": raw_values["season_year"]}
    )
    rejection_reason = when(~col("fits_header"), FIELD_COUNT)
    for name in table.key if need_key else ():
        rejection_reason = rejection_reason.when(col(name).isNull(), MISSING_KEY)
    validated_df = typed_df.withColumn(
        "rejected_for", rejection_reason.otherwise("")
    ).drop("fits_header", "cells")
    return validated_df.withColumn(
        "record", when(col("rejected_for") != "", col("record"))
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records_df.filter(col("rejected_for") == "").drop("rejected_for", "record")


def filter_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return rejected records as raw text, with their source location and rejection reason."""
    return records_df.filter(col("rejected_for") != "").select(
        *_FILE_COLUMNS, "record_no", "rejected_for", "record"
    )


def _split_into_fields(
    lines_df: DataFrame, blocks_df: DataFrame, column_names: list[str]
) -> DataFrame:
    """Split each record into a ``cells`` array holding the text of the given columns, with empty values as null."""
    positions = transform(
        split(lit(",".join(column_names)), ","),
        lambda name: array_position("header", name) - 1,
    )
    block_headers_df = (
        blocks_df.withColumn("header", transform(split_fields(col("header")), unquote))
        .withColumn("places", positions.cast("array<int>"))
        .withColumn("width", array_size("header"))
    )
    raw_values = transform(
        "places", lambda position: empty_to_null(unquote(get("fields", position)))
    )
    field_count_matches = array_size("fields") == col("width")
    return (
        extract_block_records(lines_df, block_headers_df)
        .withColumn("fields", with_pushdown_barrier(split_fields(col("record"))))
        .withColumn("cells", with_pushdown_barrier(raw_values))
        .select(
            *_FILE_COLUMNS,
            "record_no",
            "record",
            field_count_matches.alias("fits_header"),
            "cells",
        )
    )
