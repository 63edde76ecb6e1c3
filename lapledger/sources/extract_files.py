"""Schemas and readers for loading dated CSV extract files into staging."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, struct, to_json, when
from pyspark.sql.types import StringType, StructField, StructType

# Rejection reasons.
MALFORMED = "malformed"
MISSING_KEY = "missing_key"

_CORRUPT_RECORD_COLUMN = "_unread_record"
# Fields may contain line breaks. Column pruning is disabled so that records with too few fields are detected.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "columnPruning": "false",
}


@dataclass(frozen=True)
class ExtractTable:
    """Staging schema for one extract type, shared by its full and incremental files.

    ``key`` maps each upsert key column to its SQL expression. ``aliases`` maps headers used only by
    incremental files to their staging column names.
    """

    name: str
    schema: str
    key: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Conform full or incremental rows to the staging columns, filling missing columns with null."""
        renamed_df = df.withColumnsRenamed(dict(self.aliases))
        schema = StructType.fromDDL(self.schema)
        missing_columns = {
            name: lit(None).cast(schema[name].dataType)
            for name in {*schema.names} - {*renamed_df.columns}
        }
        return renamed_df.withColumns(missing_columns).select(
            *schema.names, *extra_columns
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a CSV file, or a directory of part files with the same header, matching columns by name.

        ``rejected_for`` is null for valid records. For rejected records, ``record`` holds the row as text.
        """
        # Use a nullValue that never occurs in the data, so Spark reads only unquoted empty fields as null.
        options = _CSV_DIALECT | {
            "nullValue": uuid.uuid4().hex,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }
        column_types = {
            column.name: column.dataType for column in StructType.fromDDL(self.schema)
        }
        header = [
            *(spark.read.options(**options).csv(path).columns or column_types),
            _CORRUPT_RECORD_COLUMN,
        ]
        header_types = (
            column_types.get(self.aliases.get(name, name), StringType())
            for name in header
        )
        file_schema = StructType(list(map(StructField, header, header_types)))
        records_df = self.conform(
            spark.read.schema(file_schema)
            .options(**options, enforceSchema=False)
            .csv(path),
            _CORRUPT_RECORD_COLUMN,
        )
        keyed_df = records_df.withColumns(
            {name: expr(sql) for name, sql in self.key.items()}
        )
        has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in self.key))
        rejection_reason = when(isnotnull(_CORRUPT_RECORD_COLUMN), MALFORMED).when(
            has_null_key, MISSING_KEY
        )
        record_text = when(
            rejection_reason.isNotNull(),
            coalesce(_CORRUPT_RECORD_COLUMN, to_json(struct(*column_types))),
        )
        return keyed_df.withColumns(
            {"rejected_for": rejection_reason, "record": record_text}
        ).drop(_CORRUPT_RECORD_COLUMN)


# Files from other tools have no IDs or sample times, so their races are keyed by name and whole laps are replaced.
_ROUND_KEY = {
    "series_id": "coalesce(series_id, 0)",
    "season_year": "season_year",
    "race_round": "race_round",
}
_RACE_KEY = {
    "race_ref": "coalesce(string(weekend_id), season_year || ' ' || race_name)"
}
_SAMPLE_KEY = _RACE_KEY | {
    "car_no": "car_no",
    "lap_no": "lap_no",
    "sample_ref": "coalesce(session_time_us, 0)",
}

_ROUND_DDL = "series_id bigint, season_year int, race_round int, race_name string, track_name string"
_DOCUMENT_DDL = "country string, city string, circuit_ref string, fetched_at timestamp_ntz, doc_id bigint"
_SAMPLE_DDL = """weekend_id bigint, season_year int, race_name string, car_no string, lap_no int, session_time_us bigint,
    lap_time string, s1_time string, s2_time string, s3_time string, compound string, tyre_life int, race_stint int,
    team_name string, driver_identifier string, is_accurate boolean, humidity double, track_temp double,
    revs_per_min double, car_speed double, gear_no int, throttle_pressure double"""

SEASON_EXTRACT = ExtractTable(
    "Season",
    f"{_ROUND_DDL}, race_date date, race_time string, race_ordinal int, {_DOCUMENT_DDL}, race_no int",
    _ROUND_KEY,
)
QUALIFYING_EXTRACT = ExtractTable(
    "Qualifying",
    f"""{_ROUND_DDL}, quali_date date, quali_time string, quali_pos int, car_no int, driver_id string, forename string,
    surname string, driver_nationality string, date_of_birth date, team_name string, team_nationality string,
    best_q1 string, best_q2 string, best_q3 string, driver_ref string, team_ref string, {_DOCUMENT_DDL}, entry_no int""",
    _ROUND_KEY,
    {"driver_name": "surname", "driver_identifier": "driver_id", "team_id": "team_ref"}
    | {f"q{segment}_time": f"best_q{segment}" for segment in (1, 2, 3)},
)
RESULTS_EXTRACT = ExtractTable(
    "Results",
    f"""{_ROUND_DDL}, weekend_id bigint, car_number string, driver_no int,
    driver_ref string, forename string, surname string,
    team_ref string, team_name string, start_pos double, finish_pos int, finish_position string, pos_change string,
    race_time string, fastest_lap string, driver_status_update string, race_points double""",
    _RACE_KEY | {"car_number": "coalesce(car_number, string(driver_no))"},
    {
        "driver_name": "surname",
        "team_id": "team_ref",
        "finishing_pos": "finish_pos",
        "points": "race_points",
        "race_status": "driver_status_update",
    },
)
QUALIFYING_TELEMETRY_EXTRACT = ExtractTable(
    "QualifyingTelem",
    f"{_SAMPLE_DDL}, pole_lap string, fresh_set boolean, driver_name string, occur_of_rain_quali boolean",
    _SAMPLE_KEY,
    {"IsAccurate": "is_accurate"},
)
RACE_TELEMETRY_EXTRACT = ExtractTable(
    "RaceTelem",
    f"""{_SAMPLE_DDL}, time_out string, time_in string, pit_duration string, is_personal_best boolean,
    fastest_lap string, occur_of_rain_race boolean""",
    _SAMPLE_KEY,
    {"IsAccurate": "is_accurate", "IsPersonalBest": "is_personal_best"},
)
TELEMETRY_EXTRACTS = (QUALIFYING_TELEMETRY_EXTRACT, RACE_TELEMETRY_EXTRACT)
EXTRACT_TABLES = (
    SEASON_EXTRACT,
    QUALIFYING_EXTRACT,
    RESULTS_EXTRACT,
    *TELEMETRY_EXTRACTS,
)
