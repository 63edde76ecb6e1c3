"""Declared schemas of the raw tables. Columns ending in ``_us`` are in microseconds."""

from collections.abc import Sequence

from lapledger.domain import (
    CAR_KEY,
    ENTRY_KEY,
    LAP_KEY,
    ROUND_KEY,
    SEASON_KEY,
    SESSION_KEY,
)

_DOCUMENT_SCHEMA = """
    doc_id bigint, series_id bigint, season_year int, race_round int,
    fetched_at timestamp_ntz, http_status int, body string
"""

RAW_SCHEMAS = {
    "race_schedule": """
        weekend_id bigint, series_id bigint, season_year int, race_round int,
        event_name string, event_date date, country string, venue string, event_format string
    """,
    "result_docs": _DOCUMENT_SCHEMA,
    "qualifying_docs": _DOCUMENT_SCHEMA,
    "session_results": """
        weekend_id bigint, session_code string, driver_number string,
        broadcast_name string, driver_code string, driver_ref string,
        team_name string, team_color string, team_ref string,
        first_name string, last_name string, full_name string, headshot_url string, country_code string,
        finish_position string, classified_position string, grid_position double,
        q1_us bigint, q2_us bigint, q3_us bigint, race_time_us bigint,
        status_text string, points double, fetched_at timestamp_ntz
    """,
    "driver_cards": """
        series_id bigint, season_year int, driver_number string,
        field_name string, field_value string, fetched_at timestamp_ntz
    """,
    "laps": """
        weekend_id bigint, session_code string, driver_number string, lap_number int,
        driver_code string, team_name string, lap_time_us bigint, lap_start_us bigint, lap_end_us bigint,
        sector1_us bigint, sector2_us bigint, sector3_us bigint,
        sector1_end_us bigint, sector2_end_us bigint, sector3_end_us bigint,
        pit_out_us bigint, pit_in_us bigint, stint int, compound string, tyre_life int, fresh_tyre boolean,
        is_personal_best boolean, is_accurate boolean, track_status string,
        speed_i1 double, speed_i2 double, speed_fl double, speed_st double,
        lap_started_at timestamp_ntz, fetched_at timestamp_ntz
    """,
    "weather_samples": """
        weekend_id bigint, session_code string, session_time_us bigint,
        air_temp double, humidity double, pressure double, rainfall boolean, track_temp double,
        wind_direction int, wind_speed double, fetched_at timestamp_ntz
    """,
    "car_samples": """
        weekend_id bigint, session_code string, driver_number string,
        session_time_us bigint, sampled_at timestamp_ntz,
        rpm double, speed double, n_gear int, throttle double, brake boolean, drs int,
        distance_m double, relative_distance double, pos_x double, pos_y double, pos_z double,
        track_state string, driver_ahead string, gap_ahead_m double,
        sample_source string, fetched_at timestamp_ntz
    """,
    "load_history": "series_id bigint, line_no int, line_text string, extract_date date",
    "stored_results": """
        weekend_id bigint, driver_number string, driver_ref string, team_ref string,
        finish_position string, grid_position double, status_text string, points double, extract_date date
    """,
    "staged_files": """
        file_id bigint, series_id bigint, folder string, file_name string,
        written_at timestamp_ntz, file_text string
    """,
}

# Key columns, which the sources always populate.
RAW_KEYS = {
    "race_schedule": ["weekend_id", *ROUND_KEY],
    "result_docs": ROUND_KEY,
    "qualifying_docs": ROUND_KEY,
    "session_results": CAR_KEY,
    "driver_cards": [*SEASON_KEY, "driver_number"],
    "laps": LAP_KEY,
    "weather_samples": [*SESSION_KEY, "session_time_us"],
    "car_samples": CAR_KEY,
    "load_history": ["series_id"],
    "stored_results": ENTRY_KEY,
    "staged_files": ["file_id"],
}


def get_raw_column_ddl(table_name: str, column_names: Sequence[str]) -> str:
    """Return the DDL for the given columns of a raw table, for reuse in downstream schemas."""
    column_types = dict(column.split() for column in RAW_SCHEMAS[table_name].split(","))
    return ", ".join(f"{name} {column_types[name]}" for name in column_names)
