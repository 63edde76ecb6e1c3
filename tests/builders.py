"""Builders for small raw test tables. All people, teams and races are fictional; omitted columns are null."""

import itertools
import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.sources.schemas import RAW_SCHEMAS

SECOND_US = 1_000_000
FETCHED_AT = datetime(2023, 12, 1)

_ids = itertools.count(1)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a JVM-backed DataFrame from tuples, so that using it starts no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Inject a task failure that is raised when the DataFrame is evaluated."""
    return df.repartition(2).where(
        assert_true(spark_partition_id() < 0, "planned failure").isNull()
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True)
    for name, schema in RAW_SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def weekend(race_round: int, series_id: int = 1, **more) -> dict:
    """Build a 2023 weekend row. Round n is on the first day of month n and has id ``100 * series_id + n``."""
    return {
        "weekend_id": series_id * 100 + race_round,
        "series_id": series_id,
        "season_year": 2023,
        "race_round": race_round,
        "event_name": f"Race {race_round}",
        "event_date": date(2023, max(race_round, 1), 1),
    } | more


def car(weekend_id: int, number: str, session_code: str = "R", **more) -> dict:
    key = {
        "weekend_id": weekend_id,
        "session_code": session_code,
        "driver_number": number,
    }
    return key | {"fetched_at": FETCHED_AT} | more


def result(
    weekend_id: int, number: str, place: int | str, points: float = 0.0, **more
) -> dict:
    """Build a race result row for driver ``d<number>``, also usable as a stored result."""
    outcome = {
        "finish_position": str(place),
        "grid_position": 5.0,
        "status_text": "Finished",
        "points": points,
    }
    refs = {"driver_ref": f"d{number}", "team_ref": "red"}
    return (
        car(weekend_id, number, **outcome, **refs, extract_date=date(2023, 1, 15))
        | more
    )


def lap(weekend_id: int, number: str, lap_number: int, **more) -> dict:
    """Build a lap row. Lap n runs from ``100 * (n - 1)`` to ``100 * n`` seconds."""
    bounds = {
        "lap_start_us": (lap_number - 1) * 100 * SECOND_US,
        "lap_end_us": lap_number * 100 * SECOND_US,
    }
    return (
        car(
            weekend_id,
            number,
            lap_number=lap_number,
            lap_time_us=100 * SECOND_US,
            is_accurate=True,
            **bounds,
        )
        | more
    )


def make_reading(weekend_id: int, number: str, second: int, **more) -> dict:
    """Build a car sample row, also usable as a weather report."""
    return (
        car(
            weekend_id,
            number,
            session_time_us=second * SECOND_US,
            sampled_at=FETCHED_AT,
        )
        | more
    )


def make_history_line(
    series_id: int, line_no: int, text: str, extract_date: date | None
) -> dict:
    return {
        "series_id": series_id,
        "line_no": line_no,
        "line_text": text,
        "extract_date": extract_date,
    }


def entry(number: str, place: int = 1, team: str = "red", **more) -> dict:
    """Build a complete document entry consistent with ``result``."""
    driver = {
        "driverId": f"d{number}",
        "permanentNumber": number,
        "code": f"D{number}",
        "nationality": "Nowhere",
    }
    return {
        "number": number,
        "position": str(place),
        "grid": "5",
        "points": "0",
        "status": "Finished",
        "Driver": driver
        | {
            "givenName": "Alex",
            "familyName": f"Number {number}",
            "dateOfBirth": "1999-09-09",
        },
        "Constructor": {
            "constructorId": team,
            "name": team.title(),
            "nationality": "Nowhere",
        },
    } | more


def make_document(
    race_round: int,
    entries: list[dict],
    series_id: int = 1,
    race: dict | None = None,
    **more,
) -> dict:
    """Build a document for the round's ``weekend`` that parses as both race results and qualifying results."""
    circuit = {
        "circuitId": "ring",
        "circuitName": "The Ring",
        "Location": {"locality": "Town", "country": "Land"},
    }
    schedule = {"date": f"2023-{race_round:02}-01", "time": "14:00:00Z"}
    entry_lists = {"Results": entries, "QualifyingResults": entries}
    races = [
        {"raceName": f"Race {race_round}", "Circuit": circuit}
        | schedule
        | entry_lists
        | (race or {})
    ]
    request = {
        "series_id": series_id,
        "season_year": 2023,
        "race_round": race_round,
        "fetched_at": FETCHED_AT,
    }
    body = json.dumps({"MRData": {"RaceTable": {"Races": races}}})
    return request | {"doc_id": next(_ids), "http_status": 200, "body": body} | more


def make_staged_file(
    load_type: str, file_name: str, text: str, series_id: int = 1
) -> dict:
    location = {
        "series_id": series_id,
        "folder": f"{load_type}Processed",
        "file_name": file_name,
    }
    return location | {
        "file_id": next(_ids),
        "written_at": FETCHED_AT,
        "file_text": text,
    }
