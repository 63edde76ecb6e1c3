"""Tests for extract staging. The malformed records and unrecognized files are synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from lapledger.domain import RACE, LoadType, Seasons
from lapledger.jobs.extract_staging import ExtractStaging
from lapledger.jobs.extracts import extract_all
from lapledger.jobs.telemetry import TelemetryJob
from lapledger.operators.keys import IntegrityError
from lapledger.sinks.loads import Load
from tests.builders import make_document, entry, lap, make_reading, result, weekend
from tests.compare import assert_rows

JANUARY = date(2023, 1, 15)
MARCH = date(2023, 3, 15)
HEADER = "season_year,race_name,car_number,race_points\n"


def write_files(load, contents_by_name):
    for name, text in contents_by_name.items():
        Path(load.csv_dir, name).parent.mkdir(parents=True, exist_ok=True)
        Path(load.csv_dir, name).write_bytes(text.encode())


def test_full_and_incremental_extracts_load_into_same_tables(spark, make_raw, output):
    documents = [make_document(n, [entry("1", points="18")]) for n in (1, 2)]
    multiline_name = 'Two\r\nlines, "quoted"\r'
    raw = make_raw(
        race_schedule=[weekend(1, event_name=multiline_name), weekend(2)],
        session_results=[result(101, "1", 1, 25.0), result(102, "1", 1, 25.0)],
        result_docs=documents,
        qualifying_docs=documents,
        laps=[lap(101, "", 1)],
        weather_samples=[make_reading(101, "", 0)],
        car_samples=[
            make_reading(101, "", second, speed=speed)
            for second, speed in enumerate([100.0, float("nan"), None])
        ],
    )
    staging = ExtractStaging(spark, f"{output}/staging")
    full = Load(LoadType.FULL, JANUARY, output)
    incremental = Load(LoadType.INCREMENTAL, MARCH, output)
    extract_all(raw, full)
    TelemetryJob(raw, full, Seasons(2023, 2023)).extract(RACE)
    expected_counts = {"Season": 2, "Qualifying": 2, "Results": 2, "RaceTelem": 3}
    assert_rows(
        staging.stage(full),
        [
            (full.csv_name(name), "loaded", n, n, 0)
            for name, n in expected_counts.items()
        ],
    )
    assert_rows(
        staging.tables["RaceTelem"].read().select("race_name", "car_no").distinct(),
        [(multiline_name, "")],
    )

    extract_all(raw, incremental)
    for _ in range(2):
        staging.stage(incremental)
    results_df = (
        staging.tables["Results"]
        .read()
        .select("weekend_id", "race_points", "load.load_type")
    )
    assert_rows(results_df, [(101, 25.0, "Full"), (102, 18.0, "Incremental")])
    qualifying_df = (
        staging.tables["Qualifying"]
        .read()
        .select("race_round", "surname", "team_ref", "load.load_type")
    )
    assert_rows(
        qualifying_df,
        [(1, "Number 1", "red", "Full"), (2, "Number 1", "red", "Incremental")],
    )


def test_loads_plain_files_by_header_and_reports_unrecognized_files(spark, output):
    staging = ExtractStaging(spark, f"{output}/staging")
    full = Load(LoadType.FULL, JANUARY, output)
    incremental = Load(LoadType.INCREMENTAL, MARCH, output)
    unrecognized_files = [".DS_Store", "Results-2020-01-01.csv", "Tyres-2023-01-15.csv"]
    records = (
        "2016,A,1,1\n2016,A,2,2\n\n2016,A\n2016,A,3,3,3\n2016,A,4,many\n2016,A,,5\n"
    )
    write_files(
        full, {full.csv_name("Results"): HEADER + records, full.csv_name("Season"): ""}
    )
    write_files(full, dict.fromkeys(unrecognized_files, "x"))
    assert_rows(
        staging.stage(full),
        [
            (full.csv_name("Results"), "loaded", 6, 2, 4),
            (full.csv_name("Season"), "loaded", 0, 0, 0),
        ]
        + [(name, "stray", None, None, None) for name in unrecognized_files],
    )
    malformed_df = spark.read.parquet(f"{staging.quarantine_dir(full)}/Results").filter(
        "rejected_for = 'malformed'"
    )
    assert_rows(
        malformed_df.selectExpr("btrim(record, '\\n')"),
        [("2016,A",), ("2016,A,3,3,3",), ("2016,A,4,many",)],
    )

    reordered_csv = 'race_points,"notes, extra",car_number,race_name,season_year\r\n20,x,2,A,2016\r\n'
    write_files(incremental, {incremental.csv_name("Results"): reordered_csv})
    staging.stage(incremental)
    assert_rows(
        staging.tables["Results"].read().select("car_number", "race_points"),
        [("1", 1.0), ("2", 20.0)],
    )


def test_row_count_mismatch_raises_integrity_error(spark, output):
    staging = ExtractStaging(spark, f"{output}/staging")
    load = Load(LoadType.FULL, JANUARY, output)
    write_files(load, {load.csv_name("Results"): HEADER + "2016,A,1,1\n2016,A,2,2\n"})
    table = staging.tables["Results"]
    original_replace = table.replace
    drop_row_patch = patch.object(
        table, "replace", lambda df, label: original_replace(df.limit(1), label)
    )
    with drop_row_patch, pytest.raises(IntegrityError):
        staging.stage(load)
