import gzip
from datetime import date
from pathlib import Path

import pytest

from lapledger.domain import RACE, LoadType, Seasons
from lapledger.jobs.extracts import extract_new_results
from lapledger.jobs.telemetry import TelemetryJob
from lapledger.sinks.loads import Load
from tests.builders import SECOND_US, make_history_line, lap, make_reading, weekend
from tests.compare import assert_rows


@pytest.fixture
def raw(make_raw):
    """Round 1 lacks only one car's telemetry; round 2 lacks race weather and qualifying telemetry."""
    laps = [
        lap(101, "1", 1, pit_in_us=95 * SECOND_US, compound=" "),
        lap(
            101,
            "1",
            2,
            pit_out_us=117 * SECOND_US,
            lap_time_us=90 * SECOND_US,
            compound="HARD",
        ),
        lap(101, "2", 1, lap_time_us=80 * SECOND_US),
        lap(101, "1", 1, session_code="Q"),
        lap(102, "1", 1),
        lap(102, "1", 1, session_code="Q"),
    ]
    samples = [make_reading(101, "1", second) for second in (0, 0, 100, 200)]
    samples += [make_reading(101, "1", 5, session_code="Q"), make_reading(102, "1", 5)]
    weather = [
        make_reading(101, "", 101, rainfall=False),
        make_reading(101, "", 200, rainfall=True),
    ]
    weather += [
        make_reading(weekend_id, "", 0, session_code="Q") for weekend_id in (101, 102)
    ]
    return make_raw(
        race_schedule=[weekend(1, event_date=date(2023, 1, 9)), weekend(2), weekend(3)],
        load_history=[make_history_line(1, 1, "Full", date(2023, 1, 8))],
        laps=laps + laps[:1],
        car_samples=samples,
        weather_samples=weather,
    )


def test_loads_first_race_after_watermark_and_reports_missing_data(spark, raw, output):
    load = Load(LoadType.INCREMENTAL, date(2023, 12, 24), output)
    written_df = TelemetryJob(raw, load).extract(RACE)
    assert_rows(
        written_df.select(
            "lap_no",
            "session_time_us",
            "compound",
            "fastest_lap",
            "pit_duration",
            "occur_of_rain_race",
        ),
        [
            (1, 0, "0", "01:30.000000", 22 * SECOND_US, None),
            (2, 100 * SECOND_US, "HARD", "01:30.000000", None, True),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{load.report_dir}/RaceTelem_skipped"),
        [
            (101, "R", "2", "no_telemetry"),
            (102, "R", None, "no_weather"),
            (103, "R", None, "no_laps"),
        ],
    )


def test_restart_does_not_rewrite_qualifying_output(raw, output):
    job = TelemetryJob(
        raw, Load(LoadType.FULL, date(2023, 12, 24), output), Seasons(2023, 2023)
    )
    qualifying_dir, race_dir = (
        Path(job.load.csv_path(table)) for table in ("QualifyingTelem", "RaceTelem")
    )
    job.run(stop_after="qualifying")
    files_before_restart = set(qualifying_dir.iterdir())
    assert not race_dir.exists()

    job.run()
    assert set(qualifying_dir.iterdir()) == files_before_restart
    assert_rows(
        job.report(),
        [
            (101, "Q", "loaded", 1, 1, 0),
            (101, "R", "loaded", 2, 1, 1),
            (102, "Q", "no_telemetry", 0, 0, 0),
            (102, "R", "no_weather", 0, 0, 0),
            (103, "Q", "no_laps", 0, 0, 0),
            (103, "R", "no_laps", 0, 0, 0),
        ],
    )


def test_telemetry_run_one_day_after_results_loads_race_once(raw, output):
    extract_new_results(raw, Load(LoadType.INCREMENTAL, date(2023, 1, 10), output))
    loads = (
        Load(LoadType.INCREMENTAL, date(2023, 1, day), output) for day in (11, 11, 12)
    )
    assert [TelemetryJob(raw, load).extract(RACE).count() for load in loads] == [
        2,
        2,
        0,
    ]


def test_gzip_output_compresses_repeated_column_values(make_raw, output):
    raw = make_raw(
        race_schedule=[weekend(1)],
        laps=[lap(101, "1", lap_number) for lap_number in range(1, 6)],
        weather_samples=[make_reading(101, "", 0)],
        car_samples=[make_reading(101, "1", second) for second in range(500)],
    )
    load = Load(LoadType.FULL, date(2023, 12, 24), output)
    assert TelemetryJob(raw, load, Seasons(2023, 2023)).extract(RACE).count() == 500
    compressed_parts = [
        path.read_bytes() for path in Path(load.csv_path("RaceTelem")).glob("part-*")
    ]
    decompressed_parts = [gzip.decompress(part) for part in compressed_parts]
    assert all(
        part.startswith(b"weekend_id,session_time_us,") for part in decompressed_parts
    )
    assert 4 * sum(map(len, compressed_parts)) < sum(map(len, decompressed_parts))
