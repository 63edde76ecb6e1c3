import json
from datetime import datetime
from unittest.mock import patch
from urllib.parse import unquote

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lapledger.domain import LoadType, Seasons
from lapledger.jobs.deliveries import SourceChangeTracker
from lapledger.jobs.publishing import CareerCache, driver_standings_by_race
from lapledger.jobs.warehouse import Warehouse
from lapledger.operators.keys import IntegrityError
from lapledger.workspace import Folder
from tests.builders import (
    make_document,
    entry,
    with_task_failure,
    lap,
    make_reading,
    result,
    weekend,
)
from tests.compare import assert_rows
from tests.costs import count_rows_read

TWO_SEASONS = [weekend(1, season_year=2022), weekend(2)]


def test_race_date_view_includes_all_drivers_in_season(spark, make_raw):
    results = [
        result(101, "1", 1, 25.0),
        result(102, "2", 1, 25.0),
        result(102, "3", 2, 0.5),
    ]
    driver_standings_by_race(
        spark,
        make_raw(
            race_schedule=[weekend(1), weekend(2)], session_results=results
        ).data_dir,
    )
    standings_df = spark.sql(
        "SELECT driver_ref, points, cumulative_points, standing FROM driver_standings_2023_02_01"
    )
    assert_rows(
        standings_df, [("d1", 0.0, 25.0, 1), ("d2", 25.0, 25.0, 1), ("d3", 0.5, 0.5, 3)]
    )


def test_lookup_reads_only_cached_data_after_failed_refresh(spark, make_raw, output):
    raw = make_raw(
        race_schedule=TWO_SEASONS,
        session_results=[result(101, "1", 1, 25.0), result(102, "1", 3, 15.0)],
    )
    CareerCache(spark, output).refresh(raw)
    raw.session_results = with_task_failure(raw.session_results)
    with pytest.raises((PySparkException, Py4JJavaError), match="planned failure"):
        CareerCache(spark, output).refresh(raw)

    career_df = CareerCache(spark, output).lookup("d1")
    assert_rows(
        career_df.select("entries", "wins", "podiums", "points"), [(2, 1, 2, 40.0)]
    )
    assert all(output in unquote(file) for file in career_df.inputFiles())


def test_standings_reload_replaces_affected_seasons_and_detects_missing_rows(
    spark, make_raw, output
):
    warehouse = Warehouse(spark, output)
    results = [
        result(101, "1", 1, 25.0),
        result(102, "1", 1, 25.0),
        result(102, "2", 2, 18.0),
    ]
    warehouse.copy_standings(
        make_raw(race_schedule=TWO_SEASONS, session_results=results)
    )
    corrected_raw = make_raw(
        race_schedule=TWO_SEASONS, session_results=[result(102, "2", 1, 12.5)]
    )
    with patch.object(warehouse.standings, "upsert"), pytest.raises(IntegrityError):
        warehouse.copy_standings(corrected_raw)

    for _ in range(2):
        warehouse.load_standings()
    totals_df = warehouse.standings_totals().select(
        "season_year", "drivers", "total_points"
    )
    assert_rows(totals_df, [(2022, 1, 25.0), (2023, 1, 12.5)])
    assert (
        warehouse.standings.read().dtypes
        == spark.read.parquet(f"{warehouse.stage_dir}/standings").dtypes
    )


def test_telemetry_joins_to_driver_and_circuit_dimensions(spark, make_raw, output):
    raw = make_raw(
        race_schedule=TWO_SEASONS,
        result_docs=[make_document(2, [])],
        qualifying_docs=[make_document(1, [entry("1")], season_year=2022)],
        session_results=[
            result(101, "1", 1, full_name="Alex Before"),
            result(102, "1", 1, full_name="Alex After"),
        ],
        laps=[lap(101, "1", 1), lap(102, "1", 1, compound="wet ")],
        weather_samples=[make_reading(102, "", 0, rainfall=True)],
        car_samples=[
            make_reading(101, "1", 5, speed=300.0),
            make_reading(102, "1", 5, speed=200.0),
        ],
    )
    warehouse = Warehouse(spark, output)
    warehouse.run(raw, LoadType.FULL, Seasons(2022, 2022))
    warehouse.run(raw, LoadType.INCREMENTAL)
    assert_rows(
        spark.read.parquet(f"{warehouse.stage_dir}/samples").select("weekend_id"),
        [(102,)],
    )

    joined_df = (
        warehouse.facts["fact_telemetry"]
        .read()
        .join(
            warehouse.facts["fact_lap"].read(),
            ["weekend_id", "session_code", "driver_number", "lap_number"],
        )
        .join(warehouse.drivers.read(), "driver_key")
        .join(warehouse.races.read(), "weekend_id")
        .join(warehouse.circuits.read(), "circuit_key", "left")
    )
    assert_rows(
        joined_df.select(
            "speed",
            "compound",
            "rainfall",
            "full_name",
            "driver_nationality",
            "track_name",
        ),
        [
            (300.0, None, None, "Alex After", "Nowhere", None),
            (200.0, "WET", True, "Alex After", "Nowhere", "The Ring"),
        ],
    )


def test_incremental_load_reloads_race_with_late_arriving_data(spark, make_raw, output):
    schedule = [weekend(1), weekend(2), weekend(3)]
    initial = [result(101, "1", 1, 25.0), result(102, "1", 1, 25.0)]
    updates = [
        result(102, "1", 2, 18.0, fetched_at=datetime(2024, 1, 1)),
        result(103, "1", 3, 15.0),
    ]
    warehouse = Warehouse(spark, output)
    for results in (initial, initial + updates):
        warehouse.run(
            make_raw(race_schedule=schedule, session_results=results),
            LoadType.INCREMENTAL,
        )
    assert_rows(
        spark.read.parquet(f"{warehouse.stage_dir}/season").select("weekend_id"),
        [(102,), (103,)],
    )
    points_df = warehouse.facts["fact_result"].read().select("weekend_id", "points")
    assert_rows(points_df, [(101, 25.0), (102, 18.0), (103, 15.0)])


def test_incremental_load_rewrites_only_fact_tables_with_changed_sources(
    spark, make_raw, output
):
    tables = {
        "race_schedule": TWO_SEASONS,
        "laps": [lap(101, "1", 1), lap(102, "1", 1)],
        "car_samples": [
            make_reading(101, "1", 5),
            make_reading(102, "2", 5),
            *(make_reading(102, "1", t) for t in (5, 500, 500)),
        ],
    }
    results = [result(102, "1", 1, 25.0)]
    warehouse = Warehouse(spark, output)
    warehouse.run(make_raw(**tables, session_results=results), LoadType.INCREMENTAL)
    telemetry = warehouse.facts["fact_telemetry"]
    assert_rows(
        telemetry.read().select("weekend_id", "lap_number"),
        [(101, 1), (102, 1), (102, None), (102, None)],
    )

    split_race_body = json.loads(make_document(2, [])["body"])
    split_race_body["MRData"]["RaceTable"]["Races"].insert(
        0, {"raceName": "First half"}
    )
    late_arriving_data = {
        "session_results": [
            *results,
            result(102, "1", 2, 18.0, fetched_at=datetime(2024, 1, 1)),
        ],
        "qualifying_docs": [
            make_document(2, [entry("1")], fetched_at=datetime(2023, 1, 1))
        ],
        "result_docs": [
            make_document(
                2, [], body=json.dumps(split_race_body), fetched_at=datetime(2023, 1, 1)
            )
        ],
    }
    warehouse = Warehouse(spark, output)
    raw = make_raw(**tables, **late_arriving_data)
    warehouse.run(raw, LoadType.INCREMENTAL)
    assert telemetry.last_write() == 1
    assert_rows(warehouse.facts["fact_result"].read().select("points"), [(18.0,)])
    assert_rows(
        warehouse.facts["fact_qualifying"].read().select("weekend_id", "quali_pos"),
        [(102, 1)],
    )
    race_circuits_df = warehouse.races.read().join(
        warehouse.circuits.read(), "circuit_key"
    )
    assert_rows(
        race_circuits_df.select("start_time", "track_name"), [("14:00:00", "The Ring")]
    )
    assert (
        count_rows_read(spark, telemetry.read().filter("season_year = 2022").collect)
        == 1
    )


def test_change_detection_scans_only_new_source_files(spark, make_raw, output):
    samples_path = f"{output}/raw/car_samples.parquet"
    make_raw(
        car_samples=[make_reading(101, "1", t) for t in range(5000)]
    ).car_samples.write.parquet(samples_path)
    tracker = SourceChangeTracker(spark, f"{output}/state", ["car_samples"])
    changes = []
    with Folder.temporary(spark) as temp_dir:
        tracker.acknowledge(tracker.find_news(f"{output}/raw", temp_dir))
        late_reading = make_reading(102, "1", 0, fetched_at=datetime(2020, 1, 1))
        make_raw(car_samples=[late_reading]).car_samples.write.parquet(
            samples_path, "append"
        )
        assert (
            count_rows_read(
                spark,
                lambda: changes.append(tracker.find_news(f"{output}/raw", temp_dir)),
            )
            < 100
        )
        assert_rows(changes[0].signatures.select("weekend_id", "rows"), [(102, 1)])
