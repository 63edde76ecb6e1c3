from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from lapledger.domain import LoadType
from lapledger.jobs.catch_up import BackfillJob
from lapledger.jobs.change_capture import ResultsStaging, run_change_detection
from lapledger.jobs.database import Database
from lapledger.jobs.extracts import extract_all
from lapledger.jobs.production import ProductionTables
from lapledger.jobs.scheduled import ScheduledDatabaseRun, ScheduledRun
from lapledger.plans.load_planning import get_watermarks
from lapledger.plans.result_changes import get_source_results
from lapledger.sinks.loads import Load
from lapledger.workspace import Folder
from tests.builders import make_document, entry, make_history_line, result, weekend
from tests.compare import assert_rows, collect_rows

JANUARY, MARCH, APRIL, MAY = (date(2023, month, 15) for month in (1, 3, 4, 5))
SCHEDULE = [weekend(1), weekend(2), weekend(1, series_id=2)]


def list_files(*folders):
    return {path for folder in folders for path in Path(folder).rglob("*")}


def test_incremental_runs_continue_from_full_run_and_recover_from_failure(
    spark, make_raw, output
):
    round1_docs = [make_document(1, [entry("1")])]
    tables = {
        "race_schedule": SCHEDULE,
        "session_results": [result(101, "1", 1, 25.0), result(201, "9", 1, 10.0)],
    }
    database = Database(spark, output)
    database.run_full(
        make_raw(**tables, result_docs=round1_docs, qualifying_docs=round1_docs),
        JANUARY,
    )
    initial_keys = set(
        collect_rows(
            database.production.drivers.read().select("driver_ref", "driver_key")
        )
    )

    entries = [entry("2", 1, "blue", points="26"), entry("1", 2, positionText="R")]
    raw = make_raw(
        **tables,
        result_docs=[*round1_docs, make_document(2, entries)],
        qualifying_docs=[make_document(2, entries)],
    )
    with patch.object(ProductionTables, "load", side_effect=OSError), pytest.raises(
        OSError
    ):
        database.run_incremental(raw, MARCH)
    database = Database(spark, output)
    database.run_incremental(raw, APRIL)

    production = database.production
    assert initial_keys < set(
        collect_rows(production.drivers.read().select("driver_ref", "driver_key"))
    )
    assert_rows(
        database.driver_points.read(),
        [
            (1, 2023, "d2", 1, 26.0, 1),
            (1, 2023, "d1", 2, 25.0, 2),
            (2, 2023, "d9", 1, 10.0, 1),
        ],
    )
    round2_standings_df = spark.table(
        database.standings["constructor"].create_view(date(2023, 2, 1))
    )
    assert_rows(
        round2_standings_df.select("team_ref", "cumulative_points"),
        [("blue", 26.0), ("red", 25.0)],
    )
    positions_df = (
        production.results.read()
        .filter("weekend_id = 102")
        .select("driver_number", "finish_pos")
    )
    assert_rows(positions_df, [("2", 1), ("1", None)])
    race_team_df = production.race_team.read().select("weekend_id", "team_ref")
    assert_rows(race_team_df, [(101, "red"), (102, "red"), (102, "blue"), (201, "red")])
    database.create_views()
    assert_rows(
        spark.sql("SELECT race_round, driver_ref FROM driver_qualifying"),
        [(1, "d1"), (2, "d1"), (2, "d2")],
    )
    assert_rows(
        spark.sql("SELECT driver_ref FROM driver_standings_2023_01_01"),
        [("d1",), ("d2",), ("d9",)],
    )
    history_rows = [
        (1, "Full", JANUARY),
        (2, "Incremental", None),
        (3, "Incremental", APRIL),
    ]
    assert_rows(
        database.history.read(),
        [(series_id, *row) for series_id in (1, 2) for row in history_rows],
    )

    table_dirs = [f"{output}/{name}" for name in ("staging", "production", "published")]
    files_before = list_files(*table_dirs)
    database.run_incremental(raw, MAY)
    assert list_files(*table_dirs) == files_before


def test_each_series_with_watermark_gets_one_history_row_dated_on_success(
    spark, make_raw, output
):
    history = [
        make_history_line(1, 1, "Full", MARCH),
        make_history_line(2, 1, "Full", None),
    ]
    raw = make_raw(race_schedule=SCHEDULE, load_history=history)
    database = Database(spark, output)
    with patch.object(Database, "stage_weekends", side_effect=OSError), pytest.raises(
        OSError
    ):
        database.run_incremental(raw, MAY)
    assert_rows(
        database.history.read().filter("line_no > 1"), [(1, 2, "Incremental", None)]
    )
    database.run_incremental(raw, MAY)
    assert_rows(
        database.history.read().filter("line_no > 1"), [(1, 2, "Incremental", MAY)]
    )


def test_database_ignores_non_numeric_points_and_matches_extract_headers(
    spark, make_raw, output
):
    entries = [
        entry("1", points="25d", Q2="1:19.000"),
        entry("2", points="3f"),
        entry("3", points="1e1"),
    ]
    documents = {
        "result_docs": [make_document(2, entries)],
        "qualifying_docs": [make_document(2, entries)],
    }
    raw = make_raw(
        race_schedule=SCHEDULE,
        load_history=[make_history_line(1, 1, "Full", JANUARY)],
        **documents,
    )
    database = Database(spark, output)
    db_load = database.run_incremental(raw, MARCH)
    extract_load = Load(LoadType.INCREMENTAL, MARCH, f"{output}/plain")
    assert_rows(
        database.driver_points.read().select("driver_ref", "points"),
        [("d1", 0.0), ("d2", 0.0), ("d3", 10.0)],
    )
    assert_rows(database.qualifying.read().select("best_q2").distinct(), [("0",)])
    extract_all(raw, extract_load)
    for table in ("Qualifying", "Results"):
        assert (
            spark.read.csv(db_load.csv_path(table)).first()
            == spark.read.csv(extract_load.csv_path(table)).first()
        )


def test_backfill_applies_penalty_to_race_before_watermark(spark, make_raw, output):
    tables = {
        "race_schedule": SCHEDULE,
        "load_history": [make_history_line(1, 1, "Full", MARCH)],
    }
    raw = make_raw(
        **tables,
        stored_results=[result(101, "1", 1, 25.0)],
        session_results=[result(101, "1", 2, 18.0)],
    )
    database = Database(spark, output)
    database.run_incremental(raw, APRIL)
    assert_rows(database.driver_points.read().select("points"), [(25.0,)])
    BackfillJob(raw, MAY, output).load_penalties()
    assert_rows(database.driver_points.read().select("points"), [(18.0,)])
    assert_rows(get_watermarks(database.history.read()), [(1, APRIL)])


def test_backfill_retries_late_races_until_both_documents_are_loaded(make_raw, output):
    tables = {
        "race_schedule": [*SCHEDULE, weekend(4)],
        "load_history": [
            make_history_line(series_id, 1, "Full", MARCH) for series_id in (1, 2)
        ],
        "stored_results": [result(101, "1", 1, 25.0), result(201, "9", 1, 10.0)],
        "result_docs": [
            make_document(
                n, [entry("2", points="1"), entry("2", points="25"), entry(None)]
            )
            for n in (1, 2, 4)
        ],
    }
    first_job = BackfillJob(
        make_raw(**tables, qualifying_docs=[make_document(2, [], http_status=503)]),
        APRIL,
        output,
    )
    standings_df = first_job.championships_after(first_job.load_late_races())
    assert_rows(
        standings_df, [(1, 2023, "d1", 0, 0, 25.0, 1), (1, 2023, "d2", 1, 0, 25.0, 1)]
    )
    assert_rows(
        first_job.lacking.read().select("weekend_id", "grain"), [(102, "Qualifying")]
    )

    second_job = BackfillJob(
        make_raw(**tables, qualifying_docs=[make_document(2, [entry("3")])]),
        MAY,
        output,
    )
    second_job.load_late_races()
    database = second_job.database
    assert_rows(second_job.lacking.read(), [])
    assert_rows(
        database.production.driver_qualifying.read().select("race_round", "driver_ref"),
        [(2, "d3")],
    )
    assert dict(
        collect_rows(database.driver_points.read().select("driver_ref", "points"))
    ) == {"d1": 25, "d2": 25, "d9": 10}
    assert_rows(get_watermarks(database.history.read()), [(1, MARCH), (2, MARCH)])

    table_dirs = [
        f"{output}/{name}"
        for name in ("staging", "production", "published", "load_history")
    ]
    files_before = list_files(*table_dirs)
    assert_rows(second_job.load_late_races(), [])
    assert list_files(*table_dirs) == files_before


def test_scheduled_run_loads_all_grains_per_series_after_failure(
    spark, make_raw, output
):
    documents = [
        make_document(2, [entry("2", points="18")]),
        make_document(1, [entry("9", team="blue")], series_id=2),
    ]
    raw = make_raw(
        race_schedule=SCHEDULE,
        load_history=[
            make_history_line(*row)
            for row in ((1, 1, "Full", JANUARY), (2, 1, "", None), (2, 2, "Full", MAY))
        ],
        stored_results=[result(101, "1", 1, 25.0), result(201, "8", 1, 99.0)],
        session_results=[
            result(
                201,
                "7",
                1,
                10.0,
                team_ref="green",
                team_name="Green",
                last_name="Seven",
            )
        ],
        result_docs=documents,
        qualifying_docs=documents,
    )
    with patch.object(Database, "publish_changes", side_effect=OSError), pytest.raises(
        OSError
    ):
        ScheduledDatabaseRun(raw, MARCH, output).run()
    run = ScheduledDatabaseRun(raw, MARCH, output)
    run.run()

    production = run.database.production
    standings_df = run.standings().filter(
        "championship = 'drivers' AND (series_id = 2 OR month(race_date) = 2)"
    )
    assert_rows(
        standings_df.select("entrant_ref", "load_type", "points", "standing"),
        [
            ("d1", "Incremental", 25.0, 1),
            ("d2", "Incremental", 18.0, 2),
            ("d7", "Full", 10.0, 1),
        ],
    )
    expected_history = [
        (1, 1, "Full", JANUARY),
        (1, 2, "Incremental", MARCH),
        (2, 1, "Full", MARCH),
    ]
    assert_rows(run.database.history.read(), expected_history)
    expected_names = [
        ("d1", None),
        ("d2", "Number 2"),
        ("d7", "Seven"),
        ("d9", "Number 9"),
    ]
    assert_rows(
        production.drivers.read().select("driver_ref", "surname"), expected_names
    )
    assert_rows(
        production.teams.read().select("team_name"), [("Red",), ("Blue",), ("Green",)]
    )
    assert_rows(
        production.races.read().select("series_id", "race_date", "race_time"),
        [
            (1, date(2023, 1, 1), None),
            (1, date(2023, 2, 1), "14:00:00"),
            (2, date(2023, 1, 1), "14:00:00"),
        ],
    )
    files = {
        path.parent.name[0] + path.name.partition("-")[0]
        for path in Path(output).glob("*Processed/*.csv")
    }
    assert files == {"FSeason", "FQualifying", "FResults", "IQualifying", "IResults"}


def test_full_run_is_idempotent(spark, make_raw, output):
    documents = [make_document(1, [entry("1"), entry("2", Driver=None)])]
    raw = make_raw(
        race_schedule=SCHEDULE,
        session_results=[result(101, "1", 1)],
        result_docs=documents,
        qualifying_docs=documents,
    )
    database = Database(spark, output)
    tables = [
        database.history,
        database.qualifying,
        database.production.drivers,
        database.production.qualifying,
    ]
    snapshots = []
    for _ in range(2):
        counts_df = database.row_counts(database.run_full(raw, JANUARY)).select(
            "table_name", "row_count"
        )
        snapshots.append(
            [
                dict(collect_rows(counts_df)),
                *(sorted(collect_rows(table.read())) for table in tables),
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert snapshots[0][0]["Qualifying"] == 2


def test_change_capture_writes_only_changed_rows_and_rerun_is_noop(
    spark, make_raw, output
):
    raw = make_raw(
        stored_results=[result(101, "1", 1), result(101, "2", 2), result(101, "3", 3)],
        session_results=[
            result(101, "1", 1),
            result(101, "2", "R"),
            result(101, "4", 2),
        ],
    )
    staging = ResultsStaging(spark, output)
    load = Load(LoadType.INCREMENTAL, MARCH, output)
    staging.adopt(raw.stored_results)
    assert staging.capture(get_source_results(raw.session_results), load)
    assert_rows(
        staging.written_under({load.label}).select("driver_number"), [("2",), ("4",)]
    )

    files_before = list_files(output)
    assert not staging.capture(get_source_results(raw.session_results), load)
    assert list_files(output) == files_before
    extract_dates_df = staging.read().select("driver_number", "extract_date")
    assert_rows(
        extract_dates_df, [("1", JANUARY), ("2", MARCH), ("3", JANUARY), ("4", MARCH)]
    )


def test_change_detection_emits_no_rows_for_unchanged_series(spark, make_raw, output):
    raw = make_raw(
        race_schedule=[weekend(2), weekend(2, series_id=2)],
        load_history=[
            make_history_line(series_id, 1, "Full", JANUARY) for series_id in (1, 2)
        ],
        stored_results=[result(102, "1", 1), result(202, "1", 1)],
        session_results=[result(102, "1", 1), result(102, "2", 2), result(202, "1", 1)],
    )
    load = Load(LoadType.INCREMENTAL, MARCH, output)
    assert_rows(
        run_change_detection(raw, load),
        [(1, JANUARY, 2, 1, 0, True), (2, JANUARY, 1, 0, 0, False)],
    )
    changed_df = spark.read.csv(load.csv_path("ChangedResults"), header=True)
    assert_rows(changed_df.select("weekend_id", "driver_number"), [("102", "2")])


def test_scheduled_run_creates_no_duplicates_after_failure_at_any_step(
    make_raw, output
):
    raw = make_raw(
        race_schedule=SCHEDULE,
        load_history=[
            make_history_line(1, 1, "Full", JANUARY),
            make_history_line(1, 2, "", None),
            make_history_line(2, 1, "Full", None),
        ],
        stored_results=[result(101, "1", 1), result(201, "8", 1)],
        session_results=[result(101, "1", 2), result(102, "1", 1), result(201, "9", 1)],
    )
    original_touch = Folder.touch
    failed_markers = set()

    def fail_once_per_step(folder, marker):
        if marker not in failed_markers:
            failed_markers.add(marker)
            raise OSError
        original_touch(folder, marker)

    with patch.object(Folder, "touch", fail_once_per_step):
        for _ in ("plan", "extract", "staging", "history"):
            with pytest.raises(OSError):
                ScheduledRun(raw, MARCH, output).run()
    run = ScheduledRun(raw, MARCH, output)
    run.run()
    assert_rows(run.summary(), [(1, "Incremental", 1, 2, 3), (2, "Full", 1, 1, 1)])

    next_run = ScheduledRun(raw, APRIL, output)
    next_run.run()
    assert_rows(
        next_run.summary(), [(1, "Incremental", 0, 2, 4), (2, "Incremental", 0, 1, 2)]
    )


def test_season_dropped_by_scheduled_full_load_is_removed_from_published_tables(
    spark, make_raw, output
):
    raw = make_raw(
        race_schedule=[weekend(1, season_year=2019), weekend(2)],
        stored_results=[result(101, "1", 1)],
        session_results=[result(102, "2", 1)],
    )
    database = Database(spark, output)
    database.results.adopt(raw.stored_results)
    database.publish_changes(raw.race_schedule)
    ScheduledRun(raw, MARCH, output).run()
    database.publish_changes(raw.race_schedule)
    for table in (
        database.driver_points,
        database.standings["constructor"],
        database.production.race_team,
    ):
        assert_rows(table.read().select("season_year"), [(2023,)])
    assert_rows(database.production.results.read().select("weekend_id"), [(102,)])
