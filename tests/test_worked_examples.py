"""Test each report on small synthetic edge-case inputs against hand-computed results."""

import json
import math
from datetime import date, datetime

import pytest

from lapledger.catalog import named_queries
from tests.builders import (
    FETCHED_AT,
    SECOND_US,
    make_document,
    entry,
    make_history_line,
    lap,
    make_reading,
    result,
    weekend,
)
from tests.compare import assert_rows

S = SECOND_US
LATER = datetime(2024, 1, 1)
LATEST = datetime(2024, 2, 1)
ROUNDS = [weekend(0), weekend(1), weekend(2), weekend(3)]
QUALIFYING = {"session_code": "Q"}


@pytest.fixture
def check(spark, make_raw):
    """Return a helper that checks a query's rows for the given tables, ignoring the first ``skip_columns`` columns."""

    def assert_query_rows(query_name, expected, skip_columns=0, **tables):
        actual_df = named_queries()[query_name](
            spark, make_raw(**{"race_schedule": ROUNDS} | tables).data_dir
        )
        assert_rows(actual_df.select(actual_df.columns[skip_columns:]), expected)

    return assert_query_rows


def card(driver_number, field_name, field_value, fetched_at=FETCHED_AT):
    base_row = {
        "series_id": 1,
        "season_year": 2023,
        "driver_number": driver_number,
        "fetched_at": fetched_at,
    }
    return base_row | {"field_name": field_name, "field_value": field_value}


def test_championships_rank_ties_equally_and_count_half_points(check):
    results = [
        result(100, "1", 1, 99.0),
        *[result(101, "1", " 1 ", 12.5)] * 2,
        result(101, "2", 1, 25.0, team_ref="blue"),
        result(101, "2", 2, 9.0, team_ref="blue", fetched_at=LATER),
        result(102, "2", 3, 3.5),
        result(102, "3", "R", math.nan, team_ref="blue"),
        result(102, "4", 1, 7.0, driver_ref="", team_ref="blue"),
        result(102, "5", 1, 50.0, **QUALIFYING),
    ]
    expected_drivers = [
        ("d1", 1, 1, 12.5, 1),
        ("d2", 2, 0, 12.5, 1),
        ("d3", 1, 0, 0.0, 3),
    ]
    check("driver_championship", expected_drivers, 2, session_results=results)
    check(
        "constructor_championship",
        [("red", 2, 1, 16.0, 1), ("blue", 2, 1, 16.0, 1)],
        2,
        session_results=results,
    )
    check(
        "revision_standings_impact",
        [("d1", 12.5, 2, 12.5, 1), ("d2", 28.5, 1, 12.5, 1)],
        2,
        session_results=results,
    )


def test_fastest_laps_pick_earliest_tied_lap_and_rank_ties_equally(check):
    laps = [
        lap(101, "1", 3, compound="SOFT"),
        lap(101, "1", 2, tyre_life=4),
        lap(101, "1", 1, lap_time_us=0),
    ]
    laps += [
        lap(101, "2", 1),
        lap(101, "3", 1, lap_time_us=3600 * S),
        lap(101, "4", 1, lap_time_us=None),
    ]
    expected = [
        ("1", 2, 100 * S, "01:40.000000", None, 4, 1),
        ("2", 1, 100 * S, "01:40.000000", None, None, 1),
        ("3", 1, 3600 * S, "1:00:00.000000", None, None, 3),
    ]
    check("fastest_laps", expected, 2, laps=laps)


def test_pole_lap_breaks_ties_by_earliest_end_time(check):
    laps = [
        lap(101, "1", 1, lap_end_us=None),
        lap(101, "9", 2),
        lap(101, "10", 2),
        lap(102, "1", 1, lap_time_us=0),
    ]
    laps.append(lap(101, "9", 1, lap_time_us=110 * S))
    expected = [
        (101, "1", 1, 100 * S, "10", 0, 0.0, False),
        (101, "9", 2, 100 * S, "10", 0, 0.0, False),
        (101, "10", 2, 100 * S, "10", 0, 0.0, True),
        (101, "9", 1, 100 * S, "10", 10 * S, 10.0, False),
        (102, "1", 1, None, None, None, None, False),
    ]
    check(
        "pole_lap_gaps",
        expected,
        laps=[row | QUALIFYING for row in laps] + [lap(101, "1", 1, lap_time_us=1)],
    )


def test_pit_duration_requires_consecutive_laps(check):
    laps = [
        *[lap(101, "1", 1, pit_in_us=10, compound="SOFT")] * 2,
        lap(101, "1", 2, pit_out_us=35, pit_in_us=50, compound=" hard"),
        lap(101, "1", 4, pit_out_us=70, pit_in_us=90),
        lap(101, "1", 5, pit_out_us=90),
    ]
    expected = [
        (1, 1, 10, 35, 25, "SOFT", " hard"),
        (2, 2, 50, None, None, " hard", None),
        (4, 3, 90, 90, *[None] * 3),
    ]
    check("pit_durations", expected, 2, laps=laps)


def test_teams_rank_by_exact_median_pit_duration(check):
    durations_by_car = {"1": [10, 40], "2": [20, 31], "3": [25, 26], "4": [1]}
    laps = [
        lap(
            101,
            car,
            2 * stop_index + is_out_lap,
            **{"pit_out_us": duration} if is_out_lap else {"pit_in_us": 0},
        )
        for car, durations in durations_by_car.items()
        for stop_index, duration in enumerate(durations)
        for is_out_lap in (0, 1)
    ]
    results = [
        result(101, car, 1, team_ref=team)
        for car, team in zip(durations_by_car, ("red", "red", "blue", ""))
    ]
    expected = [("red", 4, 10, 25.5, 1), ("blue", 2, 25, 25.5, 1)]
    check("team_pit_ranking", expected, 2, laps=laps, session_results=results)


def test_load_plan_handles_padded_blank_and_incomplete_history_lines(check):
    race_date = date(2023, 2, 1)
    history = [
        make_history_line(1, 1, "Full \r", race_date),
        make_history_line(1, 2, "Incremental", None),
    ]
    history += [
        make_history_line(1, 3, " ", None),
        make_history_line(2, 1, "", None),
        make_history_line(2, 2, "Full", race_date),
    ]
    expected = [
        (1, "Incremental", 2, "Incremental", True, race_date, 2023, 1),
        (2, "Full", 1, "Full", False, race_date, 2023, 0),
        (3, "Full", 0, None, False, None, None, 1),
    ]
    schedule = [*ROUNDS, weekend(1, 3), weekend(2, 3, season_year=2021)]
    check("load_plan", expected, load_history=history, race_schedule=schedule)


def test_qualifying_full_load_defaults_times_independently_and_keeps_duplicates(check):
    entries = [
        *[entry("7", 2, Q2="1:19.000", Q3="")] * 2,
        entry("8", position="x"),
        entry("9", Constructor=None),
    ]
    race = (
        1,
        2023,
        "Race 1",
        "The Ring",
        1,
        date(2023, 1, 1),
        "14:00:00",
        "Land",
        "Town",
    )
    driver = (
        2,
        7,
        "D7",
        "Alex",
        "Number 7",
        "Nowhere",
        date(1999, 9, 9),
        "Red",
        "Nowhere",
    )
    documents = [
        make_document(1, [entry("1")]),
        make_document(1, entries),
        make_document(2, entries, season_year=2021),
    ]
    check(
        "full_load_qualifying",
        [(*race, *driver, "0:00.000", "1:19.000", "")] * 2,
        qualifying_docs=documents,
    )


def test_required_field_rejects_list_missing_fields_in_order_and_allow_empty_strings(
    check,
):
    documents = [
        make_document(
            1,
            [entry("1", position=""), entry(None, Constructor={})],
            race={"time": None},
        )
    ]
    expected = [
        (1, 1, "1", "time"),
        (1, 2, None, "time,permanentNumber,Constructor.name,Constructor.nationality"),
    ]
    check("required_field_rejects", expected, 1, qualifying_docs=documents)


def test_qualifying_times_must_be_well_formed(check):
    entries = [
        entry("1", Q1="1:20.500", Q2="DNF", Q3="1:21.000"),
        "x",
        entry("2", Q1="0:00.000", Q2="1:20.000"),
    ]
    expected = [
        (1, "d1", 80_500, None, 81_000, 80_500, 3, 500),
        (2, *[None] * 7),
        (3, "d2", None, 80_000, None, 80_000, 2, 0),
    ]
    check(
        "qualifying_best_times",
        expected,
        3,
        qualifying_docs=[make_document(1, entries)],
    )


def test_page_cap_check_reports_pages_at_limit_or_missing_entries(check):
    def make_page(doc_id, **pagination):
        body = json.loads(make_document(1, [entry("1")] * 2)["body"])
        return make_document(
            1,
            [],
            doc_id=doc_id,
            body=json.dumps({"MRData": body["MRData"] | pagination}),
        )

    pages = [
        make_page(1, limit="2", total="1"),
        make_page(2, limit="all", total="5"),
        make_page(3, limit="3", total="-9"),
    ]
    check(
        "page_cap_check",
        [("results", 1, 2, 2, 1, True, 0), ("results", 2, 2, 1000, 5, False, 3)],
        result_docs=pages,
    )


def test_schedule_counts_testing_events_separately_and_deduplicates_dates(check):
    first_date = date(2023, 1, 1)
    schedule = [
        weekend(0),
        weekend(1),
        weekend(2, event_date=first_date),
        weekend(5, event_date=None),
        weekend(0, 2),
    ]
    expected = [
        (1, 2023, 3, 1, 5, first_date, first_date, 1),
        (2, 2023, 0, 1, None, None, None, 0),
    ]
    check("schedule_rounds", expected, race_schedule=schedule)


def test_driver_cards_use_latest_value_and_fill_missing_entry_list_fields(check):
    cards = [
        card("1", "DriverId", "old"),
        card("1", "DriverId", "new", LATER),
        card("1", "FullName", " "),
    ]
    cards += [
        card("1", "TeamId", "red"),
        card("1", "TeamId", None, LATER),
        card("2", "driverid", "ignored"),
    ]
    expected_cards = [
        ("1", "new", None, None, None, "0", None, None),
        ("2", *[None] * 7),
    ]
    check("driver_card_rows", expected_cards, 2, driver_cards=cards)
    tables = {
        "session_results": [result(101, "1", 1, driver_ref=" ", team_ref="blue")],
        "laps": [lap(101, "2", 1)],
    }
    expected_entries = [
        ("1", "new", None, "blue", "driver_ref"),
        ("2", None, None, None, ""),
    ]
    check("session_entry_list", expected_entries, 2, driver_cards=cards, **tables)


def test_team_tenure_spans_missed_race_and_ends_on_team_change(check):
    teams = {1: "red", 2: "", 3: "red", 4: "blue", 5: "red"}
    expected = [
        (1, "red", 2023, 1, 2023, 3, 2, False),
        (2, "blue", 2023, 4, 2023, 4, 1, False),
        (3, "red", 2023, 5, 2023, 5, 1, True),
    ]
    results = [
        result(100 + race_round, "1", 1, team_ref=team)
        for race_round, team in teams.items()
    ]
    check(
        "driver_team_spells",
        expected,
        2,
        race_schedule=list(map(weekend, teams)),
        session_results=results,
    )


def test_team_report_excludes_pit_lane_starts_and_blank_retirement_causes(check):
    results = [
        result(101, "1", 2),
        result(101, "2", 9),
        result(101, "3", 1, grid_position=0.0),
    ]
    results += [
        result(102, str(n), " R", status_text=cause)
        for n, cause in enumerate(["brakes", "Engine", " ", " "])
    ]
    check(
        "team_season_report",
        [("red", 7, 3, -0.5, 4, "Engine")],
        2,
        session_results=results,
    )


def test_lap_summary_counts_sample_in_every_containing_lap(check):
    laps = [
        lap(101, "1", 1),
        lap(101, "1", 2, lap_start_us=50 * S),
        lap(101, "1", 3, lap_end_us=None),
    ]
    samples = [
        *[make_reading(101, "1", 0, speed=100.0, n_gear=47)] * 2,
        make_reading(101, "1", 60, speed=200.0, rpm=9.0),
    ]
    samples += [
        make_reading(101, "1", 100, speed=math.inf),
        make_reading(101, "1", 200, speed=1.0),
    ]
    expected = [
        (1, 2, 150.0, 200.0, 9.0, None, 47),
        (2, 2, 200.0, 200.0, 9.0, None, None),
        (3, 0, *[None] * 5),
    ]
    check("lap_telemetry_summary", expected, 3, laps=laps, car_samples=samples)


def test_minisectors_use_only_valid_samples_from_best_lap(check):
    readings = [
        ("1", 1, 100.0, 0.95),
        ("1", 2, 200.0, 1.0),
        ("1", 3, 999.0, 0.9),
        ("1", 100, 9.0, 0.9),
    ]
    readings += [("2", 1, 300.0, 0.9), ("2", 2, 0.0, 0.0)]
    samples = [
        make_reading(101, car, second, speed=kmh, relative_distance=dist, **QUALIFYING)
        for car, second, kmh, dist in readings
    ]
    laps = [
        lap(101, car, lap_number, **QUALIFYING) for car in "12" for lap_number in (1, 2)
    ]
    expected = [
        ("1", 10, 2, 150.0, 300.0, 0.5),
        ("2", 10, 1, 300.0, 300.0, 1.0),
        ("2", 1, 1, 0.0, 0.0, None),
    ]
    check("minisector_speeds", expected, 1, laps=laps, car_samples=samples)


def test_gear_usage_ignores_sample_gaps_over_ten_seconds(check):
    gear_by_second = {0: 2, 10: 3, 14: 2, 16: 47, 20: 3, 31: 1}
    samples = [
        make_reading(101, "1", second, n_gear=gear)
        for second, gear in gear_by_second.items()
    ]
    expected = [
        (1, 1, 0, 0.0, 0, 0),
        (2, 2, 12 * S, 0.75, 1, 0),
        (3, 2, 4 * S, 0.25, 0, 1),
    ]
    check("gear_usage", expected, 3, car_samples=samples * 2)


def test_full_throttle_run_ends_at_gap_or_invalid_reading(check):
    readings = [
        (0, 99.0, None),
        (10, 100.0, 300.0),
        (21, 100.0, 1.0),
        (22, 104.0, 2.0),
        (23, 100.0, 3.0),
    ]
    samples = [
        make_reading(101, "1", second, throttle=throttle, speed=speed)
        for second, throttle, speed in readings
    ]
    check(
        "full_throttle_runs",
        [(0, 10 * S, 2, None, 300.0, 300.0)],
        3,
        car_samples=samples,
    )


def test_coverage_and_missing_telemetry_are_reported_per_session(check):
    tables = {
        "session_results": [
            result(101, "3", 1, full_name="Alex Three"),
            result(102, "1", 1),
        ],
        "laps": [lap(101, "1", 1), *[lap(101, "2", 1)] * 2],
        "weather_samples": [make_reading(101, "", 0)] * 2,
        "car_samples": [
            make_reading(101, "1", 5),
            make_reading(101, "2", 5, **QUALIFYING),
        ],
    }
    expected = [
        (101, "R", 3, 2, 1, 2, 1, 1, True),
        (101, "Q", 1, 0, 1, 0, 0, 1, False),
        (102, "R", 1, *[0] * 5, False),
    ]
    check("session_coverage", expected, **tables)
    check(
        "drivers_without_telemetry",
        [(101, "R", "2", None, 1), (101, "R", "3", "Alex Three", 0)],
        **tables,
    )


def test_dropout_must_overlap_one_lap_by_over_ten_seconds(check):
    samples = [
        make_reading(101, "1", second) for second in (80, 90, 110, 201, 290, 900)
    ]
    expected = [(110 * S, 201 * S, 91 * S, 2, 2), (201 * S, 290 * S, 89 * S, 1, 3)]
    check(
        "telemetry_dropouts",
        expected,
        3,
        laps=[lap(101, "1", n) for n in (1, 2, 3)],
        car_samples=samples,
    )


def test_weather_asof_join_uses_entire_latest_record_from_same_session(check):
    weather = [
        make_reading(101, "", 150, humidity=60.0),
        make_reading(101, "", 200, rainfall=True),
    ]
    laps = [
        lap(101, "1", 1),
        lap(101, "1", 2),
        lap(101, "1", 90),
        lap(101, "1", 4, lap_end_us=None),
    ]
    expected = [
        (1, *[None] * 5),
        (2, 200 * S, 0, None, True, None),
        (90, 200 * S, 8800 * S, None, True, None),
    ]
    weather.append(make_reading(101, "", 0, **QUALIFYING))
    check(
        "lap_weather_asof",
        [*expected, (4, *[None] * 5)],
        3,
        laps=laps,
        weather_samples=weather,
    )


def test_ideal_lap_requires_all_three_sectors(check):
    sectors = [("1", 1, 30, 40, 0), ("1", 2, 31, 39, 35), ("2", 1, 20, None, 50)]
    laps = [
        lap(101, car, n, lap_time_us=100, sector1_us=s1, sector2_us=s2, sector3_us=s3)
        for car, n, s1, s2, s3 in sectors
    ]
    check(
        "ideal_laps",
        [("1", 30, 39, 35, 100, 104, -4, 94), ("2", 20, None, 50, 100, None, None, 94)],
        2,
        laps=laps,
    )


def test_race_positions_rank_ties_equally_and_skip_missing_laps(check):
    lap_ends = [
        ("1", 1, 10),
        ("2", 1, 10),
        ("3", 1, 14),
        ("4", 1, None),
        ("1", 2, 25),
        ("3", 2, 21),
        ("4", 2, 30),
    ]
    expected = [
        ("1", 1, 1, 0, None, None),
        ("2", 1, 1, 0, None, None),
        ("3", 1, 3, 4, 4, None),
    ]
    expected += [
        ("3", 2, 1, 0, None, 2),
        ("1", 2, 2, 4, 4, -1),
        ("4", 2, 3, 9, 5, None),
    ]
    check(
        "race_positions_by_lap",
        expected,
        1,
        laps=[lap(101, car, n, lap_end_us=end) for car, n, end in lap_ends],
    )


def test_timing_audit_flags_only_definite_violations(check):
    sectors = {"sector1_us": 50 * S, "sector2_us": 50 * S}
    laps = [
        lap(101, "1", 1, **sectors, sector3_us=3000),
        *[lap(101, "1", 2, **sectors, sector3_us=3001)] * 2,
    ]
    laps += [
        lap(101, "1", 5, lap_start_us=199 * S, lap_time_us=0),
        lap(101, "1", 6, lap_start_us=None),
    ]
    check(
        "lap_timing_audit",
        [(2, 2, False, True, False, 0), (5, 1, True, False, True, 2)],
        3,
        laps=laps,
    )


def test_backfill_list_includes_race_on_watermark_date(check):
    documents = [
        make_document(1, []),
        make_document(1, [], http_status=500),
        make_document(2, []),
    ]
    check(
        "round_backfill_list",
        [(2, False, False, False, True), (3, True, True, True, False)],
        3,
        result_docs=documents,
        qualifying_docs=documents,
        session_results=[
            result(101, "1", 1),
            result(102, "1", 1),
            result(103, "1", 1, **QUALIFYING),
        ],
        stored_results=[result(101, "1", 1)],
        load_history=[make_history_line(1, 1, "Full", date(2023, 2, 1))],
    )


def test_teammates_are_compared_in_highest_common_qualifying_segment(check):
    times = {
        "1": (90, 80, 70),
        "2": (85, 84, 0),
        "3": (90, None, None),
        "4": (None, None, None),
    }
    results = [
        result(101, car, 1, q1_us=q1, q2_us=q2, q3_us=q3, **QUALIFYING)
        for car, (q1, q2, q3) in times.items()
    ]
    expected = [
        ("d1", "d2", 1, 1, 0, -4.0),
        ("d1", "d3", 1, 0, 0, 0.0),
        ("d2", "d3", 1, 1, 0, -5.0),
    ]
    check("teammate_qualifying_duels", expected, 3, session_results=results)


def test_reverting_to_earlier_values_creates_new_version(check):
    position_by_fetch = {FETCHED_AT: 1, datetime(2023, 12, 2): 1, LATER: 2, LATEST: 1}
    expected = [
        (1, "1", "Finished", 0.0, FETCHED_AT, LATER),
        (2, "2", "Finished", 0.0, LATER, LATEST),
    ]
    results = [
        result(101, "1", position, fetched_at=fetched_at)
        for fetched_at, position in position_by_fetch.items()
    ]
    check(
        "result_revision_history",
        [*expected, (3, "1", "Finished", 0.0, LATEST, None)],
        2,
        session_results=results,
    )


def test_staging_diff_distinguishes_null_from_empty_and_counts_duplicates(check):
    tables = {
        "stored_results": [
            result(101, "1", 1, 25.0, team_ref=None),
            *[result(101, "2", 2)] * 2,
        ],
        "session_results": [
            result(101, "1", 3, None, team_ref=""),
            result(101, "2", 2),
            result(102, "1", 1),
        ],
    }
    check(
        "changed_result_fields",
        [(101, "1", "team_ref,finish_position,points", "1", "3", -25.0)],
        **tables,
    )
    expected_diff = [
        ("stored", 101, "1", "d1", None, "1", 5.0, "Finished", 25.0),
        ("source", 101, "1", "d1", "", "3", 5.0, "Finished", None),
        ("stored", 101, "2", "d2", "red", "2", 5.0, "Finished", 0.0),
    ]
    check("staging_row_diff", expected_diff, **tables)


def test_source_reconciliation_compares_numeric_values_of_last_entry(check):
    entries = [
        entry("1", points="9"),
        entry("1", points="25.0"),
        entry("2", points="1e1"),
        entry("3"),
        entry(None),
    ]
    expected = [
        ("2", "differs", None, 10.0, 5.0, 5.0),
        ("3", "only_document", 0.0, None, 5.0, None),
        ("4", "only_session", None, 0.0, None, 5.0),
    ]
    results = [
        result(101, "1", 1, 25.0),
        result(101, "2", 2, 10.0),
        result(101, "4", 3),
        result(102, "1", 1),
    ]
    check(
        "source_reconciliation",
        expected,
        1,
        result_docs=[make_document(1, entries)],
        session_results=results,
    )


def test_stint_uses_first_known_compound_and_computes_degradation_from_clean_laps(
    check,
):
    laps = [
        lap(101, "1", 1, stint=1, compound="nan", tyre_life=1, is_accurate=False),
        lap(101, "1", 2, stint=1, compound=" soft", tyre_life=2, lap_time_us=100),
        lap(101, "1", 3, stint=1, compound="HARD", tyre_life=5, lap_time_us=110),
        lap(101, "1", 4, stint=2, tyre_life=1, lap_time_us=90),
        lap(101, "1", 5),
    ]
    check(
        "tyre_stints",
        [(1, "SOFT", 1, 3, 3, 2, 105.0, 3.333), (2, None, 4, 4, 1, 1, 90.0, None)],
        2,
        laps=laps,
    )


def test_pace_is_relative_to_median_including_unidentified_drivers(check):
    laps = [
        lap(101, car, n, lap_time_us=lap_time)
        for car, lap_time in (("1", 90), ("2", 110))
        for n in (1, 2, 3)
    ]
    check(
        "wet_dry_pace",
        [("d1", False, 1, 1, 0.9), ("d1", True, 2, 1, 0.95)],
        2,
        laps=[*laps, lap(101, "1", 4)],
        weather_samples=[
            make_reading(101, "", 200, rainfall=False),
            make_reading(101, "", 201, rainfall=True),
        ],
        session_results=[result(101, "1", 1)],
    )


def test_safety_car_period_requires_majority_of_cars(check):
    statuses = {1: "41", 2: "44", 3: "44", 4: "11", 5: "4"}
    laps = [
        lap(101, str(car), n, track_status=flag)
        for n, flags in statuses.items()
        for car, flag in enumerate(flags)
    ]
    laps.append(lap(101, "9", 3, track_status="1", pit_in_us=5))
    check("safety_car_periods", [(101, 2, 3, 3, 1), (101, 5, 5, 1, 0)], laps=laps)


def test_telemetry_union_fills_missing_columns_with_null(check):
    check(
        "telemetry_stack",
        [
            ("lap", 101, "R", "1", 1, 100 * S, 100 * S, " ", *[None] * 8),
            (
                "weather",
                101,
                "R",
                None,
                None,
                0,
                None,
                None,
                None,
                None,
                True,
                *[None] * 5,
            ),
            ("telemetry", 101, "R", "1", None, 5 * S, *[None] * 7, 999.0, None, None),
        ],
        laps=[lap(101, "1", 1, compound=" ")] * 2,
        weather_samples=[make_reading(101, "", 0, rainfall=True)] * 2,
        car_samples=[make_reading(101, "1", 5, speed=999.0)] * 2,
    )
