from datetime import date
from unittest.mock import patch

import pytest

from lapledger.domain import LoadType
from lapledger.jobs import extracts
from lapledger.jobs.exports import export_laps
from lapledger.jobs.quarantine import quarantine_invalid_documents
from lapledger.plans import grains
from lapledger.sinks.history import LoadHistory
from lapledger.sinks.loads import Load
from tests.builders import make_document, entry, make_history_line, lap, result, weekend
from tests.compare import assert_rows

TODAY = date(2023, 12, 24)
FIRST_LOAD = make_history_line(1, 1, "Full\r", date(2023, 2, 1))


@pytest.fixture
def full(output):
    return Load(LoadType.FULL, TODAY, output)


@pytest.fixture
def incremental(output):
    return Load(LoadType.INCREMENTAL, TODAY, output)


def test_season_extract_includes_last_round_and_quarantines_invalid_rounds(
    spark, make_raw, full
):
    documents = [
        make_document(1, []),
        make_document(2, []),
        make_document(2, [], race={"time": None, "date": "2023-02-30"}),
        make_document(3, [], body="<html>"),
        make_document(4, []),
    ]
    calendar_df = extracts.extract_season(
        make_raw(result_docs=documents).result_docs, full
    )
    assert_rows(
        calendar_df.drop(*grains.SEASON_PASSTHROUGH),
        [
            (
                1,
                2023,
                "Race 1",
                "The Ring",
                1,
                date(2023, 1, 1),
                "14:00:00",
                "Land",
                "Town",
                1,
            ),
            (
                1,
                2023,
                "Race 4",
                "The Ring",
                4,
                date(2023, 4, 1),
                "14:00:00",
                "Land",
                "Town",
                2,
            ),
        ],
    )
    rejected_df = spark.read.parquet(f"{full.quarantine_dir}/Season")
    assert_rows(
        rejected_df.select("race_round", "rejected_for"), [(2, "race_date,race_time")]
    )
    invalid_docs_df = spark.read.parquet(f"{full.quarantine_dir}/results_documents")
    assert_rows(
        invalid_docs_df.select("race_round", "reason", "body"),
        [(3, "malformed", "<html>")],
    )


def test_results_extract_cleans_rows_and_initializes_load_history(
    spark, make_raw, full
):
    results = [
        result(
            101,
            "1",
            " 2 ",
            18.0,
            race_time_us=5_254_500_000,
            team_name="Red",
            first_name=" ",
        ),
        result(101, "2", "R", status_text="Engine"),
        result(100, "1", 1),
    ]
    written_df = extracts.extract_results(
        make_raw(race_schedule=[weekend(0), weekend(1)], session_results=results), full
    )
    assert_rows(
        written_df.drop(*grains.RESULTS_PASSTHROUGH),
        [
            (
                1,
                101,
                "1",
                "Red",
                "0",
                None,
                2,
                5.0,
                "1:27:34.500000",
                "Finished",
                18.0,
                "3",
                2023,
                "Race 1",
            ),
            (
                1,
                101,
                "2",
                None,
                None,
                None,
                None,
                5.0,
                "0",
                "Engine",
                0.0,
                "R",
                2023,
                "Race 1",
            ),
        ],
    )
    assert_rows(LoadHistory(spark, full.output_dir).read(), [(1, 1, "Full", TODAY)])


def test_incremental_qualifying_does_not_carry_times_between_entries(
    make_raw, incremental
):
    entries = [
        entry("1", Q1="1:20.000", Q2="1:19.000", Q3="1:18.000"),
        entry("2", Q2="1:19.500"),
    ]
    documents = [
        make_document(2, entries),
        make_document(3, entries),
        make_document(3, entries, series_id=2),
    ]
    raw = make_raw(qualifying_docs=documents, load_history=[FIRST_LOAD])
    written_df = extracts.extract_new_qualifying(raw, incremental)
    times_df = written_df.select(
        "series_id", "race_round", "driver_no", "q1_time", "q2_time", "q3_time"
    )
    assert_rows(
        times_df,
        [(1, 3, 1, "1:20.000", "1:19.000", "1:18.000"), (1, 3, 2, "0", "0", "0")],
    )


def test_watermark_advances_only_after_write_and_rerun_is_idempotent(
    spark, make_raw, incremental
):
    raw = make_raw(
        result_docs=[make_document(n, [entry("1")]) for n in (2, 3, 4)],
        load_history=[FIRST_LOAD],
    )
    history = LoadHistory(spark, incremental.output_dir)
    with patch.object(Load, "write_csv", side_effect=OSError), pytest.raises(OSError):
        extracts.extract_new_results(raw, incremental)
    assert history.read().count() == 1

    for _ in range(2):
        written_df = extracts.extract_new_results(raw, incremental)
        assert_rows(
            written_df.select("race_round", "fastest_lap"), [(3, "0.0"), (4, "0.0")]
        )
    assert_rows(
        history.read(), [tuple(FIRST_LOAD.values()), (1, 2, "Incremental", TODAY)]
    )
    next_load = Load(LoadType.INCREMENTAL, date(2023, 12, 25), incremental.output_dir)
    assert_rows(extracts.get_starting_watermarks(raw, next_load), [(1, TODAY)])


def test_documents_are_partitioned_by_validation_outcome(spark, make_raw, output):
    valid_doc = make_document(1, [entry("1")])
    failed_doc = make_document(2, [], http_status=503, body="busy")
    quarantine_invalid_documents(
        make_raw(result_docs=[valid_doc, failed_doc], qualifying_docs=[valid_doc]),
        output,
    )
    valid_df = spark.read.parquet(f"{output}/documents/outcome=passed")
    quarantined_df = spark.read.parquet(f"{output}/documents/outcome=quarantined")
    assert_rows(
        valid_df.select("endpoint", "body"),
        [("results", valid_doc["body"]), ("qualifying", valid_doc["body"])],
    )
    assert_rows(
        quarantined_df.select("endpoint", "reason", "body"),
        [("results", "http_error", "busy")],
    )


def test_exported_laps_are_partitioned_by_season(spark, make_raw, output):
    raw = make_raw(
        race_schedule=[weekend(1), weekend(2, season_year=2022)],
        laps=[lap(101, "1", 1), lap(102, "1", 1)],
    )
    export_laps(raw, output)
    assert_rows(
        spark.read.parquet(f"{output}/laps/season_year=2022").select("weekend_id"),
        [(102,)],
    )
