"""Streaming results are unaffected by out-of-order data, duplicates and batch failures."""

import os
import random
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, timestamp_micros

from lapledger.catalog import render_sql
from lapledger.domain import LAP_KEY
from lapledger.operators.cleaning import union_by_name
from lapledger.sources.landing import LandingZone
from lapledger.sources.tables import RawTables
from lapledger.streaming.archive import SlicedArchive
from lapledger.streaming.championship import DriverPointsStream
from lapledger.streaming.live_timing import LeaderboardStream, PitStopStream
from lapledger.streaming.replay import create_replay_folders
from lapledger.streaming.staging import (
    QualifyingDocumentStream,
    QualifyingFileStream,
    ResultDocumentStream,
)
from lapledger.streaming.telemetry import (
    LapTelemetryStream,
    MinuteMetricsStream,
    SampleIngestStream,
)
from lapledger.workspace import materialize
from tests.builders import make_document, entry, make_df, lap, result, weekend
from tests.compare import assert_matches_sql, assert_rows
from tests.costs import count_rows_read

STREAMS = {
    "stream_result_documents": ResultDocumentStream,
    "stream_qualifying_documents": QualifyingDocumentStream,
    "stream_staged_files": QualifyingFileStream,
    "stream_driver_points": DriverPointsStream,
    "stream_session_leaderboard": LeaderboardStream,
    "stream_pit_stops": PitStopStream,
    "stream_telemetry_ingest": SampleIngestStream,
    "stream_telemetry_minutes": MinuteMetricsStream,
    "stream_lap_telemetry": LapTelemetryStream,
}


def write_input_batch(job, raw, batch_index):
    """Write a random two thirds of the rows to the inbox.

    Batches overlap by one third, and later files get older modification times to simulate out-of-order arrival.
    """
    for table in job.reads:
        rows = pq.read_table(raw.path(table))
        buckets = random.Random(table).choices(range(3), k=len(rows))
        Path(job.inbox.path(table)).mkdir(exist_ok=True)
        file_path = f"{job.inbox.path(table)}/{batch_index}.parquet"
        pq.write_table(
            rows.filter([bucket != batch_index for bucket in buckets]), file_path
        )
        modified_at = datetime(2023 - batch_index, 1, 1).timestamp()
        os.utime(file_path, (modified_at, modified_at))
    if not job.reads:
        LandingZone(raw.spark, job.inbox.data_dir).land(
            raw.staged_files.filter(pmod(F.hash("file_id"), 3) != batch_index)
        )


def run_with_failure(job_class, raw):
    """Process two input batches. The second fails after writing, so it is applied again on restart."""

    class FailAfterWriteStream(job_class):
        def apply(self, batch, label):
            super().apply(batch, label)
            raise OSError("planned failure")

    folders = create_replay_folders(raw.spark)
    job = job_class(raw.spark, *folders)
    Path(job.inbox.data_dir).mkdir(parents=True)
    Path(job.inbox.path("race_schedule")).symlink_to(raw.path("race_schedule"))
    write_input_batch(job, raw, 0)
    job.catch_up()
    write_input_batch(job, raw, 1)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        FailAfterWriteStream(raw.spark, *folders).catch_up()
    job.catch_up()
    return job


@pytest.fixture(scope="module")
def results(spark, small_dir) -> dict[str, Future]:
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_with_failure, job, RawTables(spark, small_dir))
            for name, job in STREAMS.items()
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_despite_out_of_order_data_duplicates_and_retry(
    name, results, small_dir
):
    assert_matches_sql(results[name].result().result(), render_sql(name), small_dir)


@pytest.mark.parametrize("endpoint", ["result", "qualifying"])
def test_invalid_documents_are_quarantined_exactly_once(endpoint, results, small_dir):
    sql = f"SELECT doc_id, reason FROM ({render_sql('document_quarantine')}) WHERE endpoint LIKE '{endpoint}%'"
    quarantined_df = results[f"stream_{endpoint}_documents"].result().quarantine.read()
    assert not quarantined_df.isEmpty()
    assert_matches_sql(quarantined_df.select("doc_id", "reason"), sql, small_dir)


def test_file_stream_ingests_plain_csv_and_quarantines_invalid_records_once(spark):
    job = QualifyingFileStream(spark, *create_replay_folders(spark))
    file_path = Path(job.inbox.data_dir, "FullProcessed", "Qualifying-2016-01-01.csv")
    file_path.parent.mkdir(parents=True)
    file_path.write_text("season_year,race_round,car_no\n2016,1,7\n2016,1,\nshort\n")
    job.catch_up()
    job.apply(LandingZone(spark, job.inbox.data_dir).lines(), "again")
    assert_rows(job.result().select("car_no"), [("7",)])
    assert_rows(
        job.quarantine.read().select("record_no", "rejected_for"),
        [(2, "missing_key"), (3, "field_count")],
    )


def test_checkpoint_excludes_files_of_other_tables(spark):
    job = QualifyingFileStream(spark, *create_replay_folders(spark))
    for name in ("Qualifying-2016-01-01.csv/part-0.csv", "Results-2016-01-01.csv"):
        file_path = Path(job.inbox.data_dir, "FullProcessed", name)
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_text("season_year,race_round,car_no\n2016,1,7\n")
    job.catch_up()
    assert_rows(job.result().select("car_no"), [("7",)])
    assert "Results-" not in Path(job.folder, "checkpoint/sources/0/0").read_text()


def test_stale_document_does_not_repopulate_emptied_round(spark, make_raw):
    job = ResultDocumentStream(spark, *create_replay_folders(spark))
    for day, entries, expected_count in (
        (2, [entry("1"), entry("2")], 2),
        (3, [], 0),
        (1, [entry("3")], 0),
    ):
        raw = make_raw(
            result_docs=[make_document(1, entries, fetched_at=datetime(2023, 1, day))]
        )
        job.apply(raw.result_docs, f"day-{day}")
        assert job.result().count() == expected_count
    assert job.staging.labels() == {"day-2", "day-3"}


def test_running_stream_drops_season_when_last_driver_ref_becomes_blank(
    spark, make_raw
):
    job = DriverPointsStream(
        spark,
        *create_replay_folders(spark),
        make_raw(race_schedule=[weekend(1)]).data_dir,
    )
    Path(job.inbox.path("session_results")).mkdir(parents=True)
    query = job.start(interval="0 seconds")
    try:
        for year, driver_ref, expected in (
            (2023, "d1", [(1, 2023, "d1", 1, 25.0, 1)]),
            (2024, "", []),
        ):
            row = result(
                101,
                "1",
                1,
                25.0,
                driver_ref=driver_ref,
                fetched_at=datetime(year, 1, 1),
            )
            make_raw(session_results=[row]).session_results.write.parquet(
                job.inbox.path("session_results"), "append"
            )
            query.processAllAvailable()
            assert_rows(job.result(), expected)
    finally:
        query.stop()


def test_archive_reads_only_batches_with_matching_weekend_and_slice(spark, output):
    def make_laps(*rows):
        laps_df = make_df(
            spark, "weekend_id bigint, _slice bigint, lap_number int", rows
        )
        return laps_df.withColumns(
            {"session_code": lit("R"), "driver_number": lit("1")}
        )

    archive = SlicedArchive(spark, output, "laps", LAP_KEY)
    archive.absorb(make_laps((1, 0, 1), (1, 1, 20), (3, 0, 1)), "first")
    archive.absorb(make_laps((2, 0, 1), (1, 1, 21)), "unrelated")
    merged_df = archive.absorb(make_laps((1, 0, 1), (1, 0, 2), (1, 0, 2)), "late")
    assert_rows(
        merged_df.select("weekend_id", "lap_number", "is_new"),
        [(1, 1, False), (1, 2, True)],
    )
    assert not any("unrelated" in file_path for file_path in merged_df.inputFiles())


@pytest.mark.parametrize("job_class", [MinuteMetricsStream, LapTelemetryStream])
def test_late_sample_reads_only_affected_slice(spark, job_class):
    key_exprs = (
        "1L AS weekend_id",
        "'R' AS session_code",
        "string(id % 20) AS driver_number",
    )
    sensor_exprs = (
        "9000D AS rpm",
        "200D AS speed",
        "5 AS n_gear",
        "50D AS throttle",
        "false AS brake",
    )
    samples_df = spark.range(0, 100_000, 1, 1).selectExpr(
        *key_exprs, "id div 20 * 4000000 AS session_time_us", *sensor_exprs
    )
    samples_df = samples_df.withColumn(
        "sampled_at", timestamp_micros("session_time_us").cast("timestamp_ntz")
    )
    bound_exprs = (
        "id div 20 * 100000000 AS lap_start_us",
        "(id div 20 + 1) * 100000000 AS lap_end_us",
    )
    tyre_exprs = ("'SOFT' AS compound", "1 AS tyre_life")
    laps_df = spark.range(4000).selectExpr(
        *key_exprs, "int(id div 20) AS lap_number", *bound_exprs, *tyre_exprs
    )
    is_late = expr("driver_number = '7' AND session_time_us = 8000000000")

    job = job_class(spark, *create_replay_folders(spark))
    job.apply(
        union_by_name(
            samples_df.filter(~is_late), laps_df.limit(4000 * ("laps" in job.reads))
        ),
        "race",
    )
    late_df = materialize(union_by_name(samples_df.filter(is_late), laps_df.limit(0)))
    assert count_rows_read(spark, lambda: job.apply(late_df, "late")) < 20_000
    sample_count_expr = (
        F.sum("samples") if job_class is MinuteMetricsStream else count("*")
    )
    assert job.result().agg(sample_count_expr).first()[0] == 100_000


def test_new_document_reads_only_affected_series(spark, make_raw):
    job = ResultDocumentStream(spark, *create_replay_folders(spark))
    key_exprs = (
        "id div 100 AS series_id",
        "2023 AS season_year",
        "int(id % 100) AS race_round",
        "1 AS entry_no",
    )
    job.staging.replace(spark.range(100_000, numPartitions=2).selectExpr(*key_exprs))
    documents_df = make_raw(
        result_docs=[make_document(1, [entry("1"), entry("2")], series_id=500)]
    ).result_docs
    assert count_rows_read(spark, lambda: job.apply(documents_df, "new")) < 3000
    assert job.result().count() == 100_001


def test_emits_pit_stop_spanning_two_slices_and_batches(spark, make_raw):
    job = PitStopStream(spark, *create_replay_folders(spark))
    for label, pit_lap in (
        ("out", lap(101, "1", 16, pit_out_us=30)),
        ("in", lap(101, "1", 15, pit_in_us=10)),
    ):
        job.apply(make_raw(laps=[pit_lap]).laps, label)
    assert_rows(job.result().select("lap_number", "pit_duration"), [(15, 20)])
