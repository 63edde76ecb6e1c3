"""Streaming jobs that upsert documents and CSV files into staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lapledger.domain import ROUND_KEY, SEASON_KEY
from lapledger.functions.numbers import plain_decimal, whole_number
from lapledger.functions.racing import NO_FASTEST_LAP, cascade_missing_segment_times
from lapledger.operators.execution import meanwhile
from lapledger.operators.groups import get_latest_per_key
from lapledger.plans.qualifying import SEGMENTS
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.documents import (
    DOCUMENT_ORDER,
    QUALIFYING_ENDPOINT,
    RESULTS_ENDPOINT,
    filter_rejected_documents,
    get_latest_documents,
    flatten_entries,
    parse_documents,
    filter_race_documents,
)
from lapledger.sources.landing import LandingZone
from lapledger.sources.staged_files import (
    QUALIFYING_FILES,
    RECORD_ORDER,
    filter_rejected_records,
    filter_valid_records,
    build_path_prefilter,
    read_records,
)
from lapledger.sources.tables import RawTables
from lapledger.streaming.job import StreamJob
from lapledger.streaming.replay import (
    replay_files,
    create_replay_folders,
    replay_tables,
)
from lapledger.workspace import temporary_table

_DOCUMENT_ENTRY_DDL = "series_id bigint, season_year int, race_round int, entry_no int, fetched_at timestamp_ntz"


class ResultDocumentStream(StreamJob):
    """Stages race results from a stream of ``result_docs``. A newer document replaces all rows for its round."""

    reads = {"result_docs": ["*"]}

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str) -> None:
        super().__init__(spark, folder, inbox_dir)
        schema = f"""{_DOCUMENT_ENTRY_DDL}, doc_id bigint, race_name string, driver_number string, driver_ref string,
            team_ref string, start_pos int, finishing_pos int, points double, fastest_lap string, race_status string"""
        self.staging = KeyedTable(
            spark, f"{folder}/staging", ROUND_KEY, schema, sort_by=SEASON_KEY
        )
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["doc_id"])

    def apply(self, batch: DataFrame, label: str) -> None:
        with (
            temporary_table(parse_documents(batch, RESULTS_ENDPOINT)) as parsed,
            meanwhile(
                self.spark,
                lambda: self.quarantine.upsert(
                    filter_rejected_documents(parsed), label
                ),
            ),
        ):
            # Keep a tombstone row for a race without entries so that older documents cannot restore stale results.
            entries = flatten_entries(
                get_latest_documents(parsed), RESULTS_ENDPOINT, keep_empty_races=True
            )
            updates = entries.withColumns(
                {
                    "start_pos": whole_number("grid"),
                    "finishing_pos": whole_number("position"),
                    "points": plain_decimal("points"),
                    "fastest_lap": coalesce("fastest_lap", lit(NO_FASTEST_LAP)),
                    "race_status": col("status"),
                }
            )
            self.staging.upsert_newer(
                updates.select(self.staging.columns), DOCUMENT_ORDER, label
            )

    def result(self) -> DataFrame:
        return (
            self.staging.read().filter(col("entry_no").isNotNull()).drop("fetched_at")
        )


class QualifyingDocumentStream(StreamJob):
    """Upserts the latest qualifying entry per car from a stream of ``qualifying_docs``. Cars are never deleted."""

    reads = {"qualifying_docs": ["*"]}

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str) -> None:
        super().__init__(spark, folder, inbox_dir)
        schema = f"""{_DOCUMENT_ENTRY_DDL}, driver_number string, doc_id bigint, driver_name string,
            driver_identifier string, team_id string, quali_pos int, q1_time string, q2_time string, q3_time string"""
        self.staging = KeyedTable(
            spark,
            f"{folder}/staging",
            [*ROUND_KEY, "driver_number"],
            schema,
            sort_by=SEASON_KEY,
        )
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["doc_id"])

    def apply(self, batch: DataFrame, label: str) -> None:
        column_mapping = {
            "surname": "driver_name",
            "driver_code": "driver_identifier",
            "team_ref": "team_id",
        }
        endpoint = QUALIFYING_ENDPOINT.only(
            "driver_number", "position", *column_mapping, *SEGMENTS
        )
        order_by = [*DOCUMENT_ORDER, "entry_no"]
        with (
            temporary_table(parse_documents(batch, endpoint)) as parsed,
            meanwhile(
                self.spark,
                lambda: self.quarantine.upsert(
                    filter_rejected_documents(parsed), label
                ),
            ),
        ):
            updates = (
                flatten_entries(filter_race_documents(parsed), endpoint)
                .filter(col("driver_number").isNotNull())
                .withColumnsRenamed(column_mapping)
                .select(
                    "*",
                    whole_number("position").alias("quali_pos"),
                    *cascade_missing_segment_times(*SEGMENTS),
                )
                .select(self.staging.columns)
            )
            self.staging.upsert_newer(
                get_latest_per_key(updates, self.staging.key, order_by), order_by, label
            )

    def result(self) -> DataFrame:
        return self.staging.read().drop("entry_no", "fetched_at")


class QualifyingFileStream(StreamJob):
    """Stages qualifying results from CSV files arriving in the inbox, keeping each car's record from the newest file."""

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str) -> None:
        super().__init__(spark, folder, inbox_dir)
        schema = """series_id bigint, season_year int, race_round int, car_no string, race_name string,
            driver_id string, team_name string, quali_pos int, best_q1 string, best_q2 string, best_q3 string,
            extract_date date, written_at timestamp_ntz, file_id bigint, record_no bigint"""
        key = ["series_id", *QUALIFYING_FILES.key]
        self.staging = KeyedTable(
            spark, f"{folder}/staging", key, schema, sort_by=SEASON_KEY
        )
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["file_id"])

    def source(self) -> DataFrame:
        lines = LandingZone(self.spark, self.inbox.data_dir).stream_lines(
            self.max_batch_bytes, QUALIFYING_FILES.name
        )
        return lines.filter(build_path_prefilter(QUALIFYING_FILES))

    def apply(self, batch: DataFrame, label: str) -> None:
        with (
            temporary_table(
                read_records(batch, QUALIFYING_FILES, need_key=True)
            ) as records,
            meanwhile(
                self.spark,
                lambda: self.quarantine.upsert(filter_rejected_records(records), label),
            ),
        ):
            updates = filter_valid_records(records).select(self.staging.columns)
            self.staging.upsert_newer(
                get_latest_per_key(updates, self.staging.key, RECORD_ORDER),
                RECORD_ORDER,
                label,
            )

    def result(self) -> DataFrame:
        return self.staging.read().drop("written_at", "file_id", "record_no")


def stream_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all result documents and return the results staging table."""
    job = ResultDocumentStream(spark, *create_replay_folders(spark))
    return replay_tables(job, RawTables(spark, data_dir))


def stream_qualifying_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all qualifying documents and return the qualifying staging table."""
    job = QualifyingDocumentStream(spark, *create_replay_folders(spark))
    return replay_tables(job, RawTables(spark, data_dir))


def stream_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all staged files into the watched folders and return the qualifying staging table."""
    return replay_files(
        QualifyingFileStream(spark, *create_replay_folders(spark)),
        RawTables(spark, data_dir),
    )
