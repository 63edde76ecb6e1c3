"""Detects which weekends have new data in each raw table since a job last checked.

Fetch timestamps cannot serve as a watermark because fetches arrive out of order. Instead, each table's files are
listed and only new ones are opened. The weekends they contain are then compared with their stored signatures.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from lapledger.domain import ROUND_KEY
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.execution import build_id_prefilter
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.tables import ALL_FILES_OPTIONS, RawTables
from lapledger.workspace import Folder, materialize


@dataclass(frozen=True)
class SourceChanges:
    """The current file listing of the source tables, and the signatures that are new or changed."""

    files: DataFrame
    signatures: DataFrame


class SourceChangeTracker:
    """Tracks the raw files a job has processed, plus the row count and latest arrival per table and weekend."""

    def __init__(
        self, spark: SparkSession, folder: str, sources: Iterable[str]
    ) -> None:
        self._spark = spark
        self._sources = sorted(set(sources))
        files_schema = "source string, path string, length bigint, modified_us bigint"
        signatures_schema = (
            "source string, weekend_id bigint, rows bigint, last_arrival string"
        )
        self._files = KeyedTable(spark, f"{folder}/files", ["source"], files_schema)
        self._signatures = KeyedTable(
            spark, f"{folder}/signatures", ["source", "weekend_id"], signatures_schema
        )

    def find_news(self, data_dir: str, scratch: Folder) -> SourceChanges:
        """Detect source changes. Tables opened after this call contain at least the changes it reports."""
        raw = RawTables(self._spark, data_dir)
        files = materialize(
            union_by_name(*(self._listing(raw, source) for source in self._sources)),
            scratch,
        )
        earliest_changes = (
            files.subtract(self._files.read())
            .groupBy("source")
            .agg(F.min("modified_us"))
            .collect()
        )
        stored = self._signatures.read()
        current = union_by_name(
            stored.limit(0),
            *(
                self._sign(raw, source, since_us)
                for source, since_us in earliest_changes
            ),
        )
        return SourceChanges(files, materialize(current.subtract(stored), scratch))

    def acknowledge(self, changes: SourceChanges) -> None:
        """Record the given changes as processed."""
        self._signatures.upsert(changes.signatures)
        self._files.replace(changes.files)

    def _listing(self, raw: RawTables, source: str) -> DataFrame:
        files = (
            self._spark.read.format("binaryFile")
            .options(**ALL_FILES_OPTIONS)
            .load(raw.path(source))
        )
        modified_us = unix_micros("modificationTime").alias("modified_us")
        return files.select(lit(source).alias("source"), "path", "length", modified_us)

    def _sign(self, raw: RawTables, source: str, since_us: int) -> DataFrame:
        """Compute signatures for the weekends found in a table's files modified at or after ``since_us``."""
        df = raw.read(source)
        recent = df.filter(
            col("_metadata.file_modification_time") >= timestamp_micros(lit(since_us))
        )
        if "doc_id" in df.columns:
            df = df.join(
                raw.race_schedule.join(recent, ROUND_KEY, "left_semi"), ROUND_KEY
            )
            arrival_column = "doc_id"
        elif self._files.exists():
            df = build_id_prefilter(recent.select("weekend_id").distinct())(df)
            arrival_column = "fetched_at"
        else:
            arrival_column = "fetched_at"
        last_arrival = F.max(arrival_column).cast("string").alias("last_arrival")
        return df.groupBy(lit(source).alias("source"), "weekend_id").agg(
            count("*").alias("rows"), last_arrival
        )
