"""Streaming jobs over ``car_samples``: deduplicated ingestion, per-minute metrics, and the join with laps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    timestamp_diff,
    zeroifnull,
)

from lapledger.domain import CAR_KEY, LAP_KEY, SAMPLE_KEY
from lapledger.functions.times import MINUTE_US
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.execution import run_concurrently
from lapledger.operators.temporal import cyclic_slice_id, explode_to_slices
from lapledger.plans.driving import summarise_minutes
from lapledger.plans.feeds import CHANNELS, LAP_BOUNDS
from lapledger.sinks.versioned import AppendTable, KeyedTable
from lapledger.sources.schemas import get_raw_column_ddl
from lapledger.sources.tables import RawTables
from lapledger.streaming.archive import SlicedArchive
from lapledger.streaming.job import StreamJob
from lapledger.streaming.replay import create_replay_folders, replay_tables

_CAR_DDL = get_raw_column_ddl("laps", CAR_KEY)
_SLICE_MINUTES = 5


class SampleIngestStream(StreamJob):
    """Ingests samples into a deduplicated table, dropping duplicates however late they arrive."""

    reads = {"car_samples": [*SAMPLE_KEY, "sampled_at", *CHANNELS]}

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str) -> None:
        super().__init__(spark, folder, inbox_dir)
        self.samples = SlicedArchive(
            spark, folder, "car_samples", self.reads["car_samples"]
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self.samples.absorb(_with_time_slice(batch), label)

    def result(self) -> DataFrame:
        """Return per-car control totals for the ingested samples."""
        samples_by_car = self.samples.read().groupBy(CAR_KEY)
        return samples_by_car.agg(
            count("*").alias("samples"),
            F.min("sampled_at").alias("first_at"),
            F.max("sampled_at").alias("last_at"),
            count_if(greatest(*(col(channel).isNull() for channel in CHANNELS))).alias(
                "incomplete"
            ),
            F.sum(zeroifnull("n_gear")).alias("gear_sum"),
        )


class MinuteMetricsStream(StreamJob):
    """Aggregates metrics per car in one-minute event-time windows, recomputing windows that get late samples."""

    reads = {
        "car_samples": [*SAMPLE_KEY, "sampled_at", "rpm", "speed", "throttle", "brake"]
    }

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str) -> None:
        super().__init__(spark, folder, inbox_dir)
        schema = f"""{_CAR_DDL}, minute_start timestamp_ntz, samples bigint, braking_samples bigint,
            mean_speed double, top_speed double, top_rpm double, mean_throttle double"""
        self.samples = SlicedArchive(
            spark, folder, "car_samples", self.reads["car_samples"]
        )
        self.minutes = KeyedTable(
            spark, f"{folder}/minutes", [*CAR_KEY, "minute_start"], schema
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        samples = self.samples.absorb(_with_time_slice(batch), label)
        minute_metrics = summarise_minutes(samples, bool_or("is_new").alias("changed"))
        self.minutes.upsert(minute_metrics.filter("changed").drop("changed"), label)

    def result(self) -> DataFrame:
        return self.minutes.read()


class LapTelemetryStream(StreamJob):
    """Joins the ``laps`` and ``car_samples`` streams, emitting each match once both sides have arrived."""

    reads = {
        "laps": [*LAP_KEY, *LAP_BOUNDS, "compound", "tyre_life"],
        "car_samples": [*SAMPLE_KEY, *CHANNELS],
    }

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str) -> None:
        super().__init__(spark, folder, inbox_dir)
        schema = f"""{_CAR_DDL}, lap_number int, session_time_us bigint, time_in_lap_us bigint,
            compound string, tyre_life int, {get_raw_column_ddl("car_samples", CHANNELS)}"""
        self.laps = SlicedArchive(spark, folder, "laps", self.reads["laps"])
        self.samples = SlicedArchive(
            spark, folder, "car_samples", self.reads["car_samples"]
        )
        self.matches = AppendTable(spark, f"{folder}/matches", schema)

    def apply(self, batch: DataFrame, label: str) -> None:
        is_lap = col("lap_number").isNotNull()
        # Archive each lap in every time slice it overlaps, because the slice is part of the join key.
        slice_width_us = _SLICE_MINUTES * MINUTE_US
        new_laps = explode_to_slices(batch.filter(is_lap), LAP_BOUNDS, slice_width_us)
        new_samples = batch.filter(~is_lap).withColumn(
            "_slice", cyclic_slice_id(col("session_time_us"), slice_width_us)
        )
        laps, samples = run_concurrently(
            self.spark,
            lambda: self.laps.absorb(
                new_laps, label, around=union_by_name(new_laps, new_samples)
            ),
            lambda: self.samples.absorb(
                new_samples, label, around=union_by_name(new_laps, new_samples)
            ),
        )
        matches = (
            samples.hint("merge")
            .join(laps.withColumnRenamed("is_new", "is_new_lap"), [*CAR_KEY, "_slice"])
            .filter(col("is_new") | col("is_new_lap"))
            .filter("lap_start_us <= session_time_us AND session_time_us < lap_end_us")
            .withColumn("time_in_lap_us", col("session_time_us") - col("lap_start_us"))
        )
        self.matches.append(matches.select(self.matches.columns), label)

    def result(self) -> DataFrame:
        return self.matches.read()


def _with_time_slice(samples: DataFrame) -> DataFrame:
    """Add a ``_slice`` column based on wall-clock time, so that no one-minute window spans two slices."""
    minutes = timestamp_diff(
        "MINUTE", lit("0001-01-01").cast("timestamp_ntz"), col("sampled_at")
    )
    return samples.withColumn("_slice", zeroifnull(floor(minutes / _SLICE_MINUTES)))


def stream_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all samples through the ingest stream and return control totals per car."""
    job = SampleIngestStream(spark, *create_replay_folders(spark))
    return replay_tables(job, RawTables(spark, data_dir))


def stream_telemetry_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all samples and return the dashboard metrics per car and minute."""
    job = MinuteMetricsStream(spark, *create_replay_folders(spark))
    return replay_tables(job, RawTables(spark, data_dir))


def stream_lap_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds and return the samples joined with their lap and tyre data."""
    job = LapTelemetryStream(spark, *create_replay_folders(spark))
    return replay_tables(job, RawTables(spark, data_dir))
