"""Stages the CSV files in a load's folder, whether they were written by the extract jobs or by another tool."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
)

from lapledger.domain import QUALIFYING, RACE, LoadType
from lapledger.functions.numbers import finite
from lapledger.jobs.extracts import extract_all
from lapledger.jobs.telemetry import TelemetryJob
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.execution import meanwhile, run_concurrently
from lapledger.operators.keys import IntegrityError
from lapledger.sinks.loads import Load, write_table
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.extract_files import (
    EXTRACT_TABLES,
    TELEMETRY_EXTRACTS,
    ExtractTable,
)
from lapledger.sources.tables import RawTables
from lapledger.workspace import Folder, new_work_folder, temporary_table

_REPORT_SCHEMA = pa.schema(
    {"file_name": pa.string(), "outcome": pa.string()}
    | dict.fromkeys(("records", "loaded", "quarantined"), pa.int64())
)


class ExtractStaging:
    """One staging table per extract type. Each row records the load that last wrote it."""

    def __init__(self, spark: SparkSession, staging_dir: str) -> None:
        self._spark = spark
        self._staging_dir = staging_dir
        self.tables = {
            extract.name: KeyedTable(
                spark, f"{staging_dir}/{extract.name}", extract.key
            )
            for extract in EXTRACT_TABLES
        }

    def stage(self, load: Load) -> DataFrame:
        """Stage each file in the load's folder that matches its date. Full loads overwrite; incremental loads upsert.

        Returns the written report, which lists all other files as ``stray``. Staging is idempotent.
        """
        file_names = Folder(self._spark, load.csv_dir).find("*")
        expected = {load.csv_name(extract.name): extract for extract in EXTRACT_TABLES}
        tasks = (
            partial(self._stage_file, load, expected[name])
            for name in file_names
            if name in expected
        )
        unexpected = [
            {"file_name": name, "outcome": "stray"}
            for name in file_names
            if name not in expected
        ]
        report = pa.Table.from_pylist(
            run_concurrently(self._spark, *tasks) + unexpected, _REPORT_SCHEMA
        )
        return write_table(
            self._spark.createDataFrame(report),
            f"{self._staging_dir}/reports",
            load.label,
        )

    def quarantine_dir(self, load: Load) -> str:
        """Return the load's quarantine folder, which holds one Parquet table of rejected records per file."""
        return f"{self._staging_dir}/quarantine/{load.label}"

    def telemetry_totals(self) -> DataFrame:
        """Compute control totals for the staged telemetry, per weekend and table."""
        names = (extract.name for extract in TELEMETRY_EXTRACTS)
        tables = (
            self.tables[name].read().withColumn("table_name", lit(name))
            for name in names
        )
        laps = union_by_name(*tables).groupBy(
            "weekend_id", "table_name", "car_no", "lap_no", "load", "race_name"
        )
        speed = finite("car_speed")
        laps = laps.agg(
            count("*").alias("rows"),
            F.sum(speed).alias("speed_sum"),
            count(speed).alias("speeds"),
        )
        return laps.groupBy("weekend_id", "table_name").agg(
            F.max("load")["load_type"].alias("load_type"),
            max_by("race_name", "load").alias("race_name"),
            F.sum("rows").alias("row_count"),
            count_distinct("car_no", "lap_no").alias("laps"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        )

    def _stage_file(self, load: Load, extract: ExtractTable) -> dict:
        table = self.tables[extract.name]
        is_valid = isnull("rejected_for")
        load_metadata = struct(
            lit(load.extract_date).alias("extract_date"),
            lit(load.load_type).alias("load_type"),
        )
        previous_write = table.last_write()
        with temporary_table(
            extract.read(self._spark, load.csv_path(extract.name))
        ) as records:
            rejected = records.filter(~is_valid).select("rejected_for", "record")
            quarantined = write_table(
                rejected, self.quarantine_dir(load), extract.name
            ).count()
            write = table.replace if load.load_type == LoadType.FULL else table.upsert
            write(
                records.filter(is_valid)
                .drop(*rejected.columns)
                .withColumn("load", load_metadata),
                load.label,
            )
            total = records.count()
            loaded = table.written_after(previous_write).count()
        if total != loaded + quarantined:
            raise IntegrityError(
                f"of {total} {extract.name} records, {loaded} are loaded and {quarantined} quarantined"
            )
        return dict(
            zip(
                _REPORT_SCHEMA.names,
                (load.csv_name(extract.name), "loaded", total, loaded, quarantined),
                strict=True,
            )
        )


def _extract_all_grains(raw: RawTables, load: Load) -> None:
    telemetry_tasks = (
        partial(TelemetryJob(raw, load).extract, session_code)
        for session_code in (QUALIFYING, RACE)
    )
    run_concurrently(raw.spark, partial(extract_all, raw, load), *telemetry_tasks)


def extract_folder_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full and incremental extracts of every grain, stage the files and return the telemetry control totals."""
    raw = RawTables(spark, data_dir)
    staging = ExtractStaging(spark, new_work_folder(spark, "staging"))
    full_load, incremental_load = (
        Load.in_work_folder(spark, load_type) for load_type in LoadType
    )
    with meanwhile(spark, partial(_extract_all_grains, raw, incremental_load)):
        _extract_all_grains(raw, full_load)
        staging.stage(full_load)
    staging.stage(incremental_load)
    return staging.telemetry_totals()
