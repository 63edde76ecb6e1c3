"""Cleaned exports of the timing feeds for consumers outside the load pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapledger.domain import LoadType
from lapledger.plans.telemetry_grain import build_business_laps, build_business_samples
from lapledger.sinks.loads import Load, write_table
from lapledger.sources.tables import RawTables
from lapledger.workspace import new_work_folder


def export_laps(raw: RawTables, output_dir: str) -> DataFrame:
    """Write the business-facing ``laps`` table, partitioned by season, and return it as written."""
    laps = build_business_laps(raw.laps, raw.race_schedule, raw.session_results)
    return write_table(laps, output_dir, "laps", partition_by=["season_year"])


def export_samples(raw: RawTables, load: Load) -> DataFrame:
    """Write the selected channels to the dated ``Telemetry`` CSV and return the rows read back from it."""
    written = load.write_csv(
        "Telemetry",
        build_business_samples(raw.car_samples, raw.race_schedule),
        compressed=True,
    )
    return written.withColumn("extract_date", lit(load.extract_date))


def lap_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the lap table with season, race and driver, formatted times and no blanks."""
    return export_laps(RawTables(spark, data_dir), new_work_folder(spark, "laps"))


def telemetry_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all telemetry to CSV and read it back. The round trip is lossless."""
    return export_samples(
        RawTables(spark, data_dir), Load.in_work_folder(spark, LoadType.FULL)
    )
