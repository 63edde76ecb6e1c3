"""Change data capture for race results: only new or changed rows are written to the staging table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapledger.domain import ENTRY_KEY, LoadType
from lapledger.jobs.extracts import get_starting_watermarks
from lapledger.operators.changes import UNCHANGED
from lapledger.operators.execution import build_id_prefilter
from lapledger.plans.feeds import race_entries
from lapledger.plans.load_planning import get_races_after_watermark
from lapledger.plans.result_changes import (
    ENTRANT_NAME_COLUMNS,
    STAGED_VALUE_COLUMNS,
    compare_with_stored,
    evaluate_load_gate,
)
from lapledger.sinks.loads import Load
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.schemas import RAW_SCHEMAS
from lapledger.sources.tables import RawTables
from lapledger.workspace import temporary_table


class ResultsStaging(KeyedTable):
    """Staging table for race results under ``output_dir``, with one row per weekend and car.

    Rows also include driver and team names if the load that wrote them provided those columns.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        schema = ", ".join(
            [
                RAW_SCHEMAS["stored_results"],
                *(f"{name} string" for name in ENTRANT_NAME_COLUMNS),
            ]
        )
        super().__init__(
            spark,
            f"{output_dir}/staging/Results",
            ENTRY_KEY,
            schema,
            sort_by=["weekend_id"],
        )

    def capture(self, incoming_df: DataFrame, load: Load) -> bool:
        """Upsert new or changed results. If there are none, skip the write and return False."""
        changes_df = compare_with_stored(
            incoming_df, self.rows_for(incoming_df)
        ).filter(col("change_kind") != UNCHANGED)
        return self.upsert_if_any(
            staged_rows(changes_df, load.extract_date), load.label
        )


def staged_rows(results_df: DataFrame, extract_date: date) -> DataFrame:
    """Select the staging table columns from the results and add the load's ``extract_date``."""
    name_columns = (name for name in ENTRANT_NAME_COLUMNS if name in results_df.columns)
    return results_df.select(
        *ENTRY_KEY,
        *STAGED_VALUE_COLUMNS,
        lit(extract_date).alias("extract_date"),
        *name_columns,
    )


def run_change_detection(raw: RawTables, load: Load) -> DataFrame:
    """Write new and changed rows to ``ChangedResults`` and report whether the load should proceed for each series."""
    watermarks_df = get_starting_watermarks(raw, load)
    weekends_df = get_races_after_watermark(raw.race_schedule, watermarks_df)
    results_df, stored_df = map(
        build_id_prefilter(weekends_df.select("weekend_id")),
        (raw.session_results, raw.stored_results),
    )
    comparison_df = compare_with_stored(
        race_entries(results_df, weekends_df, *STAGED_VALUE_COLUMNS), stored_df
    )
    with temporary_table(
        comparison_df.select(
            "series_id", *ENTRY_KEY, *STAGED_VALUE_COLUMNS, "change_kind"
        )
    ) as df:
        load.write_csv("ChangedResults", df.filter(col("change_kind") != UNCHANGED))
        return load.report("change_gate", evaluate_load_gate(df, watermarks_df))


def change_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which series have new or changed results in an incremental run."""
    return run_change_detection(
        RawTables(spark, data_dir), Load.in_work_folder(spark, LoadType.INCREMENTAL)
    )


def change_capture_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert source changes and return the staging table with a ``change_kind`` for each row."""
    raw = RawTables(spark, data_dir)
    load = Load.in_work_folder(spark, LoadType.INCREMENTAL)
    staging = ResultsStaging(spark, load.output_dir)
    staging.adopt(raw.stored_results.distinct())
    staging.capture(
        race_entries(raw.session_results, raw.race_schedule, *STAGED_VALUE_COLUMNS),
        load,
    )
    merged_df = staging.read().drop(*ENTRANT_NAME_COLUMNS)
    return compare_with_stored(merged_df, staging.read(before=load.label)).select(
        *merged_df.columns, "change_kind"
    )
