"""Backfill a database with data that arrived behind its watermarks. Neither backfill advances a watermark."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from lapledger.domain import (
    DATABASE_SEASONS,
    QUERY_EXTRACT_DATE,
    ROUND_KEY,
    SEASON_KEY,
    LoadType,
    Seasons,
)
from lapledger.functions.racing import total_points
from lapledger.functions.text import is_filled
from lapledger.jobs.database import Database
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.groups import with_shared_rank
from lapledger.operators.joins import lookup_join
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import race_entries
from lapledger.plans.load_planning import get_watermarks, find_missed_races
from lapledger.plans.result_changes import STAGED_VALUE_COLUMNS
from lapledger.sinks.loads import Load
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.schemas import get_raw_column_ddl
from lapledger.sources.tables import RawTables
from lapledger.workspace import new_work_folder

_WEEKEND_COLUMNS = ["weekend_id", *ROUND_KEY]
_GRAINS = ("Results", "Qualifying")


class BackfillJob:
    """Backfill late races and penalties into the database in ``state_dir``, with job files under ``catch-up``.

    ``lacking`` tracks late weekends that still have no valid document for a ``grain``. They are retried on
    every run, even if the other grain has since been loaded.
    """

    def __init__(self, raw: RawTables, extract_date: date, state_dir: str) -> None:
        self._raw = raw
        self.database = Database(raw.spark, state_dir)
        self.load = Load(LoadType.INCREMENTAL, extract_date, f"{state_dir}/catch-up")
        schema = (
            f"{get_raw_column_ddl('race_schedule', _WEEKEND_COLUMNS)}, grain string"
        )
        self.lacking = KeyedTable(
            raw.spark, f"{self.load.output_dir}/lacking", ["weekend_id"], schema
        )

    def load_late_races(self) -> DataFrame:
        """Load and publish results and qualifying data for races up to the watermark that have no staged result.

        Returns one row per loaded entry, with its season, ``driver_ref`` and ``grain``.
        """
        raw, database = self._raw, self.database
        database.adopt(raw)
        missed_races_df = find_missed_races(
            raw.race_schedule,
            get_watermarks(database.history.read()),
            database.results.read(),
        )
        pending_df = self.load.report(
            "weekends",
            union_by_name(missed_races_df, self.lacking.read())
            .select(_WEEKEND_COLUMNS)
            .distinct(),
        )
        # Mark all pending weekends as missing until the reports are written, so a failure between the two grains retries both.
        self.lacking.replace(
            pending_df.withColumn("grain", explode(lit(list(_GRAINS))))
        )
        results_df, qualifying_df = database.stage_weekends(raw, self.load, pending_df)
        report_dfs = (
            raw.spark.read.parquet(f"{self.load.report_dir}/{grain}_lacking")
            for grain in _GRAINS
        )
        self.lacking.replace(_union_with_grain(*report_dfs))
        database.publish_changes(raw.race_schedule)
        return _union_with_grain(
            *(
                df.select(*SEASON_KEY, "driver_ref")
                for df in (results_df, qualifying_df.join(pending_df, ROUND_KEY))
            )
        )

    def load_penalties(self, seasons: Seasons = DATABASE_SEASONS) -> None:
        """Compare full seasons of the timing feed with staging, then upsert and publish new or changed results."""
        raw = self._raw
        self.database.adopt(raw)
        results_df = race_entries(
            raw.session_results,
            filter_scheduled_races(raw.race_schedule, seasons),
            *STAGED_VALUE_COLUMNS,
        )
        self.database.results.capture(results_df, self.load)
        self.database.publish_changes(raw.race_schedule)

    def championships_after(self, loaded_df: DataFrame) -> DataFrame:
        """Return driver standings for the backfilled seasons, with counts of added entries per driver and grain."""
        weekends_df = self._raw.race_schedule.join(
            loaded_df.select(SEASON_KEY).distinct(), SEASON_KEY
        )
        combined_df = union_by_name(
            loaded_df,
            lookup_join(self.database.results.read(), weekends_df, "weekend_id"),
        )
        added_counts = (
            count_if(col("grain") == grain).alias(f"added_{grain.lower()}")
            for grain in _GRAINS
        )
        by_driver = combined_df.filter(is_filled("driver_ref")).groupBy(
            *SEASON_KEY, "driver_ref"
        )
        totals_df = by_driver.agg(*added_counts, total_points("points").alias("points"))
        return with_shared_rank(
            totals_df, SEASON_KEY, "points", "standing", highest_first=True
        )


def _union_with_grain(*dfs: DataFrame) -> DataFrame:
    return union_by_name(
        *(
            df.withColumn("grain", lit(grain))
            for grain, df in zip(_GRAINS, dfs, strict=True)
        )
    )


def late_race_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill races that arrived behind the watermarks and return driver standings for the affected seasons."""
    backfill = BackfillJob(
        RawTables(spark, data_dir),
        QUERY_EXTRACT_DATE,
        new_work_folder(spark, "database"),
    )
    return backfill.championships_after(backfill.load_late_races())
