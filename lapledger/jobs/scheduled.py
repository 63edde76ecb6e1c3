"""Scheduled jobs that choose a full or incremental load for each series based on its load history."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lapledger.domain import (
    DATABASE_SEASONS,
    QUERY_EXTRACT_DATE,
    SEASON_KEY,
    LoadType,
    Seasons,
)
from lapledger.jobs.change_capture import staged_rows
from lapledger.jobs.database import Database
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.execution import build_id_prefilter
from lapledger.operators.joins import lookup_join
from lapledger.plans.feeds import race_entries
from lapledger.plans.load_planning import (
    choose_load_types,
    is_after_watermark,
    is_due_for_load,
)
from lapledger.plans.result_changes import STAGED_VALUE_COLUMNS
from lapledger.sinks.journal import run_steps
from lapledger.sinks.loads import Load, write_table
from lapledger.sources.tables import RawTables
from lapledger.workspace import new_work_folder


class _PlannedRun(ABC):
    """Base class for runs against a state folder's database. The first step is ``plan`` and the last is ``history``.

    The first run in a folder bootstraps from the raw load history and the raw staging table. The plan is
    persisted first, so a restart reuses the same load types even if the history has since changed.
    """

    def __init__(
        self,
        raw: RawTables,
        extract_date: date,
        state_dir: str,
        seasons: Seasons = DATABASE_SEASONS,
    ) -> None:
        self._raw = raw
        self._extract_date = extract_date
        self._state_dir = state_dir
        self._seasons = seasons
        self._label = f"Scheduled-{extract_date}"
        self._run_dir = f"{state_dir}/runs/{self._label}"
        self.database = Database(raw.spark, state_dir)

    def run(self, stop_after: str | None = None) -> None:
        """Run all steps, or resume an interrupted run with the remaining ones."""
        steps = {"plan": self._plan, **self._loading_steps(), "history": self._record}
        run_steps(self._raw.spark, f"{self._run_dir}/journal", steps, stop_after)

    @abstractmethod
    def _loading_steps(self) -> dict[str, Callable[[], object]]:
        """Return the steps to run between ``plan`` and ``history``. Each must be idempotent."""

    def _plan(self) -> None:
        self.database.adopt(self._raw)
        plan = choose_load_types(
            self.database.history.read(before=self._label), self._raw.race_schedule
        )
        write_table(plan, self._run_dir, "plan")

    def _record(self) -> None:
        self.database.history.record_each(
            self._written("plan"), self._extract_date, self._label
        )

    def _series_for(self, load_type: LoadType) -> DataFrame:
        return self._written("plan").filter(col("load_type") == load_type)

    def _written(self, step: str) -> DataFrame:
        return self._raw.spark.read.parquet(f"{self._run_dir}/{step}")


class ScheduledDatabaseRun(_PlannedRun):
    """Loads season, qualifying and results through CSV, staging and production, then publishes standings by date."""

    def standings(self) -> DataFrame:
        """Return driver and constructor standings as of each race date, with each series' load type."""
        standings_dfs = (
            table.read().withColumns(
                {"championship": lit(f"{name}s"), "entrant_ref": col(table.entrant)}
            )
            for name, table in self.database.standings.items()
        )
        df = lookup_join(
            union_by_name(*standings_dfs), self._written("plan"), "series_id"
        )
        points = col("cumulative_points").alias("points")
        return df.select(
            *SEASON_KEY,
            "championship",
            "race_date",
            "entrant_ref",
            "load_type",
            points,
            "standing",
        )

    def _loading_steps(self) -> dict[str, Callable[[], object]]:
        return {
            "full": self._stage_full,
            "incremental": self._stage_incremental,
            "publish": lambda: self.database.publish_changes(self._raw.race_schedule),
        }

    def _stage_full(self) -> None:
        series = self._series_for(LoadType.FULL)
        if not series.isEmpty():
            load = Load(LoadType.FULL, self._extract_date, self._state_dir)
            self.database.stage_seasons(self._raw, load, self._seasons, series)

    def _stage_incremental(self) -> None:
        weekends = self._raw.race_schedule.join(
            self._series_for(LoadType.INCREMENTAL), "series_id"
        )
        load = Load(LoadType.INCREMENTAL, self._extract_date, self._state_dir)
        self.database.stage_weekends(
            self._raw, load, weekends.filter(is_after_watermark("event_date"))
        )


class ScheduledRun(_PlannedRun):
    """Lightweight run that updates only the race results staging table from the timing feed."""

    def summary(self) -> DataFrame:
        """Return each series' load type and its extracted, staged and load history row counts."""
        metric_sources = {
            "extracted_rows": self._written("extract"),
            "staged_rows": self.database.results.read().join(
                self._raw.race_schedule, "weekend_id"
            ),
            "history_lines": self.database.history.read(),
        }
        summary = self._written("plan").select("series_id", "load_type")
        for metric, df in metric_sources.items():
            summary = summary.join(
                df.groupBy("series_id").agg(count("*").alias(metric)),
                "series_id",
                "left",
            )
        return summary.fillna(0)

    def _loading_steps(self) -> dict[str, Callable[[], object]]:
        return {"extract": self._extract, "staging": self._stage}

    def _extract(self) -> None:
        schedule_with_plan = self._raw.race_schedule.join(
            self._written("plan"), "series_id"
        )
        weekends = schedule_with_plan.filter(
            is_due_for_load("load_type", self._seasons)
        )
        results = build_id_prefilter(weekends.select("weekend_id"))(
            self._raw.session_results
        )
        write_table(
            race_entries(results, weekends, *STAGED_VALUE_COLUMNS),
            self._run_dir,
            "extract",
        )

    def _stage(self) -> None:
        staging = self.database.results
        reloaded_weekends = self._raw.race_schedule.join(
            self._series_for(LoadType.FULL), "series_id"
        )
        updates = staged_rows(self._written("extract"), self._extract_date)
        staging.upsert(
            updates,
            self._label,
            clearing=staging.read().join(reloaded_weekends, "weekend_id", "left_semi"),
        )


def scheduled_database_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled pipeline with per-series load types and return both standings as of each race date."""
    run = ScheduledDatabaseRun(
        RawTables(spark, data_dir),
        QUERY_EXTRACT_DATE,
        new_work_folder(spark, "scheduled"),
    )
    run.run()
    run.database.create_views()
    return run.standings()


def scheduled_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a scheduled run after staging, restart it, and return its summary."""
    raw = RawTables(spark, data_dir)
    state_dir = new_work_folder(spark, "scheduled")
    ScheduledRun(raw, QUERY_EXTRACT_DATE, state_dir).run(stop_after="staging")
    restarted_run = ScheduledRun(raw, QUERY_EXTRACT_DATE, state_dir)
    restarted_run.run()
    return restarted_run.summary()
