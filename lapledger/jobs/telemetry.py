"""Full and incremental loads at the telemetry grain."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lapledger.domain import QUALIFYING, RACE, TELEMETRY_SEASONS, LoadType, Seasons
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.execution import build_id_prefilter, run_concurrently
from lapledger.plans import telemetry_grain
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import in_session
from lapledger.plans.load_planning import get_watermarks, get_races_after_watermark
from lapledger.sinks.history import LoadHistory
from lapledger.plans.telemetry_grain import SessionFeeds
from lapledger.sinks.journal import run_steps
from lapledger.sinks.loads import Load
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.tables import RawTables

TABLE_NAMES = {QUALIFYING: "QualifyingTelem", RACE: "RaceTelem"}


@dataclass(frozen=True)
class TelemetryJob:
    """Writes qualifying and race telemetry as dated CSV, compressed because every sample repeats its lap's columns.

    A full load covers the season range. An incremental load covers the races after each series' watermark,
    but reloads qualifying for the whole range, using a schema with driver names and fresh tyre sets.

    Telemetry tracks its own watermarks, so an earlier results load cannot cause it to skip races. A series
    without one falls back to the raw load history, then to the date of the first load into the output folder.
    """

    raw: RawTables
    load: Load
    seasons: Seasons = TELEMETRY_SEASONS

    def run(self, stop_after: str | None = None) -> None:
        """Run the ``qualifying``, ``race`` and ``report`` steps, or resume an interrupted run."""
        steps = {
            "qualifying": partial(self.extract, QUALIFYING),
            "race": partial(self.extract, RACE),
            "report": self._write_report,
        }
        run_name = (
            f"telemetry-{self.load.label}-{self.seasons.first}-{self.seasons.last}"
        )
        run_steps(
            self.raw.spark,
            f"{self.load.output_dir}/journal/{run_name}",
            steps,
            stop_after,
        )

    def extract(self, session_code: str) -> DataFrame:
        """Write telemetry for one session type, report skipped data, and return the rows read back from the output."""
        table_name = TABLE_NAMES[session_code]
        feeds = self._feeds(session_code)
        written_rows, _ = run_concurrently(
            self.raw.spark,
            lambda: self.load.write_csv(
                table_name, self._rows(session_code, feeds), compressed=True
            ),
            lambda: self._report_cars(table_name, feeds),
        )
        if session_code == RACE:
            self._move_marks()
        return written_rows

    def report(self) -> DataFrame:
        """Return the completed run's report, with one row per scheduled session."""
        return self._reported("sessions")

    def _report_cars(self, table_name: str, feeds: SessionFeeds) -> None:
        car_totals = self.load.report(
            f"{table_name}_cars", telemetry_grain.compute_car_totals(feeds)
        )
        self.load.report(
            f"{table_name}_skipped", telemetry_grain.build_skipped_report(car_totals)
        )

    def _write_report(self) -> None:
        car_totals = union_by_name(
            *(
                self._reported(f"{table_name}_cars")
                for table_name in TABLE_NAMES.values()
            )
        )
        self.load.report("sessions", telemetry_grain.build_session_report(car_totals))

    def _reported(self, name: str) -> DataFrame:
        return self.raw.spark.read.parquet(f"{self.load.report_dir}/{name}")

    @cached_property
    def _own_marks(self) -> KeyedTable:
        path = f"{self.load.output_dir}/telemetry_marks"
        return KeyedTable(
            self.raw.spark, path, ["series_id"], "series_id bigint, mark date"
        )

    def _marks(self) -> DataFrame:
        """Return the watermarks from before this load, so a rerun selects the same races."""
        output_history = LoadHistory(self.raw.spark, self.load.output_dir).read()
        load_dates = output_history.select(
            "series_id", col("extract_date").alias("mark")
        ).dropna()
        sources = (
            self._own_marks.read(before=self.load.label),
            get_watermarks(self.raw.load_history),
            load_dates,
        )
        ranked_watermarks = union_by_name(
            *(df.withColumn("rank", lit(rank)) for rank, df in enumerate(sources))
        )
        return ranked_watermarks.groupBy("series_id").agg(
            F.min(struct("rank", "mark"))["mark"].alias("mark")
        )

    def _move_marks(self) -> None:
        """Advance the watermarks. A backfill of past seasons leaves them unchanged, as it excludes newer races."""
        extract_date = self.load.extract_date
        if self.load.load_type == LoadType.INCREMENTAL:
            series = self._marks()
        elif self.seasons.first <= extract_date.year <= self.seasons.last:
            series = self.raw.race_schedule
        else:
            return
        self._own_marks.upsert(
            series.select("series_id", lit(extract_date).alias("mark")).distinct(),
            self.load.label,
        )

    def _rows(self, session_code: str, feeds: SessionFeeds) -> DataFrame:
        if session_code == RACE:
            return telemetry_grain.build_race_telemetry(feeds)
        if self.load.load_type == LoadType.FULL:
            return telemetry_grain.build_qualifying_telemetry(feeds)
        return telemetry_grain.build_named_qualifying_telemetry(
            feeds, self.raw.session_results
        )

    def _feeds(self, session_code: str) -> SessionFeeds:
        raw = self.raw
        if session_code == RACE and self.load.load_type == LoadType.INCREMENTAL:
            weekends = get_races_after_watermark(raw.race_schedule, self._marks())
        else:
            weekends = filter_scheduled_races(raw.race_schedule, self.seasons)
        prefilter_by_weekend = build_id_prefilter(weekends.select("weekend_id"))
        laps, weather, samples = (
            prefilter_by_weekend(feed.filter(in_session(session_code)))
            for feed in (raw.laps, raw.weather_samples, raw.car_samples)
        )
        return SessionFeeds(
            weekends.withColumn("session_code", lit(session_code)),
            laps,
            weather,
            samples,
        )


def _build_query_job(raw: RawTables, load_type: LoadType) -> TelemetryJob:
    return TelemetryJob(raw, Load.in_work_folder(raw.spark, load_type))


def full_load_quali_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of qualifying telemetry, enriching each sample with lap, tyre, weather and pole lap data."""
    return _build_query_job(RawTables(spark, data_dir), LoadType.FULL).extract(
        QUALIFYING
    )


def full_load_race_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of race telemetry, enriching samples with lap, pit time, tyre, weather and fastest lap data."""
    return _build_query_job(RawTables(spark, data_dir), LoadType.FULL).extract(RACE)


def incremental_quali_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load qualifying telemetry with the incremental schema, which includes driver names and fresh tyre sets."""
    return _build_query_job(RawTables(spark, data_dir), LoadType.INCREMENTAL).extract(
        QUALIFYING
    )


def incremental_race_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load telemetry for all races held since each series' last load."""
    return _build_query_job(RawTables(spark, data_dir), LoadType.INCREMENTAL).extract(
        RACE
    )


def telemetry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full telemetry load after qualifying, restart it, and return its session report."""
    job = _build_query_job(RawTables(spark, data_dir), LoadType.FULL)
    job.run(stop_after="qualifying")
    job.run()
    return job.report()
