"""End-to-end database runs: extract, stage, normalise, publish, and only then record the load date.

Full and incremental runs share the same tables, so a folder can be initialised with a full run and
kept up to date with incremental ones. An interrupted run can safely be rerun.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, nullif

from lapledger.domain import (
    DATABASE_SEASONS,
    QUERY_EXTRACT_DATE,
    ROUND_KEY,
    SEASON_KEY,
    LoadType,
    Seasons,
)
from lapledger.functions.numbers import any_number, plain_decimal
from lapledger.jobs.change_capture import ResultsStaging, staged_rows
from lapledger.jobs.extracts import (
    extract_latest_car_entries,
    extract_qualifying,
    extract_season,
    get_starting_watermarks,
)
from lapledger.jobs.production import ProductionTables
from lapledger.jobs.publishing import CHAMPIONSHIPS, StandingsTable
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.execution import run_concurrently
from lapledger.operators.joins import lookup_join
from lapledger.plans import grains
from lapledger.plans.calendar import is_race
from lapledger.plans.feeds import race_entries
from lapledger.plans.load_planning import get_races_after_watermark
from lapledger.plans.qualifying import SEGMENTS
from lapledger.plans.result_changes import ENTRANT_NAME_COLUMNS
from lapledger.plans.standings import build_points_table
from lapledger.sinks.history import LoadHistory
from lapledger.sinks.loads import Load
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.documents import (
    DOCUMENT_ORDER,
    QUALIFYING_ENDPOINT,
    RESULTS_ENDPOINT,
)
from lapledger.sources.extract_files import (
    QUALIFYING_EXTRACT,
    RESULTS_EXTRACT,
    SEASON_EXTRACT,
)
from lapledger.sources.tables import RawTables
from lapledger.workspace import Folder, new_work_folder, temporary_table

# Map extract file columns to their names in the results staging table and in document entries.
_STAGED_RESULT_RENAMES = {
    "car_number": "driver_number",
    "start_pos": "grid_position",
    "race_points": "points",
}
_ENTRY_RENAMES = {
    "quali_date": "race_date",
    "quali_time": "race_time",
    "quali_pos": "position",
    "car_no": "permanent_number",
    "driver_id": "driver_code",
} | {f"best_{segment}": segment for segment in SEGMENTS}


class Database:
    """The staging, production and published tables of one output folder."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._bookmarks = Folder(spark, f"{output_dir}/published/bookmarks")
        self.history = LoadHistory(spark, output_dir)
        self.season, self.qualifying = (
            KeyedTable(
                spark,
                f"{output_dir}/staging/{extract.name}",
                ROUND_KEY,
                extract.schema,
                sort_by=SEASON_KEY,
            )
            for extract in (SEASON_EXTRACT, QUALIFYING_EXTRACT)
        )
        self.results = ResultsStaging(spark, output_dir)
        self.production = ProductionTables(spark, f"{output_dir}/production")
        self.standings = {
            name: StandingsTable(spark, f"{output_dir}/published", name)
            for name in CHAMPIONSHIPS
        }
        self.driver_points = KeyedTable(
            spark, f"{output_dir}/published/driver_points", SEASON_KEY
        )

    def run_full(
        self, raw: RawTables, extract_date: date, seasons: Seasons = DATABASE_SEASONS
    ) -> Load:
        """Overwrite the database with a range of seasons and start a new load history."""
        load = Load(LoadType.FULL, extract_date, self._output_dir)
        self.stage_seasons(raw, load, seasons)
        self._publish_all(raw.race_schedule)
        self.history.record(load, raw.race_schedule)
        return load

    def run_incremental(self, raw: RawTables, extract_date: date) -> Load:
        """Load the races held since each series' watermark, leaving series with no new data unchanged.

        Every series with a watermark gets a history row at the start. Its date, the new watermark, is set at the
        end. A race that is published after that is left to the catch-up job.
        """
        load = Load(LoadType.INCREMENTAL, extract_date, self._output_dir)
        self.adopt(raw)
        watermarks = get_starting_watermarks(raw, load)
        self.history.begin(load, watermarks)
        self.stage_weekends(
            raw,
            load,
            get_races_after_watermark(raw.race_schedule, watermarks),
            read_points=any_number,
        )
        self.publish_changes(raw.race_schedule)
        self.history.record(load, watermarks)
        return load

    def adopt(self, raw: RawTables) -> None:
        """Bootstrap an empty folder from the raw load history and the raw staging table."""
        run_concurrently(
            self._spark,
            lambda: self.history.adopt(raw.load_history),
            lambda: self.results.adopt(raw.stored_results.distinct()),
        )

    def stage_seasons(
        self,
        raw: RawTables,
        load: Load,
        seasons: Seasons,
        series: DataFrame | None = None,
    ) -> None:
        """Extract all grains for the given seasons and overwrite staging, either entirely or only for ``series``."""

        def filter_by_series(df: DataFrame) -> DataFrame:
            return (
                df
                if series is None
                else lookup_join(df, series, "series_id", "left_semi")
            )

        def stage(
            table: KeyedTable,
            extract: Callable[[DataFrame, Load], DataFrame],
            source: DataFrame,
        ) -> None:
            extracted = extract(filter_by_series(source.filter(is_race(seasons))), load)
            if series is None:
                table.replace(extracted, load.label)
            else:
                staged = (
                    table.read().join(raw.race_schedule, "weekend_id")
                    if table is self.results
                    else table.read()
                )
                table.upsert(extracted, load.label, clearing=filter_by_series(staged))

        run_concurrently(
            self._spark,
            lambda: stage(self.season, extract_season, raw.result_docs),
            lambda: stage(self.qualifying, extract_qualifying, raw.qualifying_docs),
            lambda: stage(
                self.results,
                partial(_extract_timed_results, raw.session_results),
                raw.race_schedule,
            ),
        )

    def stage_weekends(
        self,
        raw: RawTables,
        load: Load,
        weekends: DataFrame,
        read_points: Callable[[str], Column] = plain_decimal,
    ) -> list[DataFrame]:
        """Extract results and qualifying from the documents of the given scheduled weekends, and return both.

        Only new or changed rows are upserted into staging.
        """

        def build_result_rows(entries: DataFrame) -> DataFrame:
            return grains.build_incremental_result_rows(
                entries.join(pending_weekends, ROUND_KEY), read_points
            )

        def stage_results() -> DataFrame:
            written = extract_latest_car_entries(
                pending_weekends,
                load,
                raw.result_docs,
                RESULTS_ENDPOINT,
                build_result_rows,
            )
            renames = _STAGED_RESULT_RENAMES | {"driver_status_update": "status_text"}
            self.results.capture(
                RESULTS_EXTRACT.conform(written).withColumnsRenamed(renames), load
            )
            return written

        def stage_qualifying() -> DataFrame:
            written = extract_latest_car_entries(
                pending_weekends,
                load,
                raw.qualifying_docs,
                QUALIFYING_ENDPOINT,
                grains.new_qualifying_rows,
            )
            self.qualifying.upsert_newer(
                QUALIFYING_EXTRACT.conform(written), DOCUMENT_ORDER, load.label
            )
            return written

        with temporary_table(
            weekends.select("weekend_id", *ROUND_KEY)
        ) as pending_weekends:
            return run_concurrently(self._spark, stage_results, stage_qualifying)

    def publish_changes(self, schedule: DataFrame) -> None:
        """Refresh the seasons that any run has changed in staging since the last publish."""
        published_writes = self._published_writes()
        if not published_writes:
            self._publish_all(schedule)
            return
        results, qualifying, season = map(
            KeyedTable.written_after, self._staging_tables(), published_writes
        )
        changes = (results.join(schedule, "weekend_id"), qualifying, season)
        with temporary_table(
            union_by_name(*(df.select(SEASON_KEY) for df in changes)).distinct()
        ) as changed_seasons:
            if not changed_seasons.isEmpty():
                staged = (
                    self.qualifying.rows_for(qualifying),
                    self.season.rows_for(changed_seasons, SEASON_KEY),
                )
                self._publish(
                    *staged,
                    schedule.join(changed_seasons, SEASON_KEY),
                    LoadType.INCREMENTAL,
                )

    def create_views(self) -> None:
        """Register temp views for the current production and published tables and each race date's standings."""
        published = {table.name: table for table in self.standings.values()} | {
            "driver_points": self.driver_points
        }
        for name, table in (self.production.written_tables() | published).items():
            table.read().createOrReplaceTempView(name)
        run_concurrently(
            self._spark,
            *(table.create_dated_views for table in self.standings.values()),
        )

    def row_counts(self, load: Load) -> DataFrame:
        """Count the rows of the main tables per season, including rows quarantined by the full load."""
        rejects = {
            name: self._spark.read.parquet(f"{load.quarantine_dir}/{name}")
            for name in ("Season", "Qualifying")
        }
        tables = [
            ("Season", self.season.read()),
            ("Qualifying", self.qualifying.read()),
            *rejects.items(),
            (
                "Results",
                self.production.results.read().join(
                    self.production.races.read(), "race_key"
                ),
            ),
            ("RaceTeam", self.production.race_team.read()),
            ("DriverStandings", self.standings["driver"].read()),
            ("ConstructorStandings", self.standings["constructor"].read()),
        ]
        combined = union_by_name(
            *(
                df.select(*SEASON_KEY, lit(name).alias("table_name"))
                for name, df in tables
            )
        )
        return combined.groupBy(combined.columns).agg(count("*").alias("row_count"))

    def _publish_all(self, schedule: DataFrame) -> None:
        self._publish(
            self.qualifying.read(), self.season.read(), schedule, LoadType.FULL
        )

    def _publish(
        self,
        qualifying: DataFrame,
        season: DataFrame,
        weekends: DataFrame,
        load_type: LoadType,
    ) -> None:
        """Write all downstream tables for the given staged rows. ``weekends`` must cover complete seasons."""
        entries = qualifying.withColumns(
            {name: col(name).cast("string") for name in _ENTRY_RENAMES}
        )
        entries = entries.withColumnsRenamed(_ENTRY_RENAMES)
        with temporary_table(
            lookup_join(self.results.read(), weekends, "weekend_id")
        ) as results:
            race_results = results.filter(is_race())
            run_concurrently(
                self._spark,
                lambda: self.production.load(
                    load_type, entries, race_results, weekends, season
                ),
                lambda: self.driver_points.load(
                    build_points_table(results, "driver_ref"),
                    load_type,
                    clearing=weekends,
                ),
                *(
                    partial(table.publish, race_results, load_type, weekends)
                    for table in self.standings.values()
                ),
            )
        self._bookmarks.touch(
            "-".join(str(table.last_write()) for table in self._staging_tables())
        )

    def _staging_tables(self) -> tuple[KeyedTable, ...]:
        return self.results, self.qualifying, self.season

    def _published_writes(self) -> tuple[int, ...] | None:
        """Return the last published write of each staging table, or None if nothing has been published."""
        return max(
            (
                tuple(map(int, name.split("-")))
                for name in self._bookmarks.find("*-*-*")
            ),
            default=None,
        )


def _extract_timed_results(
    results: DataFrame, weekends: DataFrame, load: Load
) -> DataFrame:
    written = load.write_csv(
        "Results",
        grains.build_result_rows(
            race_entries(results, weekends, *grains.RESULT_INPUT_COLUMNS)
        ),
    )
    # The CSV uses "0" as a sentinel for a blank name.
    cleaned = written.withColumns(
        {name: nullif(name, lit("0")) for name in ENTRANT_NAME_COLUMNS}
    )
    return staged_rows(
        cleaned.withColumnsRenamed(_STAGED_RESULT_RENAMES), load.extract_date
    )


def database_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load end to end and return the row counts per table and season."""
    database = Database(spark, new_work_folder(spark, "database"))
    return database.row_counts(
        database.run_full(RawTables(spark, data_dir), QUERY_EXTRACT_DATE)
    )


def database_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load end to end and return the updated drivers' championship."""
    database = Database(spark, new_work_folder(spark, "database"))
    database.run_incremental(RawTables(spark, data_dir), QUERY_EXTRACT_DATE)
    return database.driver_points.read()
