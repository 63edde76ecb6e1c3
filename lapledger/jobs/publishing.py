"""Serving tables for dashboards: standings after each race, per-date views, and the career stats cache."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapledger.domain import SEASON_KEY, LoadType
from lapledger.plans.careers import summarise_careers
from lapledger.plans.feeds import race_entries
from lapledger.plans.standings import compute_standings_by_race
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.tables import RawTables
from lapledger.workspace import new_work_folder

# Maps each championship to its entrant key column.
CHAMPIONSHIPS = {"driver": "driver_ref", "constructor": "team_ref"}


class StandingsTable(KeyedTable):
    """One championship's standings as of each race date, stored in a single table with per-date views."""

    def __init__(self, spark: SparkSession, folder: str, championship: str) -> None:
        self.name = f"{championship}_standings"
        self.entrant = CHAMPIONSHIPS[championship]
        super().__init__(spark, f"{folder}/{self.name}", SEASON_KEY)

    def publish(
        self,
        entries: DataFrame,
        load_type: LoadType = LoadType.FULL,
        seasons: DataFrame | None = None,
    ) -> None:
        """Write standings from race entries covering whole seasons. Any ``seasons`` with no entries are cleared."""
        self.load(
            compute_standings_by_race(entries, self.entrant),
            load_type,
            clearing=seasons,
        )

    def create_view(self, race_date: date) -> str:
        """Create a temp view of one date's standings and return its name, e.g. ``driver_standings_2023_05_07``."""
        return self._offer(self.read(), race_date)

    def create_dated_views(self) -> list[str]:
        """Create a temp view per race date. The view count is bounded by calendar dates, regardless of series count."""
        standings = self.read()
        race_dates = sorted(
            row.race_date for row in standings.select("race_date").distinct().collect()
        )
        return [self._offer(standings, race_date) for race_date in race_dates]

    def create_latest_view(self) -> str | None:
        """Create a temp view for the latest race date, if there is one."""
        race_date = self.read().agg(F.max("race_date")).first()[0]
        return self.create_view(race_date) if race_date else None

    def _offer(self, standings: DataFrame, race_date: date) -> str:
        view_name = f"{self.name}_{race_date:%Y_%m_%d}"
        standings.filter(f"race_date = DATE '{race_date}'").createOrReplaceTempView(
            view_name
        )
        return view_name


class CareerCache(KeyedTable):
    """Precomputed career stats per driver, so dashboards avoid a full scan of the results."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["driver_ref"])

    def refresh(self, raw: RawTables) -> None:
        """Rebuild the cache. Lookups read the previous version until the write completes."""
        entries = race_entries(
            raw.session_results,
            raw.race_schedule,
            "driver_ref",
            "finish_position",
            "points",
        )
        # Sort by key so Parquet min/max statistics prune a lookup to a single row group.
        self.replace(summarise_careers(entries).orderBy("driver_ref"))

    def lookup(self, driver_ref: str) -> DataFrame:
        """Return one driver's career stats, reading only the cache."""
        return self.read().filter(col("driver_ref") == driver_ref)


def _publish_standings(raw: RawTables, championship: str) -> DataFrame:
    table = StandingsTable(
        raw.spark, new_work_folder(raw.spark, "standings"), championship
    )
    table.publish(
        race_entries(raw.session_results, raw.race_schedule, table.entrant, "points")
    )
    table.create_latest_view()
    return table.read()


def driver_standings_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers' championship standings as of each race date."""
    return _publish_standings(RawTables(spark, data_dir), "driver")


def constructor_standings_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constructors' championship standings as of each race date."""
    return _publish_standings(RawTables(spark, data_dir), "constructor")


def lookup_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the career stats cache and return its contents."""
    cache = CareerCache(spark, new_work_folder(spark, "career-cache"))
    cache.refresh(RawTables(spark, data_dir))
    return cache.read()
