"""Warehouse loads for a star schema covering all three grains and a copy of the standings.

All data enters the warehouse through a staging folder of Parquet tables. The staging step reads the
raw feeds; the load step depends only on the staged tables.
"""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    max_by,
    when,
)

from lapledger.domain import ROUND_KEY, SEASON_KEY, TELEMETRY_SEASONS, LoadType, Seasons
from lapledger.functions.racing import total_points
from lapledger.jobs.deliveries import SourceChangeTracker
from lapledger.operators.changes import INSERTED, UNCHANGED, classify_changes
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.execution import run_concurrently
from lapledger.operators.keys import assert_no_violations
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import race_entries
from lapledger.plans.standings import compute_standings_by_race
from lapledger.plans.warehouse_grains import GRAIN_SOURCES, build_warehouse_grains
from lapledger.sinks.dimensions import (
    Dimension,
    DimensionTable,
    validate_dimension_keys,
    with_keys,
)
from lapledger.sinks.loads import write_table
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.tables import RawTables
from lapledger.workspace import Folder, materialize, new_work_folder

_RACE_ORDER = ("season_year", "race_round", "weekend_id")
_CAR_ORDER = (*_RACE_ORDER, "driver_number")

DIM_CIRCUIT = Dimension(
    name="dim_circuit",
    surrogate_key="circuit_key",
    natural_key=["circuit_ref"],
    attributes={"track_name": "string", "city": "string", "country": "string"},
    order=_RACE_ORDER,
    skips_nulls=True,
)
DIM_DRIVER = Dimension(
    name="dim_driver",
    surrogate_key="driver_key",
    natural_key=["driver_ref"],
    attributes={
        "full_name": "string",
        "driver_nationality": "string",
        "date_of_birth": "date",
    },
    order=_CAR_ORDER,
    skips_nulls=True,
)
DIM_TEAM = Dimension(
    name="dim_team",
    surrogate_key="team_key",
    natural_key=["team_ref"],
    attributes={"team_name": "string", "team_nationality": "string"},
    order=_CAR_ORDER,
    skips_nulls=True,
)

# Schedule columns stored in ``dim_race`` in addition to the round key.
_SCHEDULE_COLUMNS = ("event_name", "event_date", "venue", "event_format")

# Maps each fact table to the staged grain it is loaded from.
FACTS = {
    "fact_result": "results",
    "fact_qualifying": "qualifying",
    "fact_lap": "laps",
    "fact_telemetry": "samples",
}


class Warehouse:
    """Warehouse tables stored under one folder.

    Facts reference ``dim_race`` by ``weekend_id``, and an incremental load replaces the weekends in
    its batch. Samples reference their lap, if any, and join to driver and team through it. All
    fact tables are partitioned by season.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.stage_dir = f"{folder}/stage"
        self.circuits = DimensionTable(spark, folder, DIM_CIRCUIT)
        self.drivers = DimensionTable(spark, folder, DIM_DRIVER)
        self.teams = DimensionTable(spark, folder, DIM_TEAM)
        self.races = KeyedTable(spark, f"{folder}/dim_race", ["weekend_id"])
        self.facts = {
            name: KeyedTable(
                spark, f"{folder}/{name}", ["weekend_id"], partition_by="season_year"
            )
            for name in FACTS
        }
        self._deliveries = SourceChangeTracker(
            spark, f"{folder}/deliveries", chain(*GRAIN_SOURCES.values())
        )
        self.standings = KeyedTable(spark, f"{folder}/driver_standings", SEASON_KEY)

    def run(
        self, raw: RawTables, load_type: LoadType, seasons: Seasons = TELEMETRY_SEASONS
    ) -> None:
        """Stage and load a season range (full), or new races and facts whose sources changed (incremental).

        Late-arriving telemetry and penalties are picked up regardless of the race's age, and a penalty does not
        trigger a telemetry rewrite.
        """
        with Folder.temporary(self._spark) as temp_dir:
            source_changes = self._deliveries.find_news(raw.data_dir, temp_dir)
            raw = RawTables(self._spark, raw.data_dir)
            races = filter_scheduled_races(
                raw.race_schedule, seasons if load_type == LoadType.FULL else None
            )
            if load_type == LoadType.INCREMENTAL and self.races.exists():
                pending_races = self._outdated(races, source_changes.signatures)
            else:
                pending_races = races.withColumn("grains", lit(list(GRAIN_SOURCES)))
            pending_races = materialize(pending_races, temp_dir)
            if (
                load_type == LoadType.FULL
                or not self.races.exists()
                or not pending_races.isEmpty()
            ):
                self.stage_grains(raw, pending_races)
                self.load_grains(load_type)
            self._deliveries.acknowledge(source_changes)

    def copy_standings(self, raw: RawTables) -> None:
        """Stage and load the driver standings as of each race."""
        entries = race_entries(
            raw.session_results, raw.race_schedule, "driver_ref", "points"
        )
        write_table(
            compute_standings_by_race(entries, "driver_ref"),
            self.stage_dir,
            "standings",
        )
        self.load_standings()

    def stage_grains(self, raw: RawTables, weekends: DataFrame) -> None:
        """Stage the season grain for the given weekends, plus the grains listed in their ``grains`` column."""
        grains = build_warehouse_grains(raw, weekends).items()
        run_concurrently(
            self._spark,
            *(partial(write_table, df, self.stage_dir, name) for name, df in grains),
        )

    def load_grains(self, load_type: LoadType) -> None:
        """Load the dimensions and facts from the staged tables."""
        staged = {grain: self._staged(grain) for grain in ("season", *FACTS.values())}
        driver_team_sources = [staged["results"], staged["qualifying"], staged["laps"]]
        run_concurrently(
            self._spark,
            lambda: self.circuits.merge(staged["season"]),
            lambda: self.drivers.merge(*driver_team_sources),
            lambda: self.teams.merge(*driver_team_sources),
        )
        previous_versions = {
            table: table.last_write() for table in (self.races, *self.facts.values())
        }

        def load_table(
            table: KeyedTable, grain: str, keys_to_clear: DataFrame | None = None
        ) -> None:
            df = self._with_keys(staged[grain]).drop("grains")
            if load_type == LoadType.FULL:
                table.replace(df, load_type)
            elif (
                keys_to_clear is None
                or not table.exists()
                or not keys_to_clear.isEmpty()
            ):
                table.upsert(df, load_type, keys_to_clear)

        races_by_grain = {
            grain: staged["season"].filter(array_contains("grains", grain))
            for grain in FACTS.values()
        }
        tasks = (
            partial(load_table, self.facts[name], grain, races_by_grain[grain])
            for name, grain in FACTS.items()
        )
        run_concurrently(self._spark, *tasks)
        # Load ``dim_race`` last, so a weekend only counts as loaded once all its facts are written.
        load_table(self.races, "season")
        written_dfs = (
            table.written_after(version) for table, version in previous_versions.items()
        )
        validate_dimension_keys(self.circuits, self.drivers, self.teams, *written_dfs)

    def load_standings(self) -> None:
        """Replace the seasons present in the staged standings and reconcile their row counts."""
        staged = self._staged("standings")
        self.standings.upsert(staged)
        source_counts, target_counts = (
            df.groupBy(SEASON_KEY).count() for df in (staged, self.standings.read())
        )
        assert_no_violations(
            {
                "seasons whose row count differs from the stage": source_counts.subtract(
                    target_counts
                )
            }
        )

    def fact_totals(self) -> DataFrame:
        """Return control totals for the star schema: race and row counts per season and fact table."""
        facts = (
            table.read().select("weekend_id", lit(name).alias("fact"))
            for name, table in self.facts.items()
        )
        return (
            union_by_name(*facts)
            .groupBy("weekend_id", "fact")
            .count()
            .join(self.races.read(), "weekend_id")
            .groupBy(*SEASON_KEY, "fact")
            .agg(count("*").alias("races"), F.sum("count").alias("row_count"))
        )

    def standings_totals(self) -> DataFrame:
        """Return standings control totals per race date: driver count, total points, leader points and leader count."""
        counts_by_points = (
            self.standings.read()
            .groupBy(*SEASON_KEY, "race_date", "cumulative_points")
            .count()
        )
        return counts_by_points.groupBy(*SEASON_KEY, "race_date").agg(
            F.sum("count").alias("drivers"),
            total_points(col("count") * col("cumulative_points")).alias("total_points"),
            F.max("cumulative_points").alias("leader_points"),
            max_by("count", "cumulative_points").alias("leaders"),
        )

    def _outdated(self, races: DataFrame, source_changes: DataFrame) -> DataFrame:
        """Return races that differ from ``dim_race`` or have source changes, with the affected ``grains``."""
        loaded_races = self.races.read().select(
            "weekend_id", *ROUND_KEY, *_SCHEDULE_COLUMNS
        )
        changed_sources = source_changes.groupBy("weekend_id").agg(
            collect_set("source").alias("sources")
        )
        races_with_sources = races.join(changed_sources, "weekend_id", "left")
        classified = classify_changes(
            races_with_sources,
            loaded_races,
            ["weekend_id", *ROUND_KEY],
            _SCHEDULE_COLUMNS,
        )
        grains = (
            when(
                (col("change_kind") == INSERTED)
                | arrays_overlap("sources", lit(list(sources))),
                grain,
            )
            for grain, sources in GRAIN_SOURCES.items()
        )
        pending_races = classified.filter(
            (col("change_kind") != UNCHANGED) | isnotnull("sources")
        )
        return pending_races.select(
            *races.columns, array_compact(array(*grains)).alias("grains")
        )

    def _staged(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.stage_dir}/{name}")

    def _with_keys(self, staged: DataFrame) -> DataFrame:
        """Replace natural keys and dimension attributes in the staged rows with surrogate keys."""
        for table in (self.circuits, self.drivers, self.teams):
            if set(table.dimension.natural_key) <= set(staged.columns):
                staged = with_keys(staged, table).drop(
                    *table.dimension.natural_key, *table.dimension.attributes
                )
        return staged


def warehouse_standings_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the driver standings into the warehouse via staging and return their control totals."""
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    warehouse.copy_standings(RawTables(spark, data_dir))
    return warehouse.standings_totals()


def warehouse_dimensional_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the star schema, add the remaining races incrementally, and return control totals."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    warehouse.run(raw, LoadType.FULL)
    warehouse.run(raw, LoadType.INCREMENTAL)
    return warehouse.fact_totals()
