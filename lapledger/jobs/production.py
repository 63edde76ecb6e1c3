"""The normalised production tables and the link tables between them.

Dimension tables never lose rows or change their keys, and they are written before the tables that
reference them. Referential integrity therefore always holds, even after an interrupted run.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, row_number

from lapledger.domain import ENTRY_KEY, ROUND_KEY, LoadType
from lapledger.functions.numbers import whole_number
from lapledger.functions.racing import place
from lapledger.functions.text import blank_to_null, is_filled
from lapledger.functions.times import calendar_day, lap_text_ms, without_zone_mark
from lapledger.operators.changes import classify_changes
from lapledger.operators.execution import meanwhile, run_concurrently
from lapledger.operators.groups import get_latest_per_key
from lapledger.operators.joins import lookup_join
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import race_entries
from lapledger.plans.load_planning import get_watermarks
from lapledger.plans.qualifying import SEGMENTS
from lapledger.plans.result_changes import ENTRANT_NAME_COLUMNS, STAGED_VALUE_COLUMNS
from lapledger.sinks.dimensions import (
    Dimension,
    DimensionTable,
    validate_dimension_keys,
    with_keys,
)
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.documents import (
    DOCUMENT_ORDER,
    QUALIFYING_ENDPOINT,
    RACE_FIELDS,
    RESULTS_ENDPOINT,
    get_latest_documents,
    get_latest_entries,
    flatten_entries,
    flatten_races,
    parse_documents,
    filter_race_documents,
    merge_split_races,
)
from lapledger.sources.tables import RawTables
from lapledger.workspace import new_work_folder, temporary_table

# Sort by race first, so a late-arriving document for an old race never overwrites newer data.
# Results have no source document, so any document for their round takes precedence.
_RACE_FETCH_ORDER = (
    "season_year",
    "race_round",
    "fetched_at",
    "doc_id",
    "entry_no",
    *ENTRY_KEY,
)
_RACE_LANDING_ORDER = ("season_year", "race_round", "doc_id", "entry_no", *ENTRY_KEY)
_SORT_COLUMN_TYPES = {
    "fetched_at": "timestamp_ntz",
    "doc_id": "bigint",
    "entry_no": "int",
    "weekend_id": "bigint",
    "driver_number": "string",
}

_DRIVER_STRING_COLUMNS = (
    "driver_code",
    "car_no",
    "forename",
    "surname",
    "nationality",
    "date_of_birth",
)
DRIVERS = Dimension(
    name="drivers",
    surrogate_key="driver_key",
    natural_key=["driver_ref"],
    attributes=dict.fromkeys(_DRIVER_STRING_COLUMNS, "string"),
    order=_RACE_LANDING_ORDER,
    skips_nulls=True,
)
TEAMS = Dimension(
    name="teams",
    surrogate_key="team_key",
    natural_key=["team_ref"],
    attributes={"team_name": "string", "team_nationality": "string"},
    order=_RACE_FETCH_ORDER,
)
CIRCUITS = Dimension(
    name="circuits",
    surrogate_key="circuit_key",
    natural_key=["circuit_ref"],
    attributes={"track_name": "string", "city": "string", "country": "string"},
    order=_RACE_FETCH_ORDER,
    skips_nulls=True,
)
RACES = Dimension(
    name="races",
    surrogate_key="race_key",
    # A round is nearly always one race. If the schedule lists several weekends for it, each is a heat.
    natural_key=[*ROUND_KEY, "heat"],
    # Circuits can be renamed, so each race stores the track name in use at the time.
    attributes={
        "race_name": "string",
        "race_date": "date",
        "race_time": "string",
        "track_name": "string",
        "circuit_key": "bigint",
    },
    order=_RACE_FETCH_ORDER,
    skips_nulls=True,
)
QUALIFYING_SESSIONS = Dimension(
    name="qualifying_sessions",
    surrogate_key="qualifying_key",
    natural_key=ROUND_KEY,
    attributes={"quali_date": "date", "quali_time": "string"},
    order=_RACE_FETCH_ORDER,
    skips_nulls=True,
)


class ProductionTables:
    """The production tables of one folder.

    They are loaded from *entries* (the flattened entries of qualifying documents), *results* (race results
    with entrant names and schedule columns) and *season* (the flattened races of results documents).
    Every input must contain complete rounds.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.drivers = DimensionTable(spark, folder, DRIVERS)
        self.teams = DimensionTable(spark, folder, TEAMS)
        self.circuits = DimensionTable(spark, folder, CIRCUITS)
        self.races = DimensionTable(spark, folder, RACES)
        self.qualifying_sessions = DimensionTable(spark, folder, QUALIFYING_SESSIONS)
        self.qualifying = KeyedTable(spark, f"{folder}/qualifying", ROUND_KEY)
        self.results = KeyedTable(spark, f"{folder}/results", ["weekend_id"])
        self.driver_qualifying = KeyedTable(
            spark, f"{folder}/driver_qualifying", ROUND_KEY
        )
        self.race_team = KeyedTable(spark, f"{folder}/race_team", ["weekend_id"])

    def load(
        self,
        load_type: LoadType,
        entries: DataFrame | None = None,
        results: DataFrame | None = None,
        weekends: DataFrame | None = None,
        season: DataFrame | None = None,
    ) -> None:
        """Merge the dimensions, then write the fact and link tables and validate their keys.

        ``weekends`` lists the scheduled weekends that results and season cover, including any with no results left.
        """
        entry_records, result_records, race_records, merge_tasks, write_tasks = (
            [],
            [],
            [],
            [],
            [],
        )
        if entries is not None:
            entry_records.append(_entries_to_dimension_records(entries))
            merge_tasks.append(lambda: self.qualifying_sessions.merge(*entry_records))
            write_tasks.append(lambda: self._write_qualifying(entries, load_type))
        if results is not None:
            heats = _with_heat(weekends)
            results_with_heat = lookup_join(
                results, heats.select("weekend_id", "heat"), "weekend_id"
            )
            result_records += _results_to_dimension_records(results)
            race_records.append(_build_race_records(heats, results, season))
            write_tasks.append(
                lambda: self.results.load(
                    self._keyed_results(results_with_heat), load_type, weekends
                )
            )
            write_tasks.append(
                lambda: self.race_team.load(
                    self._team_links(results_with_heat), load_type, weekends
                )
            )
        run_concurrently(
            self._spark,
            lambda: self.drivers.merge(*entry_records, *result_records[:1]),
            lambda: self.teams.merge(*entry_records, *result_records),
            lambda: self._merge_circuits_and_races(entry_records + race_records),
            *merge_tasks,
        )
        run_concurrently(self._spark, *write_tasks)
        self.check()

    def load_team_links(self, results: DataFrame) -> None:
        """Write only the races, the teams and the links between them."""
        heats = _with_heat(
            results.select(
                "weekend_id", *ROUND_KEY, "event_name", "event_date"
            ).distinct()
        )
        with meanwhile(
            self._spark, lambda: self.races.merge(_build_race_records(heats, results))
        ):
            self.teams.merge(*_results_to_dimension_records(results))
        self.race_team.replace(
            self._team_links(
                lookup_join(results, heats.select("weekend_id", "heat"), "weekend_id")
            )
        )
        self.check()

    def named_results(self) -> DataFrame:
        """Return the results joined to the race, driver and team dimensions."""
        attributes = {
            self.races: ["track_name", "race_date", "race_time"],
            self.drivers: ["forename", "surname"],
            self.teams: ["team_name"],
        }
        df = self.results.read()
        join_keys = [table.dimension.surrogate_key for table in attributes]
        for key, (table, columns) in zip(join_keys, attributes.items(), strict=True):
            df = lookup_join(df, table.read().select(key, *columns), key, "left")
        return df.select(*ENTRY_KEY, *join_keys, *chain(*attributes.values()), "points")

    def load_driver_links(self, entries: DataFrame) -> None:
        """Write only the drivers, the qualifying sessions and the links between them."""
        records = _entries_to_dimension_records(entries)
        with meanwhile(self._spark, lambda: self.drivers.merge(records)):
            self.qualifying_sessions.merge(records)
        self._link_drivers(entries, LoadType.FULL)
        self.check()

    def written_tables(self) -> dict[str, DimensionTable | KeyedTable]:
        """Return the existing tables, keyed by name."""
        tables = {
            "drivers": self.drivers,
            "teams": self.teams,
            "circuits": self.circuits,
            "races": self.races,
            "qualifying_sessions": self.qualifying_sessions,
            "qualifying": self.qualifying,
            "results": self.results,
            "driver_qualifying": self.driver_qualifying,
            "race_team": self.race_team,
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def check(self) -> None:
        """Raise unless dimension keys are unique and every foreign key resolves."""
        validate_dimension_keys(*self.written_tables().values())

    def _merge_circuits_and_races(self, records: Sequence[DataFrame]) -> None:
        self.circuits.merge(*records)
        self.races.merge(*(with_keys(df, self.circuits) for df in records))

    def _write_qualifying(self, entries: DataFrame, load_type: LoadType) -> None:
        """Write the qualifying rows and driver links of each round, unless a newer document is stored."""
        documents = entries.select(*ROUND_KEY, *DOCUMENT_ORDER)
        if load_type == LoadType.INCREMENTAL and self.qualifying.exists():
            documents = documents.unionByName(
                self.qualifying.rows_for(entries).select(documents.columns)
            )
        latest_entries = entries.join(
            get_latest_per_key(documents, ROUND_KEY, DOCUMENT_ORDER), documents.columns
        )
        entries_with_heat = latest_entries.withColumn("heat", lit(1))
        fact_rows = with_keys(
            entries_with_heat,
            self.qualifying_sessions,
            self.races,
            self.drivers,
            self.teams,
        ).select(
            *ROUND_KEY,
            "entry_no",
            "qualifying_key",
            "race_key",
            "driver_key",
            "team_key",
            whole_number("position").alias("quali_pos"),
            *(lap_text_ms(segment).alias(f"{segment}_ms") for segment in SEGMENTS),
            *DOCUMENT_ORDER,
        )
        with meanwhile(
            self._spark, lambda: self._link_drivers(latest_entries, load_type)
        ):
            self.qualifying.load(fact_rows, load_type)

    def _keyed_results(self, results: DataFrame) -> DataFrame:
        results_with_keys = with_keys(results, self.races, self.drivers, self.teams)
        outcome_columns = (
            place("finish_position").alias("finish_pos"),
            "grid_position",
            "status_text",
            "points",
        )
        return results_with_keys.select(
            *ENTRY_KEY, "race_key", "driver_key", "team_key", *outcome_columns
        )

    def _link_drivers(self, entries: DataFrame, load_type: LoadType) -> None:
        links = (
            entries.filter(is_filled("driver_ref"))
            .groupBy(*ROUND_KEY, "driver_ref")
            .agg(F.min(whole_number("position")).alias("quali_pos"))
            .transform(with_keys, self.qualifying_sessions, self.drivers)
            .select(
                *ROUND_KEY, "driver_ref", "qualifying_key", "driver_key", "quali_pos"
            )
        )
        self.driver_qualifying.load(links, load_type, clearing=entries)

    def _team_links(self, results: DataFrame) -> DataFrame:
        return (
            results.filter(is_filled("team_ref"))
            .groupBy("weekend_id", "team_ref", *ROUND_KEY, "heat")
            .agg(count("*").alias("cars"))
            .transform(with_keys, self.races, self.teams)
            .select(
                "weekend_id", "race_key", "team_ref", "team_key", *ROUND_KEY, "cars"
            )
        )


def _entries_to_dimension_records(entries: DataFrame) -> DataFrame:
    """Map the columns of document entries to the dimension tables' attributes."""
    renamed = entries.withColumnsRenamed(
        {"permanent_number": "car_no", "driver_nationality": "nationality"}
    )
    day = calendar_day("race_date")
    time = without_zone_mark("race_time")
    derived_columns = {
        "quali_date": day,
        "race_date": day,
        "quali_time": time,
        "race_time": time,
        "heat": lit(1),
    }
    return _add_missing_sort_columns(renamed.withColumns(derived_columns))


def _results_to_dimension_records(results: DataFrame) -> list[DataFrame]:
    """Return all driver and team records with ``team_name`` dropped, then those that have one. Blanks become null."""
    cleaned_names = {
        name: blank_to_null(name)
        for name in ENTRANT_NAME_COLUMNS
        if name in results.columns
    }
    records = _add_missing_sort_columns(results.withColumns(cleaned_names))
    return [records.drop("team_name"), records.filter(isnotnull("team_name"))]


def _build_race_records(
    heats: DataFrame, results: DataFrame, season: DataFrame | None = None
) -> DataFrame:
    """Return the scheduled races that have results or a document, preferring document values over the schedule's."""
    races = heats.join(
        results.select("weekend_id", lit(True).alias("was_held")).distinct(),
        "weekend_id",
        "left",
    )
    if season is None:
        races = _add_missing_sort_columns(
            races.withColumns(dict.fromkeys(RACE_FIELDS, lit(None).cast("string")))
        )
    else:
        parsed_season = season.withColumn(
            "race_date", calendar_day(col("race_date").cast("string"))
        )
        races = _add_missing_sort_columns(
            races.drop("country").join(
                merge_split_races(parsed_season), ROUND_KEY, "left"
            )
        )
    return races.filter(col("was_held") | isnotnull("doc_id")).withColumns(
        {
            "race_name": coalesce("race_name", "event_name"),
            "race_date": coalesce(col("race_date").cast("date"), "event_date"),
            "race_time": without_zone_mark("race_time"),
        }
    )


def _with_heat(weekends: DataFrame) -> DataFrame:
    return weekends.withColumn(
        "heat", row_number().over(Window.partitionBy(ROUND_KEY).orderBy("weekend_id"))
    )


def _add_missing_sort_columns(df: DataFrame) -> DataFrame:
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in _SORT_COLUMN_TYPES.items()
        if name not in df.columns
    }
    return df.withColumns(missing)


def _parse_qualifying_entries(documents: DataFrame) -> DataFrame:
    return flatten_entries(
        filter_race_documents(parse_documents(documents, QUALIFYING_ENDPOINT)),
        QUALIFYING_ENDPOINT,
    )


def production_tables_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production tables from all qualifying data and return the drivers."""
    production = ProductionTables(spark, new_work_folder(spark, "production"))
    with temporary_table(
        get_latest_entries(
            RawTables(spark, data_dir).qualifying_docs, QUALIFYING_ENDPOINT
        )
    ) as entries:
        production.load(LoadType.FULL, entries)
    return production.drivers.read()


def production_tables_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents fetched up to each watermark, merge the rest, and return the teams with their change type."""
    raw = RawTables(spark, data_dir)
    production = ProductionTables(spark, new_work_folder(spark, "production"))
    documents = lookup_join(
        raw.qualifying_docs, get_watermarks(raw.load_history), "series_id", "left"
    )
    fetched_by_watermark = coalesce(
        col("fetched_at").cast("date") <= col("mark"), lit(False)
    )
    with temporary_table(
        _parse_qualifying_entries(documents.filter(fetched_by_watermark))
    ) as entries:
        production.load(LoadType.FULL, entries)
    teams_before = production.teams.read()
    with temporary_table(
        _parse_qualifying_entries(documents.filter(~fetched_by_watermark))
    ) as entries:
        production.load(LoadType.INCREMENTAL, entries)
    teams = classify_changes(
        production.teams.read(), teams_before, TEAMS.natural_key, list(TEAMS.attributes)
    )
    return teams.select("team_ref", "team_key", *TEAMS.attributes, "change_kind")


def production_race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production tables from the season and results grains and return the results with dates and names."""
    raw = RawTables(spark, data_dir)
    production = ProductionTables(spark, new_work_folder(spark, "production"))
    feed = raw.session_results.withColumnsRenamed(
        {"first_name": "forename", "last_name": "surname"}
    )
    documents = get_latest_documents(
        parse_documents(raw.result_docs, RESULTS_ENDPOINT.only("position"))
    )
    with (
        temporary_table(
            race_entries(
                feed, raw.race_schedule, *STAGED_VALUE_COLUMNS, *ENTRANT_NAME_COLUMNS
            )
        ) as results,
        temporary_table(flatten_races(documents)) as season,
    ):
        production.load(
            LoadType.FULL,
            results=results,
            weekends=filter_scheduled_races(raw.race_schedule),
            season=season,
        )
    return production.named_results()


def link_race_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the race-team link table, with the number of cars each team entered."""
    raw = RawTables(spark, data_dir)
    production = ProductionTables(spark, new_work_folder(spark, "production"))
    with temporary_table(
        race_entries(raw.session_results, raw.race_schedule, "team_ref", "team_name")
    ) as results:
        production.load_team_links(results)
    return production.race_team.read().drop("race_key")


def link_driver_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the driver-qualifying link table, with each driver's qualifying position."""
    production = ProductionTables(spark, new_work_folder(spark, "production"))
    with temporary_table(
        get_latest_entries(
            RawTables(spark, data_dir).qualifying_docs, QUALIFYING_ENDPOINT
        )
    ) as entries:
        production.load_driver_links(entries)
    return production.driver_qualifying.read()
