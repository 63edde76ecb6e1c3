"""Extracts the season and race grains from the raw sources to dated CSV files.

Invalid documents and rejected rows are quarantined and never fail a load. Every extract returns the rows
read back from the written files; the named queries drop the passthrough columns.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapledger.domain import DATABASE_SEASONS, ROUND_KEY, LoadType, Seasons
from lapledger.operators.execution import meanwhile
from lapledger.operators.joins import lookup_join
from lapledger.plans import grains
from lapledger.plans.calendar import is_race
from lapledger.plans.feeds import race_entries
from lapledger.plans.load_planning import in_watermark_season, get_watermarks
from lapledger.plans.result_changes import get_last_entry_per_car
from lapledger.sinks.history import LoadHistory
from lapledger.sinks.loads import Load
from lapledger.sources.documents import (
    QUALIFYING_ENDPOINT,
    RESULTS_ENDPOINT,
    Endpoint,
    filter_rejected_documents,
    get_latest_documents,
    flatten_entries,
    flatten_races,
    parse_documents,
)
from lapledger.sources.tables import RawTables
from lapledger.workspace import temporary_table


@contextmanager
def screened_documents(
    load: Load, documents: DataFrame, endpoint: Endpoint
) -> Iterator[DataFrame]:
    """Parse documents once, quarantine the invalid ones, and yield the latest document for each round."""
    quarantine_name = f"{endpoint.name}_documents"
    with (
        temporary_table(parse_documents(documents, endpoint)) as parsed,
        meanwhile(
            parsed.sparkSession,
            lambda: load.quarantine(quarantine_name, filter_rejected_documents(parsed)),
        ),
    ):
        yield get_latest_documents(parsed)


@contextmanager
def screened_rows(load: Load, table: str, checked: DataFrame) -> Iterator[DataFrame]:
    """Quarantine the rows that failed validation and yield the valid ones."""
    with (
        temporary_table(checked) as df,
        meanwhile(
            df.sparkSession,
            lambda: load.quarantine(table, grains.filter_rejected_rows(df)),
        ),
    ):
        yield grains.filter_valid_rows(df)


def filter_documents_by_watermark_season(
    documents: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the documents that an incremental load needs to parse."""
    return lookup_join(documents, watermarks, "series_id").filter(in_watermark_season())


def extract_season(documents: DataFrame, load: Load) -> DataFrame:
    """Write ``Season``: the race calendar derived from the given results documents."""
    with (
        screened_documents(
            load, documents, RESULTS_ENDPOINT.only("position")
        ) as latest_documents,
        screened_rows(
            load, "Season", grains.build_season_rows(flatten_races(latest_documents))
        ) as calendar,
    ):
        return load.write_csv("Season", grains.with_race_ordinal(calendar))


def extract_qualifying(documents: DataFrame, load: Load) -> DataFrame:
    """Write ``Qualifying``: one row per entry in the given documents."""
    with screened_documents(load, documents, QUALIFYING_ENDPOINT) as latest_documents:
        checked = grains.build_qualifying_rows(
            flatten_entries(latest_documents, QUALIFYING_ENDPOINT)
        )
        with screened_rows(load, "Qualifying", checked) as valid_rows:
            return load.write_csv("Qualifying", valid_rows)


def extract_results(
    raw: RawTables, load: Load, seasons: Seasons = DATABASE_SEASONS
) -> DataFrame:
    """Write ``Results`` from the timing feed, then record the extract date for the next load."""
    entries = race_entries(
        raw.session_results, raw.race_schedule, *grains.RESULT_INPUT_COLUMNS
    )
    written = load.write_csv(
        "Results", grains.build_result_rows(entries.filter(seasons.condition()))
    )
    LoadHistory(raw.spark, load.output_dir).record(load, raw.race_schedule)
    return written


def extract_new_qualifying(raw: RawTables, load: Load) -> DataFrame:
    """Write ``Qualifying`` for the races held since each series' watermark."""
    watermarks = get_starting_watermarks(raw, load)
    documents = filter_documents_by_watermark_season(raw.qualifying_docs, watermarks)
    with screened_documents(load, documents, QUALIFYING_ENDPOINT) as latest_documents:
        entries = grains.filter_after_watermark(
            flatten_entries(latest_documents, QUALIFYING_ENDPOINT), watermarks
        )
        with screened_rows(
            load, "Qualifying", grains.new_qualifying_rows(entries)
        ) as valid_rows:
            return load.write_csv("Qualifying", valid_rows)


def extract_new_results(raw: RawTables, load: Load) -> DataFrame:
    """Write ``Results`` for the races held since each series' watermark, and only then advance the watermarks."""
    history = LoadHistory(raw.spark, load.output_dir)
    history.adopt(raw.load_history)
    watermarks = get_starting_watermarks(raw, load)
    documents = filter_documents_by_watermark_season(raw.result_docs, watermarks)
    with screened_documents(load, documents, RESULTS_ENDPOINT) as latest_documents:
        entries = grains.filter_after_watermark(
            flatten_entries(latest_documents, RESULTS_ENDPOINT), watermarks
        )
        weekends = raw.race_schedule.groupBy(ROUND_KEY).agg(
            F.min("weekend_id").alias("weekend_id")
        )
        checked = grains.build_incremental_result_rows(
            lookup_join(entries, weekends, ROUND_KEY, "left")
        )
        with screened_rows(load, "Results", checked) as valid_rows:
            written = load.write_csv("Results", valid_rows)
    history.record(load, watermarks)
    return written


def extract_latest_car_entries(
    weekends: DataFrame,
    load: Load,
    documents: DataFrame,
    endpoint: Endpoint,
    build_rows: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write each car's last entry in the scheduled weekends' latest documents, as incremental rows via ``build_rows``.

    A missing attribute must not drop a car from the database, so only entries with no driver number are quarantined.
    """
    table = endpoint.name.title()
    with screened_documents(
        load, documents.join(weekends, ROUND_KEY, "left_semi"), endpoint
    ) as latest_documents:
        entries = flatten_entries(latest_documents, endpoint)
        rejected = entries.filter(col("driver_number").isNull()).withColumn(
            "rejected_for", lit("driver_number")
        )
        unmatched_weekends = weekends.join(
            latest_documents, ROUND_KEY, "left_anti"
        ).select("weekend_id", *ROUND_KEY)
        with meanwhile(
            weekends.sparkSession,
            lambda: load.quarantine(table, rejected),
            lambda: load.report(f"{table}_lacking", unmatched_weekends),
        ):
            return load.write_csv(
                table, build_rows(get_last_entry_per_car(entries)).drop("rejected_for")
            )


def extract_all(
    raw: RawTables, load: Load, seasons: Seasons = DATABASE_SEASONS
) -> None:
    """Write all extract files for a load, without staging them."""
    if load.load_type == LoadType.FULL:
        extract_season(raw.result_docs.filter(is_race(seasons)), load)
        extract_qualifying(raw.qualifying_docs.filter(is_race(seasons)), load)
        extract_results(raw, load, seasons)
    else:
        extract_new_qualifying(raw, load)
        extract_new_results(raw, load)


def get_starting_watermarks(raw: RawTables, load: Load) -> DataFrame:
    """Return a load's starting watermarks from its output folder's history, falling back to the raw load history."""
    history = LoadHistory(raw.spark, load.output_dir)
    return get_watermarks(
        history.read(before=load.label) if history.exists() else raw.load_history
    )


def full_load_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the race calendar."""
    documents = RawTables(spark, data_dir).result_docs.filter(is_race(DATABASE_SEASONS))
    return extract_season(documents, Load.in_work_folder(spark, LoadType.FULL)).drop(
        *grains.SEASON_PASSTHROUGH
    )


def full_load_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of qualifying, with one row per driver and race."""
    documents = RawTables(spark, data_dir).qualifying_docs.filter(
        is_race(DATABASE_SEASONS)
    )
    return extract_qualifying(
        documents, Load.in_work_folder(spark, LoadType.FULL)
    ).drop(*grains.QUALIFYING_PASSTHROUGH)


def full_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of race results, with places gained and formatted race times."""
    load = Load.in_work_folder(spark, LoadType.FULL)
    return extract_results(RawTables(spark, data_dir), load).drop(
        *grains.RESULTS_PASSTHROUGH
    )


def incremental_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load of qualifying."""
    load = Load.in_work_folder(spark, LoadType.INCREMENTAL)
    return extract_new_qualifying(RawTables(spark, data_dir), load).drop(
        *grains.INCREMENTAL_QUALIFYING_PASSTHROUGH
    )


def incremental_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load of race results."""
    load = Load.in_work_folder(spark, LoadType.INCREMENTAL)
    return extract_new_results(RawTables(spark, data_dir), load).drop(
        *grains.INCREMENTAL_RESULTS_PASSTHROUGH
    )
