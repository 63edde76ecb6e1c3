"""Plan full loads, incremental loads and backfills from the load history.

A series' watermark (the ``mark`` column) is the latest extract date in its history. An incremental load
selects the races in the watermark's season that were held strictly after the watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
    year,
)

from lapledger.domain import DATABASE_SEASONS, RACE, ROUND_KEY, LoadType, Seasons
from lapledger.functions.text import is_filled, strip
from lapledger.operators.joins import lookup_join
from lapledger.plans.calendar import is_race, filter_scheduled_races
from lapledger.plans.feeds import in_session
from lapledger.sources.documents import (
    QUALIFYING_ENDPOINT,
    RESULTS_ENDPOINT,
    parse_documents,
    filter_race_documents,
)
from lapledger.sources.tables import RawTables


def get_watermarks(history: DataFrame) -> DataFrame:
    """Return ``series_id`` and the watermark (``mark``) for each series with a completed load."""
    return (
        history.groupBy("series_id").agg(F.max("extract_date").alias("mark")).dropna()
    )


def in_watermark_season() -> Column:
    """Return a predicate matching championship rounds in the watermark's season."""
    return is_race() & (col("season_year") == year("mark"))


def is_after_watermark(date_column: str) -> Column:
    """Return a predicate matching championship rounds after the watermark in the same season."""
    return in_watermark_season() & (col(date_column) > col("mark"))


def get_races_after_watermark(schedule: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the scheduled weekends to include in an incremental load."""
    return (
        lookup_join(schedule, watermarks, "series_id")
        .filter(is_after_watermark("event_date"))
        .drop("mark")
    )


def find_missed_races(
    schedule: DataFrame, watermarks: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return races on or before the watermark with no staged result. Incremental loads will not pick these up."""
    past_races = lookup_join(
        filter_scheduled_races(schedule), watermarks, "series_id"
    ).filter(col("event_date") <= col("mark"))
    return past_races.join(
        staged.select("weekend_id").distinct(), "weekend_id", "left_anti"
    ).drop("mark")


def is_due_for_load(type_column: str, seasons: Seasons) -> Column:
    """Return a predicate matching the scheduled weekends to load, based on the load type in ``type_column``."""
    return when(col(type_column) == LoadType.FULL, is_race(seasons)).otherwise(
        is_after_watermark("event_date")
    )


def summarise_history(history: DataFrame) -> DataFrame:
    """Aggregate each series' history into a ``started`` flag, load count, last load and watermark."""
    lines = history.withColumn("line_text", strip("line_text"))
    load_line_no = when(is_filled("line_text"), col("line_no"))
    return lines.groupBy("series_id").agg(
        min_by(is_filled("line_text"), "line_no").alias("started"),
        count(load_line_no).alias("loads"),
        max_by(struct("line_text", "extract_date"), load_line_no).alias("last"),
        F.max("extract_date").alias("mark"),
    )


def plan_next_loads(
    history: DataFrame, schedule: DataFrame, seasons: Seasons = DATABASE_SEASONS
) -> DataFrame:
    """Return each series' last load status, next load type and pending race count."""
    plans = (
        summarise_history(history)
        .join(schedule.select("series_id").distinct(), "series_id", "full")
        .select(
            "series_id",
            when(col("started"), LoadType.INCREMENTAL)
            .otherwise(LoadType.FULL)
            .alias("next_load_type"),
            coalesce("loads", lit(0)).alias("loads"),
            col("last.line_text").alias("last_load_type"),
            (col("last").isNotNull() & col("last.extract_date").isNull()).alias(
                "unfinished"
            ),
            "mark",
            year("mark").alias("mark_year"),
        )
    )
    return (
        lookup_join(schedule, plans, "series_id")
        .filter(is_due_for_load("next_load_type", seasons))
        .groupBy("series_id")
        .agg(count("*").alias("races_waiting"))
        .join(plans, "series_id", "right")
        .fillna({"races_waiting": 0})
        .select(*plans.columns, "races_waiting")
    )


def choose_load_types(history: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return ``load_type`` and ``mark`` per scheduled series. A series with no completed load gets a full load."""
    is_incremental = col("started") & col("mark").isNotNull()
    load_type = when(is_incremental, LoadType.INCREMENTAL).otherwise(LoadType.FULL)
    series = (
        schedule.select("series_id")
        .distinct()
        .join(summarise_history(history), "series_id", "left")
    )
    return series.select("series_id", load_type.alias("load_type"), "mark")


def find_races_to_backfill(raw: RawTables) -> DataFrame:
    """Return races that are missing from a source, or that fall on or before the watermark but were never stored."""
    result_documents = filter_race_documents(
        parse_documents(raw.result_docs, RESULTS_ENDPOINT.only("position"))
    )
    qualifying_documents = filter_race_documents(
        parse_documents(raw.qualifying_docs, QUALIFYING_ENDPOINT.only("position"))
    )
    flags = ["no_results_doc", "no_qualifying_doc", "no_session_results", "behind_mark"]
    is_missed = col("not_stored") & (col("event_date") <= col("mark"))
    return (
        filter_scheduled_races(raw.race_schedule)
        .transform(_flag_missing_source, result_documents, ROUND_KEY, "no_results_doc")
        .transform(
            _flag_missing_source, qualifying_documents, ROUND_KEY, "no_qualifying_doc"
        )
        .transform(
            _flag_missing_source,
            raw.session_results.filter(in_session(RACE)),
            ["weekend_id"],
            "no_session_results",
        )
        .transform(
            _flag_missing_source, raw.stored_results, ["weekend_id"], "not_stored"
        )
        .transform(lookup_join, get_watermarks(raw.load_history), "series_id", "left")
        .withColumn("behind_mark", coalesce(is_missed, lit(False)))
        .filter(greatest(*flags))
        .select("weekend_id", *ROUND_KEY, *flags)
    )


def _flag_missing_source(
    races: DataFrame, source: DataFrame, key: list[str], flag: str
) -> DataFrame:
    source_keys = source.select(*key, lit(False).alias(flag)).distinct()
    return races.join(source_keys, key, "left").fillna({flag: True})


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and next planned load for each series."""
    raw = RawTables(spark, data_dir)
    return plan_next_loads(raw.load_history, raw.race_schedule)


def round_backfill_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races to refetch or reload, with reason flags."""
    return find_races_to_backfill(RawTables(spark, data_dir))
