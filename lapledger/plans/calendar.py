"""Race calendar filters and season summaries for each series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from lapledger.domain import SEASON_KEY, Seasons
from lapledger.sources.tables import RawTables


def is_race(seasons: Seasons | None = None) -> Column:
    """Return a predicate matching championship rounds (not testing), optionally limited to ``seasons``."""
    is_championship_round = col("race_round") > 0
    return (
        is_championship_round & seasons.condition()
        if seasons
        else is_championship_round
    )


def filter_scheduled_races(
    schedule: DataFrame, seasons: Seasons | None = None
) -> DataFrame:
    """Filter the schedule to championship rounds."""
    return schedule.filter(is_race(seasons))


def summarise_seasons(schedule: DataFrame) -> DataFrame:
    """Return the race count, test count and race date range for each season."""
    race_date = when(is_race(), col("event_date"))
    return schedule.groupBy(SEASON_KEY).agg(
        count_if(is_race()).alias("rounds"),
        count_if(~is_race()).alias("tests"),
        F.max(when(is_race(), col("race_round"))).alias("last_round"),
        F.min(race_date).alias("first_date"),
        F.max(race_date).alias("last_date"),
        count_distinct(race_date).alias("race_dates"),
    )


def schedule_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's race count and its first and last race dates."""
    return summarise_seasons(RawTables(spark, data_dir).race_schedule)
