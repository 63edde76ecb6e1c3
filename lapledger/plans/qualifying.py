"""Qualifying pace: best times from the source documents and head-to-head team-mate comparisons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from lapledger.domain import QUALIFYING, ROUND_KEY, SEASON_KEY
from lapledger.functions.numbers import positive
from lapledger.functions.text import is_filled
from lapledger.functions.times import lap_text_ms
from lapledger.operators.pairs import generate_member_pairs
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import get_session_entries
from lapledger.sources.documents import QUALIFYING_ENDPOINT, get_latest_entries
from lapledger.sources.tables import RawTables

SEGMENTS = ("q1", "q2", "q3")
SEGMENT_TIMES = ("q1_us", "q2_us", "q3_us")


def compute_best_times(entries: DataFrame) -> DataFrame:
    """Parse segment times to milliseconds and compute each entry's best time and gap to the round's fastest."""
    time_columns = [f"{segment}_ms" for segment in SEGMENTS]
    parsed = entries.select(
        *ROUND_KEY,
        "entry_no",
        "driver_ref",
        *(lap_text_ms(segment).alias(f"{segment}_ms") for segment in SEGMENTS),
    )
    timed_segments = (
        when(col(name).isNotNull(), number)
        for number, name in enumerate(time_columns, start=1)
    )
    # A round's entries all come from one document, which bounds the window partition size.
    fastest_time = F.min("best_ms").over(Window.partitionBy(ROUND_KEY))
    return parsed.withColumns(
        {"best_ms": least(*time_columns), "last_segment": greatest(*timed_segments)}
    ).withColumn("gap_ms", col("best_ms") - fastest_time)


def summarise_qualifying_duels(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Aggregate head-to-head counts, wins and mean gap by season, team and driver pair.

    Two team-mates are compared in the last segment in which both set a time.
    """
    entries = (
        get_session_entries(
            results, QUALIFYING, "driver_ref", "team_ref", *SEGMENT_TIMES
        )
        .filter(is_filled("driver_ref") & is_filled("team_ref"))
        .withColumns({name: positive(name) for name in SEGMENT_TIMES})
    )
    gap = coalesce(
        *(col("a")[name] - col("b")[name] for name in reversed(SEGMENT_TIMES))
    )
    return (
        generate_member_pairs(entries, ["weekend_id", "team_ref"], "driver_ref")
        .withColumns(
            {
                "driver_a": col("a.driver_ref"),
                "driver_b": col("b.driver_ref"),
                "gap": gap,
            }
        )
        .filter(col("gap").isNotNull())
        .join(filter_scheduled_races(schedule), "weekend_id")
        .groupBy(*SEASON_KEY, "team_ref", "driver_a", "driver_b")
        .agg(
            count("*").alias("duels"),
            count_if(col("gap") < 0).alias("wins_a"),
            count_if(col("gap") > 0).alias("wins_b"),
            avg("gap").alias("mean_gap_us"),
        )
    )


def qualifying_best_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed qualifying times with each entry's best time and gap to the fastest."""
    documents = RawTables(spark, data_dir).qualifying_docs
    return compute_best_times(
        get_latest_entries(documents, QUALIFYING_ENDPOINT.only("driver_ref", *SEGMENTS))
    )


def teammate_qualifying_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head qualifying results between team-mates for each season."""
    raw = RawTables(spark, data_dir)
    return summarise_qualifying_duels(raw.session_results, raw.race_schedule)
