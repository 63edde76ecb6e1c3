"""Live timing from a stream of ``laps``: session leaderboards and pit stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit, max_by

from lapledger.domain import CAR_KEY, LAP_KEY, RACE, SESSION_KEY
from lapledger.functions.numbers import positive
from lapledger.operators.groups import with_shared_rank
from lapledger.operators.joins import lookup_join
from lapledger.plans.feeds import in_session
from lapledger.plans.strategy import find_completed_stops, is_pit_lap
from lapledger.sinks.versioned import AppendTable, KeyedTable
from lapledger.sources.schemas import get_raw_column_ddl
from lapledger.sources.tables import RawTables
from lapledger.streaming.archive import SlicedArchive
from lapledger.streaming.job import StreamJob
from lapledger.streaming.replay import create_replay_folders, replay_tables

_CAR_DDL = get_raw_column_ddl("laps", CAR_KEY)
_LAPS_PER_SLICE = 16


class LeaderboardStream(StreamJob):
    """Maintains best laps, gaps and standings by merging each batch's new laps into the session aggregates."""

    reads = {"laps": [*LAP_KEY, "lap_time_us"]}

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str) -> None:
        super().__init__(spark, folder, inbox_dir)
        leaderboard_schema = f"""{_CAR_DDL}, lap_count bigint, last_lap int, last_lap_us bigint,
            best_lap_us bigint, gap_us bigint, standing int"""
        self.laps = SlicedArchive(spark, folder, "laps", self.reads["laps"])
        self.board = KeyedTable(
            spark,
            f"{folder}/leaderboard",
            SESSION_KEY,
            leaderboard_schema,
            sort_by=["weekend_id"],
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_laps_df = self.laps.absorb(_with_lap_slice(batch_df), label).filter(
            "is_new"
        )
        if label not in self.board.labels():
            self.board.upsert(
                leaderboard(new_laps_df, self.board.rows_for(new_laps_df)), label
            )

    def result(self) -> DataFrame:
        return self.board.read()


class PitStopStream(StreamJob):
    """Emits a pit stop as soon as both its in-lap and out-lap have arrived.

    Only laps that enter or leave the pit lane are archived; they serve as the state for incomplete stops.
    """

    reads = {"laps": [*LAP_KEY, "pit_in_us", "pit_out_us", "compound", "fresh_tyre"]}

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str) -> None:
        super().__init__(spark, folder, inbox_dir)
        stops_schema = """weekend_id bigint, driver_number string, lap_number int,
            pit_duration bigint, new_compound string, fresh_set boolean"""
        self.pit_laps = SlicedArchive(spark, folder, "laps", self.reads["laps"])
        self.stops = AppendTable(spark, f"{folder}/stops", stops_schema)

    def source(self) -> DataFrame:
        return super().source().filter(in_session(RACE) & is_pit_lap())

    def apply(self, batch_df: DataFrame, label: str) -> None:
        adjacent_laps = explode(
            array(*(col("lap_number").cast("long") + offset for offset in (-1, 0, 1)))
        )
        laps_df = self.pit_laps.absorb(
            _with_lap_slice(batch_df),
            label,
            around=_with_lap_slice(batch_df.withColumn("lap_number", adjacent_laps)),
        )
        emitted_stops_df = find_completed_stops(laps_df.filter(~col("is_new")))
        self.stops.append(
            find_completed_stops(laps_df)
            .join(emitted_stops_df, LAP_KEY, "left_anti")
            .select(self.stops.columns),
            label,
        )

    def result(self) -> DataFrame:
        return self.stops.read()


def _with_lap_slice(laps_df: DataFrame) -> DataFrame:
    return laps_df.withColumn("_slice", floor(col("lap_number") / _LAPS_PER_SLICE))


def leaderboard(
    new_laps_df: DataFrame, previous_leaderboard_df: DataFrame
) -> DataFrame:
    """Merge new laps into a leaderboard, updating each car's last and best lap, gap and session standing."""
    new_aggregates_df = new_laps_df.select(
        *CAR_KEY,
        lit(1).alias("lap_count"),
        col("lap_number").alias("last_lap"),
        col("lap_time_us").alias("last_lap_us"),
        positive("lap_time_us").alias("best_lap_us"),
    )
    combined_df = new_aggregates_df.unionByName(
        previous_leaderboard_df.select(new_aggregates_df.columns)
    )
    car_stats_df = combined_df.groupBy(CAR_KEY).agg(
        F.sum("lap_count").alias("lap_count"),
        F.max("last_lap").alias("last_lap"),
        max_by("last_lap_us", "last_lap").alias("last_lap_us"),
        F.min("best_lap_us").alias("best_lap_us"),
    )
    fastest_laps_df = car_stats_df.groupBy(SESSION_KEY).agg(
        F.min("best_lap_us").alias("fastest_us")
    )
    ranked_df = lookup_join(
        with_shared_rank(car_stats_df, SESSION_KEY, "best_lap_us", "standing"),
        fastest_laps_df,
        SESSION_KEY,
    )
    return ranked_df.select(
        *car_stats_df.columns,
        (col("best_lap_us") - col("fastest_us")).alias("gap_us"),
        "standing",
    )


def stream_session_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all laps as a stream and return the leaderboard for every session."""
    job = LeaderboardStream(spark, *create_replay_folders(spark))
    return replay_tables(job, RawTables(spark, data_dir))


def stream_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all laps as a stream and return every emitted pit stop."""
    return replay_tables(
        PitStopStream(spark, *create_replay_folders(spark)), RawTables(spark, data_dir)
    )
