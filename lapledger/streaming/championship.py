"""Incrementally update the drivers' championship as results and later penalties stream in."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import CAR_KEY, ENTRY_KEY, RACE, SEASON_KEY
from lapledger.operators.groups import get_latest_per_key
from lapledger.operators.joins import lookup_join
from lapledger.plans.calendar import filter_scheduled_races
from lapledger.plans.feeds import in_session
from lapledger.plans.standings import build_points_table
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.tables import RawTables
from lapledger.streaming.job import StreamJob
from lapledger.streaming.replay import create_replay_folders, replay_tables

_SEASON_DRIVER_DDL = "series_id bigint, season_year int, driver_ref string"
_RESULTS_SCHEMA = f"weekend_id bigint, driver_number string, {_SEASON_DRIVER_DDL}, points double, fetched_at timestamp_ntz"
_CHAMPIONSHIP_SCHEMA = (
    f"{_SEASON_DRIVER_DDL}, entries bigint, points double, standing int"
)


class DriverPointsStream(StreamJob):
    """Maintains driver standings from ``session_results``, re-ranking only the seasons that a batch changes.

    The schedule is reloaded for each batch from the raw tables in ``static_dir``, which defaults to the inbox.
    """

    reads = {"session_results": [*CAR_KEY, "driver_ref", "points", "fetched_at"]}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox_dir: str,
        static_dir: str | None = None,
    ) -> None:
        super().__init__(spark, folder, inbox_dir)
        self._static = RawTables(spark, static_dir or inbox_dir)
        self.results = KeyedTable(
            spark,
            f"{folder}/results",
            ENTRY_KEY,
            _RESULTS_SCHEMA,
            sort_by=["weekend_id"],
        )
        self.championship = KeyedTable(
            spark, f"{folder}/championship", SEASON_KEY, _CHAMPIONSHIP_SCHEMA
        )

    def source(self) -> DataFrame:
        return super().source().filter(in_session(RACE)).drop("session_code")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        races_df = filter_scheduled_races(self._static.read("race_schedule")).select(
            "weekend_id", *SEASON_KEY
        )
        latest_df = get_latest_per_key(batch_df, ENTRY_KEY, ["fetched_at"]).join(
            races_df, "weekend_id"
        )
        self.results.upsert_newer(latest_df, ["fetched_at"], label)
        if label in self.results.labels():
            changed_seasons_df = (
                self.results.written_under({label}).select(SEASON_KEY).distinct()
            )
            results_df = self.results.rows_for(
                races_df.join(changed_seasons_df, SEASON_KEY), ["weekend_id"]
            )
            standings_df = build_points_table(
                lookup_join(results_df, changed_seasons_df, SEASON_KEY), "driver_ref"
            )
            self.championship.upsert(standings_df, label, clearing=changed_seasons_df)

    def result(self) -> DataFrame:
        return self.championship.read()


def stream_driver_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all results as a stream and return the drivers' championship standings."""
    job = DriverPointsStream(spark, *create_replay_folders(spark), static_dir=data_dir)
    return replay_tables(job, RawTables(spark, data_dir))
