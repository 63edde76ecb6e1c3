"""Replays stored tables through a stream in arrival order to backfill or rebuild its output tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from lapledger.sources.landing import LandingZone
from lapledger.sources.tables import RawTables
from lapledger.streaming.job import StreamJob
from lapledger.workspace import Folder, new_work_folder

REPLAY_BATCHES = 3

# Arrival order column for tables that are not ordered by the default, fetched_at.
_ARRIVAL_ORDER = {
    "result_docs": "doc_id",
    "qualifying_docs": "doc_id",
    "staged_files": "written_at",
}


def create_replay_folders(spark: SparkSession) -> tuple[str, str]:
    """Return new paths for a stream's working folder and its replay inbox."""
    folder = new_work_folder(spark, "stream")
    return folder, f"{folder}/inbox"


def replay_tables(
    job: StreamJob, raw: RawTables, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay tables into a stream's empty inbox in batches, stopping it after each, and return its result."""
    transfers = []
    for table, columns in job.reads.items():
        pending = Folder(raw.spark, f"{job.folder}/waiting/{table}")
        df = raw.read(table).select(
            *columns, _assign_replay_batch(raw, table, num_batches).alias("wave")
        )
        df.write.partitionBy("wave").parquet(pending.uri)
        inbox = Folder(raw.spark, job.inbox.path(table))
        inbox.create()
        transfers.append((pending, inbox))
    for batch_index in range(num_batches):
        for pending, inbox in transfers:
            if pending.has(f"wave={batch_index}"):
                pending.hand_over(f"wave={batch_index}", inbox)
        job.catch_up()
    return job.result()


def replay_files(
    job: StreamJob, raw: RawTables, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Land the staged files in a stream's inbox in batches, stopping it after each, and return its result."""
    batch_col = _assign_replay_batch(raw, "staged_files", num_batches)
    for batch_index in range(num_batches):
        LandingZone(raw.spark, job.inbox.data_dir).land(
            raw.staged_files.filter(batch_col == batch_index)
        )
        job.catch_up()
    return job.result()


def _assign_replay_batch(raw: RawTables, table: str, num_batches: int) -> Column:
    """Return a zero-based batch index that splits a table into roughly equal batches in arrival order."""
    df = raw.read(table)
    order_col = _ARRIVAL_ORDER.get(table, "fetched_at")
    quantiles = percentile_approx(
        order_col, [i / num_batches for i in range(1, num_batches + 1)], 100
    )
    bounds = (df.agg(quantiles.cast("array<string>")).first()[0] or [])[:-1]
    exceeds_bounds = (
        col(order_col) > lit(bound).cast(df.schema[order_col].dataType)
        for bound in bounds
    )
    return sum((flag.cast("int") for flag in exceeds_bounds), lit(0))
