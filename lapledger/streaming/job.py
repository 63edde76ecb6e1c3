"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapledger.operators.cleaning import union_by_name
from lapledger.sources.tables import RawTables


class StreamJob(ABC):
    """A streaming job that reads raw tables from ``inbox_dir`` and stores its checkpoint and tables in ``folder``."""

    # Maps each source table to the columns the job reads from it.
    reads: ClassVar[Mapping[str, Sequence[str]]] = {}
    # Maximum bytes per source table in each micro-batch when processing a backlog.
    max_batch_bytes = 64 << 30

    def __init__(self, spark: SparkSession, folder: str, inbox_dir: str) -> None:
        self.spark = spark
        self.folder = folder
        self.inbox = RawTables(spark, inbox_dir)

    def source(self) -> DataFrame:
        """Return the source stream, by default the union of the tables in ``reads``."""
        return union_by_name(
            *(
                self.inbox.stream(name, self.max_batch_bytes).select(*self.reads[name])
                for name in self.reads
            )
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables.

        After a failure at any point, the same batch is retried with the same label.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that resumes from the checkpoint and runs until stopped."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the checkpoint, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        writer = self.source().writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
        )
