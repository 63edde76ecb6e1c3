"""Helpers for Hadoop-compatible file systems and for materializing intermediate results in shared storage.

Intermediate results are written as Parquet rather than cached. They survive executor loss, downstream
steps benefit from column pruning, and the next plan starts with a short lineage and accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Wraps the Hadoop file system operations that jobs need beyond Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri: str = self._files.makeQualified(self._path_class(path)).toString()

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["Folder"]:
        """Create a temporary folder in shared storage and delete it on exit. No other folder is ever deleted."""
        folder = cls(spark, new_work_folder(spark, "temporary"))
        folder.create()
        try:
            yield folder
        finally:
            folder._files.delete(folder._path_class(folder.uri), True)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path_class(self.uri))

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._path_class(self.uri, name))

    def size(self, name: str) -> int:
        """Return the size in bytes of the named file or subfolder."""
        return self._files.getContentSummary(
            self._path_class(self.uri, name)
        ).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path_class(self.uri, pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def touch(self, name: str) -> None:
        """Create an empty marker file and any missing parent folders."""
        self._files.createNewFile(self._path_class(self.uri, name))

    def hand_over(self, name: str, target: "Folder") -> None:
        """Move the named file or subfolder into ``target``."""
        if not self._files.rename(
            self._path_class(self.uri, name), self._path_class(target.uri, name)
        ):
            raise OSError(f"could not move {name} from {self.uri} to {target.uri}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is shared by all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapledger-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/lapledger/{prefix}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, parent: Folder | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Truncate lineage by writing a DataFrame to Parquet (in the shared folder by default) and reading it back."""
    spark = frame.sparkSession
    path = (
        f"{parent.uri}/{uuid.uuid4().hex}"
        if parent
        else new_work_folder(spark, "table")
    )
    frame.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for reuse across actions and delete its files on exit."""
    with Folder.temporary(frame.sparkSession) as folder:
        yield materialize(frame, folder)
