"""The dated output of one load: its CSV extracts, quarantine tables and reports."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapledger.domain import QUERY_EXTRACT_DATE, LoadType
from lapledger.workspace import new_work_folder

# RFC 4180 with whitespace preserved. Null is written as an empty field and an empty string as "".
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so keep each file small enough for a single task to read.
_RECORDS_PER_FILE = 1_000_000

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """A run's load type, extract date and output folder.

    Every output path includes the load type and date, so a rerun overwrites only its own output.
    """

    load_type: LoadType
    extract_date: date
    output_dir: str

    def __post_init__(self) -> None:
        if self.load_type not in tuple(LoadType):
            raise ValueError(
                f"unknown load type {self.load_type!r}; expected {' or '.join(LoadType)}"
            )

    @classmethod
    def in_work_folder(cls, spark: SparkSession, load_type: LoadType) -> "Load":
        """Create a load for a named query, using the fixed extract date and a new work folder."""
        return cls(
            load_type,
            QUERY_EXTRACT_DATE,
            new_work_folder(spark, f"{load_type.lower()}-load"),
        )

    @property
    def label(self) -> str:
        """The run identifier used in output paths and table versions."""
        return f"{self.load_type}-{self.extract_date}"

    @property
    def quarantine_dir(self) -> str:
        """The folder for Parquet tables of rejected records."""
        return f"{self.output_dir}/quarantine/{self.label}"

    @property
    def report_dir(self) -> str:
        """The folder for the load's Parquet report tables."""
        return f"{self.output_dir}/reports/{self.label}"

    @property
    def csv_dir(self) -> str:
        """The CSV extract folder shared by all loads of this type."""
        return f"{self.output_dir}/{self.load_type}Processed"

    def csv_name(self, table: str) -> str:
        """Return the extract's name within ``csv_dir``."""
        return f"{table}-{self.extract_date}.csv"

    def csv_path(self, table: str) -> str:
        """Return the folder containing the extract's CSV part files."""
        return f"{self.csv_dir}/{self.csv_name(table)}"

    def write_csv(
        self, table: str, rows: DataFrame, *, compressed: bool = False
    ) -> DataFrame:
        """Write a CSV extract, gzipped if ``compressed``, and return a DataFrame that reads it back."""
        writer = rows.write.mode("overwrite").options(
            **_CSV_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE
        )
        writer.options(**(_FAST_GZIP_OPTIONS if compressed else {})).csv(
            self.csv_path(table)
        )
        _log.info("wrote %s", self.csv_path(table))
        return self.read_csv(rows.sparkSession, table, rows.schema)

    def read_csv(
        self, spark: SparkSession, table: str, schema: StructType | str
    ) -> DataFrame:
        """Read a CSV extract with an explicit schema. All values round-trip unchanged."""
        # With a null sentinel that matches no value, Spark reads only unquoted empty fields as null.
        options = {
            "multiLine": "true",
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        return (
            spark.read.schema(schema)
            .options(**_CSV_DIALECT, **options)
            .csv(self.csv_path(table))
        )

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rejected records to quarantine and return the written table."""
        return write_table(rows, self.quarantine_dir, name)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a load report and return the written table."""
        return write_table(rows, self.report_dir, name)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the named Parquet table in a job's folder and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    _log.info("wrote %s", path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
