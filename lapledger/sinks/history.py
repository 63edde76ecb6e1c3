"""Load history for the runs that write to an output folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from lapledger.domain import LoadType
from lapledger.sinks.loads import Load
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.schemas import RAW_SCHEMAS


class LoadHistory(KeyedTable):
    """Load history records for every series.

    A run reads the history as it was ``before`` its own label and sets its records' extract date last.
    Reruns and restarts therefore use the same watermarks, and a watermark never advances past the data.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(
            spark,
            f"{output_dir}/load_history",
            ["series_id"],
            RAW_SCHEMAS["load_history"],
        )

    def begin(self, load: Load, series: DataFrame) -> None:
        """Record a pending load, with no extract date yet, for the given series."""
        self.record_each(_get_series_load_types(load, series), None, load.label)

    def record(self, load: Load, series: DataFrame) -> None:
        """Record a completed load for the given series."""
        self.record_each(
            _get_series_load_types(load, series), load.extract_date, load.label
        )

    def record_each(
        self, series: DataFrame, extract_date: date | None, label: str
    ) -> None:
        """Record each series' ``load_type``. A full load resets its history; any other load appends a record.

        If a series already has a record for this label, it is reused and its date is filled in if missing.
        """
        is_full = col("load_type") == LoadType.FULL
        retained_history = self.rows_for(series.filter(~is_full))
        last_line_numbers = retained_history.groupBy(self.key).agg(
            F.max("line_no").alias("last_line_no")
        )
        label_line_numbers = (
            self.written_under({label})
            .groupBy(self.key)
            .agg(F.max("line_no").alias("own_line_no"))
        )
        line_no = when(is_full, 1).otherwise(
            coalesce("own_line_no", zeroifnull("last_line_no") + 1)
        )
        load_records = (
            series.join(last_line_numbers, self.key, "left")
            .join(label_line_numbers, self.key, "left")
            .select("series_id", line_no, "load_type", lit(extract_date).cast("date"))
        )
        grouped = retained_history.union(load_records).groupBy("series_id", "line_no")
        self.upsert(
            grouped.agg(
                *(F.max(name).alias(name) for name in ("line_text", "extract_date"))
            ),
            label,
        )


def _get_series_load_types(load: Load, series: DataFrame) -> DataFrame:
    return series.select("series_id", lit(load.load_type).alias("load_type")).distinct()
