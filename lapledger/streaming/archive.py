"""Persistent deduplication state for the lap and sample streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    xxhash64,
)

from lapledger.domain import CAR_KEY
from lapledger.operators.execution import build_pushdown_filter
from lapledger.operators.joins import lookup_join
from lapledger.operators.sequences import pack
from lapledger.sinks.versioned import AppendTable, KeyedTable
from lapledger.sources.schemas import get_raw_column_ddl

_CELL_KEY = ["weekend_id", "_slice", "_car_bucket"]
_CAR_BUCKETS = 8
# The column that uniquely identifies a row for a given car in each table.
_ORDER_COLUMN_BY_TABLE = {"laps": "lap_number", "car_samples": "session_time_us"}


class SlicedArchive:
    """Deduplicated archive of a stream's rows, each stored under the batch in which it first arrived.

    Rows are grouped into *cells* by weekend, car hash bucket, and the time or lap range (``_slice``) assigned
    by the stream. An index maps cells to batches, and files are sorted by cell. Each batch reads only the cells
    it affects, so its cost scales with batch size rather than the size of the weekend or the stream's history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: str, columns: Sequence[str]
    ) -> None:
        self._columns = list(columns)
        self._order = _ORDER_COLUMN_BY_TABLE[table]
        cell_ddl = "_slice bigint, _car_bucket bigint"
        row_schema = f"{get_raw_column_ddl(table, columns)}, {cell_ddl}"
        self._rows = AppendTable(
            spark, f"{folder}/{table}/rows", row_schema, sort_by=_CELL_KEY
        )
        index_schema = f"weekend_id bigint, {cell_ddl}, label string"
        self._index = KeyedTable(
            spark,
            f"{folder}/{table}/cells",
            [*_CELL_KEY, "label"],
            index_schema,
            sort_by=_CELL_KEY,
        )

    def read(self) -> DataFrame:
        """Read all archived rows."""
        return self._rows.read().select(self._columns)

    def absorb(
        self, batch_df: DataFrame, label: str, around: DataFrame | None = None
    ) -> DataFrame:
        """Append a batch's new rows and return all rows in the affected cells with an ``is_new`` flag.

        Pass ``around`` to derive the affected cells from a wider set of rows. Reprocessing a batch is idempotent.
        """
        if label not in self._index.labels():
            affected_df = _with_cell_key(batch_df if around is None else around)
            self._index.upsert(
                affected_df.select(*_CELL_KEY, lit(label).alias("label")).distinct(),
                label,
            )
        existing_df = self._earlier_rows(label)
        packed_df = pack(
            batch_df.select(*self._columns, col("_slice").alias("slice")),
            CAR_KEY,
            self._order,
            col("slice"),
        )
        # Group stored rows by the same key so that deduplication reuses the batch's single shuffle.
        existing_keys_df = existing_df.groupBy(*CAR_KEY, "_slice").agg(
            collect_list(self._order).alias("_known")
        )
        is_duplicate = coalesce(array_contains("_known", col(self._order)), lit(False))
        deduplicated_df = (
            packed_df.join(existing_keys_df, [*CAR_KEY, "_slice"], "left")
            .select("*", inline("_rows"))
            .filter(~is_duplicate)
        )
        self._rows.append(
            _with_cell_key(deduplicated_df).select(self._rows.columns), label
        )
        new_df = self._rows.written_under({label}).withColumn("is_new", lit(True))
        return new_df.unionByName(existing_df.withColumn("is_new", lit(False))).drop(
            "_car_bucket"
        )

    def _earlier_rows(self, label: str) -> DataFrame:
        if not self._rows.labels() - {label}:
            return self._rows.written_under(())
        cells_df = self._index.written_under({label}).select(_CELL_KEY)
        pushdown_filter = build_pushdown_filter(cells_df, _CELL_KEY)
        matching_index_df = (
            self._index.read()
            .filter(pushdown_filter)
            .join(cells_df, _CELL_KEY, "left_semi")
        )
        # Collects only one label per batch that affected these cells.
        previous_labels = {
            row.label for row in matching_index_df.select("label").distinct().collect()
        } - {label}
        return lookup_join(
            self._rows.written_under(previous_labels).filter(pushdown_filter),
            cells_df,
            _CELL_KEY,
            "left_semi",
        )


def _with_cell_key(df: DataFrame) -> DataFrame:
    car_bucket = pmod(xxhash64("session_code", "driver_number"), lit(_CAR_BUCKETS))
    return df.withColumns(
        {"_slice": col("_slice").cast("bigint"), "_car_bucket": car_bucket}
    )
