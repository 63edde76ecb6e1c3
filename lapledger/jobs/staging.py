"""Loads CSV files from the staging folders into the target tables identified by their file names."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    zeroifnull,
)

from lapledger.domain import LoadType
from lapledger.functions.csv_fields import split_fields
from lapledger.operators.cleaning import union_by_name
from lapledger.operators.execution import run_concurrently
from lapledger.operators.groups import get_latest_per_key, with_group_totals
from lapledger.operators.joins import lookup_join
from lapledger.sinks.versioned import KeyedTable
from lapledger.sources.landing import LandingZone, summarise_file_blocks
from lapledger.sources.staged_files import (
    REJECTED_RECORD_SCHEMA,
    FIELD_COUNT,
    QUALIFYING_FILES,
    RECORD_ORDER,
    RESULT_FILES,
    STAGED_TABLES,
    StagedTable,
    filter_rejected_records,
    filter_valid_records,
    read_records,
)
from lapledger.sources.tables import RawTables
from lapledger.workspace import Folder, materialize, new_work_folder, temporary_table

_TARGET_KEY = ["series_id", "table_name"]
_LISTING_SCHEMA = "file_id bigint, series_id bigint, folder string, table_name string, extract_date date"
_UPSERTED_TABLES = (RESULT_FILES, QUALIFYING_FILES)


class FileStaging:
    """Staging tables stored under one folder and loaded from landed files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._applied = KeyedTable(
            spark, f"{folder}/applied_files", ["file_id"], _LISTING_SCHEMA
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["file_id"], REJECTED_RECORD_SCHEMA
        )

    def loaded(self, table: StagedTable) -> KeyedTable:
        """Return the table of valid records from each series' latest full-load file, including duplicates."""
        return KeyedTable(
            self._spark,
            f"{self._folder}/loaded/{table.name}",
            ["series_id"],
            table.record_schema,
        )

    def current(self, table: StagedTable) -> KeyedTable:
        """Return the table deduplicated by key: the latest full-load file merged with later incremental files."""
        key = ["series_id", *table.key]
        return KeyedTable(
            self._spark,
            f"{self._folder}/current/{table.name}",
            key,
            table.record_schema,
        )

    def load_full(self, landing: LandingZone) -> DataFrame:
        """Overwrite each series' rows with its latest full-load files and return the resulting row counts."""
        path_filter = col("path").contains(f"{LoadType.FULL}Processed")
        listing = landing.files(path_filter).select(self._applied.columns)
        listing = listing.filter(
            _targets_tables(STAGED_TABLES) & _in_folder(LoadType.FULL)
        )
        latest_files = materialize(
            _with_latest_full_load_date(listing, listing).filter(
                col("extract_date") == col("full_date")
            )
        )
        lines = landing.lines().filter(path_filter)
        self._read_into(
            self._replace_series, lines, latest_files, STAGED_TABLES, need_key=False
        )
        return self._counts(latest_files)

    def load_incremental(self, landing: LandingZone) -> None:
        """Update ``Results`` and ``Qualifying``: apply any new full-load file, then later incremental files.

        Previously applied files are skipped, unless they must be replayed on top of a new full-load file.
        """
        with (
            temporary_table(
                landing.files()
                .filter(_targets_tables(_UPSERTED_TABLES))
                .select(self._applied.columns)
            ) as listing,
            temporary_table(
                _select_pending_files(listing, self._applied.read())
            ) as pending_files,
        ):
            if not pending_files.isEmpty():
                self._read_into(
                    self._upsert_files,
                    landing.lines(),
                    pending_files,
                    _UPSERTED_TABLES,
                    need_key=True,
                )
                self._applied.upsert(pending_files)

    def _read_into(
        self,
        load_fn: Callable,
        lines: DataFrame,
        files: DataFrame,
        tables: Sequence[StagedTable],
        *,
        need_key: bool,
    ) -> None:
        """Parse the files once, load each table's valid records with ``load_fn``, and quarantine the rest."""

        def parse_and_load(table: StagedTable) -> DataFrame:
            records = materialize(
                read_records(lines, table, need_key=need_key, files=files), temp_dir
            )
            load_fn(table, files.filter(_targets_tables([table])), records)
            return filter_rejected_records(records)

        with Folder.temporary(self._spark) as temp_dir:
            rejected_dfs = run_concurrently(
                self._spark, *(partial(parse_and_load, table) for table in tables)
            )
            self.quarantine.upsert(union_by_name(*rejected_dfs))

    def _replace_series(
        self, table: StagedTable, files: DataFrame, records: DataFrame
    ) -> None:
        self.loaded(table).upsert(filter_valid_records(records), clearing=files)

    def _upsert_files(
        self, table: StagedTable, files: DataFrame, records: DataFrame
    ) -> None:
        target = self.current(table)
        valid_records = filter_valid_records(records)
        is_full = _in_folder(LoadType.FULL)
        stale_rows = target.read().join(files.filter(is_full), "series_id", "left_semi")
        target.upsert(
            get_latest_per_key(valid_records.filter(is_full), target.key, RECORD_ORDER),
            clearing=stale_rows,
        )
        target.upsert_newer(
            get_latest_per_key(
                valid_records.filter(~is_full), target.key, RECORD_ORDER
            ),
            RECORD_ORDER,
        )

    def _counts(self, files: DataFrame) -> DataFrame:
        race_key = ("season_text", "race_name")
        rows = union_by_name(
            *(
                self.loaded(table).read().select(*_TARGET_KEY, *race_key)
                for table in STAGED_TABLES
            )
        )
        loaded_counts = rows.groupBy(_TARGET_KEY).agg(
            count("*").alias("rows_loaded"), count_distinct(*race_key).alias("races")
        )
        rejected_counts = (
            self.quarantine.rows_for(files)
            .groupBy(_TARGET_KEY)
            .agg(count_if(col("rejected_for") == FIELD_COUNT).alias("rows_rejected"))
        )
        loads = files.select(*_TARGET_KEY, "extract_date").distinct()
        counts = (
            loads.join(loaded_counts, _TARGET_KEY, "left")
            .join(rejected_counts, _TARGET_KEY, "left")
            .fillna(0)
        )
        return counts.select(*loads.columns, "rows_loaded", "rows_rejected", "races")


def _select_pending_files(listing: DataFrame, applied_files: DataFrame) -> DataFrame:
    is_latest_full = _in_folder(LoadType.FULL) & (
        col("extract_date") == col("full_date")
    )
    is_after_full = col("full_date").isNull() | (col("extract_date") > col("full_date"))
    active_files = (
        _with_latest_full_load_date(listing, union_by_name(listing, applied_files))
        .filter(is_latest_full | (_in_folder(LoadType.INCREMENTAL) & is_after_full))
        .join(
            applied_files.select("file_id", lit(True).alias("applied")),
            "file_id",
            "left",
        )
    )
    is_new = col("applied").isNull()
    flagged_files = with_group_totals(
        active_files, _TARGET_KEY, bool_or(is_latest_full & is_new).alias("restarts")
    )
    return flagged_files.filter(is_new | col("restarts")).select(listing.columns)


def _with_latest_full_load_date(
    listing: DataFrame, known_files: DataFrame
) -> DataFrame:
    """Add ``full_date``, the date of the latest known full-load file for the same series and table."""
    latest_dates = (
        known_files.filter(_in_folder(LoadType.FULL))
        .groupBy(_TARGET_KEY)
        .agg(F.max("extract_date").alias("full_date"))
    )
    return lookup_join(listing, latest_dates, _TARGET_KEY, "left")


def build_manifest(landing: LandingZone) -> DataFrame:
    """Return each file's target table, extract date, column and record counts, and its folder's file count."""
    listing = materialize(
        landing.files().filter(~col("file_name").contains("DS_Store"))
    )
    listing = with_group_totals(
        listing, ["series_id", "folder"], count("*").alias("folder_files")
    )
    column_count = F.max(array_size(split_fields(col("header"))))
    record_count = F.sum("lines") - count("header_row")
    file_stats = (
        summarise_file_blocks(landing.lines())
        .groupBy("file_id")
        .agg(column_count.alias("columns"), record_count.alias("records"))
    )
    return listing.join(file_stats, "file_id", "left").select(
        "file_id",
        "series_id",
        "folder",
        "table_name",
        "extract_date",
        zeroifnull("columns").alias("column_count"),
        zeroifnull("records").alias("record_count"),
        "folder_files",
    )


def _in_folder(load_type: LoadType) -> Column:
    return col("folder") == f"{load_type}Processed"


def _targets_tables(tables: Sequence[StagedTable]) -> Column:
    return col("table_name").isin([table.name for table in tables])


def _land_files(raw: RawTables) -> LandingZone:
    landing = LandingZone(raw.spark, new_work_folder(raw.spark, "landing"))
    landing.land(raw.staged_files)
    return landing


def staged_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of the files in the staging folders."""
    return build_manifest(_land_files(RawTables(spark, data_dir)))


def full_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full staging load and return loaded and rejected record counts per series and table."""
    return FileStaging(spark, new_work_folder(spark, "staging")).load_full(
        _land_files(RawTables(spark, data_dir))
    )


def incremental_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental files on top of the latest full load and return the results table."""
    staging = FileStaging(spark, new_work_folder(spark, "staging"))
    staging.load_incremental(_land_files(RawTables(spark, data_dir)))
    return (
        staging.current(RESULT_FILES)
        .read()
        .select("series_id", *RESULT_FILES.fields.names, "extract_date")
    )
