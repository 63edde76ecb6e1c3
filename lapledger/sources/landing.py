"""Write, list and read staged files in the landing zone.

Any producer can add a plain ``<folder>/TABLE-date.csv``, as a file or a directory of part files. It belongs to series 0
unless placed under ``series=<id>``. Files from the ``staged_files`` table keep their ID and timestamp and are written to
``shelf=<n>/series=<id>/folder=<folder>/file=<file id>_<time written>_<name>``. The folder and name are URL-encoded
with ``~`` in place of ``%``, which prevents path traversal, names that are hidden from file listings, and double
encoding.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    spark_partition_id,
    split,
    split_part,
    struct,
    timestamp_add,
    timestamp_diff,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
    zeroifnull,
)

from lapledger.functions.times import DATE_PATTERN, calendar_day
from lapledger.operators.joins import lookup_join
from lapledger.session import set_conf_if_unset, propagate_import_path
from lapledger.sources.tables import ALL_FILES_OPTIONS
from lapledger.workspace import Folder

_BLOCK_KEY = ["_block", "_task"]
_SERIES_PATTERN = r"/series=(-?\d+)/"
_LANDED_PATH_PATTERN = r"/folder=([^/]*)/file=(-?\d+)_(-?\d+)_([^/_]*)"
_PART_FILE_PATTERN = r"(?<=\.csv)/part-[^/]*\z"
_DATED_NAME_PATTERN = rf"(?s)\A(.+)-({DATE_PATTERN})\.csv\z"

# Encoding can make a name three times the file system's length limit, so names may span several directory levels.
_NAME_PARTITION_COLUMNS = ("file", "more1", "more2", "more3")
_MAX_SEGMENT_LENGTH = 240
_PARTITION_MARKER_PATTERN = r"/more\d=|__HIVE_DEFAULT_PARTITION__"

# Series are hashed into this many ``shelf`` directories, each listed by a single task.
_DIRECTORY_BUCKETS = 64
_TASKS_PER_CORE = 4
# Appended to landed file names so readers do not infer a compression codec from the original extension.
_PLAIN_FILE_SUFFIX = "_txt"
_TRAILING_LINE_BREAK = "\r\n"

# Move output files into place at task commit, leaving nothing to move at job commit.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class LandingZone:
    """A landing directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def land(self, files_df: DataFrame) -> None:
        """Write each ``staged_files`` row to its own file from the executors, skipping files already landed.

        Files become visible only when complete, so concurrent streaming reads are safe. A trailing line break
        is appended because Spark does not list zero-byte files; it does not affect any record.
        """
        if self._folder.find("{shelf,series}=*"):
            files_df = files_df.join(self.files(), "file_id", "left_anti")
        written_us = timestamp_diff("MICROSECOND", _epoch(), col("written_at"))
        landed_name = concat_ws("_", "file_id", written_us, _encode_name("file_name"))
        name_columns = _NAME_PARTITION_COLUMNS[
            : (files_df.agg(F.max(length(landed_name))).first()[0] or 0)
            // _MAX_SEGMENT_LENGTH
            + 1
        ]
        name_segments = split(
            landed_name, rf"(?<=\G.{{{_MAX_SEGMENT_LENGTH}}})", len(name_columns)
        )
        output_df = files_df.select(
            pmod(xxhash64("series_id"), lit(_DIRECTORY_BUCKETS)).alias("shelf"),
            col("series_id").alias("series"),
            _encode_name("folder").alias("folder"),
            *(
                get(name_segments, index).alias(column)
                for index, column in enumerate(name_columns)
            ),
            "file_text",
        )
        repartitioned_df = output_df.repartition(
            self._spark.sparkContext.defaultParallelism, "file"
        )
        self._folder.create()
        if self._folder.uri.startswith("file:"):
            _write_to_mounted(repartitioned_df, self._folder.uri.removeprefix("file:"))
        else:
            writer = repartitioned_df.write.partitionBy(output_df.columns[:-1]).options(
                **_COMMITTER_V2_OPTIONS
            )
            writer.mode("append").text(self._folder.uri, lineSep=_TRAILING_LINE_BREAK)

    def files(self, path_filter: Column | None = None) -> DataFrame:
        """List files without opening them, parsing ``table_name`` and ``extract_date`` from names where present.

        Files excluded by ``path_filter``, a predicate on ``path``, are pruned before tasks are scheduled.
        """
        files_df = (
            self._spark.read.format("binaryFile")
            .options(**ALL_FILES_OPTIONS)
            .load(self._folder.uri)
            .select(*_file_metadata_columns())
        )
        return _parse_path_metadata(
            _coalesce_scan(
                files_df if path_filter is None else files_df.filter(path_filter)
            )
        ).dropDuplicates(["file_id"])

    def lines(self) -> DataFrame:
        """Read every non-empty ``line`` with its file's ``path``. Files excluded by a path filter are not opened."""
        return _extract_lines(
            self._spark.read.options(**ALL_FILES_OPTIONS).text(
                self._folder.uri, lineSep="\n"
            )
        )

    def stream_lines(self, max_batch_bytes: int, name_substring: str = "") -> DataFrame:
        """Stream the same rows as ``lines``, never splitting a file across micro-batches.

        Only part files and files whose name contains ``name_substring`` are tracked.
        """
        # Each micro-batch lists its files again, by default using one task per file.
        listing_parallelism = max(
            _DIRECTORY_BUCKETS, self._spark.sparkContext.defaultParallelism
        )
        set_conf_if_unset(
            self._spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            str(listing_parallelism),
        )
        reader = self._spark.readStream.options(
            **ALL_FILES_OPTIONS, maxBytesPerTrigger=max_batch_bytes
        )
        return _extract_lines(
            reader.text(
                self._folder.uri,
                lineSep="\n",
                pathGlobFilter=f"{{*{name_substring}*,part-*}}",
            )
        )


def summarise_file_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row per file block (input split), with file metadata, ``header`` and a line count in ``lines``."""
    blocks = _in_blocks(lines_df).groupBy(
        *_BLOCK_KEY, "path", "modified_at", "block_start"
    )
    blocks = blocks.agg(
        count("*").alias("lines"), F.min(struct("_row", "line")).alias("first")
    )
    part_window = Window.partitionBy("file_id", "path").orderBy("block_start")
    file_window = Window.partitionBy("file_id").orderBy("path", "block_start")
    return _parse_path_metadata(blocks, "*").withColumns(
        {
            "header": first("first.line").over(part_window),
            "header_row": when(row_number().over(part_window) == 1, col("first._row")),
            "_shift": F.sum("lines").over(file_window)
            - col("lines")
            - col("first._row"),
        }
    )


def extract_block_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the non-header lines of the given blocks as ``record`` and ``record_no``, with the block's columns."""
    joined_df = lookup_join(
        _in_blocks(lines_df).select(*_BLOCK_KEY, "_row", col("line").alias("record")),
        blocks_df,
        _BLOCK_KEY,
    )
    records_df = joined_df.filter(~col("_row").eqNullSafe(col("header_row")))
    return records_df.withColumn("record_no", col("_row") + col("_shift"))


def _write_to_mounted(df: DataFrame, root: str) -> None:
    """Write directly to a file system mounted on all executors.

    Hadoop's writer would need a directory and a checksum per file, and may spawn a ``chmod`` process for all three.
    """

    def build_path_segment(column: str) -> Column:
        value = col(column).cast("string")
        return concat(
            lit(f"{column}="),
            value if column in _NAME_PARTITION_COLUMNS else coalesce(value, lit("")),
        )

    path = concat(
        concat_ws("/", *map(build_path_segment, df.columns[:-1])),
        lit(_PLAIN_FILE_SUFFIX),
    )
    content = concat_ws("", "file_text", lit(_TRAILING_LINE_BREAK)).cast("binary")
    files_df = df.select(
        path.alias("path"), content.alias("content")
    ).sortWithinPartitions("path")
    propagate_import_path(df.sparkSession)
    files_df.mapInArrow(partial(_write_files, root), "path string").write.format(
        "noop"
    ).mode("append").save()


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically via a hidden temporary file. Task retries are idempotent."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, file_rows in groupby(rows, itemgetter("path")):
        target_path = Path(root, path)
        target_path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = target_path.with_name(f".{uuid.uuid4().hex}")
        with temp_path.open("wb") as file:
            file.writelines(row["content"] for row in file_rows)
        temp_path.rename(target_path)
    return iter(())


def _in_blocks(lines_df: DataFrame) -> DataFrame:
    """Add row, task and block IDs at scan time, so they are stable across scans of the same files."""
    block_id = xxhash64("path", "block_start")
    id_columns = {
        "_row": monotonically_increasing_id(),
        "_task": spark_partition_id(),
        "_block": block_id,
    }
    return _coalesce_scan(lines_df.withColumns(id_columns))


def _coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan to avoid a task, with its own sort and shuffle files, for every few dozen small files."""
    return df.coalesce(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


def _file_metadata_columns() -> tuple[Column, Column]:
    return col("_metadata.file_path").alias("path"), col(
        "_metadata.file_modification_time"
    ).alias("modified_at")


def _extract_lines(text_df: DataFrame) -> DataFrame:
    line = when(
        col("value").endswith("\r"), left("value", length("value") - 1)
    ).otherwise(col("value"))
    block_start = col("_metadata.file_block_start").alias("block_start")
    return text_df.filter(~col("value").isin("", "\r")).select(
        *_file_metadata_columns(), block_start, line.alias("line")
    )


def _parse_path_metadata(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse file metadata from ``path``. A plain file's ID is the hash of its path."""
    path = regexp_replace(
        "path", f"{_PARTITION_MARKER_PATTERN}|{_PART_FILE_PATTERN}", ""
    )
    folder, file_id, written_us, name = (
        regexp_extract(path, _LANDED_PATH_PATTERN, group) for group in range(1, 5)
    )
    written_at = timestamp_add("MICROSECOND", written_us.try_cast("bigint"), _epoch())
    decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
    metadata_exprs = {
        "folder": (_decode_name(folder), split_part(decoded_path, lit("/"), lit(-2))),
        "file_id": (file_id.try_cast("bigint"), xxhash64(path)),
        "written_at": (written_at, col("modified_at").cast("timestamp_ntz")),
        "file_name": (_decode_name(name), split_part(decoded_path, lit("/"), lit(-1))),
    }
    files_df = df.select(
        zeroifnull(regexp_extract("path", _SERIES_PATTERN, 1).try_cast("bigint")).alias(
            "series_id"
        ),
        *(
            when(file_id != "", landed).otherwise(plain).alias(name)
            for name, (landed, plain) in metadata_exprs.items()
        ),
        *extra_columns,
    )
    extract_date = calendar_day(regexp_extract("file_name", _DATED_NAME_PATTERN, 2))
    table_name = when(
        extract_date.isNotNull(), regexp_extract("file_name", _DATED_NAME_PATTERN, 1)
    )
    return files_df.withColumns(
        {"table_name": table_name, "extract_date": extract_date}
    )


def _encode_name(column: str) -> Column:
    escaped = replace(
        replace(url_encode(column), lit("_"), lit("%5F")), lit("*"), lit("%2A")
    )
    return translate(escaped, "%", "~")


def _decode_name(encoded_name: Column) -> Column:
    return url_decode(translate(encoded_name, "~", "%"))


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
