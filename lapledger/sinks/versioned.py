"""Versioned Parquet tables with atomic replace and upsert.

Plain Parquet has no MERGE, and overwriting a folder deletes the old rows before the new ones are
written. Each write therefore goes to a new version folder, which is committed only once Spark adds its
``_SUCCESS`` marker. A failed write leaves the table unchanged, concurrent readers are unaffected,
and an upsert writes only the incoming rows. Each table supports one writer at a time.
"""

import logging
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split_part, when
from pyspark.sql.types import BooleanType, StructField, StructType

from lapledger.domain import LoadType
from lapledger.operators.changes import filter_newer_than_stored
from lapledger.operators.execution import build_pushdown_filter
from lapledger.operators.joins import lookup_join
from lapledger.workspace import Folder, temporary_table

# Deltas above this size also get a key index. If there are few keys, Spark reads the table without a shuffle.
LARGE_CHANGE_BYTES = 8 << 20
# Limit broadcasts by key count, since keys compress too well for file size to be a reliable estimate.
MAX_BROADCAST_KEYS = 100_000
# Skip the row count when the total file size is at or below this threshold.
_SKIP_COUNT_MAX_BYTES = 32 << 10

_DEFAULT_LABEL = "write"
# Marker added to the latest committed folder when the next write starts.
_FOLLOWED = "_FOLLOWED"
# A Parquet page is the smallest unit of data skipping.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

_log = logging.getLogger(__name__)


class _Version(NamedTuple):
    """A single write that supersedes earlier versions from ``since`` onwards. ``since=0`` marks a full snapshot."""

    number: int
    since: int
    label: str

    @classmethod
    def from_path(cls, path: str) -> "_Version":
        number, since, label = path.partition("/")[0].split("-", 2)
        return cls(int(number), int(since), label)

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.since}-{self.label}"


class _VersionFolders:
    """A table's version folders, each labelled with the run or batch that wrote it.

    Files are sorted by the integer columns in ``sort_by``, so filters on them can skip Parquet pages.
    ``partition_by`` enables partition pruning on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        sort_by: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if schema else None
        self._sort_by = list(sort_by)
        self._partition_by = [partition_by] if partition_by else []
        self._listed: list[_Version] = []

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return self._known_schema().names

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions())

    def labels(self) -> set[str]:
        """Return the labels of committed versions, excluding the default label."""
        return {version.label for version in self._versions()} - {_DEFAULT_LABEL}

    def written_under(self, labels: Collection[str]) -> DataFrame:
        """Return the rows written with these labels, scanning only the matching version folders."""
        return self._scan(
            [version for version in self._versions() if version.label in labels]
        )

    def last_write(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._versions()), default=0)

    def written_after(self, number: int) -> DataFrame:
        """Return the rows of labelled versions after ``number``, including a tombstone for each cleared key."""
        later_versions = (
            version for version in self._versions() if version.number > number
        )
        return self._scan(
            [version for version in later_versions if version.label != _DEFAULT_LABEL]
        )

    def _versions(self) -> list[_Version]:
        """Return the committed versions, reusing the cached listing until another write starts."""
        last = self._listed[-1] if self._listed else None
        if (
            not last
            or not self._folder.has(f"{last.name}/_SUCCESS")
            or self._folder.has(f"{last.name}/{_FOLLOWED}")
        ):
            self._listed = [
                _Version.from_path(path)
                for path in self._folder.find("[0-9]*/_SUCCESS")
            ]
        return self._listed

    def _path(self, version: _Version) -> str:
        return f"{self._folder.uri}/{version.name}"

    def _known_schema(self) -> StructType:
        if self._schema is None:
            versions = self._versions()
            if not versions:
                raise FileNotFoundError(
                    f"no table has been written to {self._folder.uri}"
                )
            path = (
                f"{self._folder.uri}/columns"
                if self._partition_by
                else self._path(versions[-1])
            )
            self._schema = self._spark.read.parquet(path).drop("_removed").schema
        return self._schema

    def _scan(
        self, versions: Sequence[_Version], *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*self._known_schema().fields, *extra_fields])
        if not versions:
            return self._spark.createDataFrame([], schema).limit(0)
        # Spark's partition discovery supports only one base path per read.
        groups = (
            [[version] for version in versions] if self._partition_by else [versions]
        )
        return reduce(
            DataFrame.union,
            (
                self._spark.read.schema(schema).parquet(*map(self._path, g))
                for g in groups
            ),
        )

    def _next_number(self, last: _Version | None) -> int:
        """Allocate the next version number, skipping any used by failed writes since the last commit."""
        if last and not self._folder.has(f"{last.name}/{_FOLLOWED}"):
            self._folder.touch(f"{last.name}/{_FOLLOWED}")
            return last.number + 1
        return (
            max(
                (
                    _Version.from_path(path).number
                    for path in self._folder.find("[0-9]*")
                ),
                default=0,
            )
            + 1
        )

    def _write(self, rows: DataFrame, label: str, since: int | None = None) -> _Version:
        previous_versions = self._versions()
        number = self._next_number(previous_versions[-1] if previous_versions else None)
        version = _Version(number, number if since is None else since, label)
        if self._partition_by and not previous_versions:
            # An empty partitioned write produces no files to infer the schema from.
            rows.drop("_removed").limit(0).write.mode("append").parquet(
                f"{self._folder.uri}/columns"
            )
        writer = rows.write
        if self._sort_by:
            writer = rows.sortWithinPartitions(
                *self._partition_by, *self._sort_by
            ).write.options(**_SMALL_PAGE_OPTIONS)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self._partition_by).parquet(self._path(version))
        _log.info("wrote %s", self._path(version))
        self._listed = [*previous_versions, version]
        self._schema = self._schema or rows.drop("_removed").schema
        return version


class AppendTable(_VersionFolders):
    """An append-only table whose writes are idempotent per label."""

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._scan(self._versions())

    def append(self, rows: DataFrame, label: str) -> None:
        """Append rows, unless a version with this label is already committed."""
        if label not in self.labels():
            self._write(rows, label)


class KeyedTable(_VersionFolders):
    """A merge-on-read table in which the latest write for a key replaces all earlier rows with that key.

    The key need not be unique: in a table keyed by season, an upsert replaces each incoming season.
    Key columns must not be null. A read opens at most ``max_folders`` folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        max_folders: int = 16,
        *,
        sort_by: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        super().__init__(
            spark, path, schema, sort_by=sort_by, partition_by=partition_by
        )
        self.key = list(key)
        self._max_folders = max_folders
        self._row_counts: dict[str, int] = {}

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current rows, or the table as it was before the first write labelled ``before``."""
        return self._resolve(self._live(before))

    def rows_for(
        self, lookup_keys: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``lookup_keys`` on the full key or the given key columns."""
        columns = list(columns or self.key)
        candidates = self.read().filter(
            build_pushdown_filter(
                lookup_keys, [name for name in self._sort_by if name in columns]
            )
        )
        return lookup_join(
            candidates, lookup_keys.select(columns).distinct(), columns, "left_semi"
        ).selectExpr(*self.columns)

    def replace(self, rows: DataFrame, label: str = _DEFAULT_LABEL) -> None:
        """Atomically replace the table's contents with ``rows``."""
        self._write(rows, label, since=0)

    def upsert(
        self,
        rows: DataFrame,
        label: str = _DEFAULT_LABEL,
        clearing: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete the keys that appear only in ``clearing``."""
        live_versions = self._live()
        if not live_versions:
            self.replace(rows, label)
            return
        if len(live_versions) >= self._max_folders:
            self._combine_newest(live_versions)
        delta_df = rows.withColumn("_removed", lit(False))
        if clearing is not None:
            tombstones = clearing.select(
                *self.key, lit(True).alias("_removed")
            ).distinct()
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        self._write_change(delta_df, label)

    def adopt(self, rows: DataFrame) -> None:
        """Initialize the table with a working copy of ``rows`` if it does not exist yet."""
        if not self.exists():
            self.replace(rows)

    def load(
        self, rows: DataFrame, load_type: LoadType, clearing: DataFrame | None = None
    ) -> None:
        """Replace the table on a full load, and upsert on an incremental one."""
        if load_type == LoadType.FULL:
            self.replace(rows)
        else:
            self.upsert(rows, clearing=clearing)

    def upsert_if_any(self, rows: DataFrame, label: str = _DEFAULT_LABEL) -> bool:
        """Upsert ``rows`` if non-empty, and return whether anything was written."""
        with temporary_table(rows) as changes:
            if changes.isEmpty():
                return False
            self.upsert(changes, label)
        return True

    def upsert_newer(
        self, rows: DataFrame, order: Sequence[str], label: str = _DEFAULT_LABEL
    ) -> None:
        """Upsert the rows that are newer than the stored ones by ``order``, ignoring stale rows."""
        if not self.exists():
            self.replace(rows, label)
            return
        with temporary_table(rows) as incoming:
            self.upsert_if_any(
                filter_newer_than_stored(
                    incoming, self.rows_for(incoming), self.key, order
                ),
                label,
            )

    def _live(self, before: str | None = None) -> list[_Version]:
        """Return the versions that have not been superseded: a full snapshot followed by its deltas."""
        live_versions: list[_Version] = []
        for version in takewhile(
            lambda version: version.label != before, self._versions()
        ):
            live_versions = [
                *(
                    earlier
                    for earlier in live_versions
                    if earlier.number < version.since
                ),
                version,
            ]
        return live_versions

    def _resolve(self, live_versions: Sequence[_Version]) -> DataFrame:
        """Merge the snapshot with its deltas, applying the latest change for each key."""
        rows = self._scan(live_versions[:1])
        deltas = live_versions[1:]
        if deltas:
            upserts = (
                self._newest_changes(deltas).filter(~col("_removed")).drop("_removed")
            )
            rows = lookup_join(
                rows, self._changed_keys(deltas), self.key, "left_anti"
            ).unionByName(upserts)
        return rows.selectExpr(*self.columns)

    def _changed_keys(self, deltas: Sequence[_Version]) -> DataFrame:
        """Return each key in the deltas, with the latest ``_folder`` that contains it."""
        names = [delta.name for delta in deltas]
        indexed = {
            path.split("/")[1]
            for path in self._folder.find(f"keys/{{{','.join(names)}}}/_SUCCESS")
        }
        folders = [f"{'keys/' * (name in indexed)}{name}" for name in names]
        keys = (
            self._key_rows(*folders)
            .groupBy(self.key)
            .agg(F.max(self._folder_name()).alias("_folder"))
        )
        return keys.hint("merge") if self._hold_many_keys(folders) else keys

    def _key_rows(self, *folders: str) -> DataFrame:
        reader = self._spark.read.schema(self._known_schema()).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self._folder.uri}/{folder}" for folder in folders))

    def _hold_many_keys(self, folders: Sequence[str]) -> bool:
        """Return whether the folders contain too many keys to broadcast.

        Counts read only the Parquet footers and are cached, since committed data is immutable.
        """
        if sum(map(self._folder.size, folders)) <= _SKIP_COUNT_MAX_BYTES:
            return False
        for folder in folders:
            if folder not in self._row_counts:
                self._row_counts[folder] = self._key_rows(folder).count()
        return sum(self._row_counts[folder] for folder in folders) > MAX_BROADCAST_KEYS

    def _newest_changes(self, deltas: Sequence[_Version]) -> DataFrame:
        removed_field = StructField("_removed", BooleanType())
        if len(deltas) == 1:
            return self._scan(deltas, removed_field)
        delta_dfs = (
            self._scan([delta], removed_field).withColumn("_folder", lit(delta.name))
            for delta in deltas
        )
        latest_keys = self._changed_keys(deltas)
        return (
            reduce(DataFrame.union, delta_dfs)
            .join(latest_keys, latest_keys.columns, "left_semi")
            .drop("_folder")
        )

    def _folder_name(self) -> Column:
        """Return each row's source version folder. Names start with a zero-padded number, so the latest sorts last."""
        parent, grandparent = (
            split_part("_metadata.file_path", lit("/"), lit(level))
            for level in (-2, -3)
        )
        return (
            when(parent.rlike("^[0-9]"), parent).otherwise(grandparent)
            if self._partition_by
            else parent
        )

    def _write_change(
        self, delta_df: DataFrame, label: str, since: int | None = None
    ) -> None:
        version = self._write(delta_df, label, since)
        if self._folder.size(version.name) > LARGE_CHANGE_BYTES:
            self._scan([version]).select(self.key).distinct().write.parquet(
                f"{self._folder.uri}/keys/{version.name}"
            )

    def _combine_newest(self, live_versions: Sequence[_Version]) -> None:
        """Compact the latest versions into one.

        Start at the oldest version no larger than all later ones combined, or else compact the last two.
        """
        sizes = [self._folder.size(version.name) for version in live_versions]
        candidate_indices = (
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        )
        start = next(candidate_indices, len(live_versions) - 2)
        if start == 0:
            self.replace(self._resolve(live_versions))
        else:
            self._write_change(
                self._newest_changes(live_versions[start:]),
                _DEFAULT_LABEL,
                live_versions[start].since,
            )
