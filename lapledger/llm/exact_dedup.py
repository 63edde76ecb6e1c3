"""Exact deduplication using a cuckoo filter index that supports inserts and deletes."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapledger.llm.cuckoo import CuckooFilter
from lapledger.llm.texts import limit_arrow_batch_size, sliced_udf, sanitize_text
from lapledger.operators.joins import lookup_join
from lapledger.workspace import materialize

DIGESTS_PER_BUCKET = 1 << 16

_DIGEST_KEY = ["bucket", "digest"]
_KEYS_SCHEMA = "doc_id long, digest binary, bucket int"
_CONTENT_SCHEMA = "doc_id long, digest binary, content string, bucket int"
_FILTERS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "table": pa.binary(),
        "digests": pa.list_(pa.binary()),
        "hits": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class DigestIndex:
    """An index of documents, bucketed by the SHA-256 digest of their ASCII-lowercased text.

    Each bucket has a cuckoo filter. A miss means the digest is new, so no text comparison is needed. A hit is only
    a candidate and is verified against the bucket's content, so neither a false positive nor a hash collision can
    group different texts. The index is immutable: every update returns a new instance.

    Null texts are treated as empty, repeated rows count as duplicates, and other columns are ignored.
    """

    buckets: int
    filters: DataFrame
    keys: DataFrame
    content: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, expected_documents: int) -> "DigestIndex":
        """Create an empty index sized for ``expected_documents``. The filters grow if more are inserted."""
        num_buckets = max(
            spark.sparkContext.defaultParallelism,
            expected_documents // DIGESTS_PER_BUCKET,
        )
        schemas = (from_arrow_schema(_FILTERS_SCHEMA), _KEYS_SCHEMA, _CONTENT_SCHEMA)
        tables = (spark.createDataFrame([], schema).limit(0) for schema in schemas)
        return cls(num_buckets, *tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by ``save``."""
        schemas = {
            "filters": from_arrow_schema(_FILTERS_SCHEMA),
            "keys": _KEYS_SCHEMA,
            "content": _CONTENT_SCHEMA,
        }
        tables = (
            spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in schemas.items()
        )
        return cls(spark.read.parquet(f"{path}/layout").first()["buckets"], *tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory, partitioning its content by bucket.

        Until it is saved, the index reads its content from the inserted DataFrames.
        """
        self.filters.write.parquet(f"{path}/filters")
        self.keys.write.parquet(f"{path}/keys")
        self.content.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            f"{path}/content"
        )
        self.keys.sparkSession.range(1).select(
            lit(self.buckets).alias("buckets")
        ).write.parquet(f"{path}/layout")

    def insert(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index with ``docs`` added."""
        content_df = self._digested(docs)
        keys_df = materialize(content_df.drop("content"))
        inserts_df = keys_df.select(*_DIGEST_KEY).mapInArrow(
            _preaggregate_digests, "bucket int, digest binary, change long"
        )
        filters_df = self._changed_filters(inserts_df)
        return DigestIndex(
            self.buckets,
            filters_df,
            self.keys.unionByName(keys_df),
            self.content.unionByName(content_df),
        )

    def delete(self, ids_df: DataFrame) -> "DigestIndex":
        """Return a new index without the given document ids. A digest is retained while any document references it."""
        ids_df = materialize(ids_df.select("doc_id").distinct())
        keys_df = materialize(self.keys.join(ids_df, "doc_id", "left_anti"))
        deletes_df = (
            self.keys.join(ids_df, "doc_id", "left_semi")
            .select(*_DIGEST_KEY)
            .distinct()
        )
        deletes_df = deletes_df.join(
            keys_df.select(*_DIGEST_KEY).distinct(), _DIGEST_KEY, "left_anti"
        ).withColumn("change", lit(-1))
        content_df = self.content.join(ids_df, "doc_id", "left_anti")
        return replace(
            self,
            filters=self._changed_filters(deletes_df),
            keys=keys_df,
            content=content_df,
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``digest``, ``keep_id`` (largest id with the same text) and ``group_size``."""
        hits_df = self.filters.select("bucket", explode("hits").alias("digest"))
        candidates_df = materialize(
            self.content.join(hits_df, _DIGEST_KEY, "left_semi")
        )
        verified_df = lookup_join(
            candidates_df, _group_by_content(candidates_df), [*_DIGEST_KEY, "content"]
        )
        unique_df = self.keys.join(hits_df, _DIGEST_KEY, "left_anti").withColumns(
            {"keep_id": "doc_id", "group_size": lit(1)}
        )
        columns = ["doc_id", "digest", "keep_id", "group_size"]
        return verified_df.select(*columns).unionByName(unique_df.select(*columns))

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` whose text is already indexed, with that group's ``keep_id`` and ``group_size``."""
        query_df = self._digested(docs)
        grouped_digests = query_df.select(*_DIGEST_KEY).distinct().groupBy("bucket")
        grouped_filters = self.filters.select("bucket", "table").groupBy("bucket")
        hits_df = materialize(
            grouped_digests.cogroup(grouped_filters).applyInArrow(
                _probe_filter, "bucket int, digest binary"
            )
        )
        groups_df = _group_by_content(
            self.content.join(hits_df, _DIGEST_KEY, "left_semi")
        )
        matched_df = lookup_join(
            query_df.join(hits_df, _DIGEST_KEY, "left_semi"),
            groups_df,
            [*_DIGEST_KEY, "content"],
        )
        return matched_df.select("doc_id", "keep_id", "group_size")

    def _digested(self, docs: DataFrame) -> DataFrame:
        limit_arrow_batch_size(docs.sparkSession)
        lowercase_text = sliced_udf(pc.ascii_lower, "string")(sanitize_text())
        return (
            docs.select(col("doc_id").cast("long"), lowercase_text.alias("content"))
            .withColumn("digest", unhex(sha2("content", 256)))
            .withColumn(
                "bucket", pmod(xxhash64("digest"), lit(self.buckets)).cast("int")
            )
        )

    def _changed_filters(self, changes_df: DataFrame) -> DataFrame:
        """Apply changes to each bucket's filter in one pass. The filter row sorts first because its digest is null."""
        combined_df = self.filters.unionByName(changes_df, allowMissingColumns=True)
        sorted_df = combined_df.repartition(
            self.buckets, "bucket"
        ).sortWithinPartitions("bucket", isnotnull("digest"))
        return materialize(
            sorted_df.mapInArrow(_apply_changes, from_arrow_schema(_FILTERS_SCHEMA))
        )


def exact_groups(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and a ``kept`` flag for the retained id.

    Texts are compared after ASCII lowercasing, with null treated as empty. The largest id in each group is kept,
    and null ids rank lowest. Repeated rows each appear in the output and count towards the group size.
    """
    groups_df = DigestIndex.empty(docs.sparkSession, docs.count()).insert(docs).groups()
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row per group with all its columns. Repeated rows collapse to one.

    Rows with a null id never match the anti join, so they are dropped only when repeated.
    """
    duplicates_df = (
        exact_groups(docs)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
        .where(~col("kept"))
    )
    return (
        docs.join(duplicates_df, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .to(docs.schema)
    )


def _group_by_content(df: DataFrame) -> DataFrame:
    return df.groupBy(*_DIGEST_KEY, "content").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )


def _preaggregate_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count rows per digest within each batch so that a heavily duplicated text does not skew its bucket."""
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by(_DIGEST_KEY, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "change"}).to_batches()


def _apply_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Update each bucket's filter. A positive ``change`` is an insert count; a negative one deletes the digest."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, bucket_rows in groupby(rows, itemgetter("bucket")):
        cuckoo_filter = CuckooFilter()
        hits = set()
        deletes = set()
        for row in bucket_rows:
            digest = row["digest"]
            if digest is None:
                cuckoo_filter = CuckooFilter(row["table"], row["digests"])
                hits = set(row["hits"])
            elif row["change"] < 0:
                deletes.add(digest)
            elif digest in cuckoo_filter or row["change"] > 1:
                hits.add(digest)
            else:
                cuckoo_filter.add(digest)
        # A false positive needs its own fingerprint entry, or deleting the colliding digest would remove it too.
        for digest in sorted(hits.difference(cuckoo_filter.digests)):
            cuckoo_filter.add(digest)
        cuckoo_filter.remove(deletes)
        state = {
            "bucket": bucket,
            "table": cuckoo_filter.table,
            "digests": cuckoo_filter.digests,
            "hits": sorted(hits - deletes),
        }
        yield pa.RecordBatch.from_pylist([state], _FILTERS_SCHEMA)


def _probe_filter(asked: pa.Table, stored: pa.Table) -> pa.Table:
    cuckoo_filter = CuckooFilter(*stored["table"].to_pylist())
    return asked.filter(
        pa.array(
            [digest in cuckoo_filter for digest in asked["digest"].to_pylist()],
            pa.bool_(),
        )
    )
