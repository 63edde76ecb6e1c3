"""Remove substrings that occur in an earlier document by merging per-shard Burrows-Wheeler transforms (BWTs).

1. Documents are hash-partitioned into shards of bounded size and split into passages (see ``passages``). A passage
   whose anchor occurs in no other document cannot contain a duplicate, so it is not indexed.
2. Each shard sorts the suffixes of its remaining passages once, producing one BWT per section of the anchor space.
3. Equal windows have equal anchors, so sections are independent. Each section merges its BWTs from all shards by
   interleave refinement (see ``bwt``). Intervals whose common prefix is a full window are the duplicates.
4. Each shard removes the duplicate spans reported by the sections.

The text is shuffled once, and every pass over the shards reuses that shuffle. Two sources of skew are collapsed
without affecting the result: exact duplicate documents, and hot anchors with too many passages for one section.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    every,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapledger.llm import bwt
from lapledger.llm.passages import Passages, Shard
from lapledger.llm.texts import (
    to_binary_array,
    to_list_array,
    get_offsets,
    get_bytes_and_offsets,
    get_run_offsets,
    lengths_to_offsets,
    slices,
    sanitize_text,
)
from lapledger.operators.groups import with_group_totals
from lapledger.operators.joins import lookup_join
from lapledger.workspace import materialize

_INTS = pa.list_(pa.int32())
_LONGS = pa.list_(pa.int64())
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ANCHOR_COUNTS_SCHEMA = pa.schema(
    {
        "high": pa.int64(),
        "shard": pa.int64(),
        "low": _INTS,
        "passages": _INTS,
        "documents": _INTS,
    }
)
_SHARED_ANCHORS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "indexed": _LONGS, "crowded": _LONGS}
)
_BWT_SCHEMA = pa.schema(
    {
        "section": pa.int64(),
        "shard": pa.int64(),
        "symbols": pa.binary(),
        "doc_ids": _LONGS,
        "ends": _LONGS,
    }
)
_HOT_PASSAGES_SCHEMA = pa.schema(
    {"shard": pa.int64(), "passage": pa.binary(), "doc_ids": _LONGS, "starts": _LONGS}
)
_DUPLICATE_SPANS_SCHEMA = pa.schema({"shard": pa.int64(), "spans": _SPANS_TYPE})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": _SPANS_TYPE,
        "kept": pa.binary(),
    }
)

# An anchor's high bits are the grouping key for counting, so only the low bits are shuffled for each anchor.
_LOW_BITS = 31
_SYMBOLS_PER_SORT = 1 << 16
# Passages overlap, so a fully duplicated corpus puts about half a shard of data in each section.
_SECTIONS_PER_SHARD = 8
_ROW_BYTES = 32


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    *,
    shard_bytes: int | None = None,
    crowd_size: int = 8192
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs in a document with a smaller ``doc_id``.

    Returns every row as ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and ``end`` UTF-8
    byte offsets) and ``kept`` (the remaining bytes; a span boundary may split a character). The result is exact and
    independent of ``shard_bytes`` and of ``crowd_size``, the passage count above which an anchor is hot. By default
    the shard size comes from ``choose_shard_bytes``.

    Windows are matched against the original input and never cross documents. Nothing is removed from null, empty or
    short texts, or for duplicates within a document or across rows with the same id. Rows with a null id are excluded
    from matching and returned in full. A very long text makes its shard larger. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("the window must hold at least one byte")
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
    )
    with_id = texts.where(isnotnull("doc_id"))
    digests = materialize(
        with_id.select(
            "doc_id", sha2("text", 256).alias("digest"), length("text").alias("size")
        )
    )
    corpus_bytes = digests.agg(F.sum(col("size") + _ROW_BYTES)).first()[0] or 0
    steps = _SubstringDedupSteps(
        window,
        corpus_bytes // (shard_bytes or choose_shard_bytes(corpus_bytes)) + 1,
        crowd_size,
    )

    rows = with_id.unionByName(
        _find_exact_duplicate_ids(digests), allowMissingColumns=True
    )
    shards = rows.withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(steps.shards))
    ).groupBy("shard")
    anchor_counts = _apply_to_cogroups(
        steps.tally_anchors, shards, _ANCHOR_COUNTS_SCHEMA
    )
    shared_anchors = _apply_to_cogroups(
        steps.find_shared, anchor_counts.groupBy("high"), _SHARED_ANCHORS_SCHEMA
    )

    with_anchors = shards.cogroup(shared_anchors.groupBy("shard"))
    transforms = _apply_to_cogroups(steps.build_transforms, with_anchors, _BWT_SCHEMA)
    duplicates = _apply_to_cogroups(
        steps.merge_section, transforms.groupBy("section"), _DUPLICATE_SPANS_SCHEMA
    )
    duplicates = duplicates.unionByName(
        _find_hot_anchor_duplicates(
            _apply_to_cogroups(steps.fold_crowded, with_anchors, _HOT_PASSAGES_SCHEMA),
            window,
        )
    )

    deduplicated = _apply_to_cogroups(
        steps.cut_out, shards.cogroup(duplicates.groupBy("shard")), _RESULT_SCHEMA
    )
    return deduplicated.union(
        texts.where(isnull("doc_id")).select("doc_id", length("text"), array(), "text")
    )


def choose_shard_bytes(corpus_bytes: int) -> int:
    """Return a shard size of 16 times the square root of ``corpus_bytes``, and at least 8 MB: 160 MB for 100 TB.

    Every shard sends one batch of anchors to each anchor range, and there are as many ranges as shards. With a fixed
    shard size the batch count would grow quadratically with the corpus, until each anchor was shuffled as its own row.
    """
    return max(8 << 20, 16 * math.isqrt(corpus_bytes))


def _apply_to_cogroups(
    func: Callable[..., pa.Table],
    groups: GroupedData | PandasCogroupedOps,
    schema: pa.Schema,
) -> DataFrame:
    # Wrap in a lambda: Spark would count a bound method's ``self`` as a parameter and pass it the grouping key.
    if isinstance(groups, GroupedData):
        return groups.applyInArrow(lambda table: func(table), from_arrow_schema(schema))
    return groups.applyInArrow(
        lambda left, right: func(left, right), from_arrow_schema(schema)
    )


def _find_exact_duplicate_ids(digests: DataFrame) -> DataFrame:
    """Return the ids whose text also occurs under a smaller id. Indexing them would be redundant."""
    with_min_id = with_group_totals(digests, ["digest"], F.min("doc_id").alias("first"))
    is_copy = every(col("doc_id") > col("first"))
    return materialize(
        with_min_id.groupBy("doc_id")
        .agg(is_copy.alias("is_copy"))
        .where("is_copy")
        .select("doc_id")
    )


def _find_hot_anchor_duplicates(hot_passages: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans for hot anchors by partial min aggregation, as their intervals would not fit in one task."""
    distinct_passages = hot_passages.groupBy("passage").agg(
        F.min(array_min("doc_ids")).alias("doc_id")
    )
    windows = distinct_passages.withColumn(
        "offset", explode(sequence(lit(0), length("passage") - window))
    )
    windows = windows.withColumn(
        "bytes", substring("passage", col("offset") + 1, lit(window))
    )
    windows = with_group_totals(windows, ["bytes"], F.min("doc_id").alias("first"))
    first_occurrences = windows.groupBy("passage").agg(
        collect_list(struct("offset", "first")).alias("windows")
    )

    def build_span(doc_id: Column, start: Column) -> Column:
        offsets = F.filter("windows", lambda entry: entry["first"] < doc_id)["offset"]
        first = start + array_min(offsets)
        last = start + array_max(offsets)
        return when(
            size(offsets) > 0,
            struct(first.alias("start"), (last + window).alias("end")),
        )

    spans = array_compact(zip_with("doc_ids", "starts", build_span))
    return lookup_join(hot_passages, first_occurrences, "passage").select(
        "shard", spans.alias("spans")
    )


@dataclass(frozen=True)
class _SubstringDedupSteps:
    """Arrow functions applied to one shard, anchor range or section. Span offsets are relative to their shard."""

    window: int
    shards: int
    crowd_size: int

    def tally_anchors(self, rows: pa.Table) -> pa.Table:
        """Count the passages and the distinct documents (capped at two) for each anchor in a shard."""
        passages = self._passages(Shard(rows))
        order = np.argsort(passages.anchors)
        anchors = passages.anchors[order]
        doc_ids = passages.doc_ids[order]
        runs = get_run_offsets(anchors)
        doc_changes = lengths_to_offsets(doc_ids[1:] != doc_ids[:-1])
        doc_counts = 1 + (doc_changes[runs[1:] - 1] > doc_changes[runs[:-1]])
        high, low = np.divmod(anchors[runs[:-1]], 1 << _LOW_BITS)
        ranges = get_run_offsets(high)
        list_columns = (
            to_list_array(values.astype(np.int32), ranges)
            for values in (low, np.diff(runs), doc_counts)
        )
        return pa.table(
            [
                high[ranges[:-1]],
                pa.repeat(rows["shard"][0], len(ranges) - 1),
                *list_columns,
            ],
            schema=_ANCHOR_COUNTS_SCHEMA,
        )

    def find_shared(self, anchor_counts: pa.Table) -> pa.Table:
        """For one anchor range, return each shard's anchors that occur in more than one document."""
        anchors = anchor_counts["high"][0].as_py() << _LOW_BITS | _flatten_to_numpy(
            anchor_counts["low"]
        ).astype(np.int64)
        _, inverse = np.unique(anchors, return_inverse=True)
        is_shared = (
            np.bincount(inverse, _flatten_to_numpy(anchor_counts["documents"])) > 1
        )[inverse]
        is_hot = (
            np.bincount(inverse, _flatten_to_numpy(anchor_counts["passages"]))
            > self.crowd_size
        )[inverse]
        offsets = get_offsets(anchor_counts["low"])
        masks = (is_shared & ~is_hot, is_shared & is_hot)
        list_columns = (
            to_list_array(anchors[mask], lengths_to_offsets(mask)[offsets])
            for mask in masks
        )
        return pa.table(
            [anchor_counts["shard"], *list_columns], schema=_SHARED_ANCHORS_SCHEMA
        )

    def build_transforms(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Build a shard's BWT for each section, with the document id and end offset of every passage in it."""
        shard = Shard(rows)
        passages = self._passages(shard, among=shared_anchors["indexed"])
        sections = passages.anchors % (self.shards * _SECTIONS_PER_SHARD)
        order = np.argsort(sections, kind="stable")
        passages = passages[order]
        sections = sections[order]
        batches = []
        for batch_slice in slices(
            lengths_to_offsets(passages.ends - passages.starts + 1), _SYMBOLS_PER_SORT
        ):
            batch = passages[batch_slice]
            section_offsets = get_run_offsets(sections[batch_slice])
            symbols, offsets = shard.spell(batch, gap=1)
            # Byte 255 never occurs in UTF-8, so adding 1 makes room for the sentinel without overflowing.
            symbols += 1
            symbols[offsets[1:] - 1] = bwt.SENTINEL
            columns = [
                sections[batch_slice][section_offsets[:-1]],
                pa.repeat(rows["shard"][0], len(section_offsets) - 1),
                to_binary_array(
                    bwt.transform(symbols, offsets[section_offsets]),
                    offsets[section_offsets],
                ),
                to_list_array(batch.doc_ids, section_offsets),
                to_list_array(batch.ends, section_offsets),
            ]
            batches.append(pa.record_batch(columns, schema=_BWT_SCHEMA))
        return pa.Table.from_batches(batches, _BWT_SCHEMA)

    def merge_section(self, section: pa.Table) -> pa.Table:
        """Merge a section's BWTs and return spans for the windows whose interval contains a smaller ``doc_id``."""
        transforms = bwt.BwtBatch(
            *get_bytes_and_offsets(section["symbols"].combine_chunks())
        )
        passages, lengths = transforms.locate()
        bytes_before = np.bincount(passages)[passages] - 1 - lengths
        interleave = transforms.merge(
            self.window, np.flatnonzero(bytes_before >= self.window)
        )
        matches_previous = (
            transforms.common_prefixes(interleave, self.window) == self.window
        )
        intervals = get_run_offsets(np.cumsum(~matches_previous))
        passages = passages[interleave]
        lengths = lengths[interleave]

        doc_ids = _flatten_to_numpy(section["doc_ids"])[passages]
        ends = _flatten_to_numpy(section["ends"])
        is_duplicate = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, intervals[:-1]), np.diff(intervals)
        )
        passages, starts = (
            passages[is_duplicate],
            (ends[passages] - lengths)[is_duplicate],
        )
        # A passage's windows overlap, so its first and last duplicate windows cover all the others.
        first, last = ends.copy(), np.full(len(ends), -1)
        np.minimum.at(first, passages, starts)
        np.maximum.at(last, passages, starts)
        has_duplicate = last >= 0
        shard_offsets = lengths_to_offsets(has_duplicate)[get_offsets(section["ends"])]
        return pa.table(
            [
                section["shard"],
                _build_span_lists(
                    first[has_duplicate],
                    last[has_duplicate] + self.window,
                    shard_offsets,
                ),
            ],
            schema=_DUPLICATE_SPANS_SCHEMA,
        )

    def fold_crowded(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Group a shard's hot-anchor passages by content, collecting each occurrence's document id and start offset."""
        tables = [_HOT_PASSAGES_SCHEMA.empty_table()]
        if len(_flatten_to_numpy(shared_anchors["crowded"])):
            shard = Shard(rows)
            passages = self._passages(shard, among=shared_anchors["crowded"])
            passages = passages[np.argsort(passages.anchors, kind="stable")]
            for batch_slice in slices(
                lengths_to_offsets(passages.ends - passages.starts), 1 << 20
            ):
                batch = passages[batch_slice]
                occurrences = pa.table(
                    {
                        "passage": to_binary_array(*shard.spell(batch)),
                        "doc": batch.doc_ids,
                        "at": batch.starts,
                    }
                )
                grouped = occurrences.group_by("passage", use_threads=False).aggregate(
                    [("doc", "list"), ("at", "list")]
                )
                tables.append(
                    pa.table(
                        [pa.repeat(rows["shard"][0], len(grouped)), *grouped.columns],
                        schema=_HOT_PASSAGES_SCHEMA,
                    )
                )
        return pa.concat_tables(tables)

    def cut_out(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge a shard's overlapping or adjacent duplicate spans within each document, then remove them."""
        shard = Shard(rows)
        spans = pc.list_flatten(duplicates["spans"])
        sizes = np.diff(shard.bounds)
        fully_removed = shard.is_copy & (sizes >= self.window)
        starts = np.sort(
            np.append(
                pc.struct_field(spans, "start").to_numpy(),
                shard.bounds[:-1][fully_removed],
            )
        )
        ends = np.sort(
            np.append(
                pc.struct_field(spans, "end").to_numpy(),
                shard.bounds[1:][fully_removed],
            )
        )
        doc_indices = np.searchsorted(shard.bounds, starts, "right") - 1
        runs = get_run_offsets(doc_indices + np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1]
        doc_indices = doc_indices[runs[:-1]]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(shard.data)
        )
        kept_bytes = shard.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(shard.bounds)))
        columns = [
            shard.doc_ids,
            sizes,
            _build_span_lists(
                starts - shard.bounds[doc_indices],
                ends - shard.bounds[doc_indices],
                span_offsets,
            ),
            to_binary_array(
                kept_bytes,
                shard.bounds - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        ]
        return pa.table(columns, schema=_RESULT_SCHEMA)

    def _passages(self, shard: Shard, among: pa.ChunkedArray | None = None) -> Passages:
        passages = shard.passages(self.window, self.shards << _LOW_BITS)
        if among is None:
            return passages
        return passages[
            pc.is_in(passages.anchors, pa.array(_flatten_to_numpy(among))).to_numpy(
                zero_copy_only=False
            )
        ]


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )
