"""Split a shard of documents into short passages such that identical byte windows always get the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer; Roberts et al., 2004), so it depends
only on the window's bytes. Consecutive windows usually share an anchor, and a run of such windows forms a passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.texts import (
    get_bytes_and_offsets,
    offsets_to_parent_indices,
    lengths_to_offsets,
    mix64,
)

_MAX_ANCHOR_BYTES = 24
# Number of windows hashed per chunk, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class Passages:
    """Byte ranges within a shard, each with its anchor and document id."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc_ids: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Passages":
        return Passages(
            self.anchors[index],
            self.starts[index],
            self.ends[index],
            self.doc_ids[index],
        )


class Shard:
    """Documents concatenated into one byte buffer in a deterministic order.

    A row with null text is a marker: it flags the document with that id as an exact duplicate of an earlier one.
    """

    def __init__(self, rows: pa.Table) -> None:
        duplicate_ids = rows["doc_id"].filter(pc.is_null(rows["text"])).to_numpy()
        sort_order = pc.sort_indices(
            rows, [("doc_id", "ascending"), ("text", "ascending")]
        )
        docs = rows.take(
            sort_order.filter(
                pc.is_valid(rows["text"]).take(sort_order).combine_chunks()
            )
        )
        self.doc_ids = docs["doc_id"].to_numpy()
        self.is_copy = np.isin(self.doc_ids, duplicate_ids)
        self.data, self.bounds = get_bytes_and_offsets(docs["text"].combine_chunks())

    def passages(self, window: int, anchor_range: int) -> Passages:
        """Return passages covering each window once, skipping duplicate documents. All windows in a passage overlap."""
        if len(self.data) < window:
            return Passages(*np.zeros((4, 0), np.int64))
        last_starts = np.where(self.is_copy, -1, self.bounds[1:] - window)
        run_starts, hashes = [], []
        for offset in range(0, len(self.data) - window + 1, _CHUNK_SIZE):
            minimizers = _compute_minimizers(
                self.data[offset : offset + _CHUNK_SIZE + window - 1], window
            )
            is_start = np.append(True, minimizers[1:] != minimizers[:-1])
            is_start[
                self.bounds[
                    slice(
                        *np.searchsorted(
                            self.bounds, [offset, offset + len(minimizers)]
                        )
                    )
                ]
                - offset
            ] = True
            run_starts.append(offset + np.flatnonzero(is_start))
            hashes.append(minimizers[run_starts[-1] - offset])
        starts = np.concatenate(run_starts)
        doc_idx = np.searchsorted(self.bounds, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(self.data)), last_starts[doc_idx] + 1
        )

        # Split the long single-anchor runs that periodic text produces. Runs with no valid window yield no passage.
        run_offsets = lengths_to_offsets(np.maximum(0, -((starts - stops) // window)))
        run_idx = offsets_to_parent_indices(run_offsets)
        starts = (
            starts[run_idx] + (np.arange(len(run_idx)) - run_offsets[run_idx]) * window
        )
        ends = np.minimum(starts + window, stops[run_idx]) + window - 1
        anchors = (mix64(np.concatenate(hashes)) % anchor_range).astype(np.int64)
        return Passages(anchors[run_idx], starts, ends, self.doc_ids[doc_idx[run_idx]])

    def spell(self, passages: Passages, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated passages and their offsets, with ``gap`` bytes after each for the caller to fill."""
        offsets = lengths_to_offsets(passages.ends - passages.starts + gap)
        byte_idx = np.repeat(
            passages.starts - offsets[:-1], np.diff(offsets)
        ) + np.arange(offsets[-1])
        return self.data.take(byte_idx, mode="clip"), offsets


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of about half its length (at most ``_MAX_ANCHOR_BYTES``)."""
    anchor_len = min(_MAX_ANCHOR_BYTES, (window + 1) // 2)
    padded = np.append(data, np.zeros(7, np.uint8))
    words64 = np.ndarray(len(data), "<u8", padded, strides=1) << 8 * max(
        0, 8 - anchor_len
    )
    hashes = np.zeros(len(data) - anchor_len + 1, np.uint64)
    for offset in [*range(0, anchor_len - 8, 8), max(0, anchor_len - 8)]:
        hashes ^= words64[offset : offset + len(hashes)]
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 32
    span, target_span = 1, window - anchor_len + 1
    while span < target_span:
        shift = min(span, target_span - span)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        span = span + shift
    return hashes
