"""Multi-string Burrows-Wheeler transforms (BWTs) of short strings, merged by interleave refinement.

A string collection is an array of bytes from 1 to 255, with a 0 sentinel terminating each string. Sentinels sort
before all other symbols, with ties broken by string order. For the merge algorithm, see Holt and McMillan, "Merging
of multi-string BWTs with applications" (2014), and Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm" (2017).
"""

import numpy as np

from lapledger.llm.texts import offsets_to_parent_indices

SENTINEL = 0

_MAX_STRIDE = 5


def transform(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of each string collection delimited by ``offsets``. The output has the same offsets."""
    index_bits = max(1, (len(symbols) - 1).bit_length())
    width = (64 - 2 * index_bits) // 8
    padded = np.append(symbols, np.zeros(width, np.uint8))
    prefixes = _pack_symbols([padded[i : i + len(symbols)] for i in range(width)])

    # Suffixes with a common prefix form a block. Sort each block by its next few symbols until no ties remain.
    suffixes = np.arange(len(symbols))
    unresolved = suffixes.copy()
    blocks = offsets_to_parent_indices(offsets)
    depth = 0
    while len(unresolved):
        starts = suffixes[unresolved]
        keys, order = _stable_sort(
            blocks.view(np.uint64) << 8 * width | prefixes[starts + depth], index_bits
        )
        suffixes[unresolved] = starts[order]
        equals_previous = np.append(
            False, (keys[1:] == keys[:-1]) & (keys[1:] & 0xFF != SENTINEL)
        )
        tied = equals_previous | np.append(equals_previous[1:], False)
        unresolved = unresolved[tied]
        blocks = np.cumsum(~equals_previous[tied]) - 1
        depth = depth + width
    return symbols[suffixes - 1]


class BwtBatch:
    """A batch of concatenated BWTs. A row is an index into the batch and represents one suffix of one string."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        self._symbols = symbols
        self._bits = max(1, (len(symbols) - 1).bit_length())
        # Last-to-first (LF) mapping: within a BWT, equal symbols keep their relative order in the first column.
        keys, self._shorter = _stable_sort(
            offsets_to_parent_indices(offsets).view(np.uint64) << 8 | symbols,
            self._bits,
        )
        self._first_symbols = keys.astype(np.uint8)
        self._steps: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string id (numbered across all collections) and suffix length."""
        string_ids, lengths = np.empty((2, len(self._symbols)), np.int32)
        rows = np.flatnonzero(self._first_symbols == SENTINEL)
        active_ids = np.arange(len(rows))
        length = 0
        lf_map = _invert_permutation(self._shorter)
        while len(rows):
            string_ids[rows], lengths[rows] = active_ids, length
            is_active = self._symbols[rows] != SENTINEL
            rows = lf_map[rows[is_active]]
            active_ids = active_ids[is_active]
            length = length + 1
        return string_ids, lengths

    def merge(self, depth: int, rows: np.ndarray) -> np.ndarray:
        """Return the interleave of the BWTs that sorts suffixes by their first ``depth`` symbols.

        ``rows`` is the initial interleave, ordered by BWT. Each pass LF-maps every row to the suffix a few symbols
        longer, then stable-sorts by the prepended symbols, which extends the sorted prefix by that many symbols.
        This requires neither suffix comparisons nor the original text.

        Passing all rows yields the merged BWT. Passing only the rows preceded by ``depth`` symbols yields just the
        suffixes of at least that length, at a fraction of the cost.
        """
        for width in self._widths(depth):
            prefixes, _, lf_map = self._step(width)
            rows = lf_map.take(rows)
            # A row that steps past the start of its string wraps around to a suffix shorter than the step width.
            # Ties between these are broken by sentinel order, which is the same as row order.
            is_short = prefixes.take(rows) & 0xFF == SENTINEL
            rows[is_short] = np.sort(rows[is_short])
            rows = rows.take(_stable_sort(prefixes.take(rows), self._bits)[1])
        return rows

    def common_prefixes(self, interleave: np.ndarray, depth: int) -> np.ndarray:
        """Return each suffix's longest common prefix (LCP) length with its predecessor, capped at ``depth``."""
        lcp = np.zeros(len(interleave), np.int32)
        positions = np.arange(1, len(interleave))
        pairs = np.stack([interleave[:-1], interleave[1:]])
        for width in self._widths(depth):
            prefixes, inverse_lf_map, _ = self._step(width)
            left, right = prefixes.take(pairs)
            equal = (left == right) & (left & 0xFF != SENTINEL)
            left, right = left[~equal], right[~equal]
            shifts = range(8, 8 * width, 8)
            lcp[positions[~equal]] += sum(
                (left >> s == right >> s) & (left >> s & 0xFF != SENTINEL)
                for s in shifts
            )
            positions = positions[equal]
            pairs = inverse_lf_map.take(pairs.compress(equal, axis=1))
            lcp[positions] += width
        return lcp

    def _widths(self, depth: int) -> list[int]:
        """Split ``depth`` into per-pass symbol counts that fit in 64 bits alongside a row index."""
        stride = min(_MAX_STRIDE, (64 - self._bits) // 8)
        return [min(stride, depth - start) for start in range(0, depth, stride)]

    def _step(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's packed ``width``-symbol prefix and the ``width``-step inverse LF and LF mappings."""
        if width not in self._steps:
            inverse_lf_map = self._shorter
            columns = [self._first_symbols]
            for _ in range(width - 1):
                columns.append(self._first_symbols.take(inverse_lf_map))
                inverse_lf_map = self._shorter.take(inverse_lf_map)
            self._steps[width] = (
                _pack_symbols(columns),
                inverse_lf_map,
                _invert_permutation(inverse_lf_map),
            )
        return self._steps[width]


def _pack_symbols(columns: list[np.ndarray]) -> np.ndarray:
    """Pack symbol columns into one uint64 per row, zeroing everything after the first sentinel."""
    packed = np.zeros(len(columns[0]), np.uint64)
    is_active = np.ones(len(columns[0]), bool)
    for symbols in columns:
        is_active &= symbols != SENTINEL
        packed <<= 8
        packed |= symbols * is_active
    return packed


def _stable_sort(keys: np.ndarray, index_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``keys`` in place and return them with their original indices. The top ``index_bits`` bits must be zero."""
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = keys.view(np.int64) & (1 << index_bits) - 1
    keys >>= index_bits
    return keys, order


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
