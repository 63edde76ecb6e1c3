"""Word n-gram hashing, MinHash LSH banding, and parameter selection for a target recall (Broder, 1997)."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.texts import (
    Words,
    matrix_to_list_array,
    offsets_to_parent_indices,
    lengths_to_offsets,
    mix64,
    slices,
)

# Number of n-grams permuted per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two texts are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 256
    ) -> "Banding":
        """Return the most selective banding that reaches the target ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if (banding := cls(bands, rows)).recall_at(threshold) >= recall:
                    return banding
        required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
        raise ValueError(f"that recall needs at least {required_hashes} hashes")

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(
        self, ngram_hashes: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Compute one 64-bit hash per band for each text from its n-gram hashes."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> 32).astype(np.uint32)
        signatures = np.empty((len(seeds), len(offsets) - 1), np.uint32)
        for chunk in slices(offsets, _CHUNK_SIZE):
            values = ngram_hashes[offsets[chunk.start] : offsets[chunk.stop]].astype(
                np.uint32
            )
            starts = offsets[chunk] - offsets[chunk.start]
            permuted = np.empty_like(values)
            for row, (multiplier, increment) in enumerate(zip(multipliers, increments)):
                np.multiply(values, multiplier, out=permuted)
                permuted += increment
                signatures[row, chunk] = np.minimum.reduceat(permuted, starts)
        hashes = np.repeat(seeds[: self.bands, None], signatures.shape[1], axis=1)
        for row_across_bands in signatures.reshape(self.rows, self.bands, -1):
            hashes = mix64(hashes + row_across_bands)
        return matrix_to_list_array(hashes.T.astype(np.int64))


def hash_word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased word n-grams, and each text's offsets into that array.

    A text with fewer than ``n`` words, including an empty one, yields a single n-gram of all its words.
    """
    words = Words.of(texts)
    lowercase_vocab = pc.utf8_lower(words.vocabulary).to_numpy(zero_copy_only=False)
    # Pad each text with n zeros so that no n-gram crosses into the next text.
    padded = np.zeros(len(words.codes) + n * len(texts), np.uint64)
    positions = np.arange(len(words.codes)) + n * words.text_numbers
    padded[positions] = pd.util.hash_array(lowercase_vocab, categorize=False)[
        words.codes
    ]
    offsets = lengths_to_offsets(np.maximum(words.counts - n + 1, 1))
    text_idx = offsets_to_parent_indices(offsets)
    starts = (
        np.arange(len(text_idx)) + (words.bounds - offsets)[text_idx] + n * text_idx
    )
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for i in range(n):
        ngram_hashes *= 0x9E3779B97F4A7C15
        ngram_hashes += padded[i:][starts]
    return mix64(ngram_hashes), offsets


def jaccard_matrix(
    ngram_hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact n-gram Jaccard similarities between the texts indexed by ``left`` and by ``right``."""
    num_texts = len(offsets) - 1
    flat_idx = np.sort(
        np.unique(ngram_hashes, return_inverse=True)[1] * num_texts
        + offsets_to_parent_indices(offsets)
    )
    ngram_idx, text_idx = np.divmod(
        flat_idx[np.append(True, flat_idx[1:] != flat_idx[:-1])], num_texts
    )
    set_sizes = np.bincount(text_idx, minlength=num_texts)

    # Only n-grams in two or more texts contribute to an intersection. Multiply their incidence matrix in column chunks.
    is_shared = np.bincount(ngram_idx) > 1
    col_idx = (np.cumsum(is_shared) - 1)[ngram_idx][is_shared[ngram_idx]]
    text_idx = text_idx[is_shared[ngram_idx]]
    num_cols = int(is_shared.sum())
    chunk_width = max(1, (1 << 20) // num_texts)
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, num_cols, chunk_width):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
        incidence = np.zeros(
            (num_texts, min(chunk_width, num_cols - start)), np.float32
        )
        incidence[text_idx[chunk], col_idx[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
