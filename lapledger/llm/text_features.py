"""Compact, language-agnostic text feature vectors for training classifiers."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lapledger.functions.columns import ColumnOrName
from lapledger.llm.texts import (
    Words,
    get_bytes_and_offsets,
    matrix_to_list_array,
    offsets_to_parent_indices,
    mix64,
    sliced_udf,
    sanitize_text,
)

# ASCII character classes whose relative frequencies are features. All other bytes form one additional class.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}=_",
    "#*$%&@^~+`",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (index for index, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_KEY_BITS = 40


def text_features(text: ColumnOrName = "text") -> Column:
    """Return a feature array of character-class, word-shape and repetition ratios, plus text and word lengths."""
    return sliced_udf(
        lambda texts: matrix_to_list_array(feature_matrix(texts)),
        "array<float>",
        1 << 20,
    )(sanitize_text(text))


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Compute one row of features per text. Ratios are square-root transformed to amplify small values."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_counts = np.maximum(np.diff(offsets), 1)
    n_classes = len(_CHAR_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_parent_indices(offsets) * n_classes + _BYTE_TO_CHAR_CLASS[data],
        minlength=len(texts) * n_classes,
    )

    words = Words.of(texts)
    word_counts = np.maximum(words.counts, 1)
    shape_masks = (
        pc.utf8_is_upper(words.vocabulary),
        pc.utf8_is_title(words.vocabulary),
        pc.invert(pc.utf8_is_alpha(words.vocabulary)),
        pc.less_equal(pc.utf8_length(words.vocabulary), 3),
    )
    shape_counts = [
        np.bincount(words.text_numbers[words.spread(mask)], minlength=len(texts))
        for mask in shape_masks
    ]
    repeat_counts = [_count_repeated_ngrams(words, n) for n in (1, 2, 3)]
    ratios = np.column_stack(
        [
            class_counts.reshape(-1, n_classes) / byte_counts[:, None],
            *(counts / word_counts for counts in shape_counts + repeat_counts),
        ]
    )
    return np.column_stack(
        [np.sqrt(ratios), np.log(word_counts), np.log(byte_counts / word_counts)]
    ).astype(np.float32)


def _count_repeated_ngrams(words: Words, n: int) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    ngram_count = max(0, len(words.codes) - n + 1)
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(n):
        hashes = mix64(
            hashes + words.codes[offset : offset + ngram_count].astype(np.uint64) + 1
        )
    text_indices = words.text_numbers[:ngram_count]
    keys = text_indices << _KEY_BITS | (hashes >> (64 - _KEY_BITS)).astype(np.int64)
    keys = np.sort(keys[text_indices == words.text_numbers[n - 1 :]])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> _KEY_BITS, minlength=len(words.counts)
    )
