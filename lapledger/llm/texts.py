"""Arrow text utilities: size-bounded slicing, byte and offset conversions, and word tokenization."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from lapledger.functions.columns import ColumnOrName, as_column
from lapledger.session import set_conf_if_unset

SLICE_SIZE = 2 << 20
# A batch includes the row that crosses this limit, so leave headroom to get two slices rather than three.
BATCH_SIZE = 2 * SLICE_SIZE - (256 << 10)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few slices, since several copies of each batch are held off-heap."""
    set_conf_if_unset(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_SIZE)
    )


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to slices of a text or list column to bound its memory usage."""

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slices(get_offsets(values), max_size):
                yield func(values[row_slice])
        # The Python worker is reused for later tasks and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return apply_in_slices


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the total size of the texts in ``column`` per batch."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(get_offsets(batch[column]), max_size)
    )


def slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return cumulative offsets, in bytes for texts and in elements for lists."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return lengths_to_offsets(length_func(values).fill_null(0).to_numpy())


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    change_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], change_indices, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and the texts' offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of an array of texts, so each distinct word is processed only once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace and dictionary-encode the words."""
        word_lists = pc.utf8_split_whitespace(texts)
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[get_offsets(word_lists)],
        )

    def rewritten(self, transform: Callable[[pa.Array], pa.Array]) -> "Words":
        """Apply ``transform`` to each distinct word and split the results on whitespace."""
        transformed = Words.of(transform(self.vocabulary))
        expanded = to_list_array(transformed.codes, transformed.bounds).take(self.codes)
        return Words(
            transformed.vocabulary,
            expanded.flatten().to_numpy(),
            get_offsets(expanded)[self.bounds],
        )

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the source text for each word."""
        return offsets_to_parent_indices(self.bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spread(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry to one value per word occurrence."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.codes]
