"""Byte-level BPE encoding, decoding and character offsets over Arrow batches."""

import base64
import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from lapledger.functions.columns import ColumnOrName, as_column
from lapledger.llm.texts import (
    to_binary_array,
    to_list_array,
    get_offsets,
    get_bytes_and_offsets,
    lengths_to_offsets,
    sliced_udf,
    sanitize_text,
)

# Byte-to-Unicode table of byte-level vocabularies: printable bytes map to themselves, the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
BYTE_TO_CHARACTER = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + i) for i, byte in enumerate(_UNPRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(0x100), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PIECES_PER_CHUNK = 512
_MAX_CACHED_PIECES = 600_000


class ByteBpe:
    """Column functions for a vocabulary loaded from a ``tokenizers`` JSON file or a ``.tiktoken`` ranks file.

    The file is read on the driver and broadcast; its size is independent of the corpus. Special tokens in the input
    are encoded as ordinary text. Rows are processed independently, so other columns, ties and duplicate rows have
    no effect. Null and empty texts produce no tokens, null and empty id lists decode to an empty string, and long
    texts are never truncated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        definition = (
            _definition_from_ranks(content) if path.endswith(".tiktoken") else content
        )
        _validate_byte_level_tokenizer(json.loads(definition))
        self._definition = spark.sparkContext.broadcast(definition)

    @property
    def codec(self) -> "Codec":
        """The per-process cached codec, for use on Arrow arrays inside a task."""
        return _get_codec(self._definition.value)

    def apply(
        self,
        func: Callable[["Codec", pa.Array], pa.Array],
        column: Column,
        result_type: str,
    ) -> Column:
        """Run ``func`` as a single UDF. Use this to fuse steps, since each UDF in a query takes a Python worker."""
        return sliced_udf(lambda batch: func(self.codec, batch), result_type)(column)

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode text as an array of token ids."""
        return self.apply(Codec.encode, sanitize_text(text), "array<int>")

    def encode_with_offsets(self, text: ColumnOrName = "text") -> Column:
        """Encode text as a struct of token ``ids`` and their ``starts`` and ``ends`` offsets in code points.

        A character split across several tokens is included in the span of each.
        """
        schema = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"
        return self.apply(Codec.encode_with_offsets, sanitize_text(text), schema)

    def encode_verified(self, text: ColumnOrName = "text") -> Column:
        """Encode text as a struct of ``ids`` and ``round_trip``, which is true if they decode back to the input."""
        return self.apply(
            Codec.encode_verified,
            sanitize_text(text),
            "struct<ids: array<int>, round_trip: boolean>",
        )

    def decode_bytes(self, ids: ColumnOrName = "ids") -> Column:
        """Decode token ids to raw bytes. An out-of-vocabulary id raises an error."""
        return self.apply(Codec.decode, as_column(ids), "binary")

    def decode(self, ids: ColumnOrName = "ids") -> Column:
        """Decode token ids to text.

        Bytes are concatenated before UTF-8 decoding, so characters split across tokens are preserved. A partial
        character at the start or end of the list becomes U+FFFD.
        """
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))


class Codec:
    """Arrow implementation of the ``ByteBpe`` column functions, for arrays of non-null texts or of id lists."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        tokens = {
            token_id: (
                token.encode()
                if token_id in special_tokens
                else bytes(map(CHARACTER_TO_BYTE.get, token))
            )
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        self._bytes = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        )
        data, offsets = get_bytes_and_offsets(self._bytes)
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        self._sizes = np.diff(offsets)
        self._characters_begun = np.diff(
            lengths_to_offsets(~is_continuation_byte)[offsets]
        )
        self._starts_inside_character = is_continuation_byte[offsets[:-1]]
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts before word-prefix spaces, a boundary no token crosses, and encode each distinct piece once."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[_is_word_prefix_space(data, spaces)]] = True
        is_boundary[offsets] = True
        # Don't split at a text's last byte: its lookahead byte belongs to the next text.
        is_boundary[offsets[1:][np.diff(offsets) > 1] - 1] = False
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            ids.flatten(), get_offsets(ids)[np.searchsorted(piece_offsets, offsets)]
        )

    def encode_with_offsets(self, texts: pa.Array) -> pa.StructArray:
        id_lists = self.encode(texts)
        ids = id_lists.flatten().to_numpy()
        list_offsets = get_offsets(id_lists)
        char_offsets = lengths_to_offsets(self._characters_begun[ids])
        text_starts = np.repeat(char_offsets[list_offsets[:-1]], np.diff(list_offsets))
        starts = char_offsets[:-1] - text_starts - self._starts_inside_character[ids]
        ends = char_offsets[1:] - text_starts
        span_arrays = (
            to_list_array(positions.astype(np.int32), list_offsets)
            for positions in (starts, ends)
        )
        return pa.StructArray.from_arrays(
            [id_lists, *span_arrays], ["ids", "starts", "ends"]
        )

    def encode_verified(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode(ids), texts)], ["ids", "round_trip"]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        data, token_offsets = get_bytes_and_offsets(
            self._bytes.take(id_lists.flatten())
        )
        return to_binary_array(data, token_offsets[get_offsets(id_lists)])

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, tokenizing only the cache misses."""
        if len(self._known) > _MAX_CACHED_PIECES:
            # Keep the oldest entries, since the most frequent pieces are seen first.
            self._known, self._known_ids = (
                cache[: _MAX_CACHED_PIECES // 2]
                for cache in (self._known, self._known_ids)
            )
        piece_indices = pc.index_in(self._known, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._known_ids = pa.concat_arrays([self._known_ids, self._tokenize(misses)])
        self._known = pa.concat_arrays([self._known, misses])
        return self._known_ids.take(cache_indices)

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        """Tokenize pieces in concatenated chunks, then map the ids back to pieces by byte offset."""
        data, offsets = get_bytes_and_offsets(pieces)
        continues_chunk = _is_word_prefix_space(data, offsets[:-1]) & (
            np.diff(offsets) > 1
        )
        continues_chunk[::_PIECES_PER_CHUNK] = False
        ids: list[int] = []
        for chunk in (
            to_binary_array(data, offsets[np.append(~continues_chunk, True)])
            .cast(pa.string())
            .to_pylist()
        ):
            ids += self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        flat_ids = np.array(ids, np.int32)
        return to_list_array(
            flat_ids,
            np.searchsorted(lengths_to_offsets(self._sizes[flat_ids]), offsets),
        )


def _is_word_prefix_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (data[positions] == ord(" ")) & ~_MAY_START_SPACE[
        data.take(positions + 1, mode="clip")
    ]


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    return Codec(definition)


def _definition_from_ranks(content: str) -> str:
    """Build tokenizer JSON from tiktoken ranks. Any adjacent pair that forms a token is merged, lowest rank first."""
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(BYTE_TO_CHARACTER): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    candidates = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in candidates if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def _validate_byte_level_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    only_special = all(token["special"] for token in definition.get("added_tokens", []))
    if (
        not is_standard
        or not only_special
        or pre_tokenizer.get("add_prefix_space")
        or definition.get("normalizer")
    ):
        raise ValueError(
            "the tokenizer must be byte-level, with the standard split, and must not alter the text"
        )
