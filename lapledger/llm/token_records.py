"""Token sequences as length-delimited binary records, with an offset index for shuffled reads.

A directory holds ``records/<number>.rec``, in ascending order of ``doc_id``, and the Parquet table ``index``. The
index is committed last, and files it does not reference are ignored. Record layout (little-endian):

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload
    payload: uint8 doc_id presence flag | int64 doc_id | uint8 bytes per token ID (2 or 4) | token IDs
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from lapledger.llm.byte_bpe import ByteBpe
from lapledger.llm.texts import (
    SLICE_SIZE,
    to_list_array,
    get_offsets,
    lengths_to_offsets,
    slice_batches,
    slices,
    sanitize_text,
)
from lapledger.operators.joins import lookup_join
from lapledger.workspace import Folder

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<?qB")
# Added to a rotated checksum to mask it, as in the LevelDB log format.
_MASK_DELTA = 0xA282EAD8
_INDEX_SCHEMA = "doc_id long, file string, offset long, size long, n_tokens long"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


class TokenRecords:
    """A directory of record files on a filesystem accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.uri = Folder(spark, path).uri

    def write(
        self,
        docs: DataFrame,
        tokenizer: ByteBpe,
        end_id: int,
        text_bytes_per_file: int = 32 << 20,
    ) -> None:
        """Tokenize each text, append ``end_id`` and write one record per row. Fails if records or an index exist.

        A null or empty text produces only ``end_id``, and long texts are never split. Rows are not deduplicated.
        Null ``doc_id`` values sort first, and ties are broken by text. Other columns are ignored. Empty input
        produces an empty index. Each file is renamed to its final path only when complete, so task retries are safe.
        """
        if Folder(self.spark, self.uri).find("{index,records}"):
            raise FileExistsError(f"{self.uri} already holds records")
        texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        num_files = max(
            self.spark.sparkContext.defaultParallelism,
            text_bytes // text_bytes_per_file,
        )
        # Shuffle and sort before tokenizing, since texts are smaller than their token IDs.
        sorted_texts = texts.repartitionByRange(
            num_files, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        sorted_texts.mapInArrow(
            partial(_write_file, self.uri, tokenizer, end_id), _INDEX_SCHEMA
        ).write.parquet(f"{self.uri}/index")

    def index(self) -> DataFrame:
        """Return each record's ``doc_id``, ``file``, ``offset`` and ``size`` in bytes, and ``n_tokens``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.uri}/index")

    def read(self) -> DataFrame:
        """Read all records, file by file, as ``doc_id``, ``start`` (the global token offset) and ``ids``."""
        return self._fetch(self._in_file_order())

    def digests(self) -> DataFrame:
        """Read and verify all records, replacing ``ids`` with ``n_tokens`` and a CRC-32 of the IDs as uint32."""
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        return self._in_file_order().mapInArrow(
            partial(_digest_entries, self.uri), schema
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in a seeded random order. Only the index is shuffled; records are fetched by offset."""
        sort_key = xxhash64(lit(seed), "start")
        entries = self._placed_index().repartitionByRange(self._file_count(), sort_key)
        return self._fetch(entries.sortWithinPartitions(sort_key))

    def _in_file_order(self) -> DataFrame:
        return (
            self._placed_index()
            .repartition(self._file_count(), "file")
            .sortWithinPartitions("file", "offset")
        )

    def _file_count(self) -> int:
        return max(1, self.index().select("file").distinct().count())

    def _placed_index(self) -> DataFrame:
        """Return index entries with ``start``: the file's base token offset plus a running sum within the file."""
        index = self.index()
        tokens_before_file = F.sum("in_file").over(Window.orderBy("file")) - col(
            "in_file"
        )
        file_offsets = (
            index.groupBy("file")
            .agg(F.sum("n_tokens").alias("in_file"))
            .withColumn("base", tokens_before_file)
        )
        token_offset_in_file = F.sum("n_tokens").over(
            Window.partitionBy("file").orderBy("offset")
        ) - col("n_tokens")
        entries = lookup_join(index, file_offsets, "file").withColumn(
            "start", col("base") + token_offset_in_file
        )
        return entries.select("file", "offset", "size", "start")

    def _fetch(self, entries: DataFrame) -> DataFrame:
        return entries.mapInArrow(
            partial(_read_entries, self.uri), "doc_id long, start long, ids array<int>"
        )


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32, masked by a rotation and an added constant to protect data that embeds its own checksum."""
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(
        ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def pack_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a token sequence as a framed record, using 2 bytes per ID if all IDs fit and 4 otherwise."""
    width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    payload = (
        _PAYLOAD_HEAD.pack(doc_id is not None, doc_id or 0, width)
        + token_ids.astype(f"<u{width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def unpack_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Verify both checksums of a record and return its ``doc_id`` and token IDs."""
    header_size = _LENGTH.size + _CHECKSUM.size
    length = record[: _LENGTH.size]
    payload = record[header_size : -_CHECKSUM.size]
    if record[_LENGTH.size : header_size] != masked_checksum(length) or _LENGTH.unpack(
        length
    ) != (len(payload),):
        raise CorruptRecordError(
            "the length of a record is damaged, or the record is cut off"
        )
    if record[-_CHECKSUM.size :] != masked_checksum(payload):
        raise CorruptRecordError("the payload of a record does not match its checksum")
    has_id, doc_id, width = _PAYLOAD_HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_PAYLOAD_HEAD.size
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and records path for a Hadoop URI, which is unescaped and uses ``s3a`` for S3."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), f"{uri.removeprefix('file:')}/records"
    return fs.FileSystem.from_uri(f"{uri.replace('s3a://', 's3://', 1)}/records")


def _write_file(
    uri: str, tokenizer: ByteBpe, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filesystem, records_dir = _resolve_filesystem(uri)
    filename = f"{TaskContext.get().partitionId():08d}.rec"
    temp_path = f"{records_dir}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(records_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_SIZE
    ) as out:
        for batch in slice_batches(chain([first_batch], batches), "text"):
            encoded, file_offset = tokenizer.codec.encode(batch["text"]), out.tell()
            token_offsets = get_offsets(encoded)
            sequences = zip(
                batch["doc_id"].to_pylist(),
                np.split(encoded.flatten().to_numpy(), token_offsets[1:-1]),
            )
            sizes = np.array(
                [
                    out.write(pack_record(doc_id, np.append(token_ids, end_id)))
                    for doc_id, token_ids in sequences
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(filename, len(batch)),
                    "offset": file_offset + lengths_to_offsets(sizes)[:-1],
                    "size": sizes,
                    "n_tokens": np.diff(token_offsets) + 1,
                }
            )
    filesystem.move(temp_path, f"{records_dir}/{filename}")


def _read_entries(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, records_dir = _resolve_filesystem(uri)
    for batch in batches:
        for row_slice in slices(
            lengths_to_offsets(batch["size"].to_numpy()), SLICE_SIZE
        ):
            locations = list(
                zip(
                    *(
                        batch[column][row_slice].to_pylist()
                        for column in ("file", "offset", "size")
                    )
                )
            )
            records_by_location = {}
            for filename, file_locations in groupby(
                sorted(locations), key=lambda location: location[0]
            ):
                with filesystem.open_input_file(f"{records_dir}/{filename}") as source:
                    for _, offset, size in file_locations:
                        records_by_location[filename, offset, size] = unpack_record(
                            source.read_at(size, offset)
                        )
            doc_ids, sequences = zip(
                *(records_by_location[location] for location in locations)
            )
            token_ids = to_list_array(
                np.concatenate(sequences).astype(np.int32),
                lengths_to_offsets([len(s) for s in sequences]),
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": batch["start"][row_slice],
                    "ids": token_ids,
                }
            )


def _digest_entries(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in _read_entries(uri, batches):
        token_offsets = get_offsets(records["ids"])
        token_ids = records["ids"].flatten().to_numpy().astype("<u4")
        checksums = pa.array(
            map(zlib.crc32, np.split(token_ids, token_offsets[1:-1])), pa.int64()
        )
        columns = [
            records["doc_id"],
            records["start"],
            np.diff(token_offsets),
            checksums,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "start", "n_tokens", "ids_crc32"]
        )
