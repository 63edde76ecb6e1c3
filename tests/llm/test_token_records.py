import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lapledger.llm.byte_bpe import ByteBpe
from lapledger.llm.token_records import (
    CorruptRecordError,
    TokenRecords,
    pack_record,
    unpack_record,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

ROWS = [
    (None, "no id"),
    (-7, "below zero"),
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, "twice")] * 2,
    (51, prose(0, 50_000)),
    *((1000 * seed, prose(seed, 40)) for seed in range(1, 200)),
]


@pytest.fixture(scope="module")
def bpe(spark, tokenizer_dir):
    return ByteBpe(spark, f"{tokenizer_dir}/byte_bpe_50k.json")


@pytest.fixture
def records(spark, bpe, output):
    token_records = TokenRecords(spark, output)
    token_records.write(
        with_clashing_columns(documents(spark, ROWS[::-1])), bpe, end_id=2
    )
    return token_records


def test_record_matches_documented_binary_layout():
    def compute_masked_crc(data):
        checksum = zlib.crc32(data)
        return struct.pack(
            "<I", ((checksum >> 15) + (checksum % 2**15 << 17) + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<BqBHH", 1, 9, 2, 5, 65535)
    assert pack_record(9, np.array([5, 65535])) == length + compute_masked_crc(
        length
    ) + payload + compute_masked_crc(payload)
    assert unpack_record(pack_record(None, np.array([65536])))[1].tolist() == [65536]


def test_detects_corruption_and_truncation_at_every_offset():
    record = pack_record(9, np.array([5, 6, 7]))
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unpack_record(corrupted)


def test_records_round_trip_with_sequential_and_shuffled_reads(records, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    sequences = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in ROWS
    ]
    expected = list(
        zip(
            (doc_id for doc_id, _ in ROWS),
            accumulate(map(len, sequences), initial=0),
            sequences,
        )
    )
    shuffled = records.read_shuffled(seed=1).collect()
    for rows in (records.read().collect(), shuffled):
        assert sorted(rows, key=lambda row: row.start) == expected
    assert (
        expected
        != shuffled
        == records.read_shuffled(seed=1).collect()
        != records.read_shuffled(seed=2).collect()
    )


def test_raw_files_contain_all_records_sorted_by_doc_id(records, output):
    files = sorted(Path(output, "records").iterdir())
    stream = b"".join(file.read_bytes() for file in files)
    doc_ids = []
    while stream:
        record_size = struct.unpack_from("<Q", stream)[0] + 16
        doc_ids.append(unpack_record(stream[:record_size])[0])
        stream = stream[record_size:]
    assert len(files) > 1
    assert doc_ids == [doc_id for doc_id, _ in ROWS]


def test_read_fails_on_corrupt_file_and_write_fails_on_existing_output(
    spark, records, bpe, output
):
    file = min(Path(output, "records").iterdir())
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        records.read().collect()
    with pytest.raises(FileExistsError):
        records.write(documents(spark, []), bpe, end_id=2)


def test_empty_input_round_trips(spark, bpe, output):
    records = TokenRecords(spark, output)
    records.write(documents(spark, []), bpe, end_id=2)
    assert records.read().collect() == records.read_shuffled(0).collect() == []
