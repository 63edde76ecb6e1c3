"""Generate a copy of the sample tables, corrupting data wherever the sources make no guarantees.

All edge-case values and malformed strings here are synthetic test data. Key columns stay non-null, and
rows with the same key remain exact duplicates.
"""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BLANK_STRINGS = ["", " ", "\t\r\n", "\u00a0\u2003"]
EDGE_CASE_STRINGS = [
    None,
    *BLANK_STRINGS,
    " 2 ",
    "0",
    "R",
    " R",
    "1\n",
    "٣",
    'a,"b"\nc\\',
    "\U0001f3c1",
    "ｚ",
]
EDGE_CASE_JSON_VALUES = [
    *EDGE_CASE_STRINGS,
    "1234567890",
    "-2.5",
    "NaN",
    "2023-02-30",
    "2023-1-5",
    "0:00.000",
    "1:60.000",
    "ZZ12:00Z",
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -3.25, 0.5, 99.0, 400.0]
EDGE_CASE_INTEGERS = [None, 0, -1, 9]
EDGE_CASE_MICROSECONDS = [None, 0, -5, 600_000_000, 3_600_000_000, 10**15]
EDGE_CASE_JSON_BODIES = [
    None,
    "",
    " \n",
    "null",
    "[]",
    '{"MRData": 1}',
    '{"MRData": {"RaceTable": {"Races": {}}}}',
    "{'a': 1}",
]
EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    "x",
    "2016.0",
    "02016",
    "-3",
    "1e1",
    "nan",
    '"a,""b"""',
]
EDGE_CASE_FILE_NAMES = [
    "",
    "_hidden",
    "../up.csv",
    "a b+%41*?.csv",
    "é" * 120,
    "-2016-01-01.csv",
    "results-2016-01-01.csv",
]

_CORRUPTION_RATE = 0.04
_SESSION_KEY = ["weekend_id", "session_code"]
_ROUND_KEY = ["series_id", "season_year", "race_round"]

# Table name -> (key columns, other columns guaranteed to be valid).
_TABLE_CONSTRAINTS = {
    "race_schedule": (["weekend_id"], _ROUND_KEY),
    "session_results": ([*_SESSION_KEY, "driver_number", "fetched_at"], []),
    "driver_cards": (
        ["series_id", "season_year", "driver_number", "field_name", "fetched_at"],
        [],
    ),
    "laps": ([*_SESSION_KEY, "driver_number", "lap_number"], ["fetched_at"]),
    "weather_samples": ([*_SESSION_KEY, "session_time_us"], ["fetched_at"]),
    "car_samples": (
        [*_SESSION_KEY, "driver_number", "session_time_us"],
        ["fetched_at", "sampled_at"],
    ),
    "load_history": (["series_id", "line_no"], ["line_text"]),
    "stored_results": (["weekend_id", "driver_number"], ["extract_date"]),
}


def write_corrupted_copy(source_dir: str, target_dir: Path, seed: int = 0) -> str:
    """Write the corrupted tables to `target_dir` and return its path."""
    for table_name in (
        *_TABLE_CONSTRAINTS,
        "result_docs",
        "qualifying_docs",
        "staged_files",
    ):
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows, rng = table.to_pylist(), random.Random(f"{table_name}{seed}")
        if table_name == "staged_files":
            rows = _corrupt_files(rows, rng)
        elif table_name in _TABLE_CONSTRAINTS:
            rows = _add_duplicates(
                table_name,
                [_corrupt_row(row, table_name, table.schema, seed) for row in rows],
                rng,
            )
        else:
            rows = [row | {"body": _corrupt_body(row["body"], rng)} for row in rows]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
            row_group_size=20_000,
        )
    return str(target_dir)


def _corrupt_row(row: dict, table_name: str, schema: pa.Schema, seed: int) -> dict:
    key_columns, protected_columns = _TABLE_CONSTRAINTS[table_name]
    rng = random.Random(repr([seed, *(row[name] for name in key_columns)]))
    columns_to_corrupt = [
        name
        for name in row
        if name not in (*key_columns, *protected_columns)
        and rng.random() < _CORRUPTION_RATE
    ]
    return row | {
        name: rng.choice(_get_edge_case_values(schema.field(name)))
        for name in columns_to_corrupt
    }


def _get_edge_case_values(field: pa.Field) -> list:
    if field.name.endswith("_us"):
        return EDGE_CASE_MICROSECONDS
    return {
        pa.string(): EDGE_CASE_STRINGS,
        pa.float64(): EDGE_CASE_DOUBLES,
        pa.int32(): EDGE_CASE_INTEGERS,
    }.get(field.type, [None])


def _add_duplicates(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Duplicate a sample of rows. For `race_schedule`, create missing and duplicate rounds instead."""
    sampled_rows = rng.sample(rows, len(rows) // 25)
    if table_name == "race_schedule":
        shifted_rows = [
            row | {"race_round": row["race_round"] + 1} for row in sampled_rows[1:]
        ]
        return [row for row in rows if row not in sampled_rows] + shifted_rows
    return rows if table_name == "load_history" else rows + sampled_rows


def _corrupt_body(body: str | None, rng: random.Random) -> str | None:
    try:
        payload = json.loads(body or "")
    except ValueError:
        return body
    if rng.random() < 0.12:
        return rng.choice(
            [
                *EDGE_CASE_JSON_BODIES,
                f"{body} trailing",
                f"{body}}}",
                body + body,
                body[:-1],
                f"[{body}]",
            ]
        )
    return json.dumps(_corrupt_json(payload, rng), ensure_ascii=rng.random() < 0.5)


def _corrupt_json(node, rng: random.Random):
    if isinstance(node, dict):
        return {
            key: _corrupt_json(child, rng)
            for key, child in node.items()
            if rng.random() > 0.015
        }
    if isinstance(node, list):
        items = [
            None if rng.random() < 0.01 else _corrupt_json(item, rng) for item in node
        ]
        return items + [
            _corrupt_json(item, rng) for item in node if rng.random() < _CORRUPTION_RATE
        ]
    return (
        rng.choice(EDGE_CASE_JSON_VALUES) if rng.random() < _CORRUPTION_RATE else node
    )


def _corrupt_files(rows: list[dict], rng: random.Random) -> list[dict]:
    files = [row | {"file_text": _corrupt_csv(row["file_text"], rng)} for row in rows]
    extra_files = [
        rng.choice(files) | {"file_name": name} for name in EDGE_CASE_FILE_NAMES
    ]
    extra_files += [
        row | {"file_text": text}
        for row, text in zip(files, ("", "\r\n", "header,only"), strict=False)
    ]
    extra_files += [row | {"folder": "Other/.."} for row in rng.sample(files, 4)]
    extra_files += [
        row | {"file_text": _corrupt_csv(row["file_text"], rng)}
        for row in rng.sample(files, 6)
    ]
    return files + [
        row | {"file_id": -index} for index, row in enumerate(extra_files, start=1)
    ]


def _corrupt_csv(text: str, rng: random.Random) -> str:
    header, *records = text.split("\n")
    for index, record in enumerate(records):
        if '"' not in record:
            fields = [
                (
                    rng.choice(EDGE_CASE_CSV_FIELDS)
                    if rng.random() < _CORRUPTION_RATE
                    else field
                )
                for field in record.split(",")
            ]
            records[index] = ",".join(fields)
    return "\n".join([header, *records])
