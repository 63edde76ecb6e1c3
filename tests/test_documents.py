"""Tests for API document parsing. The malformed response bodies are synthetic."""

import json
from datetime import datetime

from lapledger.sources.documents import (
    RESULTS_ENDPOINT,
    get_latest_entries,
    parse_documents,
)
from tests.builders import make_document, entry
from tests.compare import assert_rows

EMPTY_RACES_RESPONSE = '{"MRData": {"RaceTable": {"Races": []}}}'


def test_invalid_documents_get_first_matching_rejection_reason(make_raw):
    valid_body = make_document(1, [entry("1")])["body"]
    malformed = (
        valid_body[:-1],
        valid_body + "}",
        valid_body + " x",
        valid_body * 2,
        "{'a': 1}",
        '{"a": NaN}',
    )
    suffixes = (
        ',"x":1',
        ',"complete":true} <html>',
        ",1",
        "]}",
        f'],"values":[0,{valid_body}',
    )
    malformed += tuple(valid_body + suffix for suffix in suffixes)
    without_races = (
        "null",
        "7",
        f"[{valid_body}]",
        '{"MRData": ""}',
        EMPTY_RACES_RESPONSE.replace("[]", "{}"),
    )
    cases = [
        (None, valid_body, "no_response"),
        (502, valid_body, "http_error"),
        (200, None, "empty_body"),
        (204, " \r\n", "empty_body"),
        *((200, body, "malformed") for body in malformed),
        *((200, body, "no_data") for body in without_races),
        (200, EMPTY_RACES_RESPONSE, None),
        (200, EMPTY_RACES_RESPONSE.replace("[]", '[{}, "x"]'), None),
        (200, '{"a": 1, "a": 2, ' + valid_body[1:], None),
        (299, f"\n{valid_body}\n", None),
        (200, make_document(1, [entry("1", Driver="unexpected")])["body"], None),
    ]
    rows = [
        make_document(1, [], doc_id=n, http_status=status, body=body)
        for n, (status, body, _) in enumerate(cases)
    ]
    parsed_df = parse_documents(
        make_raw(result_docs=rows).result_docs, RESULTS_ENDPOINT
    )
    expected = [
        (n, reason, reason and body) for n, (_, body, reason) in enumerate(cases)
    ]
    assert_rows(parsed_df.select("doc_id", "reason", "body"), expected)


def test_uses_latest_fetch_with_race_data_regardless_of_arrival_order(make_raw):
    documents = [
        make_document(1, [entry("1")], fetched_at=datetime(2023, 1, 3)),
        make_document(1, [entry("2")], fetched_at=datetime(2023, 1, 3)),
        make_document(1, [entry("3")], fetched_at=datetime(2023, 1, 2)),
        make_document(1, [entry("4")], http_status=500),
        make_document(1, [], body=EMPTY_RACES_RESPONSE),
    ]
    entries_df = get_latest_entries(
        make_raw(result_docs=documents).result_docs, RESULTS_ENDPOINT
    )
    assert_rows(entries_df.select("driver_number"), [("2",)])


def test_entries_are_numbered_consecutively_across_split_race(make_raw):
    races = [{"Results": [entry("7"), None]}, {}, None, {"Results": [entry("7")]}]
    split_race_doc = make_document(
        1, [], body=json.dumps({"MRData": {"RaceTable": {"Races": races}}})
    )
    entries_df = get_latest_entries(
        make_raw(result_docs=[split_race_doc]).result_docs, RESULTS_ENDPOINT
    )
    numbered_df = entries_df.select(
        "race_no", "entry_in_race", "entry_no", "driver_ref"
    )
    assert_rows(numbered_df, [(1, 1, 1, "d7"), (1, 2, 2, None), (4, 1, 3, "d7")])


def test_non_object_array_elements_do_not_affect_valid_elements(make_raw):
    races = [
        {"raceName": "A", "Results": [entry("1"), "x", [3], entry("2")]},
        "x",
        {"Results": "none"},
    ]
    races.append({"Results": [entry("3", Driver=[])], "Circuit": 7, "raceName": "B"})
    mixed_types_doc = make_document(
        1, [], body=json.dumps({"MRData": {"RaceTable": {"Races": races}}})
    )
    entries_df = get_latest_entries(
        make_raw(result_docs=[mixed_types_doc]).result_docs, RESULTS_ENDPOINT
    )
    assert_rows(
        entries_df.select("race_name", "entry_no", "driver_number", "team_ref"),
        [
            ("A", 1, "1", "red"),
            ("A", 2, None, None),
            ("A", 3, None, None),
            ("A", 4, "2", "red"),
            ("B", 5, "3", "red"),
        ],
    )
