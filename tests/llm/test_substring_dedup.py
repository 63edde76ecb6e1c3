import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import bwt
from lapledger.llm.substring_dedup import (
    choose_shard_bytes,
    remove_duplicate_substrings,
)
from lapledger.llm.texts import lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)

STRINGS = st.lists(st.text("ab", max_size=25).map(str.encode), min_size=1, max_size=6)
STRING_SETS = st.lists(STRINGS, min_size=1, max_size=5)


def sorted_suffixes(strings):
    return sorted(
        (text[start:], string_id, start)
        for string_id, text in enumerate(strings)
        for start in range(len(text) + 1)
    )


def plain_transform(strings):
    return bytes(
        (b"\0" + strings[string_id])[start]
        for _, string_id, start in sorted_suffixes(strings)
    )


def pack_token_sets(string_sets):
    joined = [b"\0".join(strings) + b"\0" for strings in string_sets]
    return np.frombuffer(b"".join(joined), np.uint8), lengths_to_offsets(
        list(map(len, joined))
    )


def brute_force_dedup(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_id_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_id_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_id_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result_rows = remove_duplicate_substrings(
        with_clashing_columns(documents(spark, rows)), window, **options
    ).collect()
    actual = (
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert Counter(actual) == Counter(brute_force_dedup(rows, window))


@settings(max_examples=200, deadline=None, database=None)
@given(STRING_SETS)
def test_merged_bwt_matches_bwt_of_all_strings(string_sets):
    symbols, offsets = pack_token_sets(string_sets)
    per_set_bwt = bwt.transform(symbols, offsets)
    assert per_set_bwt.tobytes() == b"".join(map(plain_transform, string_sets))
    interleave = bwt.BwtBatch(per_set_bwt, offsets).merge(26, np.arange(len(symbols)))
    assert per_set_bwt[interleave].tobytes() == plain_transform(sum(string_sets, []))


@settings(max_examples=300, deadline=None, database=None)
@given(STRING_SETS, st.integers(1, 14), st.booleans())
def test_interleave_yields_sorted_suffixes_and_lcp_array(
    string_sets, depth, skip_short_suffixes
):
    symbols, offsets = pack_token_sets(string_sets)
    transforms = bwt.BwtBatch(bwt.transform(symbols, offsets), offsets)
    strings = sum(string_sets, [])
    string_ids, lengths = transforms.locate()
    starts = np.array(list(map(len, strings)))[string_ids] - lengths
    interleave = transforms.merge(
        depth, np.flatnonzero(starts >= depth * skip_short_suffixes)
    )
    prefixes = [strings[string_ids[row]][starts[row] :][:depth] for row in interleave]
    assert prefixes == [
        suffix[:depth]
        for suffix, _, _ in sorted_suffixes(strings)
        if len(suffix) >= depth * skip_short_suffixes
    ]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert transforms.common_prefixes(interleave, depth).tolist() == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 20_000}, {"shard_bytes": 50_000, "crowd_size": 3}]
)
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark, sizes):
    passage = prose(0, 60)
    long_text = prose(1, 12_000)
    texts = [prose(seed) for seed in range(2, 40)]
    texts += [
        replace_random_words(text, 3, seed) for seed, text in enumerate(texts[:15])
    ] + texts[:5]
    texts += [
        f"{prose(seed, 20)} {passage} {prose(-seed - 1, 9)}" for seed in range(100, 130)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "b" + "ab " * 900,
        long_text,
        replace_random_words(long_text, 40, 0),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts, -9),
        (None, passage),
        *[(500, prose(500) * 2)] * 2,
        (501, texts[0]),
        (501, "other"),
    ]
    assert_matches_brute_force(spark, rows, 50, **sizes)


@pytest.mark.parametrize("window", [1, 7, 13, 18])
def test_custom_window_sizes_match_brute_force_on_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(spark, rows, window, shard_bytes=3000, crowd_size=150)


def test_match_requires_full_window_within_one_document(spark):
    text = prose(3).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, f"<{text[:49]}>"),
        (5, f"<{text[5:55]}>"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    }
    assert [results_by_id[doc_id].spans for doc_id in range(1, 6)] == [
        [],
        [],
        [],
        [],
        [(1, 51)],
    ]
    assert results_by_id[5].kept == b"<>"


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, prose(1)), (2, prose(2))]])
def test_preserves_texts_without_duplicate_substrings(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("corpus_bytes", [10**power for power in range(6, 15)])
def test_shard_pair_count_grows_at_most_linearly_with_bounded_shard_size(corpus_bytes):
    shard_bytes = choose_shard_bytes(corpus_bytes)
    assert (corpus_bytes // shard_bytes + 1) ** 2 <= corpus_bytes / 250
    assert shard_bytes <= 160e6
