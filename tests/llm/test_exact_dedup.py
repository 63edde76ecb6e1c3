import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, sha2

from lapledger.llm.cuckoo import CuckooFilter
from lapledger.llm.exact_dedup import DigestIndex, drop_exact_copies, exact_groups
from tests.llm.corpora import documents, prose, with_clashing_columns


def digest(value) -> bytes:
    return hashlib.sha256(str(value).encode()).digest()


def collect_dedup_results(groups) -> dict:
    return {row.doc_id: (row.keep_id, row.group_size) for row in groups.collect()}


def test_cuckoo_filter_resizes_and_has_low_false_positive_rate():
    cuckoo_filter = CuckooFilter()
    initial_size = len(cuckoo_filter.table)
    for i in range(15_000):
        cuckoo_filter.add(digest(i))
    restored_filter = CuckooFilter(cuckoo_filter.table)
    assert initial_size < len(cuckoo_filter.table) <= 2.5 * 15_000
    assert all(digest(i) in restored_filter for i in range(15_000))
    assert sum(digest(-i) in restored_filter for i in range(1, 50_000)) < 20


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 900), st.integers(0, 300))))
def test_cuckoo_filter_has_no_false_negatives_after_inserts_and_deletes(operations):
    cuckoo_filter, expected = CuckooFilter(), set()
    for is_insert, start, count in operations:
        digests = {digest(i) for i in range(start, start + count)}
        if is_insert:
            for new_digest in digests - expected:
                cuckoo_filter.add(new_digest)
        else:
            cuckoo_filter.remove(digests)
        expected = expected | digests if is_insert else expected - digests
    assert all(member in cuckoo_filter for member in expected)
    assert (
        sum(slot != 0 for slot in memoryview(cuckoo_filter.table).cast("H"))
        == len(expected)
        == len(cuckoo_filter.digests)
    )


def test_ignores_ascii_case_only(spark):
    long_text = prose(1, 100_000)
    texts = [
        "Café",
        "cAFé",
        "CAFÉ",
        "café ",
        None,
        "",
        long_text,
        long_text + ".",
        long_text,
    ]
    assert collect_dedup_results(
        exact_groups(with_clashing_columns(documents(spark, enumerate(texts))))
    ) == {
        **{0: (1, 2), 1: (1, 2), 2: (2, 1), 3: (3, 1)},
        **{4: (5, 2), 5: (5, 2), 6: (8, 2), 7: (7, 1), 8: (8, 2)},
    }


def test_counts_all_duplicates_of_a_hot_key(spark):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    sizes = exact_groups(docs).groupBy("group_size", "kept").count().collect()
    assert sorted(sizes) == [
        (1, True, 60_000),
        (30_000, False, 29_999),
        (30_000, True, 1),
    ]


def test_resolves_hash_collisions_by_comparing_content(spark, monkeypatch):
    original_sha2 = sha2
    monkeypatch.setattr(
        F,
        "sha2",
        lambda column, bits: original_sha2(length(column).cast("string"), bits),
    )
    groups = exact_groups(documents(spark, enumerate(["aa", "bb", "AA", "c"])))
    assert collect_dedup_results(groups) == {0: (2, 2), 1: (1, 1), 2: (2, 2), 3: (3, 1)}


def test_saved_index_supports_inserts_and_deletes(spark, output):
    initial_docs = documents(
        spark,
        [
            (1, "one"),
            (2, "two"),
            (3, "TWO"),
            *((n, f"text {n}") for n in range(10, 5000)),
        ],
    )
    DigestIndex.empty(spark, 0).insert(initial_docs).save(output)
    index = DigestIndex.load(spark, output).insert(
        documents(spark, [(4, "One"), (5, "five")])
    )
    query_docs = documents(
        spark, [(-1, "ONE"), (-2, "two"), (-3, "five"), (-4, "unseen"), (-5, "text 77")]
    )
    assert collect_dedup_results(index.lookup(query_docs)) == {
        -1: (4, 2),
        -2: (3, 2),
        -3: (5, 1),
        -5: (77, 1),
    }

    index = index.delete(spark.createDataFrame([(2,), (3,), (4,), (9,)], "doc_id long"))
    assert collect_dedup_results(index.lookup(query_docs)) == {
        -1: (1, 1),
        -3: (5, 1),
        -5: (77, 1),
    }
    assert not any(
        digest("two") in CuckooFilter(row.table) for row in index.filters.collect()
    )
    index = index.insert(documents(spark, [(6, "two")]))
    assert collect_dedup_results(index.groups().filter("doc_id < 10")) == {
        1: (1, 1),
        5: (5, 1),
        6: (6, 1),
    }


def test_deduplication_keeps_one_complete_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (3, None),
        (4, ""),
        (None, "no id"),
        (None, "no id"),
        (5, "b"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_exact_copies(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.select("text", "doc_id").collect()) == [
        ("", 4),
        ("A", 2),
        ("b", 5),
        ("no id", None),
    ]
    assert (
        exact_groups(docs).filter("doc_id = 2").select("group_size", "kept").collect()
        == [(3, True)] * 2
    )


@pytest.mark.parametrize("operator", [exact_groups, drop_exact_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
