import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_distinct, crc32, when
from tokenizers import Tokenizer

from lapledger.llm import corpus, queries, statements
from lapledger.llm.__main__ import main


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def encoded(sample_dir, tokenizer_dir) -> list[tuple[int, str, bytes]]:
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{corpus.TOKENIZER_FILE}")
    docs = sorted(
        (row["doc_id"], row["text"]) for row in table(sample_dir, "documents")
    )
    return [
        (
            *doc,
            np.array(
                tokenizer.encode(doc[1], add_special_tokens=False).ids, "<u4"
            ).tobytes(),
        )
        for doc in docs
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copy_groups, statements.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.rule_verdicts, statements.BASE_TEXT_METRICS_SQL),
    ],
    ids=["exact_copy_groups", "rule_verdicts"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.execute(sql)
    actual_df = query(spark, sample_dir).select(
        *(column[0] for column in expected.description)
    )
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())


def test_token_digests_match_reference_tokenizer(spark, sample_dir, encoded):
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == [
        (
            doc_id,
            len(token_bytes) // 4,
            hashlib.sha256(token_bytes).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
            len(text),
        )
        for doc_id, text, token_bytes in encoded
    ]


def test_record_digests_include_eos_token(spark, sample_dir, encoded):
    offsets = accumulate(
        (len(token_bytes) // 4 + 1 for _, _, token_bytes in encoded), initial=0
    )
    assert sorted(queries.token_record_digests(spark, sample_dir).collect()) == [
        (
            doc_id,
            offset,
            len(token_bytes) // 4 + 1,
            zlib.crc32(token_bytes + b"\2\0\0\0"),
        )
        for (doc_id, _, token_bytes), offset in zip(encoded, offsets)
    ]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("</?b>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in table(sample_dir, "pages")
    ]
    actual_df = queries.page_articles(spark, sample_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert sorted(actual_df.collect()) == sorted(
        (*row, len(row[2])) for row in expected
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_classifiers_are_accurate_on_holdout_without_label_leakage(
    spark, large_dir, tmp_path, query, label, folds, fold
):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % folds == fold
    flipped_df = labels_df.withColumn(
        label, when(is_held_out, 1 - col(label)).otherwise(col(label))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")

    scored_rows = sorted(query(spark, large_dir).collect())
    assert [row.held_out for row in scored_rows] == [
        zlib.crc32(b"%d" % row.doc_id) % folds == fold for row in scored_rows
    ]
    assert [
        row.score for row in sorted(query(spark, str(tmp_path)).collect())
    ] == pytest.approx([row.score for row in scored_rows], abs=1e-6)
    true_labels = dict(labels_df.filter(is_held_out).select("doc_id", label).collect())
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in scored_rows
                    if true_labels.get(row.doc_id) == value
                ]
            )
            > 0.9
        )


def test_rule_predictions_match_unseen_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")}
    predictions = queries.rule_verdicts(spark, sample_dir).collect()
    assert not any(row.kept for row in predictions if row.base_failed)
    eval_rows = [
        row for row in predictions if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.99


def test_fuzzy_and_substring_deduplication_detect_exact_duplicates(spark, sample_dir):
    docs = sorted(table(sample_dir, "documents"), key=lambda row: row["doc_id"])
    first_id_by_text = {}
    canonical_ids = {
        row["doc_id"]: first_id_by_text.setdefault(row["text"], row["doc_id"])
        for row in docs
    }
    duplicates = {
        doc_id: canonical_id
        for doc_id, canonical_id in canonical_ids.items()
        if doc_id != canonical_id
    }
    class_ids = {
        row.doc_id: row.class_id
        for row in queries.near_copy_classes(spark, sample_dir).collect()
    }
    removal_stats = {
        row.doc_id: row
        for row in queries.repeated_text_removal(spark, sample_dir).collect()
    }
    assert duplicates and len(class_ids) == len(removal_stats) == len(docs)
    assert all(
        class_ids[doc_id] == class_ids[canonical_id]
        for doc_id, canonical_id in duplicates.items()
    )
    assert all(
        stats.n_removed == stats.n_bytes * (stats.n_bytes >= 50)
        for stats in map(removal_stats.get, duplicates)
    )


def test_mixed_documents_total_about_one_epoch_and_cover_all_sources(
    spark, sample_dir, output
):
    main(["mixed_documents", "--data", sample_dir, "--output", output])
    n_rows, n_sources = (
        spark.read.parquet(output).agg(count("*"), count_distinct("source")).first()
    )
    docs = table(sample_dir, "documents")
    assert (n_rows, n_sources) == (
        pytest.approx(len(docs), rel=0.1),
        len({row["source"] for row in docs}),
    )
