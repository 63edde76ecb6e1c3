from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat_ws, lit

from lapledger.llm import jaccard_join
from lapledger.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from lapledger.llm.minhash import Banding, hash_word_ngrams
from lapledger.llm.texts import SLICE_SIZE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def brute_force_links(texts):
    words_by_id = {
        doc_id: (text or "").lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for doc_id, words in words_by_id.items()
    }
    similarities = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.fixture(scope="module")
def texts():
    cluster = [
        replace_random_words(prose(1, 200), 1 + seed % 4, seed) for seed in range(70)
    ]
    edit_chain = [prose(2, 200)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, seed))
    similar_pairs = [
        replace_random_words(prose(seed, 150), edits, edits)
        for seed in range(10, 50)
        for edits in (0, seed % 7)
    ]
    long_text = prose(3, 20_000)
    shared_prefix_texts = [
        long_text,
        replace_random_words(long_text, 100, 0),
        long_text[:20_000] + prose(4, 20_000),
    ]
    return dict(
        enumerate(
            [
                *cluster,
                *edit_chain,
                *similar_pairs,
                *shared_prefix_texts,
                *cluster[:3] * 4,
                *EDGE_CASE_TEXTS,
                "Few words",
                "few  WORDS",
            ]
        )
    )


def test_banding_meets_target_recall():
    assert Banding.for_recall(0.8, 0.999) == Banding(bands=30, rows=7)
    assert Banding(29, 7).recall_at(0.8) < 0.999 <= Banding(30, 7).recall_at(0.8)
    assert Banding.for_recall(0.8, 0.9).rows > 7 > Banding.for_recall(0.5, 0.999).rows
    with pytest.raises(ValueError, match="hashes"):
        Banding.for_recall(0.01, 0.999)


def test_band_collision_rate_matches_theoretical_probability():
    # Each pair shares 80 of 100 n-grams.
    pairs = [
        " ".join(f"w{pair}x{offset + word}" for word in range(94))
        for pair in range(800)
        for offset in (0, 10)
    ]
    band_hashes = np.array(
        Banding(30, 7).band_hashes(*hash_word_ngrams(pa.array(pairs), 5)).to_pylist()
    )
    collisions = band_hashes[::2] == band_hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**7, abs=0.015)
    assert collisions.any(axis=1).mean() >= 0.995


@pytest.mark.parametrize("blocks", [{}, {"block_texts": 6, "block_bytes": 50_000}])
def test_links_and_classes_match_brute_force(spark, texts, blocks):
    join = JaccardJoin(with_clashing_columns(documents(spark, texts.items())), **blocks)
    links = brute_force_links(texts)
    class_ids = {doc_id: doc_id for doc_id in texts}
    while unmerged_pairs := [
        pair for pair in links if class_ids[pair[0]] != class_ids[pair[1]]
    ]:
        for a, b in unmerged_pairs:
            class_ids[a] = class_ids[b] = min(class_ids[a], class_ids[b])
    degrees = Counter(doc_id for pair in links for doc_id in pair)
    assert sorted(join.classes().collect()) == [
        (doc_id, class_ids[doc_id], degrees[doc_id]) for doc_id in texts
    ]
    if blocks:
        assert dict(join.classes(count_links=False).collect()) == class_ids

    representatives = {row.representative for row in join.membership().collect()}
    assert len(representatives) == len({text or "" for text in texts.values()})
    assert sorted(join.pairs().collect()) == [
        (*pair, links[pair]) for pair in links if representatives >= {*pair}
    ]


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_on_tile_comparison(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(jaccard_join, "_forest", fail_on_tile_comparison)
    docs = (
        spark.range(20_000)
        .toDF("doc_id")
        .withColumn("text", concat_ws(" ", lit(prose(1)), "doc_id"))
    )
    assert JaccardJoin(docs).classes().groupBy(
        "class_id", "n_links"
    ).count().collect() == [(0, 19_999, 20_000)]


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (length, " ".join(f"w{word}" for word in range(length + 4)))
        for length in (10, 8, 6)
    ]
    assert JaccardJoin(documents(spark, rows)).pairs().collect() == [(8, 10, 0.8)]


def test_drop_near_duplicates_keeps_lowest_id_per_class(spark):
    text = prose(1, 200)
    rows = [
        (5, text),
        *[(3, replace_random_words(text, 1, 1))] * 2,
        (None, text),
        (7, prose(2)),
        (8, None),
        (9, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        3: 1,
        None: 1,
        7: 1,
        8: 1,
    }


def test_empty_input_returns_no_classes(spark):
    assert JaccardJoin(documents(spark, [])).classes().collect() == []


def test_arrow_batch_size_is_bounded(spark):
    docs = (
        spark.newSession()
        .range(0, 2000, numPartitions=1)
        .selectExpr("id AS doc_id", "repeat('ab ', 3000) AS text")
    )
    JaccardJoin(docs)
    batch_sizes_df = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(row.n for row in batch_sizes_df.collect()) <= 2 * SLICE_SIZE
