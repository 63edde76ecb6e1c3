import random
import re
from collections import Counter

import pytest

from lapledger.llm.quality_rules import (
    RULES,
    LabelModel,
    score_by_rules,
    compute_text_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_clashing_columns,
)

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A", "\n", "\n", "\r", " ", "\u00a0", "#|", "🎉"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "x\n \nx\n \nx ",
        prose(1, 60_000),
        *map(junk, range(4)),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    metrics_df = compute_text_metrics(
        with_clashing_columns(documents(spark, enumerate(texts)))
    ).select("doc_id", *BASE_METRICS)
    assert sorted(metrics_df.collect()) == [
        (doc_id, *brute_force_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    metrics_df = compute_text_metrics(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        metrics_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.5]

    def sample_votes(label):
        return tuple(
            (rng.random() > 0.3) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        )

    pattern_counts = Counter(
        sample_votes(1 if rng.random() < 0.7 else -1) for _ in range(30_000)
    )
    model = LabelModel.fit(list(pattern_counts.items()), len(accuracies))
    assert [model.prior, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.025
    )


def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    texts = {n: (junk if n % 5 == 0 else prose)(n) for n in range(500)}
    texts |= {501: prose(1, 400) + "\nThanks." * 20}
    scored_df, _ = score_by_rules(documents(spark, texts.items()))
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert {n for n in texts if rows_by_id[n].quality < 0.5} == set(range(0, 500, 5))
    assert [
        rule.name for rule, vote in zip(RULES, rows_by_id[501].votes) if vote < 0
    ] == ["repeated_lines"]


@pytest.mark.parametrize(("make", "is_good"), [(prose, True), (junk, False)])
def test_single_class_corpus_gets_uniform_predictions(spark, make, is_good):
    scored_df, _ = score_by_rules(
        documents(spark, [(n, make(4 * n, 50 + n)) for n in range(300)])
    )
    assert {row.quality >= 0.5 for row in scored_df.collect()} == {is_good}


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (1, "")]
    scores = [
        row.quality
        for row in score_by_rules(with_clashing_columns(documents(spark, rows)))[
            0
        ].collect()
    ]
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for score in scores)
    scored_df, model = score_by_rules(documents(spark, []))
    assert (scored_df.collect(), model.prior) == ([], 0.5)
