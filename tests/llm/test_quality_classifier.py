import numpy as np
import pytest

from lapledger.llm.quality_classifier import (
    estimate_class_prior,
    fit_positive_unlabelled,
    filter_by_quality_score,
    minimise_max_risk,
    risk_terms,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_clashing_columns,
)


def make_two_clusters(
    n_rows: int, prior: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    is_positive = rng.random(n_rows) < prior
    features = rng.normal(size=(n_rows, 3)) + np.outer(is_positive, [4, -4, 0])
    return features, is_positive, is_positive & (rng.random(n_rows) < 0.4)


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_estimates_class_prior_from_bins_above_negative_scores():
    assert estimate_class_prior(
        np.array([3000, 3500, 3500]), np.array([0, 500, 500])
    ) == pytest.approx(0.7)


@pytest.mark.parametrize("prior", [0.5, 0.7])
def test_optimiser_minimises_non_negative_risk(prior):
    """The true prior is 0.55. At 0.7 the unbiased risk would be negative unless clamped at zero."""
    features, _, trusted = make_two_clusters(500, 0.55)
    features, penalty = np.column_stack([features, np.ones(500)]), np.full(4, 0.01)

    def objective(weights):
        margins = features @ weights
        negative_losses = np.logaddexp(0, margins)
        negative_class_risk = (
            negative_losses.mean() - prior * negative_losses[trusted].mean()
        )
        return (
            prior * np.logaddexp(0, -margins[trusted]).mean()
            + max(0, negative_class_risk)
            + penalty @ weights**2 / 2
        )

    def compute_risks(weights):
        return risk_terms(weights, 1 / 500, prior / trusted.sum(), features, trusted)

    best_weights = minimise_max_risk(compute_risks, penalty, 1e-10, 200)
    perturbed_weights = best_weights + np.random.default_rng(1).normal(
        scale=0.02, size=(500, 4)
    )
    assert 0 < objective(best_weights) <= min(map(objective, perturbed_weights))


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_without_negative_labels(spark, prior):
    features, is_positive, trusted = make_two_clusters(4000, prior)
    train_df = spark.createDataFrame(
        zip(features.tolist(), trusted.tolist()), ["features", "trusted"]
    )
    model = fit_positive_unlabelled(train_df.coalesce(2))
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert ((features @ model.weights + model.bias > 0) == is_positive).mean() > 0.98


def test_prior_is_not_underestimated_with_few_positives_and_many_features(spark):
    features, is_positive, trusted = make_two_clusters(400, 0.8)
    features = np.column_stack(
        [features, np.random.default_rng(2).normal(size=(400, 60))]
    )
    train_df = spark.createDataFrame(
        zip(features.tolist(), trusted.tolist()), ["features", "trusted"]
    )
    assert fit_positive_unlabelled(
        train_df.coalesce(2), max_passes=1
    ).prior == pytest.approx(is_positive.mean(), abs=0.08)


def test_classifies_unlabelled_documents_using_full_text(spark):
    texts = {n: (junk if n % 5 == 0 else prose)(n, 60 + n % 200) for n in range(1500)}
    texts |= {2000: f"{prose(1, 400)} {junk(0, 20_000)}"}
    docs = with_clashing_columns(documents(spark, texts.items()))
    trusted_df = ids(spark, [n for n in texts if n % 5 and n % 3 == 0] * 2)
    accepted_ids = {
        row.doc_id
        for row in score_quality(docs, trusted_df).collect()
        if row.score >= 0.7
    }
    assert np.mean([(n in accepted_ids) == (n % 5 != 0) for n in texts if n % 3]) > 0.98
    assert 2000 not in accepted_ids
    filtered_df = filter_by_quality_score(docs, trusted_df, 0.7)
    assert (filtered_df.columns, {row.doc_id for row in filtered_df.collect()}) == (
        docs.columns,
        accepted_ids,
    )


def test_edge_case_rows_are_scored_and_identical_texts_score_equally(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        *[(50, prose(1))] * 2,
        (51, prose(2, 200_000)),
    ]
    scored_rows = score_quality(
        documents(spark, rows), ids(spark, [50, 51, None, 99])
    ).collect()
    scores_by_id = dict(scored_rows)
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (scores_by_id[0], scores_by_id[None]) == (scores_by_id[1], scores_by_id[4])


def test_score_defaults_to_one_without_trusted_documents(spark):
    assert score_quality(
        documents(spark, [(1, junk(1))]), ids(spark, [])
    ).collect() == [(1, 1.0)]
    assert score_quality(documents(spark, []), ids(spark, [1])).collect() == []
