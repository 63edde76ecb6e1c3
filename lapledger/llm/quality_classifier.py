"""A quality classifier trained with positive-unlabelled (PU) learning, so no negative examples are needed.

It minimises the non-negative risk of Kiryo, Niu, du Plessis and Sugiyama (2017) under the logistic loss. The class
prior comes from the best-bin estimator of Garg, Wu, Smola, Balakrishnan and Lipton (2021). Training is full-batch: each
step is one Spark pass over a narrow feature table, and only fixed-size aggregates are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, size

from lapledger.llm.text_features import text_features
from lapledger.llm.texts import limit_arrow_batch_size, matrix_to_list_array
from lapledger.operators.joins import lookup_join
from lapledger.workspace import materialize

# Histogram bins for class prior estimation. Unlabelled scores are scaled to mean 0 and standard deviation 1.
_BIN_EDGES = np.linspace(-6, 6, 481)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over features, with the estimated fraction of high-quality text in its training corpus."""

    prior: float
    bias: float
    weights: tuple[float, ...]

    def score(self, features: Column) -> Column:
        """Return the probability that a text with these features is high quality."""
        margin = sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.bias),
        )
        return F.round(1 / (1 + exp(-margin)), 9)


def score_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in [0, 1]. ``trusted_ids`` holds the ``doc_id`` of known positives.

    The score depends only on the full text. Null text is treated as empty, and both are scored. Duplicate rows each
    count separately, rows with a null id are unlabelled, and other columns are ignored. If there are no trusted
    documents, there is no evidence against any text and every row scores 1.
    """
    examples = _build_training_examples(docs, trusted_ids)
    return examples.select(
        "doc_id",
        fit_positive_unlabelled(examples).score(col("features")).alias("score"),
    )


def filter_by_quality_score(
    docs: DataFrame, trusted_ids: DataFrame, threshold: float
) -> DataFrame:
    """Return all columns of the rows whose ``score_quality`` score is at least ``threshold``. No text is shuffled."""
    model = fit_positive_unlabelled(_build_training_examples(docs, trusted_ids))
    temp_columns = [f"_{i}" for i in range(len(docs.columns))]
    with_features = docs.select("*", text_features()).toDF(*temp_columns, "features")
    return (
        with_features.filter(model.score(col("features")) >= threshold)
        .select(temp_columns)
        .toDF(*docs.columns)
    )


def fit_positive_unlabelled(
    examples: DataFrame,
    ridge: float = 1e-3,
    tolerance: float = 1e-4,
    max_passes: int = 40,
) -> QualityModel:
    """Fit a model to rows of ``features`` (equal-length arrays) and ``trusted``. All rows form the unlabelled set.

    ``ridge`` is the L2 penalty on standardised weights. It is increased when few positives make the risk uncertain.
    """
    n_rows, n_positives, n_features = examples.agg(
        count("*"), count_if("trusted"), F.max(size("features"))
    ).first()
    if not n_positives:
        return QualityModel(1.0, np.inf, ())
    ridge += 2 / n_positives
    moments = _sum_terms(examples, np.eye(n_features + 1), _compute_moments).reshape(
        -1, n_features + 1
    )
    second_moments = moments[:-1] / n_rows
    positive_mean = moments[-1] / n_positives
    scaler = _build_standardisation_matrix(second_moments)
    aggregate = partial(_sum_terms, examples, scaler)

    # The positive mean differs from the corpus mean in the same direction as it does from the negative mean.
    covariance = scaler.T @ second_moments @ scaler
    precision = np.pad(
        np.linalg.inv(
            covariance[:-1, :-1] + np.sqrt(n_features * ridge) * np.eye(n_features)
        ),
        (0, 1),
    )
    shift = positive_mean @ scaler
    precision /= np.sqrt(max(shift @ precision @ covariance @ precision @ shift, 1e-12))
    histograms = aggregate(
        partial(
            _leave_one_out_histograms, precision, shift, 1 / n_rows, 1 / n_positives
        )
    )
    prior = estimate_class_prior(*histograms.reshape(2, -1))

    def compute_risks(weights: np.ndarray) -> np.ndarray:
        return aggregate(
            partial(risk_terms, weights, 1 / n_rows, prior / n_positives)
        ).reshape(2, -1)

    penalty = ridge * np.append(np.ones(n_features), 0.01)
    *weights, bias = scaler @ minimise_max_risk(
        compute_risks, penalty, tolerance, max_passes
    )
    return QualityModel(prior, float(bias), tuple(map(float, weights)))


def estimate_class_prior(
    unlabelled: np.ndarray, positive: np.ndarray, delta: float = 0.1
) -> float:
    """Estimate the fraction of positives among unlabelled rows from histograms of a score that ranks positives high.

    Above a threshold that no negative reaches, the ratio of the two tail fractions equals the prior. The threshold
    with the lowest upper confidence bound on that ratio is used.
    """
    unlabelled_tail, positive_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (unlabelled, positive)
    )
    error_bound = sum(
        np.sqrt(np.log(4 / delta) / (2 * counts.sum()))
        for counts in (unlabelled, positive)
    )
    best_bin = np.argmax(positive_tail / (unlabelled_tail + error_bound))
    return float(min(1.0, unlabelled_tail[best_bin] / positive_tail[best_bin]))


def risk_terms(
    weights: np.ndarray,
    per_row: float,
    per_positive: float,
    features: np.ndarray,
    trusted: np.ndarray,
) -> np.ndarray:
    """Return a batch's contribution to the value, gradient and Hessian of the positive risk and the unbiased risk.

    The non-negative risk is ``positive_risk + max(0, unbiased_risk - positive_risk)``, i.e. the larger of the two.
    Under the logistic loss ``loss(z) - loss(-z) = -z``, so the correction for positives in the unlabelled set is linear
    and both risks are convex.
    """

    def negative_class_loss(rows: np.ndarray) -> np.ndarray:
        margin = rows @ weights
        probability = 0.5 + 0.5 * np.tanh(margin / 2)
        hessian = (rows.T * (probability * (1 - probability))) @ rows
        return np.concatenate(
            [[np.logaddexp(0, margin).sum()], probability @ rows, hessian.ravel()]
        )

    positive_risk = per_positive * negative_class_loss(-features[trusted])
    unbiased_risk = per_row * negative_class_loss(features)
    correction = per_positive * features[trusted].sum(axis=0)
    unbiased_risk[: len(weights) + 1] -= np.append(correction @ weights, correction)
    return np.stack([positive_risk, unbiased_risk])


def minimise_max_risk(
    compute_risks: Callable[[np.ndarray], np.ndarray],
    penalty: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Minimise the larger of two convex risks plus a ridge penalty, using damped Newton steps.

    ``compute_risks`` returns both risks in the layout of ``risk_terms``. Each step follows the convex combination of
    their gradients that is optimal for the quadratic approximation. It therefore moves along the boundary where the
    estimated negative-class risk is zero, instead of oscillating across it.
    """
    n_weights = len(penalty)
    weights = np.zeros(n_weights)
    step = np.zeros(n_weights)
    best_objective = np.inf
    alpha = 1.0
    for _ in range(max_passes):
        candidate = weights + step
        values, gradients, hessians = np.split(
            compute_risks(candidate), [1, n_weights + 1], axis=1
        )
        objective = values.max() + penalty @ candidate**2 / 2
        if objective > best_objective:
            step /= 2
            continue
        weights, best_objective = candidate, objective
        inv_hessian = np.linalg.inv(
            ([1 - alpha, alpha] @ hessians).reshape(n_weights, n_weights)
            + np.diag(penalty)
        )
        base_grad = gradients[0] + penalty * weights
        grad_diff = gradients[1] - gradients[0]
        risk_diff = values[1, 0] - values[0, 0]
        alpha = np.clip(
            (risk_diff - grad_diff @ inv_hessian @ base_grad)
            / max(grad_diff @ inv_hessian @ grad_diff, 1e-18),
            0,
            1,
        )
        gradient = base_grad + alpha * grad_diff
        step = -inv_hessian @ gradient
        if max(risk_diff, 0) - alpha * risk_diff - gradient @ step / 2 < tolerance:
            break
    return weights


def _build_training_examples(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    trusted = trusted_ids.select("doc_id").distinct().withColumn("trusted", lit(True))
    with_features = docs.select("doc_id", text_features().alias("features"))
    return materialize(
        lookup_join(with_features, trusted, "doc_id", "left").fillna({"trusted": False})
    )


def _sum_terms(
    examples: DataFrame,
    transform: np.ndarray,
    terms: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``terms(features, trusted)`` over all rows into a flat array.

    Features first get an intercept column of ones appended and are multiplied by ``transform``.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            features = np.column_stack([features, np.ones(len(batch))]) @ transform
            batch_sum = terms(features, batch["trusted"].to_numpy(zero_copy_only=False))
            total = batch_sum if total is None else total + batch_sum
        if total is not None:
            yield pa.record_batch(
                {"sums": matrix_to_list_array(total.reshape(1, -1).astype(float))}
            )

    partition_sums = examples.select("features", "trusted").mapInArrow(
        sum_partition, "sums array<double>"
    )
    return (
        partition_sums.agg(Summarizer.sum(array_to_vector(col("sums"))))
        .first()[0]
        .toArray()
    )


def _compute_moments(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    return np.vstack([features.T @ features, features[trusted].sum(axis=0)])


def _leave_one_out_histograms(
    precision: np.ndarray,
    shift: np.ndarray,
    per_row: float,
    per_positive: float,
    features: np.ndarray,
    trusted: np.ndarray,
) -> np.ndarray:
    """Return score histograms for all rows and for trusted rows, along ``shift`` (trusted mean minus overall mean).

    Each row's own contribution is excluded from both means. Otherwise a trusted row would bias the direction towards
    itself and outrank the unlabelled positives, and the prior would be underestimated.
    """
    row_shifts = shift - features * (per_positive * trusted - per_row)[:, None]
    bins = np.digitize((features @ precision * row_shifts).sum(axis=1), _BIN_EDGES)
    return np.stack(
        [
            np.bincount(subset, minlength=len(_BIN_EDGES) + 1)
            for subset in (bins, bins[trusted])
        ]
    )


def _build_standardisation_matrix(second_moments: np.ndarray) -> np.ndarray:
    """Build the matrix that centres and scales features from their second moments, with the intercept column last."""
    means = second_moments[-1, :-1]
    std_devs = np.sqrt(np.maximum(np.diag(second_moments)[:-1] - means**2, 0) + 1e-4)
    matrix = np.diag(np.append(1 / std_devs, 1))
    matrix[-1, :-1] = -means / std_devs
    return matrix
