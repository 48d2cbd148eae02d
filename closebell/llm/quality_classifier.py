"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled text with no negative examples.

Unlabelled text is a mixture in which some fraction, the class prior, is as good as the trusted text. The classifier's
error on the negative class can then be derived from its acceptance rates on both sets, which gives an unbiased risk
estimate. That term is clamped at zero, because a negative value only rewards overfitting to the trusted texts. See
Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The prior is found by best bin
estimation, from Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).

Texts are read once into a small feature table (the ``traits`` column). Each training step is a full pass over that
table, in which tasks aggregate losses, gradients and curvature. There is no sampling, and only the aggregates are
collected to the Spark driver.
"""

import json
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.columns import select_id_and_text
from closebell.llm.tasks import Batches, slice_batches_by_size, map_batches
from closebell.llm.text_traits import FEATURE_NAMES, extract_text_features
from closebell.sources import filesystem

log = logging.getLogger(__name__)

RIDGE = 1e-4
# Training stops when a step's expected risk reduction falls below TOLERANCE, or after MAX_PASSES iterations.
TOLERANCE = 2e-5
MAX_PASSES = 40
# Features are scaled by the trusted standard deviation, floored at MIN_STDDEV, and saturate at SATURATION deviations.
MIN_STDDEV = 0.005
SATURATION = 6.0
# Ratio features are noisy for texts with far fewer words than this, so they are shrunk toward the trusted mean.
MIN_RELIABLE_WORDS = 20
# Number of histogram bins for prior estimation, and the failure probability of its confidence bounds.
PRIOR_BINS = 1024
PRIOR_DELTA = 0.1

_LENGTH_INDEX = FEATURE_NAMES.index("length")
_NUM_WEIGHTS = 1 + 2 * len(FEATURE_NAMES)

# Computes a batch's partial sum from its raw features, its trusted mask and each row's fold (0 or 1).
type Summand = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model on each feature's deviation above and below the trusted mean, with its assumed class ``prior``."""

    centre: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        n_words = np.expm1(raw_features[:, [_LENGTH_INDEX]])
        reliability = np.where(
            np.arange(len(FEATURE_NAMES)) == _LENGTH_INDEX,
            1,
            n_words / (n_words + MIN_RELIABLE_WORDS),
        )
        scaled = np.tanh(
            (raw_features - self.centre) / self.deviation * reliability / SATURATION
        )
        return np.hstack(
            [
                np.ones_like(n_words),
                np.maximum(scaled, 0) ** 2,
                np.minimum(scaled, 0) ** 2,
            ]
        )

    def scores(self, raw_features: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 for each row of raw features. A text with no words scores 0."""
        return np.where(
            raw_features[:, _LENGTH_INDEX] > 0,
            _sigmoid(self.features(raw_features) @ self.weights),
            0,
        ).round(9)


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text features (``traits``). Persist them before fitting, which rescans them."""

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, "text"):
            raw_features = np.concatenate(
                [
                    extract_text_features(text)
                    for text in batch["text"].cast(pa.large_binary()).to_pylist()
                ]
            )
            feature_lists = pa.ListArray.from_arrays(
                np.arange(0, len(raw_features) + 1, len(FEATURE_NAMES)), raw_features
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "traits": feature_lists})

    return map_batches(
        select_id_and_text(docs), extract_features, "doc_id long, traits array<float>"
    )


def fit_quality_classifier(
    trusted_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None = None,
    ridge: float = RIDGE,
) -> QualityClassifier:
    """Fit a classifier on two outputs of :func:`extract_document_features`. Trusted texts may appear in both.

    ``prior`` is the fraction of good texts in the unlabelled set, and is estimated if not given. Duplicate rows are
    counted and rows with no words are dropped. If that leaves either input empty, the model scores every non-blank
    text 0.5.
    """
    examples = (
        trusted_df.select("traits", F.lit(True).alias("trusted"))
        .union(unlabelled_df.select("traits", F.lit(False)))
        .filter(F.col("traits")[_LENGTH_INDEX] > 0)
        .withColumn("fold", F.pmod(F.xxhash64("traits"), F.lit(2)))
    )

    def sum_powers(raw_features: np.ndarray, is_trusted: np.ndarray, _) -> np.ndarray:
        return np.array(
            [
                [(raw_features[mask] ** n).sum(axis=0) for n in range(3)]
                for mask in (is_trusted, ~is_trusted)
            ]
        )

    power_sums = _sum_over_examples(examples, sum_powers, (2, 3, len(FEATURE_NAMES)))
    counts = power_sums[:, 0, 0]
    if not counts.all():
        log.warning(
            "with %d trusted and %d unlabelled texts, there is nothing to tell apart",
            *counts,
        )
        return QualityClassifier(
            np.zeros(len(FEATURE_NAMES)),
            np.ones(len(FEATURE_NAMES)),
            np.zeros(_NUM_WEIGHTS),
            1.0,
        )
    mean, mean_square = power_sums[0, 1:] / counts[0]
    model = QualityClassifier(
        mean,
        np.sqrt(np.maximum(mean_square - mean**2, MIN_STDDEV**2)),
        np.zeros(_NUM_WEIGHTS),
        1.0,
    )

    moments = _compute_moments(examples, model)
    prior = _estimate_prior(examples, model, moments) if prior is None else prior
    # The prior times the density ratio is the probability p of the positive class, so 2p - 1 has the correct sign.
    initial_weights = (
        2 * prior * _fit_density_ratio(moments.sum(axis=0)) - np.eye(_NUM_WEIGHTS)[0]
    )
    return _minimize_risk(
        examples, replace(model, weights=initial_weights, prior=prior), counts, ridge
    )


def score_documents(features_df: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` from 0 to 1 and ``predicted``, which is 1 for scores of at least 0.5.

    The score depends only on the text, so identical texts score the same. Null, empty or blank text scores 0, and long
    text is not truncated. Null ids and duplicate rows pass through, and there is no shuffle.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.scores(_to_feature_matrix(batch)),
                }
            )

    scored_df = map_batches(
        features_df.select("doc_id", "traits"),
        score_batches,
        "doc_id long, score double",
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def explain_rejections(features_df: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return each document that scores below 0.5, with the feature that lowered its score most.

    ``trait`` is the feature name, ``value`` its value and ``usual`` its trusted mean. Counting these features by source
    or language reveals gaps in the trusted set. A text with no words is rejected for its length. Ties go to the first
    feature. Null ids and duplicate rows pass through.
    """

    def explain_batches(batches: Batches) -> Batches:
        for batch in batches:
            rejected = batch.filter(model.scores(_to_feature_matrix(batch)) < 0.5)
            raw_features = _to_feature_matrix(rejected)
            above_mean, below_mean = np.split(
                (model.features(raw_features) * model.weights)[:, 1:], 2, axis=1
            )
            worst_idx = np.where(
                raw_features[:, _LENGTH_INDEX] > 0,
                np.argmin(above_mean + below_mean, axis=1),
                _LENGTH_INDEX,
            )
            columns = [
                pa.array(FEATURE_NAMES).take(worst_idx),
                raw_features[np.arange(len(raw_features)), worst_idx],
                model.centre[worst_idx],
            ]
            yield pa.record_batch(
                [rejected["doc_id"], *columns], ["doc_id", "trait", "value", "usual"]
            )

    schema = "doc_id long, trait string, value double, usual double"
    return map_batches(features_df.select("doc_id", "traits"), explain_batches, schema)


def save_classifier(spark: SparkSession, model: QualityClassifier, path: str) -> None:
    """Write the model to a new JSON file, so that later crawls can be scored consistently without refitting."""
    state = {name: np.asarray(value).tolist() for name, value in vars(model).items()}
    filesystem.write_file_atomically(
        spark, path, json.dumps({"traits": FEATURE_NAMES, **state}, indent=1).encode()
    )


def load_classifier(spark: SparkSession, path: str) -> QualityClassifier:
    """Load a model written by :func:`save_classifier`. Raise ``ValueError`` if it was fitted on different features."""
    state = json.loads(filesystem.read_text(spark, path))
    if tuple(state.pop("traits")) != FEATURE_NAMES:
        raise ValueError(f"the classifier in {path} was fitted on other traits")
    return QualityClassifier(
        prior=state.pop("prior"),
        **{name: np.array(values) for name, values in state.items()},
    )


def estimate_best_bin_prior(
    trusted_bins: np.ndarray, unlabelled_bins: np.ndarray
) -> float:
    """Estimate the class prior from two histograms of a score that is high for good texts.

    Above a threshold that only good texts reach, the fraction of unlabelled texts equals the prior times the fraction
    of trusted texts. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    tail_fractions = [
        np.cumsum(bins[::-1]) / bins.sum() for bins in (trusted_bins, unlabelled_bins)
    ]
    trusted_tail, unlabelled_tail = (
        fractions[tail_fractions[0] > 0] for fractions in tail_fractions
    )
    margin = sum(
        math.sqrt(math.log(4 / PRIOR_DELTA) / (2 * bins.sum()))
        for bins in (trusted_bins, unlabelled_bins)
    )
    return float(
        (unlabelled_tail / trusted_tail)[
            np.argmin((unlabelled_tail + margin) / trusted_tail)
        ]
    )


def _compute_moments(examples: DataFrame, model: QualityClassifier) -> np.ndarray:
    """Sum the outer products of the features per fold, separately for trusted and unlabelled texts."""

    def sum_outer_products(
        raw_features: np.ndarray, is_trusted: np.ndarray, fold: np.ndarray
    ) -> np.ndarray:
        features = model.features(raw_features)
        subsets = [
            features[(fold == fold_id) & mask]
            for fold_id in (0, 1)
            for mask in (is_trusted, ~is_trusted)
        ]
        return np.array([subset.T @ subset for subset in subsets])

    return _sum_over_examples(
        examples, sum_outer_products, (2, 2, _NUM_WEIGHTS, _NUM_WEIGHTS)
    )


def _fit_density_ratio(moments: np.ndarray) -> np.ndarray:
    """Return the least-squares weights for the density ratio of trusted to unlabelled texts."""
    trusted, unlabelled = (moment / max(moment[0, 0], 1) for moment in moments)
    return np.linalg.solve(
        unlabelled + np.eye(_NUM_WEIGHTS) / max(moments[0, 0, 0], 1), trusted[0]
    )


def _estimate_prior(
    examples: DataFrame, model: QualityClassifier, moments: np.ndarray
) -> float:
    """Estimate the class prior, scoring each fold with the density ratio fitted on the other to avoid leakage."""
    fold_weights = np.array(
        [_fit_density_ratio(fold_moments) for fold_moments in moments]
    )

    def build_histograms(
        raw_features: np.ndarray, is_trusted: np.ndarray, fold: np.ndarray
    ) -> np.ndarray:
        bins = (
            _sigmoid(
                (model.features(raw_features) * fold_weights[1 - fold]).sum(axis=1)
            )
            * (PRIOR_BINS - 1)
        ).astype(np.intp)
        return np.array(
            [
                np.bincount(bins[mask], minlength=PRIOR_BINS)
                for mask in (is_trusted, ~is_trusted)
            ]
        )

    return estimate_best_bin_prior(
        *_sum_over_examples(examples, build_histograms, (2, PRIOR_BINS))
    )


def _minimize_risk(
    examples: DataFrame, model: QualityClassifier, counts: np.ndarray, ridge: float
) -> QualityClassifier:
    """Minimize the non-negative risk with a backtracking line search, halving any step that doesn't lower it."""
    risk, step, expected_gain = _compute_risk_and_step(examples, model, counts, ridge)
    for _ in range(MAX_PASSES):
        if expected_gain < TOLERANCE:
            break
        candidate = replace(model, weights=model.weights + step)
        result = _compute_risk_and_step(examples, candidate, counts, ridge)
        if result[0] < risk:
            model, (risk, step, expected_gain) = candidate, result
        else:
            step, expected_gain = step / 2, expected_gain / 2
    log.info(
        "quality classifier: %d trusted and %d unlabelled texts, prior %.3f, risk %.4f",
        *counts,
        model.prior,
        risk,
    )
    return model


def _compute_risk_and_step(
    examples: DataFrame, model: QualityClassifier, counts: np.ndarray, ridge: float
) -> tuple[float, np.ndarray, float]:
    """Return the regularized sigmoid-loss risk, the step minimizing its quadratic approximation, and the expected gain."""

    def sum_score_stats(
        raw_features: np.ndarray, is_trusted: np.ndarray, _
    ) -> np.ndarray:
        features = model.features(raw_features)
        scores = _sigmoid(features @ model.weights)
        gradients = features * (scores * (1 - scores))[:, None]
        return np.array(
            [
                features[mask].T @ np.column_stack([scores[mask], gradients[mask]])
                for mask in (is_trusted, ~is_trusted)
            ]
        )

    # The first feature is the constant 1, so row 0 holds the mean score and its gradient. The rest bounds its curvature.
    trusted, unlabelled = (
        _sum_over_examples(
            examples, sum_score_stats, (2, _NUM_WEIGHTS, 1 + _NUM_WEIGHTS)
        )
        / counts[:, None, None]
    )
    pos_risk = model.prior * (1 - trusted[0, 0])
    pos_grad = ridge * model.weights - model.prior * trusted[0, 1:]
    neg_risk, neg_grad = np.split(unlabelled[0] - model.prior * trusted[0], [1])
    curvature = unlabelled[:, 1:] + ridge * np.eye(_NUM_WEIGHTS)
    pos_step, neg_step = -np.linalg.solve(
        curvature, np.column_stack([pos_grad, neg_grad])
    ).T
    # Take only as much of the negative-class step as is needed to bring the estimated negative-class risk down to zero.
    neg_scale = np.clip(
        (neg_risk + neg_grad @ pos_step)
        / max(-neg_grad @ neg_step, np.finfo(float).eps),
        0,
        1,
    )
    step = pos_step + neg_scale * neg_step
    neg_risk_before = max(neg_risk[0], 0)
    neg_risk_after = max(neg_risk[0] + neg_grad @ step, 0)
    risk = pos_risk + neg_risk_before + ridge / 2 * model.weights @ model.weights
    return (
        risk,
        step,
        neg_risk_before
        - neg_risk_after
        - pos_grad @ step
        - step @ curvature @ step / 2,
    )


def _sum_over_examples(
    examples: DataFrame, summand: Summand, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``summand`` over all examples. Each task aggregates its batches, and a shuffle merges the partial sums."""
    size = math.prod(shape)

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(size)
        for batch in batches:
            is_trusted, fold = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("trusted", "fold")
            )
            total += summand(_to_feature_matrix(batch), is_trusted, fold).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "amount": total[indices]})

    indices, sums = (
        map_batches(examples, sum_partition, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    return np.bincount(indices.to_numpy(), sums.to_numpy(), size).reshape(shape)


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["traits"]
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
        .astype(np.float64)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
