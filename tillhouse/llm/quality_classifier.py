"""Document quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

1. An initial model separates trusted documents from the corpus. The class prior is estimated from the
   purest top score range over the whole corpus (best-bin estimation, Garg et al., 2021).
2. The final model minimises the non-negative unbiased risk (Kiryo et al., 2017): the negative-class
   loss is the corpus loss minus the contribution of the positives in the corpus, floored at 0.

Both models are linear in the text signals, so scoring is a column expression and needs no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import checkpoint_step
from tillhouse.llm.kernels.adam import Adam
from tillhouse.llm.text_signals import SIGNALS, probability, signal, text_counts
from tillhouse.scratch import materialize

_N_STEPS = 400
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3
_MIN_SPREAD = 0.05
_SCORE_BINS = 2000

# Failure probability of the upper confidence bound used to select the best bin, so a small bin cannot win by chance.
_PRIOR_RISK = 1e-12


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model over `quality_features`, with its class prior (the fraction of good documents)."""

    weights: tuple[float, ...]
    bias: float
    class_prior: float | None = None

    def score(self, features: Column) -> Column:
        """Return the probability that a document is good."""
        terms = (weight * features[index] for index, weight in enumerate(self.weights))
        return probability(sum(terms, F.lit(self.bias)))


def quality_features(counts: Column) -> Column:
    """Build the feature vector from a `text_counts` struct. Missing signals default to 0."""
    signals = [
        F.log1p(F.coalesce(signal(counts, name), F.lit(0.0))) for name in SIGNALS
    ]
    return F.array(*signals, *map(F.sqrt, signals), F.pow(counts["n_words"] + 1, -0.5))


def classify_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    max_training_rows: int = 20_000,
    class_prior: float | None = None,
) -> DataFrame:
    """Score each input row, returning `doc_id`, a `score` from 0 to 1 and `class_prior`.

    The score depends only on the text, so identical texts score the same. Null and empty texts are
    scored normally. A null id is never trusted. With no trusted documents the model cannot be trained
    and every score is 0.5. Other columns are ignored, and empty input returns an empty result.

    Args:
        trusted_docs: the `doc_id` values of known good documents; duplicates are allowed.
        max_training_rows: the maximum training sample size, applied separately to trusted and unlabelled documents.
        class_prior: the fraction of good documents in the corpus, if known.
    """
    trusted_ids = checkpoint_step(
        trusted_docs.select("doc_id", F.lit(True).alias("trusted")).distinct(),
        "trusted",
    )
    counts_df = materialize(
        docs.select("doc_id", text_counts().alias("counts")), "text-counts"
    )
    labelled_df = trusted_ids.lookup(counts_df, ["doc_id"], "left").select(
        "doc_id",
        F.isnotnull("trusted").alias("trusted"),
        quality_features(F.col("counts")).alias("features"),
    )
    examples = materialize(labelled_df, "quality-features")
    model = fit_quality_model(examples, max_training_rows, class_prior)
    prior = F.lit(model.class_prior).cast("double")
    return examples.select(
        "doc_id",
        model.score(F.col("features")).alias("score"),
        prior.alias("class_prior"),
    )


def fit_quality_model(
    examples: DataFrame, max_training_rows: int, class_prior: float | None = None
) -> QualityModel:
    """Fit a model on a corpus with `doc_id`, `features` and `trusted` columns. All rows form the unlabelled set."""
    positive = _sample_features(examples.filter("trusted"), max_training_rows)
    if not len(positive):
        return QualityModel((), 0.0)
    unlabelled = _sample_features(examples, max_training_rows)
    if class_prior is None:
        class_prior = _estimate_prior(
            examples, _minimise_risk(positive, unlabelled, None)
        )
    return _minimise_risk(positive, unlabelled, class_prior)


def _sample_features(examples: DataFrame, n_rows: int) -> np.ndarray:
    """Sample the features of the rows with the smallest hashes. A pre-filter limits how many rows each task emits."""
    normalised_hash = F.xxhash64("doc_id", "features") / 2.0**64 + 0.5
    candidates_df = examples.filter(
        normalised_hash <= 2 * n_rows / max(examples.count(), 1)
    )
    features = (
        candidates_df.orderBy(normalised_hash)
        .limit(n_rows)
        .select("features")
        .toArrow()["features"]
        .combine_chunks()
    )
    return (
        features.flatten().to_numpy().reshape(len(features), -1)
        if len(features)
        else np.empty((0, 0))
    )


def _estimate_prior(examples: DataFrame, ranker: QualityModel) -> float:
    """Estimate the class prior with best-bin estimation.

    Above a score threshold that only good documents reach, the prior is the fraction of the corpus
    divided by the fraction of trusted documents.
    """
    score_bin = F.floor(ranker.score(F.col("features")) * _SCORE_BINS)
    histogram = sorted(
        examples.groupBy(score_bin).agg(F.count("*"), F.count_if("trusted")).collect(),
        reverse=True,
    )
    cumulative_counts = np.array(histogram, float)[:, 1:].cumsum(axis=0)
    cumulative_counts = cumulative_counts[cumulative_counts[:, 1] > 0]
    corpus_fraction, trusted_fraction = (cumulative_counts / cumulative_counts[-1]).T
    sampling_error = np.sqrt(
        math.log(4 / _PRIOR_RISK) / (2 * cumulative_counts[-1])
    ).sum()
    best_bin = np.argmin((corpus_fraction + sampling_error) / trusted_fraction)
    return float(min(corpus_fraction[best_bin] / trusted_fraction[best_bin], 1))


def _minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, class_prior: float | None
) -> QualityModel:
    """Minimise the non-negative PU risk under logistic loss. Without a prior, unlabelled rows are treated as negative."""
    mean = unlabelled.mean(axis=0)
    std = np.maximum(unlabelled.std(axis=0), _MIN_SPREAD)
    positive, unlabelled = (
        np.c_[(features - mean) / std, np.ones(len(features))]
        for features in (positive, unlabelled)
    )
    positive_weight, correction_weight = (
        (1.0, 0.0) if class_prior is None else (class_prior, class_prior)
    )
    weights = np.zeros(positive.shape[1])
    optimiser = Adam(weights)
    for step in range(_N_STEPS):
        _, positive_grad = _logistic_loss(positive, weights, 1)
        correction_loss, correction_grad = _logistic_loss(positive, weights, -1)
        unlabelled_loss, unlabelled_grad = _logistic_loss(unlabelled, weights, -1)
        negative_grad = unlabelled_grad - correction_weight * correction_grad
        if unlabelled_loss >= correction_weight * correction_loss:
            gradient = positive_weight * positive_grad + negative_grad
        else:
            # A negative-class risk below zero indicates overfitting, so take a gradient ascent step on it.
            gradient = -negative_grad
        gradient[:-1] += _WEIGHT_DECAY * weights[:-1]
        optimiser.step(gradient, _LEARNING_RATE * (1 - step / _N_STEPS))
    coefficients = weights[:-1] / std
    return QualityModel(
        tuple(coefficients.tolist()),
        float(weights[-1] - coefficients @ mean),
        class_prior,
    )


def _logistic_loss(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, assigning `label` (1 or -1) to every row."""
    losses = np.logaddexp(0, -label * (features @ weights))
    return losses.mean(), label * np.expm1(-losses) @ features / len(features)
