"""Quality filtering by weak supervision.

Each rule votes good, votes bad or abstains. Expectation-maximisation estimates each rule's accuracy
on good and on bad documents from the agreement between rules, without labels (Dawid and Skene,
1979). Documents are then classified by their posterior probability of being good, so a single
unreliable rule cannot reject a document.

The model depends only on the frequency of each vote pattern. Only these corpus-wide counts are
collected to the driver: at most 3 ** len(rules) rows. No text is shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.text_signals import STOP_WORDS, probability, signal, text_counts
from tillhouse.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Documents outside these limits are rejected regardless of the rule votes.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Priors for the label model, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.4
_PRIOR_WEIGHT = 10

# Cap the accuracy, otherwise a rule that is always correct on a large corpus would override all others.
_MAX_ACCURACY = 0.99
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """Labelling rule that votes good if a signal is within `good`, bad if outside `tolerable`, and otherwise abstains.

    It also abstains on texts shorter than `min_words`, where ratios are unreliable.
    """

    signal: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 1

    def vote(self, counts: Column) -> Column:
        """Return the rule's vote for a `text_counts` struct."""
        value = signal(counts, self.signal)
        return (
            F.when(counts["n_words"] < self.min_words, ABSTAIN)
            .when(value.between(*self.good), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("word_length", good=(3, 8), tolerable=(2, 12)),
    Rule("symbols_per_word", good=(0, 0.03), tolerable=(0, 0.1)),
    Rule("letter_share", good=(0.88, 1), tolerable=(0.72, 1)),
    Rule("capital_share", good=(0, 0.15), tolerable=(0, 0.5)),
    Rule("lettered_word_share", good=(0.9, 1), tolerable=(0.7, 1), min_words=20),
    Rule("stop_word_share", good=(0.12, 0.7), tolerable=(0.04, 0.9), min_words=20),
    Rule("top_word_share", good=(0, 0.15), tolerable=(0, 0.3), min_words=20),
    Rule("doubled_word_share", good=(0, 0.05), tolerable=(0, 0.25)),
    Rule("repeat_word_share", good=(0, 0.05), tolerable=(0, 0.2)),
    Rule("duplicate_line_share", good=(0, 0.1), tolerable=(0, 0.4)),
    Rule("ended_line_share", good=(0.8, 1), tolerable=(0.3, 1), min_words=20),
)


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model: the fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def posterior(self, counts: Column) -> Column:
        """Return the posterior probability that a document is good. Abstentions do not affect it."""
        log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, sensitivity, specificity in zip(
            self.rules, self.accuracy_on_good, self.accuracy_on_bad, strict=True
        ):
            log_likelihood_ratios = [
                math.log((1 - sensitivity) / specificity),
                0.0,
                math.log(sensitivity / (1 - specificity)),
            ]
            log_odds += F.lit(log_likelihood_ratios)[rule.vote(counts) - BAD]
        return probability(log_odds)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the `text_counts` fields, `votes`, `quality`, `base_failed` and `kept` for each input row.

    `base_failed` flags texts with fewer than ten words (including null and empty texts) or with over
    20% of their words in repeated n-grams. Other rows are kept if the posterior, `quality`, is at least
    `min_probability`. Duplicate rows each contribute to the model. Ids are passed through even if null,
    other columns are ignored, and empty input returns an empty result.
    """
    counts_df = materialize(
        docs.select("doc_id", text_counts(stop_words).alias("counts")), "text-counts"
    )
    counts = F.col("counts")
    quality = fit_label_model(counts_df.select(_votes(counts, rules)), rules).posterior(
        counts
    )
    return counts_df.select(
        "doc_id",
        "counts.*",
        _votes(counts, rules),
        quality.alias("quality"),
        _fails_base_checks(counts).alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `assess_quality` keeps, unchanged. Counts are computed twice to avoid shuffling the text."""
    counts = text_counts(stop_words)
    model = fit_label_model(docs.select(_votes(counts, rules)), rules)
    return docs.filter(
        F.when(_fails_base_checks(counts), False).otherwise(
            model.posterior(counts) >= min_probability
        )
    )


def fit_label_model(votes_df: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    """Estimate rule accuracies from the `votes` column, an array per document with one vote per rule.

    Each rule is constrained to be no worse than chance, which prevents label switching.
    """
    patterns = votes_df.groupBy("votes").count().collect()
    vote_matrix = np.array([row["votes"] for row in patterns]).reshape(-1, len(rules))
    n_docs = np.array([row["count"] for row in patterns], float)
    good_votes = (vote_matrix == GOOD).astype(float)
    bad_votes = (vote_matrix == BAD).astype(float)

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    good_share = _PRIOR_GOOD_SHARE
    posterior = np.zeros(len(patterns))
    sensitivity = np.full(len(rules), _PRIOR_ACCURACY_ON_GOOD)
    specificity = np.full(len(rules), _PRIOR_ACCURACY_ON_BAD)
    for _ in range(_MAX_ITERATIONS):
        log_ratios = good_votes @ np.log(
            sensitivity / (1 - specificity)
        ) + bad_votes @ np.log((1 - sensitivity) / specificity)
        previous_posterior = posterior
        posterior = good_share / (good_share + (1 - good_share) * np.exp(-log_ratios))
        if np.allclose(previous_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
        n_good = n_docs * posterior
        n_bad = n_docs * (1 - posterior)
        good_share = smooth_rate(n_good.sum(), n_docs.sum(), _PRIOR_GOOD_SHARE)
        sensitivity = smooth_rate(
            n_good @ good_votes,
            n_good @ (good_votes + bad_votes),
            _PRIOR_ACCURACY_ON_GOOD,
        )
        specificity = smooth_rate(
            n_bad @ bad_votes, n_bad @ (good_votes + bad_votes), _PRIOR_ACCURACY_ON_BAD
        )
        sensitivity = sensitivity.clip(1 - _MAX_ACCURACY, _MAX_ACCURACY)
        specificity = specificity.clip(1 - sensitivity, _MAX_ACCURACY)
    return LabelModel(
        tuple(rules),
        float(good_share),
        tuple(sensitivity.tolist()),
        tuple(specificity.tolist()),
    )


def _votes(counts: Column, rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.vote(counts) for rule in rules)).alias("votes")


def _fails_base_checks(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
