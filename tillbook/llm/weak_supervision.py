"""Train a span classifier from labeling function votes, without ground-truth labels.

Expectation-maximisation estimates each labeler's accuracy per span shape (Dawid and Skene, 1979).
This yields a probabilistic label for every span, used to train a logistic classifier (Ratner et al., "Data
Programming", 2016). Both steps need only the span count per combination of shape, votes and traits, so their
cost is independent of corpus size.
"""

from dataclasses import dataclass

import numpy as np

# Priors for a labeler's accuracy and for the probability that a span contains personal data.
PRIOR_ACCURACY = 0.9
PRIOR_BASE_RATE = 0.4

# Prior strength: a pseudo-count of spans plus, for accuracies, a fraction of the labeler's votes. When only
# two labelers overlap, their accuracies are unidentifiable at any sample size, so the prior has to decide.
PRIOR_SPANS = 10
PRIOR_SHARE = 0.005

MAX_ITERATIONS = 100_000

_RIDGE = 0.1
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Evidence:
    """Aggregated training data: one row per combination of shape index, votes and traits, with its span count."""

    shapes: np.ndarray
    votes: np.ndarray
    traits: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SpanModel:
    """Per-shape labeler accuracies, base rate among spans with at least one vote, and classifier weights.

    Weights are ordered as: intercept, each labeler's positive vote, each labeler's negative vote, each trait.
    """

    accuracies: np.ndarray
    base_rates: np.ndarray
    weights: np.ndarray


def fit_span_model(evidence: Evidence, n_shapes: int) -> SpanModel:
    """Estimate labeler accuracies, then train one classifier per shape on the resulting soft labels."""
    accuracies, base_rates, soft_labels = _fit_label_model(evidence, n_shapes)
    # Augment the data by masking one vote at a time, so the trait weights compensate when a labeler abstains.
    n_labelers = evidence.votes.shape[1]
    masks = np.vstack([np.ones(n_labelers), 1 - np.eye(n_labelers)])
    weights = []
    for shape, vote_weights in enumerate(_logit(accuracies)):
        in_shape = evidence.shapes == shape
        features = np.vstack(
            [
                _build_features(
                    evidence.votes[in_shape] * mask, evidence.traits[in_shape]
                )
                for mask in masks
            ]
        )
        sample_weights = np.outer(
            [1, *[1 / len(masks)] * n_labelers], evidence.counts[in_shape]
        ).ravel()
        prior_weights = [
            _logit(PRIOR_BASE_RATE),
            *vote_weights,
            *-vote_weights,
            *[0] * evidence.traits.shape[1],
        ]
        weights.append(
            _fit_logistic_regression(
                features,
                np.tile(soft_labels[in_shape], len(masks)),
                sample_weights,
                np.array(prior_weights),
            )
        )
    return SpanModel(accuracies, base_rates, np.array(weights))


def _fit_label_model(
    evidence: Evidence, n_shapes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-shape accuracies and base rates, and each combination's probability of being personal data.

    Labelers do not abstain at random: some cast only positive votes. A span's probability therefore depends only on
    its votes, and only spans with multiple votes affect the accuracies. Spans with no votes get the prior base rate.
    """
    shapes = evidence.shapes
    votes = evidence.votes
    n_votes = np.count_nonzero(evidence.votes, axis=1)
    counts_by_shape = (np.arange(n_shapes)[:, None] == shapes) * evidence.counts.astype(
        float
    )
    voted_counts = counts_by_shape * (n_votes > 0)
    overlap_counts = counts_by_shape * (n_votes > 1)
    n_cast = overlap_counts @ (votes != 0)
    prior_strength = PRIOR_SPANS + PRIOR_SHARE * n_cast
    accuracies = np.full(n_cast.shape, PRIOR_ACCURACY)
    base_rates = np.full(n_shapes, PRIOR_BASE_RATE)
    for _ in range(MAX_ITERATIONS):
        previous_params = np.append(accuracies, base_rates)
        log_odds = (votes * _logit(accuracies)[shapes]).sum(axis=1)
        soft_labels = np.where(n_votes > 0, _sigmoid(log_odds), PRIOR_BASE_RATE)
        n_correct = overlap_counts * soft_labels @ (votes > 0) + overlap_counts * (
            1 - soft_labels
        ) @ (votes < 0)
        accuracies = (n_correct + prior_strength * PRIOR_ACCURACY) / (
            n_cast + prior_strength
        )
        n_personal = voted_counts @ _sigmoid(log_odds + _logit(base_rates)[shapes])
        base_rates = (n_personal + PRIOR_SPANS * PRIOR_BASE_RATE) / (
            voted_counts.sum(axis=1) + PRIOR_SPANS
        )
        if (
            np.abs(np.append(accuracies, base_rates) - previous_params).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            return accuracies, base_rates, soft_labels
    raise ArithmeticError(
        f"The labelers' accuracies did not settle in {MAX_ITERATIONS} iterations."
    )


def _build_features(votes: np.ndarray, traits: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(votes)), votes > 0, votes < 0, traits])


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft ``targets`` by damped Newton steps, L2-regularised towards ``prior_weights``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + _RIDGE / 2 * np.sum((weights - prior_weights) ** 2)

    weights = prior_weights
    while True:
        predicted = _sigmoid(features @ weights)
        gradient = (sample_weights * (predicted - targets)) @ features + _RIDGE * (
            weights - prior_weights
        )
        hessian = features.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ features + _RIDGE * np.eye(len(prior_weights))
        step = np.linalg.solve(hessian, gradient)
        candidate = min(
            (weights - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(candidate) >= loss(weights) * (1 - _CONVERGENCE_TOLERANCE):
            return weights
        weights = candidate


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
