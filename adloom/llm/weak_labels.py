"""Weak supervision: train a classifier from the votes of noisy labelers, without ground-truth labels.

Reliability estimation and classifier training both run on counts of distinct evidence patterns, so their
cost does not depend on corpus size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# Priors, and their weight as a pseudo-count of candidates.
_PRIOR_POSITIVE = 0.25
_PRIOR_RELIABILITY = 0.85
_PRIOR_WEIGHT = 50.0
_RELIABILITY_RANGE = (0.5, 0.99)
_L2_PENALTY = 10.0
_MAX_STEPS = 200


@dataclass(frozen=True)
class SpanModel:
    """Logistic model: a span's log-odds are the bias of its kind plus the weights of its set evidence bits.

    When all labelers abstain, the weight of one of the hashed ``cues`` may increase the log-odds.
    """

    reliabilities: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    cues: dict[int, float] = field(default_factory=dict)


def fit_span_model(
    patterns: Sequence[tuple[int, int, int]],
    rule_votes: np.ndarray,
    n_shapes: int,
    n_kinds: int,
) -> SpanModel:
    """Fit a model to (kind, evidence, count) rows. Evidence is a bitmask: a bit per rule, then per shape.

    ``rule_votes`` has shape (rules, labelers) and holds a labeler's vote when the bit of one of its rules
    is set. With no rows, the model falls back to the priors.
    """
    kinds, evidence, counts = np.array(patterns, np.int64).reshape(-1, 3).T
    bits = evidence[:, None] >> np.arange(len(rule_votes) + n_shapes) & 1
    votes = bits[:, : len(rule_votes)] @ rule_votes
    reliabilities = estimate_reliabilities(votes, counts)
    features = np.hstack([bits, np.eye(n_kinds)[kinds]])
    prior_coefs = np.concatenate(
        [
            rule_votes @ _logit(reliabilities),
            np.zeros(n_shapes),
            np.full(n_kinds, _logit(_PRIOR_POSITIVE)),
        ]
    )
    posteriors = _posterior(votes, reliabilities)
    # Train on the thresholded posteriors, weighting each pattern by its count and the labelers' confidence.
    coefs = _fit_logistic(
        features, posteriors > 0.5, counts * np.abs(2 * posteriors - 1), prior_coefs
    )
    return SpanModel(reliabilities, coefs[:-n_kinds], coefs[-n_kinds:])


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, by expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` holds 1, -1 or 0 (abstain) per pattern and labeler. A single vote says nothing about
    agreement between labelers, so only patterns with at least two votes are used.
    """
    sample_weights = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        positive_prob = _posterior(votes, reliabilities)[:, None]
        expected_correct = sample_weights @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        estimate = (expected_correct + _PRIOR_WEIGHT * _PRIOR_RELIABILITY) / (
            sample_weights @ np.abs(votes) + _PRIOR_WEIGHT
        )
        reliabilities, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliabilities
        if np.allclose(reliabilities, previous, rtol=0, atol=1e-7):
            break
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(_logit(_PRIOR_POSITIVE) + votes @ _logit(reliabilities))


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_coefs: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty towards ``prior_coefs`` that grows with the sample size.

    Each step minimises a quadratic upper bound on the loss, so it cannot overshoot.
    """
    ridge = _L2_PENALTY + 0.01 * (sample_weights @ features)
    inv_hessian_bound = np.linalg.inv(
        features.T * sample_weights @ features / 4 + np.diag(ridge)
    )
    coefs = prior_coefs.copy()
    for _ in range(_MAX_STEPS):
        residuals = sample_weights * (_sigmoid(features @ coefs) - labels)
        coefs -= inv_hessian_bound @ (
            residuals @ features + ridge * (coefs - prior_coefs)
        )
    return coefs


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
