"""Train a classifier from noisy labeling functions, without ground truth (Ratner et al., 2016).

A labeling function votes +1 or -1, or abstains with 0. Its reliability, the probability that a
vote is correct, is estimated from its agreement with the other labeling functions.
"""

from dataclasses import dataclass

import numpy as np

from fareline.llm.additive_model import sigmoid

FEATURE_BUCKETS = 2**14

# Prior for each labeling function: a pseudo-count of votes and the fraction that are correct.
_PRIOR_VOTES = 20
_PRIOR_RELIABILITY = 0.8
# Assume every labeling function is better than random but not perfect.
_RELIABILITY_RANGE = (0.55, 0.98)
_EM_STEPS = 100
_DESCENT_STEPS = 200
_RIDGE = 4.0
_UNLABELLED_WEIGHT = 0.2


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit labeling function reliabilities to vote pattern counts by expectation-maximisation."""
    reliabilities = np.full(patterns.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (patterns != 0) + _PRIOR_VOTES
    for _ in range(_EM_STEPS):
        positive_counts = counts * sigmoid(patterns @ _log_odds(reliabilities))
        correct_votes = positive_counts @ (patterns > 0) + (
            counts - positive_counts
        ) @ (patterns < 0)
        reliabilities = (
            correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY
        ) / total_votes
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
    return reliabilities


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression on labeling function votes and hashed span features."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray
    bias: float

    def probabilities(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Predict each span's positive-class probability from its votes and feature buckets."""
        log_odds = votes @ self.vote_weights + self.feature_weights[features].sum(
            axis=1
        )
        return sigmoid(log_odds + self.bias)


def train_span_classifier(
    votes: np.ndarray, features: np.ndarray, reliabilities: np.ndarray
) -> SpanClassifier:
    """Fit the classifier to soft labels derived from reliability-weighted votes.

    Spans without a positive weighted vote are labelled negative. Every span is duplicated with its
    votes masked, so the features generalise to cases no labeling function covers. Vote weights are
    regularised towards the reliability log odds, so without training data only the votes count.
    """
    prior_weights = _log_odds(reliabilities)
    vote_scores = votes @ prior_weights
    labels = np.tile(np.where(vote_scores > 1e-9, sigmoid(vote_scores), 0), 2)
    sample_weights = np.repeat([1, _UNLABELLED_WEIGHT], len(votes))
    votes, features = np.vstack([votes, 0 * votes]), np.vstack([features, features])
    bias = -_log_odds(_PRIOR_RELIABILITY) / 2
    model = SpanClassifier(
        reliabilities, prior_weights.copy(), np.zeros(FEATURE_BUCKETS), bias
    )

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        repeated = np.repeat(values, features.shape[1])
        return np.bincount(features.ravel(), repeated, minlength=FEATURE_BUCKETS)

    # Scale steps by a bound on each weight's curvature so the loss decreases monotonically.
    curvature = sample_weights * (abs(votes).sum(axis=1) + features.shape[1]) / 4
    vote_scale = curvature @ abs(votes) + _RIDGE
    feature_scale = sum_by_feature(curvature) + _RIDGE
    vote_weights = model.vote_weights
    feature_weights = model.feature_weights
    for _ in range(_DESCENT_STEPS):
        errors = sample_weights * (labels - model.probabilities(votes, features))
        vote_weights += (
            errors @ votes - _RIDGE * (vote_weights - prior_weights)
        ) / vote_scale
        feature_weights += (
            sum_by_feature(errors) - _RIDGE * feature_weights
        ) / feature_scale
    return model
