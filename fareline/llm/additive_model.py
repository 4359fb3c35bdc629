"""A generalised additive model with pairwise interactions (Lou et al., 2013).

A sample's log odds are a sum of lookup table entries, with one table per feature and one for each
of the most informative feature pairs. The tables are trained by cyclic gradient boosting, which
adds one shallow tree to each table per round.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

_FEATURE_BINS = 256
_PAIR_BINS = 24
_LEARNING_RATE = 0.1
_RIDGE = 5.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [np.searchsorted(edges, samples[:, feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log odds are an intercept plus one contribution per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges as midpoints between adjacent values, at quantiles and the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, max_bins * 7 // 8), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 8]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)[:-1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_terms(samples: np.ndarray, arity: int, max_bins: int) -> list[Term]:
    edges = [_compute_bin_edges(values, max_bins) for values in samples.T]
    terms = []
    for features in combinations(range(len(edges)), arity):
        axes = tuple(edges[feature] for feature in features)
        terms.append(Term(features, axes, np.zeros([len(axis) + 1 for axis in axes])))
    return terms


def _build_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-loss residuals (negative gradients) and Hessians for each cell of a term."""
    probs = sigmoid(log_odds)
    stats = labels - probs, probs * (1 - probs)
    cell_sums = [np.bincount(cells, stat, minlength=term.table.size) for stat in stats]
    return np.reshape(cell_sums, (2, *term.table.shape))


def _find_best_split(histogram: np.ndarray) -> tuple[float, list[tuple[slice, ...]]]:
    """Find the best split, with one threshold per axis, and return its gain and regions."""
    region_sums = [histogram]
    for axis in range(1, histogram.ndim):
        left_sums = [sums.cumsum(axis) for sums in region_sums]
        region_sums = left_sums + [sums.take([-1], axis) - sums for sums in left_sums]
    gains = sum(residual**2 / (hessian + _RIDGE) for residual, hessian in region_sums)
    split_indices = np.unravel_index(gains.argmax(), gains.shape)
    return gains.max(), list(
        product(*((slice(i + 1), slice(i + 1, None)) for i in split_indices))
    )


def _fit_tree(histogram: np.ndarray, splits: int) -> np.ndarray:
    """Fit a tree with maximum depth ``splits`` and return the leaf value for each cell."""
    residual, hessian = histogram
    leaf_values = np.full(residual.shape, residual.sum() / (hessian.sum() + _RIDGE))
    if splits and residual.size > 1:
        for region in _find_best_split(histogram)[1]:
            leaf_values[region] = _fit_tree(histogram[:, *region], splits - 1)
    return leaf_values


def _boost(
    terms: Sequence[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Add a four-leaf tree to each term per round, updating tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for _ in range(num_rounds):
        for term, cells in term_cells:
            histogram = _build_histogram(term, cells, labels, log_odds)
            step = _LEARNING_RATE * _fit_tree(histogram, splits=2 // len(term.features))
            term.table[...] += step
            log_odds += step.take(cells)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, pairs: int = 6, num_rounds: int = 60
) -> AdditiveModel:
    """Fit the model to labels in [0, 1]. With no training samples, it always predicts 0.5.

    Main effects are fitted first. Feature pairs are then ranked by the gain of their best
    four-quadrant split, and the top ``pairs`` are fitted to the residuals.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(samples):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(samples), intercept)
    main_effects = _init_terms(samples, 1, _FEATURE_BINS)
    _boost(main_effects, samples, labels, log_odds, num_rounds)

    def score_interaction(term: Term) -> float:
        return _find_best_split(
            _build_histogram(term, term.cells(samples), labels, log_odds)
        )[0]

    interactions = sorted(
        _init_terms(samples, 2, _PAIR_BINS), key=score_interaction, reverse=True
    )[:pairs]
    _boost(interactions, samples, labels, log_odds, num_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))
