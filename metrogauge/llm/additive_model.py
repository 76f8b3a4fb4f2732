"""A generalised additive model with pairwise interactions, fitted by boosting shallow trees.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions"
(2013). Each tree splits on a single feature or feature pair, so all trees of a term can be summed
into one lookup table over its bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from metrogauge.llm.training import sigmoid

_FEATURE_BINS = 256
_PAIR_BINS = 16
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """The log-odds contribution of a feature or pair, as a ``table`` with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
        """Create a zero-initialised term. ``edges`` holds the bin edges of every feature."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = map(np.searchsorted, self.edges, rows[:, self.features].T)
        return np.ravel_multi_index(tuple(bins), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an ``intercept`` plus one table entry per term."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return sigmoid(log_odds)


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges of roughly equal-frequency bins, each midway between two observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return the loss reduction of a leaf, given its gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def _split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain of splitting after each bin of the last axis. The last bin means no split."""
    left = sums.cumsum(-1)
    return _leaf_gain(left) + _leaf_gain(left[..., -1:] - left)


def _fit_feature_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Greedily fit a tree on one feature and return the leaf value for each bin."""
    num_bins = sums.shape[1]
    split = 1 + _split_gains(sums).argmax() if depth and num_bins else num_bins
    if split == num_bins:
        return np.full(num_bins, sums[0].sum() / (sums[1].sum() + _LEAF_PENALTY))
    return np.concatenate(
        [_fit_feature_tree(child, depth - 1) for child in np.split(sums, [split], 1)]
    )


def _fit_rows_first_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and values of the best tree that splits rows, then each child's columns."""
    cumulative = sums.cumsum(1)
    children = cumulative, cumulative[:, -1:] - cumulative
    gains = sum(_split_gains(child).max(-1) for child in children)
    split = gains.argmax()
    above, below = (_fit_feature_tree(child[:, split], depth=1) for child in children)
    return gains[split], np.where(np.arange(len(gains))[:, None] <= split, above, below)


def _fit_pair_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best four-leaf tree on two features."""
    gain, values = _fit_rows_first_tree(sums)
    transposed_gain, transposed_values = _fit_rows_first_tree(sums.swapaxes(1, 2))
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


class _Booster:
    """Gradient boosting state: the training data and its current predicted log-odds."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, intercept: float):
        self._rows, self._labels = rows, labels
        self._log_odds = np.full(len(rows), intercept)

    def _sums(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the logistic loss per cell."""
        probabilities = sigmoid(self._log_odds)
        derivatives = self._labels - probabilities, probabilities * (1 - probabilities)
        sums = [np.bincount(cells, values, term.table.size) for values in derivatives]
        return np.reshape(sums, (2, *term.table.shape))

    def promise(self, pair: Term) -> float:
        """Score a feature pair by the gain of a single tree fitted to the current residuals."""
        return _fit_pair_tree(self._sums(pair, pair.cells(self._rows)))[0]

    def cycle(self, terms: Sequence[Term], cycles: int, learning_rate: float) -> None:
        """Boost the terms round-robin, adding one scaled tree per cycle to each table in place."""
        term_cells = [(term, term.cells(self._rows)) for term in terms]
        for _ in range(cycles):
            for term, cells in term_cells:
                sums = self._sums(term, cells)
                tree = (
                    _fit_feature_tree(sums)
                    if term.table.ndim == 1
                    else _fit_pair_tree(sums)[1]
                )
                step = learning_rate * tree
                term.table[...] += step
                self._log_odds += step.ravel()[cells]


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    pairs: int = 8,
    cycles: int = 50,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the main effects, then the ``pairs`` interactions that best explain the residuals.

    If either class is missing, return an intercept-only model of the smoothed positive rate.
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept)

    booster = _Booster(rows, labels, intercept)
    features = range(rows.shape[1])
    feature_edges = [_quantile_bin_edges(values, _FEATURE_BINS) for values in rows.T]
    main_effects = [Term.blank((feature,), feature_edges) for feature in features]
    booster.cycle(main_effects, cycles, learning_rate)

    pair_edges = [_quantile_bin_edges(values, _PAIR_BINS) for values in rows.T]
    candidates = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=booster.promise, reverse=True)[:pairs]
    booster.cycle(interactions, cycles, learning_rate)
    return AdditiveModel(intercept, (*main_effects, *interactions))
