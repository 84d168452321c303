"""A generalised additive classifier with pairwise interactions (Lou et al., 2012 and 2013).

The log odds are a sum of table lookups: one table per feature and one per selected feature pair.
Cyclic boosting adds a shallow tree to each table in turn. Trees can only split on bin boundaries,
so their leaf values are accumulated in the tables and the trees themselves are not stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_L2_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: bins per feature, boosting cycles per stage, interaction count and learning rate."""

    bins: int = 64
    cycles: int = 60
    pairs: int = 8
    pair_cycles: int = 30
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """``tables`` maps one or two feature indices to per-bin log odds; ``edges`` holds each feature's bin edges."""

    examples: int
    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _logistic(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model to 0/1 labels. If a class is missing, it has no tables and predicts the smoothed positive rate."""
    num_positives = int(labels.sum())
    intercept = float(
        np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    )
    if not 0 < num_positives < len(labels):
        return AdditiveModel(
            len(labels), intercept, [np.zeros(0)] * features.shape[1], {}
        )
    edges = [_bin_edges(column, params.bins) for column in features.T]
    state = _TrainingState(
        _bin_features(features, edges),
        [len(bin_edges) + 1 for bin_edges in edges],
        labels,
        intercept,
    )
    splittable_features = [
        feature for feature, bin_edges in enumerate(edges) if len(bin_edges)
    ]
    tables = state.boost(
        [(feature,) for feature in splittable_features],
        _fit_single_feature_tree,
        params.cycles,
        params.learning_rate,
    )
    gains = {
        pair: _fit_interaction_tree(state.histogram(pair))[0]
        for pair in combinations(splittable_features, 2)
    }
    top_pairs = sorted(gains, key=gains.get, reverse=True)[: params.pairs]
    tables |= state.boost(
        top_pairs, _fit_interaction_tree, params.pair_cycles, params.learning_rate
    )
    return AdditiveModel(len(labels), intercept, edges, tables)


class _TrainingState:
    """The binned features and current log odds of the training examples."""

    def __init__(
        self,
        bins: list[np.ndarray],
        bins_per_feature: list[int],
        labels: np.ndarray,
        intercept: float,
    ) -> None:
        self._bins = bins
        self._sizes = bins_per_feature
        self._labels = labels
        self._log_odds = np.zeros(len(labels))
        self._shift(intercept)

    def boost(
        self,
        terms: list[Term],
        fit_tree: Callable[[np.ndarray], tuple[float, np.ndarray]],
        cycles: int,
        learning_rate: float,
    ) -> dict[Term, np.ndarray]:
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        for term in terms * cycles:
            step = learning_rate * fit_tree(self.histogram(term))[1]
            tables[term] += step
            self._shift(step.ravel()[self._cells(term)])
        return tables

    def histogram(self, term: Term) -> np.ndarray:
        """Return the residual and Hessian sums for each cell of the term's table."""
        cell_indices = self._cells(term)
        shape = self._shape(term)
        return np.stack(
            [
                np.bincount(cell_indices, values, np.prod(shape)).reshape(shape)
                for values in self._derivatives
            ]
        )

    def _shift(self, delta: np.ndarray | float) -> None:
        self._log_odds += delta
        predicted = _logistic(self._log_odds)
        self._derivatives = (self._labels - predicted, predicted * (1 - predicted))

    def _shape(self, term: Term) -> list[int]:
        return [self._sizes[feature] for feature in term]

    def _cells(self, term: Term) -> np.ndarray:
        first_feature, *other_features = term
        cell_indices = self._bins[first_feature]
        for feature in other_features:
            cell_indices = cell_indices * self._sizes[feature] + self._bins[feature]
        return cell_indices


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced so that sparse ranges can also be split."""
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    edges = np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )
    return edges[edges < values.max()]


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(edges, features.T, strict=True)
    ]


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the combined gain of both leaves for a split after each bin of the last axis."""
    left_sums = histogram.cumsum(axis=-1)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:] - left_sums)


def _find_best_split(gains: np.ndarray) -> int:
    """Return the best split index. Empty bins cause ties, so pick the middle one to maximise the margin."""
    best_indices = np.flatnonzero(gains == gains.max())
    return int(best_indices[len(best_indices) // 2]) + 1


def _fit_stump(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a two-leaf tree to one feature's bins and return its gain and per-bin Newton steps."""
    if not histogram.size:
        return 0.0, np.zeros(0)
    gains = _split_gains(histogram)
    leaves = np.split(histogram, [_find_best_split(gains)], axis=1)
    steps = [
        np.full(leaf.shape[1], leaf[0].sum() / (leaf[1].sum() + _L2_PENALTY))
        for leaf in leaves
    ]
    return float(gains.max()), np.concatenate(steps)


def _fit_single_feature_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree to one feature and return its gain and per-bin Newton steps."""
    children = np.split(histogram, [_find_best_split(_split_gains(histogram))], axis=1)
    gains, steps = zip(*map(_fit_stump, children), strict=True)
    return sum(gains), np.concatenate(steps)


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one of two features at the root and on the other in each child."""
    gain, steps = _split_rows_then_columns(histogram)
    transposed_gain, transposed_steps = _split_rows_then_columns(
        histogram.transpose(0, 2, 1)
    )
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )


def _split_rows_then_columns(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    left_sums = histogram.cumsum(axis=1)
    right_sums = left_sums[:, -1:] - left_sums
    gains = _split_gains(left_sums).max(axis=1) + _split_gains(right_sums).max(axis=1)
    split = _find_best_split(gains)
    steps = np.empty(histogram.shape[1:])
    steps[:split], steps[split:] = (
        _fit_stump(left_sums[:, split - 1])[1],
        _fit_stump(right_sums[:, split - 1])[1],
    )
    return float(gains.max()), steps
