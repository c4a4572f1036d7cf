"""Gradient-boosted trees for binary classification, with scoring as a native Spark expression.

Trees are fitted to the logistic loss by Newton steps over binned features (Friedman, "Greedy Function
Approximation", 2001; Chen and Guestrin, "XGBoost", 2016).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_MAX_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | float


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: Sequence[Tree]

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for the `features` struct."""

        def score_tree(tree: Tree) -> Column:
            if not isinstance(tree, Split):
                return lit(tree)
            return when(
                features[tree.feature] <= tree.threshold, score_tree(tree.at_most)
            ).otherwise(score_tree(tree.above))

        return 1 / (1 + exp(-sum(map(score_tree, self.trees), lit(self.base))))


def fit_boosted_trees(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    *,
    trees: int,
    depth: int,
    rate: float
) -> BoostedTrees:
    """Fit up to `trees` trees, stopping early when no split exceeds the minimum gain."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    base_logit = float(np.log((labels.sum() + 0.5) / ((~labels).sum() + 1)))
    logits = np.full(len(labels), base_logit)

    def grow_tree(
        rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, remaining_depth: int
    ) -> Tree:
        """Grow a tree on `rows` and add its leaf values to their `logits` in place."""
        best_gain, best_split = _MIN_GAIN, None
        for name in features if remaining_depth else ():
            gains = _split_gains(
                bins[name][rows], len(thresholds[name]), grad[rows], hess[rows]
            )
            if gains.max(initial=0) > best_gain:
                best_gain = gains.max()
                best_split = (name, gains.argmax())
        if best_split is None:
            leaf_value = float(
                -rate * grad[rows].sum() / (hess[rows].sum() + _L2_PENALTY)
            )
            logits[rows] += leaf_value
            return leaf_value
        name, split_bin = best_split
        left_mask = bins[name][rows] <= split_bin
        children = (
            grow_tree(child_rows, grad, hess, remaining_depth - 1)
            for child_rows in (rows[left_mask], rows[~left_mask])
        )
        return Split(name, float(thresholds[name][split_bin]), *children)

    ensemble: list[Tree] = []
    while len(ensemble) < trees and all(
        isinstance(tree, Split) for tree in ensemble[-1:]
    ):
        probs = 1 / (1 + np.exp(-logits))
        ensemble.append(
            grow_tree(
                np.arange(len(labels)), probs - labels, probs * (1 - probs), depth
            )
        )
    return BoostedTrees(base_logit, tuple(ensemble))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return up to _MAX_BINS thresholds, each the midpoint of two adjacent distinct values."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    return midpoints[
        np.unique(
            np.linspace(0, len(midpoints) - 1, min(_MAX_BINS, len(midpoints))).astype(
                int
            )
        )
    ]


def _split_gains(
    bins: np.ndarray, n_thresholds: int, grad: np.ndarray, hess: np.ndarray
) -> np.ndarray:
    def score_node(grad_sum, hess_sum):
        return grad_sum**2 / (hess_sum + _L2_PENALTY)

    left_grad, left_hess = (
        np.cumsum(np.bincount(bins, values, n_thresholds + 1))[:-1]
        for values in (grad, hess)
    )
    split_scores = score_node(left_grad, left_hess) + score_node(
        grad.sum() - left_grad, hess.sum() - left_hess
    )
    return split_scores - score_node(grad.sum(), hess.sum())
