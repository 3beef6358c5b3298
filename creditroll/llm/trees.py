"""Decision trees and gradient-boosted trees, fitted on a small dataset and evaluated as SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from creditroll.llm.logistic import sigmoid

_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, feature_exprs: Sequence[str]) -> str:
        return f"{self.value!r}D"


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    low: "Tree"
    high: "Tree"

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.threshold
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Return the prediction as a SQL expression, given one expression per feature."""
        condition = f"{feature_exprs[self.feature]} <= {self.threshold!r}D"
        return f"CASE WHEN {condition} THEN {self.low.sql(feature_exprs)} ELSE {self.high.sql(feature_exprs)} END"


Tree = Leaf | Split


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    depth: int,
    min_leaf_size: int = 1,
    flags_first: Sequence[int] = (),
) -> Tree:
    """Fit a tree that predicts the positive-class probability, minimising Gini impurity.

    The binary features in `flags_first` are split on first, wherever both values occur.
    """
    if not flags_first:
        return _grow_tree(
            features,
            labels.astype(float),
            np.ones(len(labels)),
            depth,
            min_leaf_size,
            0.0,
        )
    flag, *remaining_flags = flags_first
    masks = (
        mask for mask in (features[:, flag] == 0, features[:, flag] != 0) if mask.any()
    )
    subtrees = [
        fit_tree(features[mask], labels[mask], depth, min_leaf_size, remaining_flags)
        for mask in masks
    ]
    return Split(flag, 0.5, *subtrees) if len(subtrees) == 2 else subtrees[0]


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees whose predictions sum to the log odds, each a damped Newton step on log loss."""
    trees = []
    margins = np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        hessians = probabilities * (1 - probabilities) / learning_rate
        trees.append(
            _grow_tree(
                features, labels - probabilities, hessians, depth, 3, 1 / learning_rate
            )
        )
        margins += trees[-1].predict(features)
    return trees


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    min_leaf_size: int,
    l2: float,
) -> Tree:
    """Grow a tree by greedy splitting. A leaf predicts `sum(residuals) / (sum(hessians) + l2)`."""
    leaf = Leaf(float(residuals.sum() / (hessians.sum() + l2)))
    if depth == 0 or len(residuals) < 2 * min_leaf_size:
        return leaf
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    low_residual_sum, low_hessian_sum = (
        column[order].cumsum(axis=0)[:-1] for column in (residuals, hessians)
    )
    gain = (
        low_residual_sum**2 / (low_hessian_sum + l2)
        + (residuals.sum() - low_residual_sum) ** 2
        / (hessians.sum() - low_hessian_sum + l2)
        - residuals.sum() * leaf.value
    )
    gain[values[:-1] == values[1:]] = gain[: min_leaf_size - 1] = gain[
        len(residuals) - min_leaf_size :
    ] = 0
    best_row, best_feature = np.unravel_index(gain.argmax(), gain.shape)
    if gain[best_row, best_feature] < _MIN_GAIN:
        return leaf
    threshold = float(values[best_row : best_row + 2, best_feature].mean())
    is_low = features[:, best_feature] <= threshold
    low, high = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            depth - 1,
            min_leaf_size,
            l2,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(int(best_feature), threshold, low, high)
