"""Gradient-boosted trees that are fitted on a small sample and applied as one SQL expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripmart.llm.crf import sigmoid

_L2_PENALTY = 1.0
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Tree:
    """A leaf that predicts ``value``, or a split that takes ``low`` if the feature <= ``value``."""

    value: float
    feature: int = 0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(features), self.value)
        is_low = features[:, self.feature] <= self.value
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, feature_names: tuple[str, ...]) -> str:
        if self.low is None:
            return f"{self.value!r}D"
        branches = f"{self.low.sql(feature_names)}, {self.high.sql(feature_names)}"
        return f"if(`{feature_names[self.feature]}` <= {self.value!r}D, {branches})"


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier over the feature columns ``names``. Tree outputs sum to the log odds."""

    names: tuple[str, ...]
    trees: tuple[Tree, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return sum(tree.predict(features) for tree in self.trees)

    def log_odds_column(self) -> Column:
        return expr(" + ".join(tree.sql(self.names) for tree in self.trees))


def _grow_tree(
    bins: np.ndarray,
    bin_values: list[np.ndarray],
    grad: np.ndarray,
    hess: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree whose leaves are Newton steps, from negative gradients and Hessians.

    ``bins`` holds each row's features as indices into ``bin_values``.
    """
    total_grad, total_hess = grad.sum(), hess.sum()
    best_gain = total_grad**2 / (total_hess + _L2_PENALTY) + _MIN_GAIN
    best_split = None
    for feature in range(len(bin_values) if depth else 0):
        low_grad, low_hess = (
            np.bincount(bins[:, feature], x).cumsum() for x in (grad, hess)
        )
        gains = low_grad**2 / (low_hess + _L2_PENALTY)
        gains += (total_grad - low_grad) ** 2 / (total_hess - low_hess + _L2_PENALTY)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (feature, gains.argmax())
    if best_split is None:
        return Tree(float(total_grad / (total_hess + _L2_PENALTY)))
    feature, split_bin = best_split
    is_low = bins[:, feature] <= split_bin
    children = (
        _grow_tree(bins[x], bin_values, grad[x], hess[x], depth - 1)
        for x in (is_low, ~is_low)
    )
    return Tree(float(bin_values[feature][split_bin]), feature, *children)


def fit_boosted_trees(
    feature_names: tuple[str, ...],
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Minimise the logistic loss by second-order boosting (Chen and Guestrin, 2016)."""
    bin_values, bins = zip(
        *(np.unique(x, return_inverse=True) for x in features.T), strict=True
    )
    bins = np.column_stack(bins)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        trees.append(
            _grow_tree(
                bins,
                bin_values,
                learning_rate * (labels - probs),
                probs * (1 - probs),
                max_depth,
            )
        )
        log_odds += trees[-1].predict(features)
    return BoostedTrees(feature_names, tuple(trees))


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out log odds and return the calibration slope and intercept."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([log_odds, np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefficients)
        hess = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hess, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def best_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest cost on held-out rows, where a false positive costs 1.

    Ties go to the threshold closest to the optimum for perfectly calibrated probabilities.
    """
    optimum = 1 / (1 + false_negative_cost)
    candidates = sorted(
        [optimum, *np.linspace(0.05, 0.95, 19)], key=lambda x: abs(x - optimum)
    )

    def compute_cost(threshold: float) -> float:
        predictions = probs >= threshold
        return (
            false_negative_cost * (labels & ~predictions).sum()
            + (predictions & ~labels).sum()
        )

    return float(min(candidates, key=compute_cost))
