"""Gradient-boosted trees, trained on a bounded table of counts and scored in plain SQL."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_TREES = 20
MAX_DEPTH = 4
LEARNING_RATE = 0.5
L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.5


def logistic(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


@dataclass(frozen=True)
class Tree:
    """A decision tree node: a leaf that predicts ``value``, or a split on ``feature <= value``."""

    value: float
    feature: int | None = None
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        if self.feature is None:
            return np.full(len(features), self.value)
        is_left = features[:, self.feature] <= self.value
        return np.where(
            is_left, self.low.predict(features), self.high.predict(features)
        )

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that evaluates the tree on the array column ``features_col``."""
        if self.feature is None:
            return f"{self.value!r}D"
        branches = f"{self.low.sql(features_col)}, {self.high.sql(features_col)}"
        return f"IF({features_col}[{self.feature}] <= {self.value}, {branches})"


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_split = (
        MIN_SPLIT_GAIN + residual_sum**2 / (hessian_sum + L2_PENALTY),
        None,
        None,
    )
    for feature in range(features.shape[1] if depth else 0):
        values, codes = np.unique(features[:, feature], return_inverse=True)
        left_residuals = np.bincount(codes, residuals).cumsum()[:-1]
        left_hessians = np.bincount(codes, hessians).cumsum()[:-1]
        gains = left_residuals**2 / (left_hessians + L2_PENALTY)
        gains += (residual_sum - left_residuals) ** 2 / (
            hessian_sum - left_hessians + L2_PENALTY
        )
        if gains.max(initial=0) > best_split[0]:
            best_split = gains.max(), feature, int(values[gains.argmax()])
    _, feature, threshold = best_split
    if feature is None:
        return Tree(float(LEARNING_RATE * residual_sum / (hessian_sum + L2_PENALTY)))
    is_left = features[:, feature] <= threshold
    children = (
        _grow_tree(features[m], residuals[m], hessians[m], depth - 1)
        for m in (is_left, ~is_left)
    )
    return Tree(threshold, feature, *children)


def fit_trees(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[Tree]:
    """Fit trees on integer features using Newton boosting with logistic loss."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(NUM_TREES):
        probs = logistic(margins)
        residuals = weights * (labels - probs)
        hessians = weights * probs * (1 - probs)
        trees.append(_grow_tree(features, residuals, hessians, MAX_DEPTH))
        margins += trees[-1].predict(features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    return sum(tree.predict(features) for tree in trees)


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = logistic(inputs @ coefs)
        hessian = inputs.T * (
            weights * probs * (1 - probs)
        ) @ inputs + L2_PENALTY * np.eye(2)
        coefs += np.linalg.solve(
            hessian, inputs.T @ (weights * (labels - probs)) - L2_PENALTY * coefs
        )
    return coefs.tolist()
