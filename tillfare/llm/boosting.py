"""Gradient-boosted decision trees, trained on a bounded sample and evaluated as a single SQL expression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillfare.llm.calibration import sigmoid

_SPLITS_PER_FEATURE = 32
_RIDGE, _MIN_GAIN = 1.0, 1.0


@dataclass(frozen=True)
class Split:
    """An internal tree node. Rows whose feature value is at most ``cut`` go to ``low``. Leaves are plain floats."""

    feature: int
    cut: float
    low: "Split | float"
    high: "Split | float"


def predict_margins(trees: Sequence[Split | float], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree outputs for each row: the uncalibrated log-odds of the positive class."""

    def predict_node(node: Split | float) -> np.ndarray | float:
        if not isinstance(node, Split):
            return node
        return np.where(
            features[:, node.feature] <= node.cut,
            predict_node(node.low),
            predict_node(node.high),
        )

    return sum(map(predict_node, trees), np.zeros(len(features)))


def margin_sql(trees: Sequence[Split | float], feature_cols: Sequence[str]) -> str:
    """Build a SQL expression over the feature columns that is equivalent to :func:`predict_margins`."""

    def node_to_sql(node: Split | float) -> str:
        if not isinstance(node, Split):
            return f"{node!r}D"
        return f"IF({feature_cols[node.feature]} <= {node.cut!r}D, {node_to_sql(node.low)}, {node_to_sql(node.high)})"

    return f"aggregate(array({', '.join(['0D', *map(node_to_sql, trees)])}), 0D, (total, leaf) -> total + leaf)"


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> list[Split | float]:
    """Fit trees by gradient boosting on the logistic loss, using a Newton step for each leaf value."""
    candidates = []
    for feature, values in enumerate(features.T):
        unique_values = np.unique(values)
        midpoints = (unique_values[1:] + unique_values[:-1]) / 2
        candidates += [
            (feature, float(cut))
            for cut in midpoints[:: len(midpoints) // _SPLITS_PER_FEATURE + 1]
        ]
    left_masks = (
        features[:, [feature for feature, _ in candidates]]
        <= [cut for _, cut in candidates]
    ).astype(np.float32)

    def build_tree(
        grad_hess: np.ndarray, rows: np.ndarray, max_depth: int
    ) -> Split | float:
        totals = grad_hess[:, rows].sum(axis=1, keepdims=True)
        if max_depth and candidates:
            left_sums = grad_hess[:, rows] @ left_masks[rows]
            left_score, right_score, parent_score = (
                gradient**2 / (hessian + _RIDGE)
                for gradient, hessian in (left_sums, totals - left_sums, totals)
            )
            best = np.argmax(left_score + right_score)
            if left_score[best] + right_score[best] - parent_score[0] >= _MIN_GAIN:
                is_left = left_masks[rows, best] > 0
                return Split(
                    *candidates[best],
                    build_tree(grad_hess, rows[is_left], max_depth - 1),
                    build_tree(grad_hess, rows[~is_left], max_depth - 1),
                )
        return round(float(-learning_rate * totals[0, 0] / (totals[1, 0] + _RIDGE)), 5)

    ensemble, margins = [], np.zeros(len(features))
    for _ in range(trees):
        probs = sigmoid(margins)
        grad_hess = np.stack([probs - labels, probs * (1 - probs)]).astype(np.float32)
        ensemble.append(build_tree(grad_hess, np.arange(len(features)), depth))
        margins += predict_margins(ensemble[-1:], features)
    return ensemble
