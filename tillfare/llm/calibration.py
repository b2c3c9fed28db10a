"""Probability calibration for raw classifier scores."""

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept so that ``sigmoid(slope * score + intercept)`` is the positive-class probability.

    Following Platt, the targets are smoothed away from 0 and 1, which keeps the fit finite for separable classes.
    """
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    ridge = 1e-6

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(2)
    while True:
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, design.T @ (probs - targets) + ridge * weights
        )
        best_weights = min(
            (weights - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(weights) - loss(best_weights) < 1e-9:
            return float(weights[0]), float(weights[1])
        weights = best_weights
