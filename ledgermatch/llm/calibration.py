"""Probability calibration and threshold selection for raw classifier scores, using held-out examples."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import tanh


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from scores to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    def probability(self, score: Column) -> Column:
        return (1 + tanh((self.slope * score + self.intercept) / 2)) / 2


def calibrate(
    scores: np.ndarray, positive_counts: np.ndarray, negative_counts: np.ndarray
) -> Calibration:
    """Fit Platt scaling to the positive and negative counts per score. With no examples, all probabilities are 0.5.

    Targets are smoothed with one pseudo-count per class to keep the slope finite when the classes are separable.
    """
    counts = positive_counts + negative_counts
    targets = positive_counts * (
        1 - 1 / (positive_counts.sum() + 2)
    ) + negative_counts / (negative_counts.sum() + 2)
    inputs, weights = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def loss(parameters: np.ndarray) -> float:
        return counts @ np.logaddexp(0, inputs @ parameters) - targets @ (
            inputs @ parameters
        )

    for _ in range(30):
        probs = sigmoid(inputs @ weights)
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (targets - counts * probs))
        weights = min(
            (weights + newton_step * step_size for step_size in (1, 0.25, 0.05, 0)),
            key=loss,
        )
    return Calibration(*weights.tolist())


def precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold, at least 0.5, such that the examples above it achieve ``min_precision``."""
    for threshold in [0.5, *np.unique(probabilities[~labels & (probabilities > 0.5)])]:
        selected_labels = labels[probabilities > threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            break
    return float(threshold)
