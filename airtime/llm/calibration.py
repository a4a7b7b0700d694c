"""Probability calibration for raw classifier scores."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_ITERATIONS = 200


def logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class PlattCalibrator:
    """Maps raw scores to probabilities with a fitted logistic function (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the calibrator on held-out scores. Label smoothing keeps the coefficients finite.

        If the input is empty, the calibrator maps every score to a probability of about 0.27.
        """
        if not len(labels):
            return cls(0.0, -1.0)
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        inputs = np.column_stack((scores, np.ones(len(scores))))
        weights = np.zeros(2)
        for _ in range(_MAX_ITERATIONS):
            probs = logistic(inputs @ weights)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
            weights += step / max(1.0, np.abs(inputs @ step).max())
            if np.abs(step).max() < 1e-9:
                break
        return cls(*weights.tolist())

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return logistic(self.slope * scores + self.intercept)
