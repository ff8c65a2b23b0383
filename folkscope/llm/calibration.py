"""Probability calibration for classifier margins."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: maps a margin to the probability ``sigmoid(slope * margin + intercept)``."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit to held-out margins and their 0/1 labels.

        A unit Gaussian prior centered on the identity calibration regularizes the fit when the data is small,
        single-class or perfectly separable. Empty input returns the identity calibration.
        """
        design_matrix = np.column_stack([margins, np.ones(len(margins))])
        prior_mean = np.array([1.0, 0.0])

        def loss(params: np.ndarray) -> float:
            logits = design_matrix @ params
            return (np.logaddexp(0, logits) - labels * logits).sum() + (
                (params - prior_mean) ** 2
            ).sum() / 2

        params = prior_mean
        for _ in range(_NEWTON_STEPS):
            probabilities = sigmoid(design_matrix @ params)
            hessian = (
                design_matrix.T * probabilities * (1 - probabilities)
            ) @ design_matrix + np.eye(2)
            step = np.linalg.solve(
                hessian,
                design_matrix.T @ (probabilities - labels) + params - prior_mean,
            )
            if np.abs(step).max() < 1e-9:
                break
            params = min((params - step / 4**damping for damping in range(6)), key=loss)
        return cls(*params.tolist())

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
