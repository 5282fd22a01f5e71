"""Logistic regression on a bounded training sample."""

from dataclasses import dataclass

import numpy as np

_MAX_NEWTON_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class LinearModel:
    """A linear model that computes log-odds as `features @ weights + bias`."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> LinearModel:
    """Minimise log loss plus `l2_penalty / 2 * sum(weights**2)` with damped Newton steps. Supports soft targets."""
    active_features = np.flatnonzero(features.any(axis=0))
    design_matrix = np.column_stack(
        (features[:, active_features], np.ones(len(features)))
    )
    ridge = np.append(np.full(len(active_features), l2_penalty), 1e-3)

    def loss(coefficients: np.ndarray) -> float:
        margins = design_matrix @ coefficients
        return (
            np.logaddexp(0, margins).sum()
            - targets @ margins
            + ridge @ coefficients**2 / 2
        )

    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ coefficients)
        gradient = design_matrix.T @ (probabilities - targets) + ridge * coefficients
        weighted_design = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    weights = np.zeros(features.shape[1])
    weights[active_features] = coefficients[:-1]
    return LinearModel(weights, float(coefficients[-1]))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling to columns of held-out margins. Label smoothing keeps weights finite on separable data."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return fit_logistic(
        margins,
        np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)),
        1e-2,
    )
