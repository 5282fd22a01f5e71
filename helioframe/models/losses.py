"""Losses for training and scoring inside tasks.

A loss is any function of two equally shaped NumPy arrays, predicted and actual values, that returns the loss of
each cell. It needs to supply no derivative.
"""

from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray, np.ndarray], np.ndarray]

_RELATIVE_STEP = 1e-6


def squared(predicted: np.ndarray, actual: np.ndarray) -> np.ndarray:
    """The loss whose mean is the mean squared error."""
    return np.square(predicted - actual)


def huber(predicted: np.ndarray, actual: np.ndarray, delta: float = 1.0) -> np.ndarray:
    """Quadratic up to `delta` and linear beyond it, so that meter spikes do not dominate."""
    distance = np.abs(predicted - actual)
    near = np.minimum(distance, delta)
    return near * (distance - near / 2)


def numerical_derivative(
    loss: Loss, predicted: np.ndarray, actual: np.ndarray
) -> np.ndarray:
    """The derivative of each cell's loss by its prediction, as a central difference in double precision."""
    step = _RELATIVE_STEP * (1 + np.abs(predicted, dtype=np.float64) + np.abs(actual))
    return (loss(predicted + step, actual) - loss(predicted - step, actual)) / (
        2 * step
    )
