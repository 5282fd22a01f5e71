"""User-defined models for the fleet trainer. They depend only on NumPy, not on Spark."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

from helioframe.columns import CLASS_PREFIX, TARGET
from helioframe.models import losses
from helioframe.models.losses import Loss
from helioframe.models.shares import Share
from helioframe.models.trainer import Gradient, Weights
from helioframe.settings import HOURLY_WINDOWS, WindowSettings

_WINDOWS_PER_CALL = 256


class TrainableModel(Protocol):
    """Interface for a forecasting model whose weights are stored in one flat vector.

    `channels` names its inputs (see `helioframe.models.channels`). `histories` are scaled float32 arrays of shape
    (windows, history, channels), oldest row first. The model is pickled and sent to the executors.
    """

    channels: Sequence[str]

    def initial_weights(self) -> np.ndarray: ...

    def forward(self, weights: np.ndarray, histories: np.ndarray) -> np.ndarray:
        """Return scaled forecasts of shape (windows, horizon)."""

    def gradient(
        self, weights: np.ndarray, histories: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of `sum(grad_output * forward(weights, histories))` with respect to the weights.

        This vector-Jacobian product lets the trainer use any loss function.
        """


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A small fully connected `TrainableModel` with `n_units` tanh hidden units and one linear output per step."""

    channels: tuple[str, ...] = ("ghi", "cloud_effect", TARGET)
    n_units: int = 16
    history: int = HOURLY_WINDOWS.history
    horizon: int = HOURLY_WINDOWS.horizon

    def initial_weights(self) -> np.ndarray:
        """Initialize deterministically: each weight is a sinusoid of its input and output indices, and biases are 0."""
        sizes = self.history * len(self.channels), self.n_units, self.horizon
        inputs, units, steps = (np.arange(size) + 1 for size in sizes)
        layers = (
            np.sin(np.outer(inputs, units)),
            0 * units,
            np.cos(np.outer(units, steps)),
            0 * steps,
        )
        return np.concatenate(layers, axis=None) / self.n_units

    def _layers(
        self, weights: np.ndarray, histories: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened inputs, hidden activations and output weights. A layer's last row holds its biases."""
        w_hidden, w_out = np.split(weights, [-(self.n_units + 1) * self.horizon])
        inputs = histories.reshape(len(histories), -1)
        w_hidden = w_hidden.reshape(-1, self.n_units)
        return (
            inputs,
            np.tanh(inputs @ w_hidden[:-1] + w_hidden[-1]),
            w_out.reshape(-1, self.horizon),
        )

    def forward(self, weights: np.ndarray, histories: np.ndarray) -> np.ndarray:
        _, hidden, w_out = self._layers(weights, histories)
        return hidden @ w_out[:-1] + w_out[-1]

    def gradient(
        self, weights: np.ndarray, histories: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        x, hidden, w_out = self._layers(weights, histories)
        delta = grad_output @ w_out[:-1].T * (1 - hidden**2)
        return np.concatenate(
            [
                x.T @ delta,
                delta.sum(axis=0),
                hidden.T @ grad_output,
                grad_output.sum(axis=0),
            ],
            None,
        )


class TrainableModelAdapter:
    """Adapts a `TrainableModel` to the trainer's interface, given the prepared `scaled_columns`.

    Each `Share` only needs to contain `columns`: the columns the model reads, with the target last.
    The model is validated on two synthetic windows first, so errors surface before any job runs.
    """

    def __init__(
        self,
        model: TrainableModel,
        scaled_columns: Sequence[str],
        window: WindowSettings,
    ) -> None:
        self.columns = columns = [
            name for name in scaled_columns if name in model.channels or name == TARGET
        ]
        flags = list(
            dict.fromkeys(name for name in model.channels if name not in columns)
        )
        if unknown := [name for name in flags if not name.startswith(CLASS_PREFIX)]:
            raise ValueError(
                f"the model names channels that were not prepared: {', '.join(unknown)}"
            )
        self._model = model
        self.classes = [name.removeprefix(CLASS_PREFIX) for name in flags]
        self._is_flag = np.array([name in flags for name in model.channels])
        self._places = np.array(
            [
                (flags if name in flags else columns).index(name)
                for name in model.channels
            ]
        )

        weights = self.initial_weights(0).dense
        dummy_input = np.random.default_rng(0).standard_normal(
            (2, window.history, len(model.channels)), np.float32
        )
        forecasts = np.asarray(model.forward(weights, dummy_input))
        if forecasts.shape != (2, window.horizon):
            raise ValueError(
                f"the model must return {window.horizon} values per window, not {forecasts.shape[1:]}"
            )
        gradient = np.asarray(
            model.gradient(weights, dummy_input, np.ones(forecasts.shape))
        )
        if weights.ndim != 1 or gradient.shape != weights.shape:
            raise ValueError(
                f"weights of shape {weights.shape} and their gradient must be equally long vectors"
            )
        fingerprint = hashlib.sha256(
            np.concatenate([weights, forecasts, gradient], None, dtype=np.float32)
        )
        self.identity = repr(
            [type(model).__qualname__, list(model.channels), fingerprint.hexdigest()]
        )

    def initial_weights(self, seed: int) -> Weights:
        return Weights(
            np.array(self._model.initial_weights(), np.float64),
            np.empty((len(self.classes) + 1, 0)),
        )

    def _histories(self, shard: Share, starts: np.ndarray) -> np.ndarray:
        rows = starts[:, None] + np.arange(shard.window.history)
        values = shard.values.take(rows, axis=0)
        histories = np.empty((*rows.shape, len(self._places)), np.float32)
        for channel, (is_flag, index) in enumerate(zip(self._is_flag, self._places)):
            histories[..., channel] = (
                shard.class_ids.take(rows) == index if is_flag else values[..., index]
            )
        return histories

    def predict(self, weights: Weights, shard: Share) -> np.ndarray:
        batches = np.split(
            shard.starts, range(_WINDOWS_PER_CALL, len(shard.starts), _WINDOWS_PER_CALL)
        )
        return np.concatenate(
            [
                self._model.forward(weights.dense, self._histories(shard, batch))
                for batch in batches
            ]
        )

    def gradient(
        self,
        weights: Weights,
        shard: Share,
        starts: np.ndarray,
        loss: Loss,
        rng: np.random.Generator,
    ) -> Gradient:
        histories = self._histories(shard, starts)
        actual = shard.targets(starts)
        predicted = np.asarray(
            self._model.forward(weights.dense, histories), np.float64
        )
        dense = self._model.gradient(
            weights.dense,
            histories,
            losses.numerical_derivative(loss, predicted, actual) / actual.size,
        )
        return Gradient(
            float(np.mean(loss(predicted, actual))),
            dense,
            np.empty(0, int),
            np.empty((0, 0)),
        )
