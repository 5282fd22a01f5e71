"""One fleet-wide linear forecaster per fold, trained with full-batch Adam.

The squared loss of a linear model and its gradient depend on the samples only through their Gram matrix.
Spark aggregates that matrix in one pass, so each epoch is an exact computation on about ten thousand values,
regardless of the sample count. Any other loss requires one Spark pass per epoch to aggregate the gradient.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from helioframe.models import linear, losses
from helioframe.models.history import Epoch, FoldRun, scaled_error
from helioframe.models.losses import Loss
from helioframe.models.optimizer import Adam
from helioframe.operators import blocks
from helioframe.operators.blocks import Record
from helioframe.settings import (
    DEFAULT_TRAINING,
    HOURLY_WINDOWS,
    TrainingSettings,
    WindowSettings,
)


def _gram_matrices(
    blocks_df: DataFrame, window: WindowSettings
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of each fold's training samples."""
    shape = (window.length + 1, window.length + 1)

    def accumulate_grams(records: Iterator[Record]) -> Iterator[Record]:
        grams = defaultdict(lambda: np.zeros(shape))
        for block in records:
            samples = linear.extract_complete_samples(block, window)
            grams[block["fold"]] += samples.T @ samples
        return ({"fold": fold, "gram": gram.ravel()} for fold, gram in grams.items())

    train_df = blocks.repartition_blocks(blocks_df.filter("split = 'train'"))
    partials_df = blocks.map_records(
        train_df, accumulate_grams, "fold int, gram array<double>"
    )
    return {
        fold: gram.reshape(shape)
        for fold, gram in blocks.collect_sums(partials_df, "fold", "gram").items()
    }


def _loss_and_gradient(
    gram: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    n_inputs, horizon = weights.shape
    n_cells = gram[n_inputs - 1, n_inputs - 1] * horizon
    residual_transform = np.vstack([weights, -np.eye(horizon)])
    moments = gram @ residual_transform / n_cells
    return max(float(np.sum(residual_transform * moments)), 0.0), 2 * moments[:n_inputs]


def _train_on_gram_matrices(
    blocks_df: DataFrame, window: WindowSettings, training: TrainingSettings
) -> list[FoldRun]:
    runs = []
    for fold, gram in _gram_matrices(blocks_df, window).items():
        _require_finite(fold, gram)
        n_train = round(gram[window.history, window.history])
        if not n_train:
            continue
        weights = np.zeros((window.history + 1, window.horizon))
        optimizer = Adam(weights, training.learning_rate)
        epochs = []
        for _ in range(training.epochs):
            train_loss, gradient = _loss_and_gradient(gram, weights)
            optimizer.step(gradient)
            epochs.append(Epoch(weights.copy(), train_loss))
        runs.append(FoldRun(fold, n_train, 0, epochs, training.keep_best))
    return runs


def _require_finite(fold: int, sums: np.ndarray) -> None:
    if not np.isfinite(sums).all():
        raise FloatingPointError(
            f"the samples of fold {fold} give sums that are not finite"
        )


def _gradient_sums(
    train_df: DataFrame,
    weights: Mapping[int, np.ndarray],
    window: WindowSettings,
    loss: Loss,
) -> dict[int, np.ndarray]:
    """Return one array per fold holding the sample count, the total loss and its flattened gradient."""
    initial_weights = np.zeros((window.history + 1, window.horizon))

    def accumulate_gradients(records: Iterator[Record]) -> Iterator[Record]:
        sums = defaultdict(float)
        for block in records:
            samples = linear.extract_complete_samples(block, window)
            block_loss, gradient = linear.loss_and_gradient(
                samples, weights.get(block["fold"], initial_weights), loss
            )
            sums[block["fold"]] += np.append([len(samples), block_loss], gradient)
        return ({"fold": fold, "sums": fold_sums} for fold, fold_sums in sums.items())

    partials_df = blocks.map_records(
        train_df, accumulate_gradients, "fold int, sums array<double>"
    )
    return blocks.collect_sums(partials_df, "fold", "sums")


def _train_on_gradients(
    blocks_df: DataFrame, window: WindowSettings, training: TrainingSettings, loss: Loss
) -> list[FoldRun]:
    train_df = blocks_df.filter("split = 'train' AND n_windows > 0")
    optimizers = defaultdict(
        lambda: Adam(
            np.zeros((window.history + 1, window.horizon)), training.learning_rate
        )
    )
    runs: dict[int, FoldRun] = {}
    for _ in range(training.epochs):
        weights = {fold: optimizer.weights for fold, optimizer in optimizers.items()}
        for fold, sums in _gradient_sums(train_df, weights, window, loss).items():
            _require_finite(fold, sums)
            if n_train := round(sums[0]):
                means, optimizer = sums / (n_train * window.horizon), optimizers[fold]
                optimizer.step(means[2:].reshape(-1, window.horizon))
                run = runs.setdefault(
                    fold, FoldRun(fold, n_train, 0, [], training.keep_best)
                )
                run.epochs.append(Epoch(optimizer.weights.copy(), float(means[1])))
    return list(runs.values())


def _validate(
    blocks_df: DataFrame, runs: Sequence[FoldRun], window: WindowSettings, loss: Loss
) -> None:
    """Compute validation metrics for all epochs in one pass over the validation samples, updating `runs` in place."""
    snapshots = {run.fold: [epoch.weights for epoch in run.epochs] for run in runs}

    def evaluate_blocks(records: Iterator[Record]) -> Iterator[Record]:
        for block in records:
            samples = linear.extract_complete_samples(block, window)
            epoch_sums = linear.validation_sums(
                samples, snapshots.get(block["fold"], []), loss
            )
            yield {"fold": block["fold"], "sums": np.append(len(samples), epoch_sums)}

    val_df = blocks.repartition_blocks(
        blocks_df.filter("split = 'val' AND n_windows > 0")
    )
    sums = blocks.collect_sums(
        blocks.map_records(val_df, evaluate_blocks, "fold int, sums array<double>"),
        "fold",
        "sums",
    )
    naive_mae = linear.pooled_naive_mae(blocks_df)
    for run in runs:
        run.n_val = round(sums[run.fold][0]) if run.fold in sums else 0
        if run.n_val:
            means = sums[run.fold][1:].reshape(-1, 3) / (run.n_val * window.horizon)
            for epoch, (mean_loss, mse, mae) in zip(
                run.epochs, means.tolist(), strict=True
            ):
                epoch.val_loss, epoch.val_mse, epoch.val_mase = (
                    mean_loss,
                    mse,
                    scaled_error(mae, naive_mae[run.fold]),
                )


def train(
    blocks_df: DataFrame,
    window: WindowSettings = HOURLY_WINDOWS,
    training: TrainingSettings = DEFAULT_TRAINING,
    loss: Loss = losses.squared,
) -> list[FoldRun]:
    """Train a zero-initialized model for each fold that has training samples.

    `blocks_df` is the materialized output of `linear.build_target_blocks`. Each epoch is one full-batch update.
    Training loss is computed before the update, and validation metrics after it.
    """
    if loss is losses.squared:
        runs = _train_on_gram_matrices(blocks_df, window, training)
    else:
        runs = _train_on_gradients(blocks_df, window, training, loss)
    _validate(blocks_df, runs, window, loss)
    return runs
