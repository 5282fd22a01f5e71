"""One linear forecaster per site, trained with Adam on shuffled mini-batches.

For sites with more than `SHARD_WINDOWS` training windows, blocks are hash-partitioned into shards so that every
shard and batch draws from all of the site's years. Shards train in parallel, and their weights and Adam moments are
averaged after each epoch (iterative parameter mixing, McDonald et al., 2010). Sharding depends only on the data.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import FOLD_KEY, TARGET
from helioframe.functions.metrics import mase
from helioframe.models import linear, losses
from helioframe.models.losses import Loss
from helioframe.models.optimizer import Adam, kept_epoch
from helioframe.operators import blocks
from helioframe.operators.blocks import Record
from helioframe.settings import (
    DEFAULT_TRAINING,
    HOURLY_WINDOWS,
    SEASON_ROWS,
    TrainingSettings,
    WindowSettings,
)
from helioframe.sources.storage import materialize

SHARD_WINDOWS = 1 << 15

# Training state of a shard or site. The last two columns have one entry per epoch.
_TRAINED_COLUMNS = ("steps", "state", "train_loss", "snapshots")
_TRAINED_SCHEMA = """site_id bigint, fold int, n_shards int, n_cells bigint,
    steps double, state array<double>, train_loss array<double>, snapshots array<double>"""


def seasonal_mean_weights(
    window: WindowSettings, season: int = SEASON_ROWS
) -> np.ndarray:
    """Return weights that predict each step as the mean of the same hour of day over the history."""
    lags = (
        window.history + np.arange(window.horizon) - np.arange(window.history)[:, None]
    )
    is_seasonal_lag = lags % season == 0
    return np.vstack(
        [
            is_seasonal_lag / np.maximum(is_seasonal_lag.sum(axis=0), 1),
            np.zeros(window.horizon),
        ]
    )


class _ShardDataset:
    """The complete samples of one shard, stored as a series with window start offsets and extracted lazily."""

    def __init__(self, shard_blocks: Sequence[Record], window: WindowSettings) -> None:
        self._window = window
        self._series = np.concatenate([[], *map(linear.scaled_output, shard_blocks)])
        offsets = np.cumsum([0, *(block["n_rows"] for block in shard_blocks)])
        starts = [
            offset + linear.find_complete_window_starts(block, window)
            for offset, block in zip(offsets, shard_blocks)
        ]
        self.starts = np.concatenate([np.empty(0, np.int64), *starts])
        self.n_cells = len(self.starts) * window.horizon

    def batches(self, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
        chunk_size = size * math.ceil(blocks.BLOCK_ROWS / size)
        for offset in range(0, len(starts), chunk_size):
            samples = linear.extract_samples(
                self._series, starts[offset : offset + chunk_size], self._window
            )
            yield from (
                samples[row : row + size] for row in range(0, len(samples), size)
            )


def assign_shards(
    blocks_df: DataFrame, shard_windows: int = SHARD_WINDOWS
) -> DataFrame:
    """Return the training blocks, each with its `shard` and the `n_shards` of its site and fold."""
    train_df = blocks_df.filter("split = 'train' AND n_windows > 0")
    shard_counts_df = train_df.groupBy(*FOLD_KEY).agg(
        F.expr(f"int(ceil(sum(n_windows) / {shard_windows})) AS n_shards")
    )
    return train_df.join(shard_counts_df, list(FOLD_KEY)).selectExpr(
        "*", "int(pmod(xxhash64(first_pos), n_shards)) AS shard"
    )


def train_shards(
    sharded_df: DataFrame,
    epochs: range,
    window: WindowSettings,
    training: TrainingSettings,
    loss: Loss,
) -> DataFrame:
    """Run `epochs` on every shard that has samples. A row with a null `first_pos` is a checkpoint to resume from.

    Weights are initialized with `seasonal_mean_weights`, since a site with a few weeks of data gets only a few
    hundred updates.
    """
    weights = seasonal_mean_weights(window)
    initial_checkpoint = {
        "steps": 0,
        "state": np.stack([weights, 0 * weights, 0 * weights]),
        "train_loss": [],
        "snapshots": [],
    }

    def train_shard(records: Iterator[Record]) -> Iterator[Record]:
        shard_blocks = list(records)
        checkpoint = (
            shard_blocks.pop(0)
            if shard_blocks[0]["first_pos"] is None
            else initial_checkpoint
        )
        dataset = _ShardDataset(shard_blocks, window)
        if not dataset.n_cells:
            return
        shard, (steps, state, train_loss, snapshots) = shard_blocks[0], (
            checkpoint[name] for name in _TRAINED_COLUMNS
        )
        state = state.reshape(3, *weights.shape).copy()
        optimizer = Adam.resume(state, steps, training.learning_rate)
        for epoch in epochs:
            seed = [
                training.seed,
                shard["site_id"] % 2**64,
                shard["fold"],
                shard["shard"],
                epoch,
            ]
            loss_sum = 0.0
            for batch in dataset.batches(
                np.random.default_rng(seed).permutation(dataset.starts),
                training.batch_size,
            ):
                batch_loss, gradient = linear.loss_and_gradient(
                    batch, optimizer.weights, loss
                )
                optimizer.step(gradient / (len(batch) * window.horizon))
                loss_sum, steps = loss_sum + batch_loss, steps + 1
            train_loss = np.append(train_loss, loss_sum / dataset.n_cells)
            snapshots = np.append(snapshots, state[0])
        yield shard | {"n_cells": dataset.n_cells} | dict(
            zip(_TRAINED_COLUMNS, (steps, state.ravel(), train_loss, snapshots))
        )

    return blocks.map_groups(
        sharded_df,
        [*FOLD_KEY, "shard"],
        ["first_pos"],
        train_shard,
        f"{_TRAINED_SCHEMA}, shard int",
    )


def _average_shards(records: Iterator[Record]) -> Iterator[Record]:
    n_cells, weighted_sums = 0, dict.fromkeys(_TRAINED_COLUMNS, 0.0)
    for record in records:
        n_cells += record["n_cells"]
        weighted_sums = {
            name: total + record["n_cells"] * record[name]
            for name, total in weighted_sums.items()
        }
    yield record | {"n_cells": n_cells} | {
        name: total / n_cells for name, total in weighted_sums.items()
    }


def _train_sites(
    sharded_df: DataFrame,
    window: WindowSettings,
    training: TrainingSettings,
    loss: Loss,
) -> tuple[DataFrame, DataFrame]:
    """Return the training results of single-shard and multi-shard sites, with one row per site and fold.

    A single-shard site runs all its epochs in one task. Multi-shard results are materialized.
    """
    single_shard_df = train_shards(
        sharded_df.filter("n_shards = 1"),
        range(training.epochs),
        window,
        training,
        loss,
    ).drop("shard")
    multi_shard_blocks_df = input_df = materialize(
        sharded_df.filter("n_shards > 1"), "long-sites"
    )
    if multi_shard_blocks_df.isEmpty():
        return single_shard_df, single_shard_df.limit(0)
    for epoch in range(training.epochs):
        trained_df = train_shards(
            input_df, range(epoch, epoch + 1), window, training, loss
        )
        averaged_df = materialize(
            blocks.map_groups(
                trained_df, FOLD_KEY, ["shard"], _average_shards, _TRAINED_SCHEMA
            ),
            "epoch",
        )
        checkpoints_df = averaged_df.selectExpr(
            "*", "explode(sequence(0, n_shards - 1)) AS shard"
        )
        input_df = multi_shard_blocks_df.unionByName(
            checkpoints_df, allowMissingColumns=True
        )
    return single_shard_df, averaged_df


def fit_minibatch(
    blocks_df: DataFrame,
    window: WindowSettings = HOURLY_WINDOWS,
    training: TrainingSettings = DEFAULT_TRAINING,
    loss: Loss = losses.squared,
    shard_windows: int = SHARD_WINDOWS,
) -> DataFrame:
    """Train a model for each site and fold with both training and validation samples, and keep the best epoch.

    Takes the output of `linear.build_target_blocks` and returns fits with `best_epoch_no` and the learning curves.
    The weight snapshots of all epochs are larger than a short site's series, so they are shuffled only once, to
    co-locate them with its validation blocks. For multi-shard sites they are replicated to each validation block.
    """

    def add_validation_sums(block: Record, snapshots: np.ndarray) -> Record:
        samples = linear.extract_complete_samples(block, window)
        sums = linear.validation_sums(
            samples, snapshots.reshape(training.epochs, -1, window.horizon), loss
        )
        return block | {
            "n_val": len(samples) * window.horizon,
            "val_sums": sums.ravel(),
        }

    def evaluate_blocks(records: Iterator[Record]) -> Iterator[Record]:
        return (add_validation_sums(block, block["snapshots"]) for block in records)

    def select_epoch(records: Iterator[Record]) -> Iterator[Record]:
        """Select the epoch to keep. Expects a site's training result, if any, then validation blocks or their sums."""
        train_result = next(records)
        n_val = 0
        val_sums = 0.0
        if train_result["first_pos"] is not None:
            return
        for record in records:
            evaluated = (
                add_validation_sums(record, train_result["snapshots"])
                if record["n_val"] is None
                else record
            )
            n_val = n_val + evaluated["n_val"]
            val_sums = val_sums + evaluated["val_sums"]
        if n_val:
            val_loss, val_mse, val_mae = val_sums.reshape(-1, 3).T / n_val
            best_epoch = kept_epoch(val_loss.tolist(), training.keep_best)
            val_curves = {
                "val_loss": val_loss,
                "val_mse": val_mse,
                "val_mae": val_mae * record["kwp_span"],
            }
            best_fit = {
                "best_epoch_no": best_epoch,
                "weights": train_result["snapshots"].reshape(training.epochs, -1)[
                    best_epoch - 1
                ],
            }
            yield record | best_fit | val_curves | {
                "train_loss": train_result["train_loss"]
            }

    trained_dfs = _train_sites(
        assign_shards(blocks_df, shard_windows), window, training, loss
    )
    single_shard_df, multi_shard_df = (
        df.select(*FOLD_KEY, "train_loss", "snapshots") for df in trained_dfs
    )
    val_df = blocks_df.filter("split = 'val' AND n_windows > 0")
    sums_schema = """site_id bigint, fold int, first_pos bigint, kwp_centre double, kwp_span double, naive_mae double,
        n_val bigint, val_sums array<double>"""
    sums_df = blocks.map_records(
        blocks.repartition_blocks(val_df.join(multi_shard_df, list(FOLD_KEY))),
        evaluate_blocks,
        sums_schema,
    )
    combined_df = single_shard_df.union(multi_shard_df).unionByName(
        sums_df, allowMissingColumns=True
    )
    combined_df = combined_df.unionByName(
        val_df.join(multi_shard_df, list(FOLD_KEY), "anti"), allowMissingColumns=True
    )
    curves_schema = ", ".join(
        f"{name} array<double>"
        for name in ("train_loss", "val_loss", "val_mse", "val_mae")
    )
    schema = (
        f"{linear.FIT_SCHEMA}, best_epoch_no int, naive_mae double, {curves_schema}"
    )
    return blocks.map_groups(combined_df, FOLD_KEY, ["first_pos"], select_epoch, schema)


def learning_curves(fits_df: DataFrame) -> DataFrame:
    """Explode `fit_minibatch` results into training loss and validation loss, RMSE and MASE per site, fold and epoch."""
    curves_expr = "arrays_zip(train_loss, val_loss, val_mse, val_mae)"
    epochs_df = fits_df.selectExpr("*", f"posexplode({curves_expr}) AS (i, epoch)")
    return epochs_df.select(
        *FOLD_KEY,
        F.expr("i + 1 AS epoch_no"),
        "epoch.train_loss",
        "epoch.val_loss",
        F.sqrt("epoch.val_mse").alias("val_rmse"),
        mase("epoch.val_mae").alias("val_mase"),
    )


def forecast_validation(
    blocks_df: DataFrame, fits_df: DataFrame, window: WindowSettings = HOURLY_WINDOWS
) -> DataFrame:
    """Return unscaled `y_true` and `y_pred` for each complete validation window of sites fitted by `fit_minibatch`."""

    def forecast_blocks(records: Iterator[Record]) -> Iterator[Record]:
        for block in records:
            inputs = linear.extract_complete_samples(block, window)[
                :, : -window.horizon
            ]
            y_pred = (
                inputs
                @ block["weights"].reshape(-1, window.horizon)
                * block["kwp_span"]
                + block["kwp_centre"]
            )
            yield block | {
                "starts": linear.find_complete_window_starts(block, window),
                "forecast": y_pred.astype(np.float32).ravel(),
            }

    weights_df = fits_df.select(*FOLD_KEY, "best_epoch_no", "weights")
    val_df = blocks_df.filter("split = 'val'").join(weights_df, list(FOLD_KEY))
    schema = f"""site_id bigint, fold int, best_epoch_no int, first_pos bigint,
        starts array<int>, {TARGET} array<float>, forecast array<float>"""
    return (
        blocks.map_records(blocks.repartition_blocks(val_df), forecast_blocks, schema)
        .selectExpr("*", "posexplode(starts) AS (i, start)")
        .selectExpr(
            *FOLD_KEY,
            "first_pos + start AS start_pos",
            "best_epoch_no",
            f"slice({TARGET}, start + {window.history + 1}, {window.horizon}) AS y_true",
            f"slice(forecast, i * {window.horizon} + 1, {window.horizon}) AS y_pred",
        )
    )
