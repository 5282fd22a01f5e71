"""Shared utilities for linear forecasters: sample extraction, weight layout and storage format.

A linear forecaster maps a window's scaled target history to each horizon step. Its weight matrix has one row
per history row, a final bias row, and one column per step. A *fit* is a table row with `site_id`, `fold`,
the target scaler (`kwp_centre`, `kwp_span`) and the flattened matrix in `weights`.
"""

from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import FOLD_KEY, HOUR_KEY, TARGET
from helioframe.functions.numeric import finite_or_null
from helioframe.models import losses
from helioframe.models.losses import Loss
from helioframe.operators import blocks, naive, scaling, splits, windows
from helioframe.operators.blocks import Record
from helioframe.settings import (
    HOLDOUT,
    HOURLY_WINDOWS,
    SEASON_ROWS,
    SplitSettings,
    WindowSettings,
)

# Fold statistics attached to each block: the target scaler and the in-sample error of the naive forecast.
FOLD_STATS = ("kwp_centre", "kwp_span", "naive_mae", "naive_pairs")
FIT_SCHEMA = "site_id bigint, fold int, kwp_centre double, kwp_span double, weights array<double>"


def index_target_rows(hourly_df: DataFrame) -> DataFrame:
    """Select the hourly target and add an hour index. Readings that overflow a 32-bit float become null."""
    return splits.add_hour_index(
        hourly_df.select(*HOUR_KEY, finite_or_null(TARGET).alias(TARGET))
    )


def compute_fold_stats(
    indexed_df: DataFrame, split: SplitSettings = HOLDOUT, season: int = SEASON_ROWS
) -> DataFrame:
    """Compute `FOLD_STATS` for each trainable site and fold, i.e. those whose training target varies."""
    return (
        splits.assign_folds(naive.add_naive_error(indexed_df, season), split)
        .filter("split = 'train'")
        .groupBy(*FOLD_KEY)
        .agg(
            F.expr(f"min({TARGET}) < max({TARGET}) AS varies"),
            F.expr(f"avg({TARGET}) AS kwp_centre"),
            F.expr(f"stddev_pop({TARGET}) + {scaling.EPSILON} AS kwp_span"),
            F.expr("coalesce(avg(naive_error), 0D) AS naive_mae"),
            F.expr("count(naive_error) AS naive_pairs"),
        )
        .filter("varies")
        .drop("varies")
    )


def build_target_blocks(
    hourly_df: DataFrame,
    split: SplitSettings = HOLDOUT,
    window: WindowSettings = HOURLY_WINDOWS,
    block_rows: int = blocks.BLOCK_ROWS,
    season: int = SEASON_ROWS,
) -> DataFrame:
    """Pack the unscaled target of each trainable fold into window blocks and attach `FOLD_STATS`."""
    indexed_df = index_target_rows(hourly_df)
    blocks_df = windows.window_blocks(
        splits.assign_folds(indexed_df, split), [TARGET], window, block_rows=block_rows
    )
    return blocks_df.join(compute_fold_stats(indexed_df, split, season), list(FOLD_KEY))


def pooled_naive_mae(blocks_df: DataFrame) -> dict[int, float]:
    """Return each fold's naive forecast MAE on the scaled training target, pooled across sites."""
    site_stats_df = blocks_df.select("site_id", "fold", *FOLD_STATS).distinct()
    pooled_mae_expr = "coalesce(try_divide(sum(naive_pairs * naive_mae / kwp_span), sum(naive_pairs)), 0D)"
    return dict(site_stats_df.groupBy("fold").agg(F.expr(pooled_mae_expr)).collect())


def scaled_output(block: Record) -> np.ndarray:
    """Standardize a block's target values using its fold's scaler."""
    return (block[TARGET].astype(np.float64) - block["kwp_centre"]) / block["kwp_span"]


def find_complete_window_starts(block: Record, window: WindowSettings) -> np.ndarray:
    """Return the start offsets of the block's windows that have no null target values."""
    cumulative_nulls = np.concatenate([[0], np.cumsum(np.isnan(block[TARGET]))])
    starts = np.arange(block["n_windows"], dtype=np.int32) * window.stride
    return starts[cumulative_nulls[starts + window.length] == cumulative_nulls[starts]]


def extract_samples(
    series: np.ndarray, starts: np.ndarray, window: WindowSettings
) -> np.ndarray:
    """Return one row per start offset: the window's history, a constant 1 for the bias, then its horizon."""
    if not len(starts):
        return np.empty((0, window.length + 1))
    windowed = sliding_window_view(series, window.length)[starts]
    return np.hstack(
        [
            windowed[:, : window.history],
            np.ones((len(windowed), 1)),
            windowed[:, window.history :],
        ]
    )


def extract_complete_samples(block: Record, window: WindowSettings) -> np.ndarray:
    """Return scaled samples for the block's windows that have no null target values."""
    return extract_samples(
        scaled_output(block), find_complete_window_starts(block, window), window
    )


def predicted_and_actual(
    samples: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return predictions and actuals per sample and step. Weights with fewer rows use only the latest history."""
    n_inputs, horizon = weights.shape
    return samples[:, -horizon - n_inputs : -horizon] @ weights, samples[:, -horizon:]


def loss_and_gradient(
    samples: np.ndarray, weights: np.ndarray, loss: Loss
) -> tuple[float, np.ndarray]:
    """Return the total loss over the samples and its gradient with respect to the weights."""
    predicted, actual = predicted_and_actual(samples, weights)
    return np.sum(loss(predicted, actual)), samples[
        :, : len(weights)
    ].T @ losses.numerical_derivative(loss, predicted, actual)


def validation_sums(
    samples: np.ndarray, snapshots: Iterable[np.ndarray], loss: Loss
) -> np.ndarray:
    """Return the total loss, squared error and absolute error for each weight snapshot."""
    pairs = (predicted_and_actual(samples, weights) for weights in snapshots)
    return np.array(
        [
            (np.sum(loss(p, a)), np.square(p - a).sum(), np.abs(p - a).sum())
            for p, a in pairs
        ]
    )


def to_model_tables(
    fits_df: DataFrame,
    split: SplitSettings = HOLDOUT,
    window: WindowSettings = HOURLY_WINDOWS,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Convert fits to the `saved_models`, `saved_scalers` and `model_weights` schemas for evaluation."""
    models_df = fits_df.selectExpr(
        "*",
        f"'{split.mode}' AS split_mode",
        "xxhash64(site_id, split_mode, fold) AS model_id",
    )
    scalers_df = models_df.selectExpr(
        "model_id",
        f"'{TARGET}' AS feature",
        "'standard' AS scaling_mode",
        "kwp_centre AS mean_value",
        "kwp_span AS std_value",
        "double(NULL) AS min_value",
        "double(NULL) AS max_value",
    )
    lag_expr = f"int((n_cells - 1 - cell) div {window.horizon})"
    exploded_df = models_df.selectExpr(
        "model_id", "size(weights) AS n_cells", "posexplode(weights) AS (cell, weight)"
    )
    weights_df = exploded_df.selectExpr(
        "model_id",
        f"cell % {window.horizon} + 1 AS step",
        f"if({lag_expr} = 0, 'bias', '{TARGET}') AS channel",
        f"if({lag_expr} = 0, 0, {window.history} - {lag_expr}) AS hist_row",
        "weight",
    )
    return (
        models_df.select("model_id", "site_id", "split_mode", "fold"),
        scalers_df,
        weights_df,
    )
