"""Chronological train/validation splits. Each site is split independently, by row count rather than elapsed time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import FOLD_KEY
from helioframe.operators import segments
from helioframe.settings import HOLDOUT, HOURLY_WINDOWS, SplitSettings

# Grouping key for per-fold aggregates that are joined back to their input rows.
FITTED_KEY = (*FOLD_KEY, *segments.EXTENT)


def add_hour_index(hourly_df: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """Add `pos`, the zero-based chronological row index per site, and `n_hours`, the length of the site's series.

    If `sites` (one row per site) is given, its columns are joined in. The output is segmented and retains all
    input columns (see `segments.add_running_aggregates`).
    """
    return segments.add_running_aggregates(
        hourly_df, {"pos": segments.COUNT}, {"n_hours": segments.COUNT}, sites=sites
    )


def _block_size(split: SplitSettings) -> str:
    return (
        f"{split.val_size}L"
        if split.val_size
        else f"nullif(n_hours div {split.n_splits + 1}, 0)"
    )


def training_ends(split: SplitSettings) -> list[str]:
    """Return each fold's `train_end`, in fold order, as a SQL expression over a site's `n_hours`."""
    if split.mode == "train_val":
        return [f"floor(n_hours * double('{split.train_ratio}'))"]
    return [f"{_block_size(split)} * {fold + 1}" for fold in range(split.n_splits)]


def _holdout_fold(indexed: DataFrame, split: SplitSettings) -> DataFrame:
    (train_end,) = training_ends(split)
    with_bounds = indexed.selectExpr(
        "*", "0 AS fold", f"{train_end} AS train_end", "n_hours AS val_end"
    )
    return with_bounds.filter("train_end > 0 AND train_end < val_end")


def _expanding_folds(indexed: DataFrame, split: SplitSettings) -> DataFrame:
    block_size = _block_size(split)
    first_fold = f"int(greatest(pos div {block_size} - 1, 0))"
    last_fold = f"int(least(n_hours div {block_size} - 1, {split.n_splits}) - 1)"
    return (
        indexed.filter(f"{block_size} IS NOT NULL AND {first_fold} <= {last_fold}")
        .selectExpr("*", f"explode(sequence({first_fold}, {last_fold})) AS fold")
        .selectExpr(
            "*",
            f"{block_size} * (fold + 1) AS train_end",
            f"{block_size} * (fold + 2) AS val_end",
        )
    )


def assign_folds(indexed: DataFrame, split: SplitSettings = HOLDOUT) -> DataFrame:
    """Return one row per indexed hour and fold that contains it. A holdout split has only fold 0.

    Adds `fold`, `split` (`train` or `val`), the exclusive end positions `train_end` and `val_end`, and
    `split_start` and `split_end`, the bounds of the row's own split. A site that is too short for a fold
    yields no rows for that fold.
    """
    folds = (
        _holdout_fold(indexed, split)
        if split.mode == "train_val"
        else _expanding_folds(indexed, split)
    )
    return folds.selectExpr(
        "*",
        "if(pos < train_end, 'train', 'val') AS split",
        "if(pos < train_end, 0L, train_end) AS split_start",
        "if(pos < train_end, train_end, val_end) AS split_end",
    )


def split_hours(hourly_df: DataFrame, split: SplitSettings = HOLDOUT) -> DataFrame:
    """Index hourly rows and assign them to folds and splits."""
    return assign_folds(add_hour_index(hourly_df), split)


def validation_context(
    folds: DataFrame, history: int = HOURLY_WINDOWS.history
) -> DataFrame:
    """Return each fold's validation split preceded by its last `history` training rows, flagged as `is_context`.

    Windows built on the result can forecast from the first validation hour. They never forecast a training
    hour, provided the fold has at least `history` training rows.
    """
    context_columns = {
        "is_context": F.expr("pos < train_end"),
        "split": F.lit("val"),
        "split_start": F.expr(f"greatest(train_end - {history}, 0L)"),
        "split_end": F.col("val_end"),
    }
    return folds.filter(f"pos >= train_end - {history}").withColumns(context_columns)
