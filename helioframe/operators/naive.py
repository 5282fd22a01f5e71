"""Seasonal naive forecast (same hour yesterday), used for the MASE denominator and as the baseline model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import FOLD_KEY, HOUR_KEY, MODEL_KEY, TARGET
from helioframe.functions.metrics import mase
from helioframe.functions.numeric import finite_or_null
from helioframe.operators import segments, splits, windows
from helioframe.settings import (
    HOURLY_WINDOWS,
    SEASON_ROWS,
    SplitSettings,
    WindowSettings,
    require_positive,
)


def _naive_error(season: int) -> dict[str, str]:
    require_positive(season=season)
    return {
        "naive_error": f"abs(double({TARGET}) - lag({TARGET}, {season}) OVER ({{series}}))"
    }


def add_naive_error(
    indexed_df: DataFrame, season: int = SEASON_ROWS, carry: Sequence[str] = ()
) -> DataFrame:
    """Add `naive_error`: the absolute difference from the target `season` rows earlier, or null if either is null."""
    df = indexed_df.select(*HOUR_KEY, "pos", "n_hours", TARGET, *carry)
    return segments.add_sliding_aggregates(df, _naive_error(season), before=season)


def in_sample_error(folds_df: DataFrame) -> DataFrame:
    """Compute the mean training `naive_error` per site and fold, or 0 if every error is null."""
    return (
        folds_df.filter("split = 'train'")
        .groupBy(*FOLD_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("naive_error").alias("n_pairs"),
            F.expr("coalesce(avg(naive_error), 0D) AS naive_mae"),
        )
    )


def _segment_local_errors(indexed_df: DataFrame, season: int) -> DataFrame:
    """Compute `naive_error` for segmented rows, shuffling only the first and last `season` rows of each segment."""
    exprs = _naive_error(season)
    window_spec = "PARTITION BY site_id, segment ORDER BY pos"
    index_cols = *HOUR_KEY, "pos", "n_hours"
    df = indexed_df.selectExpr(
        *index_cols,
        TARGET,
        f"{exprs['naive_error'].format(series=window_spec)} AS naive_error",
        f"lag(pos, {season}) OVER ({window_spec}) IS NULL AS is_head",
        f"lead(pos, {season}) OVER ({window_spec}) IS NULL AS is_tail",
    )
    boundary_df = add_naive_error(
        df.filter("is_head OR is_tail"), season, carry=["is_head"]
    )
    return (
        df.filter("NOT is_head")
        .select(*index_cols, *exprs)
        .union(boundary_df.filter("is_head").select(*index_cols, *exprs))
    )


def in_sample_errors(
    indexed_df: DataFrame,
    split_settings: Sequence[SplitSettings],
    season: int = SEASON_ROWS,
) -> DataFrame:
    """Compute `naive_mae` as in `in_sample_error` per site, split mode and fold, pre-aggregating within partitions.

    A fold with training rows is included even if its site has too few rows to validate it.
    """
    fold_structs = (
        f"named_struct('split_mode', '{split.mode}', 'fold', {fold}, 'train_end', bigint({train_end}))"
        for split in split_settings
        for fold, train_end in enumerate(splits.training_ends(split))
    )
    folds_df = _segment_local_errors(indexed_df, season).selectExpr(
        "*", f"inline(array({', '.join(fold_structs)}))"
    )
    naive_mae = F.expr("coalesce(avg(naive_error), 0D) AS naive_mae")
    return folds_df.filter("pos < train_end").groupBy(*MODEL_KEY).agg(naive_mae)


def stored_in_sample_error(folds_df: DataFrame, season: int = SEASON_ROWS) -> DataFrame:
    """Compute `in_sample_error` for stored folds, in their stored units."""
    train_df = folds_df.filter("split = 'train'").withColumns(
        {TARGET: finite_or_null(TARGET), "n_hours": F.col("train_end")}
    )
    df = train_df.select(*FOLD_KEY, "split", "pos", "n_hours", TARGET)
    return in_sample_error(
        segments.add_sliding_aggregates(
            df, _naive_error(season), before=season, keys=FOLD_KEY
        )
    )


def backtest(folds_df: DataFrame, window: WindowSettings = HOURLY_WINDOWS) -> DataFrame:
    """Compute naive forecast metrics over each fold's validation windows. Requires the `naive_error` column.

    An hour has the same error in every window whose horizon covers it, so it is weighted by the number
    of those windows instead of materializing them.
    """
    offset = "pos - split_start"
    last_start = f"split_end - split_start - {window.length}"
    n_covering_windows = windows.count_starts(
        f"greatest({offset} - {window.length - 1}, {window.min_start})",
        f"least({offset} - {window.history}, {last_start})",
        window.stride,
    )
    is_validation = F.col("split") == "val"
    weighted = folds_df.withColumns(
        {
            "weight": F.when(
                is_validation & F.col("naive_error").isNotNull(), n_covering_windows
            ),
            "n_windows": F.when(
                is_validation,
                windows.count_starts(window.min_start, last_start, window.stride),
            ),
        }
    )
    return (
        weighted.groupBy(*FOLD_KEY)
        .agg(
            F.max("n_windows").alias("n_windows"),
            F.sum("weight").alias("n_cells"),
            F.expr("try_divide(sum(weight * naive_error), sum(weight)) AS mae"),
            F.expr(
                "try_divide(sum(weight * naive_error * naive_error), sum(weight)) AS mse"
            ),
            F.expr("avg(naive_error) FILTER (WHERE split = 'train') AS naive_mae"),
        )
        .filter("n_cells > 0")
        .withColumns({"rmse": F.sqrt("mse"), "mase": mase()})
        .drop("naive_mae")
    )
