"""Standalone jobs for each step from aligned hours to training samples: splitting, encoding, scaling and windowing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.columns import (
    HOUR_KEY,
    MEASURES,
    MEASURES_AND_TARGET,
    SPLIT_KEY,
    TARGET,
)
from helioframe.functions.numeric import typed_array
from helioframe.operators import (
    alignment,
    encoding,
    experiments,
    model_input,
    scaling,
    splits,
    windows,
)
from helioframe.plans.feeds import aligned_hours
from helioframe.plans.source import RAW_FEEDS, InputSource
from helioframe.settings import (
    BATCH_SIZE,
    CROSS_VALIDATION,
    DAILY_WINDOWS,
    HOLDOUT,
    HOURLY_WINDOWS,
    SplitSettings,
    WindowSettings,
)
from helioframe.sources import folds
from helioframe.sources.storage import job_folder, save_report, save_table
from helioframe.sources.tables import EXPERIMENTS, read_feeds


def _build_folds(
    spark: SparkSession, tables_dir: str, split: SplitSettings, *columns: str
) -> DataFrame:
    hourly_df = encoding.add_weather_class(aligned_hours(spark, tables_dir))
    return splits.split_hours(hourly_df.selectExpr(*HOUR_KEY, *columns), split)


def _with_fitted_scalers(
    spark: SparkSession, tables_dir: str, split: SplitSettings, mode: str
) -> DataFrame:
    folds_df = _build_folds(spark, tables_dir, split, *MEASURES_AND_TARGET)
    return scaling.attach(
        folds_df, scaling.fit(folds_df, MEASURES_AND_TARGET, mode), MEASURES_AND_TARGET
    )


def holdout_split(
    spark: SparkSession,
    tables_dir: str,
    train_ratio: float = 0.8,
    val_ratio: float = 0.2,
) -> DataFrame:
    """Split each site's aligned hours chronologically into training and validation sets."""
    split = SplitSettings(train_ratio=train_ratio, val_ratio=val_ratio)
    return _build_folds(spark, tables_dir, split, TARGET).select(
        *HOUR_KEY, "pos", "split", TARGET
    )


def expanding_cv_split(
    spark: SparkSession, tables_dir: str, n_splits: int = 4, val_size: int | None = None
) -> DataFrame:
    """Split each site's aligned hours into expanding-window cross-validation folds."""
    split = SplitSettings(mode="cv", n_splits=n_splits, val_size=val_size)
    return _build_folds(spark, tables_dir, split, TARGET).select(
        "site_id", "fold", "ts", "pos", "split", TARGET
    )


def validation_with_context(
    spark: SparkSession, tables_dir: str, window: WindowSettings = HOURLY_WINDOWS
) -> DataFrame:
    """Prepend the last `window.history` training rows to each site's validation rows, and flag valid window starts.

    `fits_window` allows a window's history to include the prepended context; `starts_window` does not.
    """
    return splits.validation_context(
        _build_folds(spark, tables_dir, HOLDOUT, TARGET), window.history
    ).select(
        *HOUR_KEY,
        F.expr("pos - split_start AS ctx_pos"),
        "is_context",
        windows.is_window_start(window).alias("fits_window"),
        windows.is_window_start(replace(window, min_start=window.history)).alias(
            "starts_window"
        ),
        TARGET,
    )


def split_summary(
    spark: SparkSession,
    tables_dir: str,
    split: SplitSettings = CROSS_VALIDATION,
    window: WindowSettings = HOURLY_WINDOWS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Count the rows, windows and batches per site, fold and split for the given settings."""
    return windows.split_sizes(
        _build_folds(spark, tables_dir, split), window, batch_size
    )


def filter_valid_experiments(experiments_df: DataFrame, folder: str) -> DataFrame:
    """Return the valid experiments. Saves the invalid ones as `rejected`, with reasons."""
    validated_df = experiments.validate_experiments(experiments_df)
    save_report(
        validated_df.filter("rejection IS NOT NULL").select(
            "experiment_id", "rejection"
        ),
        f"{folder}/rejected",
    )
    return validated_df.filter("rejection IS NULL")


def plan_experiments(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the expected row, window and batch counts for every valid experiment. Saves `rejected`, with reasons."""
    valid_df = filter_valid_experiments(
        EXPERIMENTS.read(spark, tables_dir), job_folder(spark, "experiments", out_dir)
    )
    coverage = alignment.coverage_counts(
        alignment.hour_coverage(*read_feeds(spark, tables_dir))
    )
    site_hour_counts = coverage.selectExpr("site_id", "n_matched AS n_hours")
    return experiments.compute_split_sizes(valid_df, site_hour_counts)


def class_vocabulary(
    spark: SparkSession, tables_dir: str, split: SplitSettings = CROSS_VALIDATION
) -> DataFrame:
    """Fit the one-hot vocabulary of weather classes for each site and fold, using training rows only."""
    return encoding.fit_vocabulary(
        _build_folds(spark, tables_dir, split, "weather_class")
    )


def one_hot_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot encode the weather class of every aligned hour using its site's holdout training vocabulary."""
    folds_df = _build_folds(spark, tables_dir, HOLDOUT, "weather_class")
    encoded_df = encoding.apply_vocabulary(
        folds_df, encoding.fit_vocabulary(folds_df, splits.FITTED_KEY)
    )
    return encoded_df.select(*HOUR_KEY, "split", "weather_class", "class_flags")


def fit_scalers(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    split: SplitSettings = CROSS_VALIDATION,
) -> DataFrame:
    """Compute standard and min-max statistics per site, fold and feature. Saves `scalers`, partitioned by fold."""
    statistics = scaling.training_statistics(
        _build_folds(spark, tables_dir, split, *MEASURES_AND_TARGET),
        MEASURES_AND_TARGET,
    )
    return save_table(
        statistics, f"{job_folder(spark, 'scalers', out_dir)}/scalers", ["fold"]
    )


def scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scale measures and output by each site's holdout training range; add the inverse-transformed output."""
    with_scalers = _with_fitted_scalers(spark, tables_dir, HOLDOUT, "minmax")
    restored_df = with_scalers.withColumn(
        "unrounded", scaling.scaled(TARGET)
    ).withColumn("kwp_restored", scaling.inverse_transform("unrounded"))
    scaled_df = scaling.scale(restored_df, MEASURES_AND_TARGET)
    return scaled_df.selectExpr(
        *HOUR_KEY, "split", *MEASURES_AND_TARGET, "kwp_restored"
    )


def fold_store(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    split: SplitSettings = CROSS_VALIDATION,
) -> DataFrame:
    """Save every fold's scaled measures and output as `folds`, and read back only the last fold's validation rows."""
    path = f"{job_folder(spark, 'fold-store', out_dir)}/folds"
    with_scalers = _with_fitted_scalers(spark, tables_dir, split, "standard")
    scaled_df = scaling.scale(with_scalers, MEASURES_AND_TARGET).selectExpr(
        *SPLIT_KEY, "ts", "pos", *MEASURES_AND_TARGET
    )
    folds.overwrite_folds(scaled_df, path)
    return folds.load_fold(
        spark, path, split.n_folds - 1, "val", scaled_df.schema
    ).selectExpr(*scaled_df.columns)


def window_index(
    spark: SparkSession, tables_dir: str, window: WindowSettings = HOURLY_WINDOWS
) -> DataFrame:
    """List the windows of every cross-validation fold with their time ranges, showing which ones span gaps."""
    indexed_df = splits.add_hour_index(
        aligned_hours(spark, tables_dir).select(*HOUR_KEY)
    )
    return windows.window_times(indexed_df, CROSS_VALIDATION, window)


def assign_batches(
    spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE, seed: int = 0
) -> DataFrame:
    """Assign each site's holdout windows to batches: shuffled for training, in time order for validation."""
    return windows.batch_windows(
        _build_folds(spark, tables_dir, HOLDOUT), batch_size=batch_size, seed=seed
    ).drop("fold")


def forecast_windows(
    spark: SparkSession, tables_dir: str, window: WindowSettings = HOURLY_WINDOWS
) -> DataFrame:
    """Build unscaled holdout samples with past irradiance and output as inputs and future output as the target."""
    irradiance_cols = ("dhi", "dni", "ghi")
    folds_df = _build_folds(spark, tables_dir, HOLDOUT, *irradiance_cols, TARGET)
    return windows.build_samples(
        folds_df, typed_array(irradiance_cols, "float"), window
    ).drop("fold")


def context_windows(
    spark: SparkSession, tables_dir: str, window: WindowSettings = DAILY_WINDOWS
) -> DataFrame:
    """Build day-ahead validation samples whose history may include training rows, so the first hours get forecasts."""
    with_context = splits.validation_context(
        _build_folds(spark, tables_dir, HOLDOUT, *MEASURES_AND_TARGET), window.history
    )
    return windows.build_samples(
        with_context, typed_array(MEASURES, "float"), window
    ).drop("fold", "split")


def future_covariate_windows(
    spark: SparkSession, tables_dir: str, window: WindowSettings = DAILY_WINDOWS
) -> DataFrame:
    """Build day-ahead samples that include future weather covariates and exclude past output."""
    folds_df = _build_folds(spark, tables_dir, HOLDOUT, *MEASURES_AND_TARGET)
    measures = typed_array(MEASURES, "float")
    return windows.build_samples(
        folds_df, measures, window, past_target=False, future_covariates=True
    ).drop("fold")


def training_samples(
    spark: SparkSession,
    tables_dir: str,
    window: WindowSettings = DAILY_WINDOWS,
    past_target: bool = True,
    future_covariates: bool = False,
    source: InputSource = RAW_FEEDS,
) -> DataFrame:
    """Build model-ready holdout samples with every scaled channel in model order, by default one per 24 hours.

    `past_target` makes the output the last channel of `x_hist`, and `future_covariates` adds `x_future`.
    """
    measures = source.measures(spark, tables_dir)
    prepared_df = model_input.prepare_folds(
        source.numbered_inputs(spark, tables_dir, measures), measures=measures
    )
    named_df = measures.named(prepared_df.select(*measures.prepared, "split_start"))
    covariates = model_input.covariate_channels(measures)
    samples = windows.build_samples(
        named_df, covariates, window, past_target, future_covariates
    )
    tensor_cols = (
        name for name in ("x_hist", "x_future", "y_future") if name in samples.columns
    )
    return samples.selectExpr(
        "site_id", "split", "start_pos", "size(x_hist[0]) AS n_channels", *tensor_cols
    )
