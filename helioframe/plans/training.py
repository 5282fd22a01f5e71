"""Training jobs for fleet-wide and per-site linear forecasters, and for a weather-to-output regression model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.columns import FOLD_KEY, HOUR_KEY, TARGET
from helioframe.models import fleet, linear, losses, per_site, same_hour
from helioframe.models.history import FoldRun, history_table, weights_table
from helioframe.models.losses import Loss
from helioframe.operators import features, splits
from helioframe.plans.source import RAW_FEEDS, InputSource
from helioframe.settings import (
    CROSS_VALIDATION,
    DEFAULT_TRAINING,
    HOLDOUT,
    HOURLY_WINDOWS,
    SplitSettings,
    TrainingSettings,
    WindowSettings,
)
from helioframe.sources.storage import (
    job_folder,
    materialize,
    run_concurrently,
    save_table,
)
from helioframe.sources.tables import MODEL_WEIGHTS, SAVED_MODELS, SAVED_SCALERS


def _materialize_target_blocks(
    hours: DataFrame, split: SplitSettings, window: WindowSettings, season: int
) -> DataFrame:
    return materialize(
        linear.build_target_blocks(hours, split, window, season=season), "target-blocks"
    )


def _save_fleet_model(
    blocks: DataFrame, runs: Sequence[FoldRun], folder: str
) -> DataFrame:
    """Save `history`, plus the selected `weights` and per-site target `scalers`, both partitioned by fold."""
    spark = blocks.sparkSession
    history = history_table(spark, runs)
    weights = weights_table(spark, runs)
    scalers = blocks.select(*FOLD_KEY, "kwp_centre", "kwp_span").distinct()
    saved_history, _, _ = run_concurrently(
        spark,
        lambda: save_table(history, f"{folder}/history"),
        lambda: save_table(weights, f"{folder}/weights", ["fold"]),
        lambda: save_table(scalers, f"{folder}/scalers", ["fold"]),
    )
    return saved_history


def load_fleet_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fleet-wide linear model saved in `folder` as one row per site and fold."""
    fold_weights = F.broadcast(spark.read.parquet(f"{folder}/weights"))
    return spark.read.parquet(f"{folder}/scalers").join(fold_weights, "fold")


def publish_fits(
    fits: DataFrame,
    models_dir: str,
    split: SplitSettings = HOLDOUT,
    window: WindowSettings = HOURLY_WINDOWS,
) -> None:
    """Write linear fits as the three model tables that the evaluation and forecast jobs read from `models_dir`."""
    for table, df in zip(
        (SAVED_MODELS, SAVED_SCALERS, MODEL_WEIGHTS),
        linear.to_model_tables(fits, split, window),
    ):
        save_table(df, table.path(models_dir))


def train_forecaster(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    training: TrainingSettings = DEFAULT_TRAINING,
    window: WindowSettings = HOURLY_WINDOWS,
    loss: Loss = losses.squared,
    source: InputSource = RAW_FEEDS,
) -> DataFrame:
    """Train one fleet-wide linear forecaster using a holdout split, and return its per-epoch errors.

    `loss` is any function of predicted and actual values (see `helioframe.models.losses`).
    Saves `history`, the best epoch's `weights` and the per-site `scalers` (see `load_fleet_fits`).
    """
    blocks = _materialize_target_blocks(
        source.hours(spark, tables_dir), HOLDOUT, window, training.season
    )
    runs = fleet.train(blocks, window, training, loss)
    return _save_fleet_model(
        blocks, runs, job_folder(spark, "fleet-model", out_dir)
    ).drop("fold", "n_train", "n_val")


def train_with_user_loss(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    training: TrainingSettings = DEFAULT_TRAINING,
    source: InputSource = RAW_FEEDS,
) -> DataFrame:
    """Run `train_forecaster` with Huber loss, making training and model selection robust to meter spikes."""
    return train_forecaster(
        spark, tables_dir, out_dir, training, loss=losses.huber, source=source
    )


def train_cv_forecasters(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    training: TrainingSettings = DEFAULT_TRAINING,
    window: WindowSettings = HOURLY_WINDOWS,
    split: SplitSettings = CROSS_VALIDATION,
    loss: Loss = losses.squared,
    source: InputSource = RAW_FEEDS,
) -> DataFrame:
    """Train a fleet-wide linear forecaster per fold.

    Returns each fold's validation MSE, with the mean and standard deviation across folds.
    Saves the same tables as `train_forecaster`.
    """
    blocks = _materialize_target_blocks(
        source.hours(spark, tables_dir), split, window, training.season
    )
    runs = fleet.train(blocks, window, training, loss)
    best_df = _save_fleet_model(
        blocks, runs, job_folder(spark, "fold-models", out_dir)
    ).filter("is_best AND n_val > 0")
    summary = best_df.selectExpr("*", "val_rmse * val_rmse AS val_mse").selectExpr(
        "collect_list(struct(fold, n_train, n_val, epoch_no AS best_epoch_no, val_mse)) AS folds",
        "avg(val_mse) AS mean_val_mse",
        "stddev_pop(val_mse) AS std_val_mse",
    )
    return summary.selectExpr("inline(folds)", "mean_val_mse", "std_val_mse")


def train_site_forecasters(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    training: TrainingSettings = DEFAULT_TRAINING,
    window: WindowSettings = HOURLY_WINDOWS,
    loss: Loss = losses.squared,
    source: InputSource = RAW_FEEDS,
) -> DataFrame:
    """Train one forecaster per site on shuffled mini-batches, and forecast its validation windows.

    Saves `history` and `fits` (each site's scaler and best weights, used to generate the forecasts).
    """
    folder = job_folder(spark, "site-models", out_dir)
    blocks = _materialize_target_blocks(
        source.hours(spark, tables_dir), HOLDOUT, window, training.season
    )
    fits = save_table(
        per_site.fit_minibatch(blocks, window, training, loss), f"{folder}/fits"
    )
    save_table(per_site.learning_curves(fits), f"{folder}/history")
    return per_site.forecast_validation(blocks, fits, window).drop("fold")


def weather_to_output_model(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: InputSource = RAW_FEEDS,
) -> DataFrame:
    """Regress each site's PV output on same-hour weather, and predict on the validation split. Saves `fits`."""
    inputs = splits.assign_folds(source.numbered_inputs(spark, tables_dir))
    inputs = same_hour.add_terms(
        features.add_solar_geometry(features.add_cyclical_time(inputs))
    )
    terms_df = materialize(
        inputs.select(*HOUR_KEY, "pos", "split", "terms", TARGET), "weather-terms"
    )
    fits = save_table(
        same_hour.fit(terms_df), f"{job_folder(spark, 'weather-models', out_dir)}/fits"
    )
    predictions = same_hour.predict(terms_df.filter("split = 'val'"), fits)
    return predictions.selectExpr(*HOUR_KEY, f"{TARGET} AS y_true", "y_pred")
