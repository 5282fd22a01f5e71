"""Backtests that evaluate external model forecasts and the seasonal naive baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.columns import HOUR_KEY, TARGET
from helioframe.functions.metrics import mase
from helioframe.operators import cleaning, naive, scoring, splits
from helioframe.operators.scoring import RUN_KEY
from helioframe.plans.feeds import aligned_hours, hourly_output
from helioframe.settings import CROSS_VALIDATION, SplitSettings
from helioframe.sources.tables import FORECASTS, read_feeds


def _read_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return FORECASTS.read(spark, tables_dir), hourly_output(spark, tables_dir)


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.join_actuals(*_read_inputs(spark, tables_dir))


def _naive_folds(
    spark: SparkSession, tables_dir: str, split: SplitSettings
) -> DataFrame:
    indexed = splits.add_hour_index(
        aligned_hours(spark, tables_dir).select(*HOUR_KEY, TARGET)
    )
    return splits.assign_folds(naive.add_naive_error(indexed), split)


def forecast_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each finite prediction from an external model to the actual output for that hour."""
    return _cells(spark, tables_dir).selectExpr(
        "forecast_id", "step", *RUN_KEY, "ts", "y_pred", "y_true", "pred_error"
    )


def error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute MAE, MSE and RMSE per site, model and fold."""
    n_forecasts = F.count_distinct("forecast_id").alias("n_forecasts")
    return scoring.pooled_errors(_cells(spark, tables_dir), RUN_KEY, n_forecasts).drop(
        "bias"
    )


def forecast_mase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean absolute scaled error (MASE) per site, model and fold, which is comparable across plant sizes."""
    return scoring.run_errors(*_read_inputs(spark, tables_dir)).select(
        *RUN_KEY, "mae", "naive_mae", "mase"
    )


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute validation metrics averaged over batches of 64, as a training loop logs them, plus the pooled RMSE."""
    forecasts, actuals = _read_inputs(spark, tables_dir)
    batch_errors = scoring.batched_errors(scoring.join_actuals(forecasts, actuals))
    return batch_errors.join(
        scoring.naive_mae_before_run(forecasts, actuals), list(RUN_KEY)
    ).select(
        *RUN_KEY,
        "n_batches",
        "loss",
        "batch_rmse",
        mase("batch_mae").alias("batch_mase"),
        "pooled_rmse"
    )


def cv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean error metrics and the standard deviation of MSE across folds, per site and external model."""
    return scoring.summarize_folds(scoring.run_errors(*_read_inputs(spark, tables_dir)))


def error_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error metrics per external model and horizon step, across all sites."""
    n_sites = F.count_distinct("site_id").alias("n_sites")
    return scoring.pooled_errors(
        _cells(spark, tables_dir), ["model_name", "step"], n_sites
    ).drop("mse")


def error_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error metrics per external model and weather class, across all sites."""
    weather, actuals = cleaning.deduplicate_feeds(*read_feeds(spark, tables_dir))
    predictions = scoring.join_actuals_and_weather(
        FORECASTS.read(spark, tables_dir), actuals, weather
    )
    return scoring.pooled_errors(predictions, ["model_name", "weather_class"]).drop(
        "mse"
    )


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare external models pairwise at each site, using only the hours and steps that both predicted."""
    return scoring.compare_models_pairwise(*_read_inputs(spark, tables_dir))


def naive_scale(
    spark: SparkSession, tables_dir: str, split: SplitSettings = CROSS_VALIDATION
) -> DataFrame:
    """Compute the MASE denominator per site and fold: the in-sample MAE of the daily seasonal naive forecast."""
    return naive.in_sample_error(_naive_folds(spark, tables_dir, split))


def seasonal_naive_backtest(
    spark: SparkSession, tables_dir: str, split: SplitSettings = CROSS_VALIDATION
) -> DataFrame:
    """Evaluate the daily seasonal naive forecast on each fold's validation windows."""
    return naive.backtest(_naive_folds(spark, tables_dir, split))
