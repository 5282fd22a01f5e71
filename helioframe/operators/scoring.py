"""Score issued forecasts against actual output.

A cell is one finite prediction matched to the actual for its hour. Overlapping and reissued
forecasts each contribute their own cells. A run is the set of forecasts for one site, model and fold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.columns import HOUR_KEY, TARGET
from helioframe.functions.metrics import Loss, error_aggregates, mase, squared_loss
from helioframe.functions.numeric import finite_or_null
from helioframe.operators import encoding, naive, segments, skew, splits
from helioframe.settings import BATCH_SIZE, SEASON_ROWS, require_positive

RUN_KEY = ("site_id", "model_name", "fold")
DAY_KEY = ("site_id", "local_date")
UNKNOWN_CLASS = "(none)"


def group_actuals_by_day(actuals: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Collect `hour_of_day`, `y_true` and the `carry` columns into a `measured` array per site and `local_date`."""
    fields = ", ".join(["hour(ts) AS hour_of_day", f"{TARGET} AS y_true", *carry])
    with_date = actuals.selectExpr(
        "*", "year(ts) AS year", "date(ts) AS local_date"
    ).repartition("site_id", "year")
    return (
        with_date.groupBy("year", *DAY_KEY)
        .agg(F.expr(f"collect_list(struct({fields})) AS measured"))
        .drop("year")
    )


def join_daily_actuals(
    forecasts: DataFrame,
    daily_actuals: DataFrame,
    pred_cols: Sequence[str] = ("y_pred",),
) -> DataFrame:
    """Join `forecasts` to `group_actuals_by_day` rows, giving `step`, `ts`, `y_pred`, `y_true` and `pred_error`.

    Forecasts are split at midnight and joined by day, so they are exploded into cells only after the shuffle, and
    adaptive query execution can split skewed days. A cell requires a finite value in each of the `pred_cols` arrays.
    """
    is_hour_aligned = "minute(first_hour) = 0 AND extract(SECOND FROM first_hour) = 0"
    daily_slices = (
        forecasts.filter(f"{is_hour_aligned} AND size(y_pred) > 0")
        .selectExpr(
            "*",
            "explode(sequence(0, int((hour(first_hour) + size(y_pred) - 1) div 24))) AS day",
        )
        .selectExpr(
            "*",
            "date(first_hour) + day AS local_date",
            "if(day = 0, hour(first_hour), 0) AS opening_hour",
            "greatest(24 * day - hour(first_hour), 0) AS earlier_steps",
        )
        .withColumns(
            {
                name: F.expr(f"slice({name}, earlier_steps + 1, 24 - opening_hour)")
                for name in pred_cols
            }
        )
    )
    return (
        daily_slices.join(daily_actuals.hint("merge"), list(DAY_KEY))
        .selectExpr("* EXCEPT (measured)", "inline_outer(measured)")
        .withColumns(
            {
                name: finite_or_null(f"double(get({name}, hour_of_day - opening_hour))")
                for name in pred_cols
            }
        )
        .dropna(subset=[*pred_cols, "y_true"])
        .selectExpr(
            "* EXCEPT (day, opening_hour, earlier_steps, hour_of_day)",
            "earlier_steps + hour_of_day - opening_hour + 1 AS step",
            "first_hour + INTERVAL 1 HOUR * (step - 1) AS ts",
            "y_pred - y_true AS pred_error",
        )
    )


def join_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join `forecasts` to hourly `actuals`, returning one row per cell."""
    return join_daily_actuals(forecasts, group_actuals_by_day(actuals))


def join_actuals_and_weather(
    forecasts: DataFrame, actuals: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Join `forecasts` to hourly `actuals` and each hour's `weather_class`, using `(none)` where it is unknown."""
    classes = encoding.add_weather_class(hourly_weather).select(
        *HOUR_KEY, "weather_class"
    )
    hourly_df = actuals.join(classes.hint("merge"), list(HOUR_KEY), "left").fillna(
        {"weather_class": UNKNOWN_CLASS}
    )
    return join_daily_actuals(
        forecasts, group_actuals_by_day(hourly_df, carry=["weather_class"])
    )


def pooled_errors(
    cells: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `cells` by `keys` into any `extra_aggs`, followed by `n_cells`, `bias`, `mae`, `mse` and `rmse`."""
    return cells.groupBy(*keys).agg(
        *extra_aggs,
        F.count("*").alias("n_cells"),
        F.avg("pred_error").alias("bias"),
        *error_aggregates("pred_error"),
    )


def naive_mae_before_run(
    forecasts: DataFrame, actuals: DataFrame, season: int = SEASON_ROWS
) -> DataFrame:
    """Compute `naive_mae` per run: the naive forecast's MAE over the site's history before the run's first hour.

    A marker row for each run's first hour is unioned into the site's series to pick up the running mean, so the
    series is scanned once regardless of the number of runs.
    """
    run_starts = forecasts.groupBy(*RUN_KEY).agg(
        F.min("first_hour").alias("ts"), F.lit(False).alias("is_hour")
    )
    errors = naive.add_naive_error(
        splits.add_hour_index(actuals.select(*HOUR_KEY, TARGET)), season
    )
    combined = errors.selectExpr(
        *HOUR_KEY, "naive_error", "true AS is_hour"
    ).unionByName(run_starts, allowMissingColumns=True)
    running_aggs = {
        "total": ("sum", "naive_error"),
        "n_pairs": ("sum", "int(naive_error IS NOT NULL)"),
    }
    return (
        segments.add_running_aggregates(combined, running_aggs, order=["ts", "is_hour"])
        .filter("NOT is_hour")
        .selectExpr(*RUN_KEY, "coalesce(try_divide(total, n_pairs), 0D) AS naive_mae")
    )


def run_errors(
    forecasts: DataFrame, actuals: DataFrame, season: int = SEASON_ROWS
) -> DataFrame:
    """Compute pooled error metrics, `naive_mae` and `mase` for each run with at least one cell."""
    actuals = segments.shared(actuals.select(*HOUR_KEY, TARGET))
    errors = pooled_errors(join_actuals(forecasts, actuals), RUN_KEY)
    return errors.join(
        naive_mae_before_run(forecasts, actuals, season), list(RUN_KEY)
    ).withColumn("mase", mase())


def summarize_folds(run_metrics: DataFrame) -> DataFrame:
    """Aggregate `run_errors` across folds per site and model: unweighted means and the standard deviation of `mse`."""
    means = [
        F.avg(name).alias(f"mean_{name}") for name in ("mae", "mse", "rmse", "mase")
    ]
    return run_metrics.groupBy("site_id", "model_name").agg(
        F.expr("int(count(1)) AS n_folds"), *means, F.stddev_pop("mse").alias("std_mse")
    )


def batched_errors(
    cells: DataFrame, batch_size: int = BATCH_SIZE, loss_fn: Loss = squared_loss
) -> DataFrame:
    """Compute batch-averaged metrics per run, as a training loop would log them, along with `pooled_rmse`.

    Forecasts are batched in time order. `loss`, `batch_rmse` and `batch_mae` are computed per batch
    and then averaged, weighted by the number of forecasts in each batch.
    """
    require_positive(batch_size=batch_size)
    order_cols = ["first_hour", "forecast_id"]
    per_forecast = cells.groupBy(*RUN_KEY, *order_cols).agg(
        F.count("*").alias("n_cells"),
        F.sum(loss_fn(F.col("y_pred"), F.col("y_true"))).alias("lost"),
        F.expr("sum(pred_error * pred_error) AS squared"),
        F.expr("sum(abs(pred_error)) AS absolute"),
    )
    ranked = skew.add_row_index(per_forecast, RUN_KEY, order_cols)
    batches = ranked.groupBy(*RUN_KEY, F.expr(f"pos div {batch_size}")).agg(
        F.count("*").alias("weight"),
        *(
            F.sum(name).alias(name)
            for name in ("n_cells", "lost", "squared", "absolute")
        ),
    )
    return batches.groupBy(*RUN_KEY).agg(
        F.count("*").alias("n_batches"),
        F.expr("sum(weight * lost / n_cells) / sum(weight) AS loss"),
        F.expr("sum(weight * sqrt(squared / n_cells)) / sum(weight) AS batch_rmse"),
        F.expr("sum(weight * absolute / n_cells) / sum(weight) AS batch_mae"),
        F.expr("sqrt(sum(squared) / sum(n_cells)) AS pooled_rmse"),
    )


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast (highest `forecast_id`) for each site, model and first hour."""
    newest_first = Window.partitionBy("site_id", "model_name", "first_hour").orderBy(
        F.desc("forecast_id")
    )
    return (
        forecasts.withColumn("issue", F.row_number().over(newest_first))
        .filter("issue = 1")
        .drop("issue")
    )


def compare_models_pairwise(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute error metrics per site and model pair, over the cells common to both models' latest forecasts.

    `get_latest_forecasts` deduplicates before the self-join, so each site and first hour has one row per model.
    """
    latest = get_latest_forecasts(forecasts).select(
        "site_id", "first_hour", "model_name", "y_pred"
    )
    model_b_df = latest.withColumnsRenamed(
        {"model_name": "model_b", "y_pred": "rival_pred"}
    )
    pairs = latest.withColumnRenamed("model_name", "model_a").join(
        model_b_df, ["site_id", "first_hour"]
    )
    return (
        join_daily_actuals(
            pairs.filter("model_a < model_b"),
            group_actuals_by_day(actuals),
            ["y_pred", "rival_pred"],
        )
        .withColumn("rival_error", F.expr("rival_pred - y_true"))
        .groupBy("site_id", "model_a", "model_b")
        .agg(
            F.count("*").alias("n_cells"),
            *error_aggregates("pred_error", "_a"),
            *error_aggregates("rival_error", "_b"),
        )
        .select(
            "site_id",
            "model_a",
            "model_b",
            "n_cells",
            "mae_a",
            "mae_b",
            "rmse_a",
            "rmse_b",
        )
    )
