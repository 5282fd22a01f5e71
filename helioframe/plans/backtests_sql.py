"""DuckDB reference queries for the jobs in `backtests`."""

from helioframe.plans.feeds_sql import HOURLY_OUTPUT, HOURLY_WEATHER, WEATHER_CLASS
from helioframe.plans.fragments_sql import mase
from helioframe.plans.preparation_sql import FOLD_ROWS

_MAE = "avg(abs(pred_error))"
_MSE = "avg(pred_error * pred_error)"

FORECAST_CELLS = f"""
WITH steps AS (
    SELECT forecast_id, site_id, model_name, fold, first_hour, unnest(y_pred)::DOUBLE AS predicted,
        unnest(range(len(y_pred))) AS ahead
    FROM forecasts
)
SELECT forecast_id, (ahead + 1)::INT AS step, s.site_id, model_name, fold, ts, predicted AS y_pred, kwp AS y_true,
    predicted - kwp AS pred_error
FROM steps s JOIN ({HOURLY_OUTPUT}) o ON o.site_id = s.site_id AND ts = first_hour + to_hours(ahead)
WHERE isfinite(predicted) AND kwp IS NOT NULL"""

ERROR_METRICS = f"""
SELECT site_id, model_name, fold, count(DISTINCT forecast_id) AS n_forecasts, count(*) AS n_cells,
    {_MAE} AS mae, {_MSE} AS mse, sqrt({_MSE}) AS rmse
FROM ({FORECAST_CELLS}) GROUP BY ALL"""

FORECAST_MASE = f"""
WITH starts AS (
    SELECT site_id, model_name, fold, min(first_hour) AS first_hour FROM forecasts GROUP BY ALL
), changes AS (
    SELECT site_id, ts, abs(kwp - lag(kwp, 24) OVER (PARTITION BY site_id ORDER BY ts)) AS change FROM ({HOURLY_OUTPUT})
), naive AS (
    SELECT site_id, model_name, fold, coalesce(avg(change) FILTER (ts < first_hour), 0) AS naive_mae
    FROM starts JOIN changes USING (site_id) GROUP BY ALL
)
SELECT site_id, model_name, fold, mae, naive_mae, {mase("mae", "naive_mae")} AS mase
FROM ({ERROR_METRICS}) JOIN naive USING (site_id, model_name, fold)"""

BATCH_METRICS = f"""
WITH batched AS (
    SELECT c.*, (dense_rank() OVER (PARTITION BY c.site_id, c.model_name, c.fold ORDER BY first_hour, forecast_id) - 1)
        // 64 AS batch_no
    FROM ({FORECAST_CELLS}) c JOIN forecasts USING (forecast_id)
), batches AS (
    SELECT site_id, model_name, fold, batch_no, count(DISTINCT forecast_id) AS n, {_MSE} AS mse, {_MAE} AS mae
    FROM batched GROUP BY ALL
), averaged AS (
    SELECT site_id, model_name, fold, count(*) AS n_batches, sum(n * mse) / sum(n) AS loss,
        sum(n * sqrt(mse)) / sum(n) AS batch_rmse, sum(n * mae) / sum(n) AS batch_mae
    FROM batches GROUP BY ALL
)
SELECT site_id, model_name, fold, n_batches, loss, batch_rmse, {mase("batch_mae", "naive_mae")} AS batch_mase,
    rmse AS pooled_rmse
FROM averaged JOIN ({FORECAST_MASE}) USING (site_id, model_name, fold)
JOIN ({ERROR_METRICS}) USING (site_id, model_name, fold)"""

CV_SUMMARY = f"""
SELECT site_id, model_name, count(*)::INT AS n_folds, avg(e.mae) AS mean_mae, avg(mse) AS mean_mse,
    avg(rmse) AS mean_rmse, avg(mase) AS mean_mase, stddev_pop(mse) AS std_mse
FROM ({ERROR_METRICS}) e JOIN ({FORECAST_MASE}) USING (site_id, model_name, fold) GROUP BY ALL"""

ERROR_BY_STEP = f"""
SELECT model_name, step, count(DISTINCT site_id) AS n_sites, count(*) AS n_cells, avg(pred_error) AS bias,
    {_MAE} AS mae, sqrt({_MSE}) AS rmse
FROM ({FORECAST_CELLS}) GROUP BY ALL"""

ERROR_BY_CLASS = f"""
SELECT model_name, coalesce({WEATHER_CLASS}, '(none)') AS weather_class, count(*) AS n_cells, avg(pred_error) AS bias,
    {_MAE} AS mae, sqrt({_MSE}) AS rmse
FROM ({FORECAST_CELLS}) LEFT JOIN ({HOURLY_WEATHER}) USING (site_id, ts) GROUP BY ALL"""

MODEL_COMPARISON = f"""
WITH cells AS (
    SELECT * FROM ({FORECAST_CELLS})
    WHERE forecast_id IN (SELECT max(forecast_id) FROM forecasts GROUP BY site_id, model_name, first_hour)
)
SELECT site_id, a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cells,
    avg(abs(a.pred_error)) AS mae_a, avg(abs(b.pred_error)) AS mae_b,
    sqrt(avg(a.pred_error ** 2)) AS rmse_a, sqrt(avg(b.pred_error ** 2)) AS rmse_b
FROM cells a JOIN cells b USING (site_id, ts, step) WHERE a.model_name < b.model_name GROUP BY ALL"""


def naive_scale(folds_sql: str) -> str:
    return f"""
    SELECT site_id, fold, count(*) AS n_rows, count(change) AS n_pairs, coalesce(avg(change), 0) AS naive_mae
    FROM (SELECT site_id, fold, abs(kwp::DOUBLE - lag(kwp, 24) OVER (PARTITION BY site_id, fold ORDER BY pos)) AS change
        FROM ({folds_sql}) WHERE split = 'train')
    GROUP BY ALL"""


NAIVE_SCALE = naive_scale(FOLD_ROWS)

SEASONAL_NAIVE_BACKTEST = f"""
WITH spans AS (
    SELECT site_id, fold, pos,
        list(kwp::DOUBLE) OVER (PARTITION BY site_id, fold ORDER BY pos ROWS BETWEEN CURRENT ROW AND 95 FOLLOWING) AS y
    FROM ({FOLD_ROWS}) WHERE split = 'val' QUALIFY len(y) = 96
), errors AS (
    SELECT site_id, fold, count(DISTINCT pos) AS n_windows, count(pred_error) AS n_cells, {_MAE} AS mae, {_MSE} AS mse
    FROM (SELECT site_id, fold, pos, unnest(y[49:72]) - unnest(y[73:96]) AS pred_error FROM spans) GROUP BY ALL
)
SELECT errors.*, sqrt(mse) AS rmse, {mase("mae", "naive_mae")} AS mase
FROM errors JOIN ({NAIVE_SCALE}) USING (site_id, fold) WHERE n_cells > 0"""
