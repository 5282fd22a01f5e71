"""DuckDB SQL reference queries for the jobs in `evaluation`."""

from helioframe.columns import MEASURES_AND_TARGET
from helioframe.models.stored import METRICS
from helioframe.plans.backtests_sql import naive_scale
from helioframe.plans.fragments_sql import format_columns, finite_or_null, mase
from helioframe.plans.preparation_sql import FOLD_ROWS, HOLDOUT_ROWS, NUMBERED_HOURS
from helioframe.plans.profile_sql import unpivot_sql

USABLE_SCALERS = """
SELECT model_id, feature AS channel, mean_value AS centre, std_value AS span FROM saved_scalers
WHERE scaling_mode = 'standard' AND isfinite(mean_value) AND isfinite(std_value)
UNION ALL
SELECT model_id, feature, min_value, max_value - min_value FROM saved_scalers
WHERE scaling_mode = 'minmax' AND isfinite(min_value) AND isfinite(max_value)"""

COMPLETE_MODELS = f"""
SELECT model_id, site_id, split_mode, if(split_mode = 'train_val', 0, fold) AS fold, centre, span
FROM saved_models JOIN ({USABLE_SCALERS}) USING (model_id)
WHERE channel = 'kwp' AND model_id IN (SELECT model_id FROM model_weights)"""

SCALED_CHANNELS = f"""
SELECT model_id, site_id, split_mode, ts, pos, channel,
    if(centre IS NULL, x, (x - centre) / if(span = 0, 1e-8, span)) AS scaled
FROM (SELECT site_id, ts, pos, {unpivot_sql(MEASURES_AND_TARGET, "channel", "x")} FROM ({NUMBERED_HOURS}))
JOIN saved_models USING (site_id) LEFT JOIN ({USABLE_SCALERS}) USING (model_id, channel)"""

HOURS_WITH_SAVED_SCALING = f"""
SELECT model_id, site_id, ts, {format_columns("max(scaled) FILTER (channel = '{0}')::FLOAT AS {0}", MEASURES_AND_TARGET)}
FROM ({SCALED_CHANNELS}) WHERE split_mode = 'train_val' GROUP BY ALL"""

MODEL_RECORDS = f"""
SELECT model_id, site_id, split_mode, fold, coalesce(scalers, []) AS scalers, coalesce(weights, []) AS weights,
    model_id IN (SELECT model_id FROM ({COMPLETE_MODELS})) AS is_complete
FROM saved_models
LEFT JOIN (
    SELECT model_id,
        list(struct_pack(feature, scaling_mode, mean_value, std_value, min_value, max_value) ORDER BY feature)
            AS scalers
    FROM saved_scalers GROUP BY model_id) USING (model_id)
LEFT JOIN (
    SELECT model_id, list(struct_pack(step, channel, hist_row, weight) ORDER BY step, channel, hist_row) AS weights
    FROM model_weights GROUP BY model_id) USING (model_id)"""

BEST_EPOCH = f"""
WITH epochs AS (
    SELECT DISTINCT model_id, epoch_no,
        {format_columns(finite_or_null("{0}") + " AS {0}", ("train_loss", "val_loss", "val_rmse", "val_mase"))}
    FROM epoch_log
), judged AS (
    SELECT epochs.*, if(coalesce(keep_best, true), val_loss, NULL) AS merit
    FROM epochs LEFT JOIN saved_models USING (model_id)
)
SELECT model_id, count(*) OVER (PARTITION BY model_id)::INT AS n_epochs, epoch_no,
    if(merit IS NULL, 'last', 'best') AS reason, train_loss, val_loss, val_rmse, val_mase
FROM judged
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY merit NULLS LAST, if(merit IS NULL, -1, 1) * epoch_no) = 1"""


def _predictions(starts_sql: str) -> str:
    """Build SQL that predicts 24 steps per row of `starts_sql` (a complete model and its history's `start_pos`)."""
    return f"""
    WITH starts AS ({starts_sql}), terms AS (
        SELECT model_id, start_pos, step, channel, weight, start_pos + hist_row AS pos
        FROM starts JOIN model_weights USING (model_id)
        WHERE isfinite(weight) AND (channel = 'bias' OR hist_row BETWEEN 0 AND 71)
    ), sums AS (
        SELECT model_id, start_pos, step, sum(weight * if(channel = 'bias', 1, scaled)) AS total
        FROM terms LEFT JOIN ({SCALED_CHANNELS}) USING (model_id, channel, pos) GROUP BY ALL
    )
    SELECT *, coalesce(total, 0) AS pred_scaled, pred_scaled * span + centre AS y_pred
    FROM (SELECT *, unnest(range(1, 25))::INT AS step FROM starts) LEFT JOIN sums USING (model_id, start_pos, step)"""


VALIDATION_STARTS = f"""
SELECT m.*, pos AS start_pos
FROM (SELECT site_id, 'train_val' AS split_mode, fold, pos FROM ({HOLDOUT_ROWS}) WHERE split = 'val'
    UNION ALL SELECT site_id, 'cv', fold, pos FROM ({FOLD_ROWS}) WHERE split = 'val')
JOIN ({COMPLETE_MODELS}) m USING (site_id, split_mode, fold)
QUALIFY pos + 95 <= max(pos) OVER (PARTITION BY model_id)"""

LATEST_STARTS = f"""
SELECT m.*, pos - 71 AS start_pos, ts AS last_ts
FROM ({NUMBERED_HOURS}) JOIN ({COMPLETE_MODELS}) m USING (site_id)
WHERE split_mode = 'train_val' AND n >= 72 AND pos = n - 1"""

SAVED_MODEL_PREDICTIONS = f"""
SELECT model_id, p.site_id, start_pos, step, ts, pred_scaled, y_pred, kwp::DOUBLE AS y_true
FROM ({_predictions(VALIDATION_STARTS)}) p
JOIN ({NUMBERED_HOURS}) h ON h.site_id = p.site_id AND h.pos = start_pos + 71 + step"""

NEXT_DAY_FORECAST = f"""
SELECT model_id, site_id, step, last_ts + to_hours(step) AS ts, y_pred FROM ({_predictions(LATEST_STARTS)})"""


def _scores(split_mode: str, folds_sql: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS n_cells,
        avg((pred_scaled - (y_true - centre) / if(span = 0, 1e-8, span)) ** 2) AS mse_scaled,
        sqrt(mse_scaled) AS rmse_scaled, avg(abs(y_pred - y_true)) AS mae, avg((y_pred - y_true) ** 2) AS mse,
        sqrt(mse) AS rmse, {mase("mae", "naive_mae")} AS mase
    FROM ({SAVED_MODEL_PREDICTIONS}) JOIN ({COMPLETE_MODELS}) USING (model_id, site_id)
    JOIN ({naive_scale(folds_sql)}) USING (site_id, fold)
    WHERE split_mode = '{split_mode}' AND y_true IS NOT NULL GROUP BY {keys}, naive_mae"""


HOLDOUT_SCORES = _scores("train_val", HOLDOUT_ROWS, "model_id, site_id")

FOLD_SCORES = f"""
SELECT site_id, coalesce(fold, -1) AS fold, count(*)::INT AS n_folds, {format_columns("avg({0}) AS {0}", METRICS)}
FROM ({_scores("cv", FOLD_ROWS, "site_id, fold")}) GROUP BY GROUPING SETS ((site_id, fold), (site_id))"""
