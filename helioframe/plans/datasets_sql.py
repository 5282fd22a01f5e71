"""DuckDB SQL reference queries for the jobs in `datasets`."""

from helioframe.columns import CYCLICAL, MEASURES, MEASURES_AND_TARGET, PHYSICAL
from helioframe.plans.feeds_sql import ALIGNMENT_REPORT
from helioframe.plans.fragments_sql import format_columns
from helioframe.plans.preparation_sql import (
    FOLD_ROWS,
    HOLDOUT_ROWS,
    PREPARED_FOLDS,
    PREPARED_HOLDOUT,
    with_class_flags,
)
from helioframe.plans.profile_sql import unpivot_sql

HOLDOUT_SPLIT = f"SELECT site_id, ts, pos, split, kwp FROM ({HOLDOUT_ROWS})"

EXPANDING_CV_SPLIT = f"SELECT site_id, fold, ts, pos, split, kwp FROM ({FOLD_ROWS})"

VALIDATION_WITH_CONTEXT = f"""
WITH kept AS (
    SELECT * FROM ({HOLDOUT_SPLIT})
    QUALIFY split = 'val' OR row_number() OVER (PARTITION BY site_id, split ORDER BY ts DESC) <= 72
)
SELECT site_id, ts, row_number() OVER (PARTITION BY site_id ORDER BY ts) - 1 AS ctx_pos, split = 'train' AS is_context,
    ctx_pos + 96 <= count(*) OVER (PARTITION BY site_id) AS fits_window, fits_window AND ctx_pos >= 72 AS starts_window,
    kwp
FROM kept"""

SPLIT_SUMMARY = f"""
SELECT site_id, fold, split, count(*) AS n_rows, greatest(n_rows - 95, 0) AS n_windows,
    ceil(n_windows / 64)::BIGINT AS n_batches
FROM ({FOLD_ROWS}) GROUP BY site_id, fold, split"""

EXPERIMENT_SIZES = f"""
WITH valid AS (
    SELECT * FROM experiments
    WHERE history_hours > 0 AND horizon_hours > 0 AND stride > 0 AND batch_size > 0
        AND coalesce(scaling_mode, 'standard') IN ('standard', 'minmax')
        AND (split_mode = 'train_val' AND train_ratio > 0 AND val_ratio > 0 AND abs(train_ratio + val_ratio - 1) <= 1e-6
            OR split_mode = 'cv' AND n_splits >= 2 AND coalesce(val_size, 1) > 0)
), runs AS (
    SELECT *, unnest((SELECT list({{site_id: site_id, n: n_matched}}) FROM ({ALIGNMENT_REPORT})), recursive := true)
    FROM valid
), folds AS (
    SELECT *, coalesce(val_size, n // (n_splits::BIGINT + 1)) AS v,
        if(split_mode = 'cv', v * (fold + 1), floor(n * train_ratio)::BIGINT) AS n_train,
        if(split_mode = 'cv', v, n - n_train) AS n_val
    FROM (SELECT *, unnest(range(if(split_mode = 'cv', least(n_splits, n), 1))) AS fold FROM runs)
), sides AS (
    SELECT *, unnest(['train', 'val']) AS split, unnest([n_train, n_val]) AS n_rows,
        unnest([0, history_hours]) AS first_start, unnest([0, least(history_hours, n_train)]) AS n_context
    FROM folds WHERE n_train > 0 AND n_val > 0 AND n_train + n_val <= n
)
SELECT experiment_id, site_id, fold::INT AS fold, split, n_rows,
    len([s FOR s IN range(0, n_context + n_rows - history_hours - horizon_hours + 1, stride) IF s >= first_start])
        AS n_windows,
    ceil(n_windows / batch_size)::BIGINT AS n_batches
FROM sides"""

CLASS_VOCABULARY = f"""
SELECT *, (row_number() OVER (PARTITION BY site_id, fold ORDER BY weather_class) - 1)::INT AS class_no,
    'weather_' || weather_class AS column_name
FROM (SELECT DISTINCT site_id, fold, weather_class FROM ({FOLD_ROWS}) WHERE split = 'train')
WHERE weather_class IS NOT NULL"""

ONE_HOT_CLASSES = f"SELECT site_id, ts, split, weather_class, class_flags FROM ({with_class_flags(HOLDOUT_ROWS)})"

FITTED_SCALERS = f"""
SELECT site_id, fold, feature, count(x) AS n_values, avg(x) AS mean_value, stddev_pop(x) + 1e-8 AS std_value,
    min(x) AS min_value, max(x) AS max_value
FROM (SELECT site_id, fold, {unpivot_sql(MEASURES_AND_TARGET, "feature", "x")} FROM ({FOLD_ROWS}) WHERE split = 'train')
GROUP BY ALL"""

_TRAINING_RANGE = (
    "min({0})::DOUBLE AS {0}_min, max({0})::DOUBLE - min({0}) AS {0}_range"
)

MINMAX_SCALED = f"""
WITH folded AS ({HOLDOUT_ROWS}), ranges AS (
    SELECT site_id, {format_columns(_TRAINING_RANGE, MEASURES_AND_TARGET)} FROM folded WHERE split = 'train' GROUP BY site_id
)
SELECT site_id, ts, split,
    {format_columns("(({0} - {0}_min) / if({0}_range = 0, 1e-8, {0}_range))::FLOAT AS {0}", MEASURES_AND_TARGET)},
    if(kwp_range = 0 AND folded.kwp IS NOT NULL, kwp_min, folded.kwp) AS kwp_restored
FROM folded JOIN ranges USING (site_id)"""

LAST_VALIDATION_FOLD = f"""
SELECT site_id, fold, split, ts, pos, {format_columns("{0}", MEASURES_AND_TARGET)}
FROM ({PREPARED_FOLDS}) WHERE fold = 3 AND split = 'val'"""

WINDOW_INDEX = f"""
SELECT site_id, fold, split, pos AS start_pos, ts AS first_ts, lead(ts, 72) OVER w AS origin_ts,
    lead(ts, 95) OVER w AS last_ts, date_sub('hour', first_ts, last_ts) - 95 AS missing_hours
FROM ({FOLD_ROWS}) WINDOW w AS (PARTITION BY site_id, fold, split ORDER BY pos) QUALIFY last_ts IS NOT NULL"""


def _samples(source_sql: str, channels_expr: str, stride: int) -> str:
    return f"""
    SELECT site_id, split, pos AS start_pos, lead(ts, 72) OVER w AS origin_ts,
        list({channels_expr}) OVER (w ROWS BETWEEN CURRENT ROW AND 71 FOLLOWING) AS x_hist,
        list({channels_expr}) OVER (w ROWS BETWEEN 72 FOLLOWING AND 95 FOLLOWING) AS x_future,
        list(kwp) OVER (w ROWS BETWEEN 72 FOLLOWING AND 95 FOLLOWING) AS y_future
    FROM ({source_sql}) WINDOW w AS (PARTITION BY site_id, split ORDER BY pos)
    QUALIFY len(y_future) = 24 AND (row_number() OVER w - 1) % {stride} = 0"""


FORECAST_WINDOWS = f"SELECT * EXCLUDE (x_future) FROM ({_samples(HOLDOUT_ROWS, '[dhi, dni, ghi, kwp]', 1)})"

EXTENDED_VALIDATION = f"""
SELECT * REPLACE ('val' AS split) FROM ({HOLDOUT_ROWS}) SEMI JOIN ({VALIDATION_WITH_CONTEXT}) USING (site_id, ts)"""

_MEASURES_AND_OUTPUT = f"[{format_columns('{0}', MEASURES_AND_TARGET)}]"

CONTEXT_WINDOWS = f"SELECT * EXCLUDE (split, x_future) FROM ({_samples(EXTENDED_VALIDATION, _MEASURES_AND_OUTPUT, 24)})"

FUTURE_COVARIATE_WINDOWS = _samples(
    HOLDOUT_ROWS, f"[{format_columns('{0}', MEASURES)}]", 24
)

_ALL_CHANNELS = f"[{format_columns('{0}', (*MEASURES, *CYCLICAL))}] || class_flags::FLOAT[] || [{format_columns('{0}', PHYSICAL)}, kwp]"

TRAINING_SAMPLES = f"""
SELECT site_id, split, start_pos, len(x_hist[1])::INT AS n_channels, x_hist, y_future
FROM ({_samples(PREPARED_HOLDOUT, _ALL_CHANNELS, 24)})"""
