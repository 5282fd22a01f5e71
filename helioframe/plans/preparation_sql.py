"""DuckDB reference queries for the `preparation` jobs and their train/validation splits."""

from collections.abc import Sequence

from helioframe.columns import CYCLICAL, MEASURES, PHYSICAL
from helioframe.operators.model_input import FEATURES
from helioframe.plans.enrichment_sql import with_physical_features
from helioframe.plans.feeds_sql import PROCESSED_HOURS, WEATHER_CLASS
from helioframe.plans.fragments_sql import format_columns
from helioframe.plans.profile_sql import unpivot_sql
from helioframe.plans.uploads_sql import OUTPUT_SHEET_LINES, WEATHER_SHEET_LINES

NUMBERED_HOURS = f"""
SELECT *, {WEATHER_CLASS} AS weather_class, row_number() OVER (PARTITION BY site_id ORDER BY ts) - 1 AS pos,
    count(*) OVER (PARTITION BY site_id) AS n
FROM ({PROCESSED_HOURS})"""

HOLDOUT_ROWS = f"""
SELECT *, 0 AS fold, if(pos < floor(n * 0.8::DOUBLE), 'train', 'val') AS split FROM ({NUMBERED_HOURS}) WHERE n > 1"""

FOLD_ROWS = f"""
SELECT *, if(pos < n // 5 * (fold + 1), 'train', 'val') AS split
FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM ({NUMBERED_HOURS})) WHERE pos < n // 5 * (fold + 2)"""


def with_class_flags(folds_sql: str) -> str:
    return f"""
    WITH folded AS ({folds_sql}), vocabularies AS (
        SELECT site_id, fold, list_sort(list(DISTINCT weather_class)) AS classes
        FROM folded WHERE split = 'train' AND weather_class IS NOT NULL GROUP BY ALL
    )
    SELECT folded.*, [(known IS NOT DISTINCT FROM weather_class)::INT FOR known IN coalesce(classes, [])] AS class_flags
    FROM folded LEFT JOIN vocabularies USING (site_id, fold)"""


def prepared_rows(folds_sql: str, measures: Sequence[str] = MEASURES) -> str:
    zscore_template = """(({0} - avg({0}::DOUBLE) FILTER (split = 'train') OVER same_fold)
        / (stddev_pop({0}::DOUBLE) FILTER (split = 'train') OVER same_fold + 1e-8))::FLOAT AS {0}"""
    return f"""
    SELECT site_id, fold, split, ts, pos, {format_columns(zscore_template, (*measures, *CYCLICAL))}, class_flags,
        {format_columns(zscore_template, (*PHYSICAL, "kwp"))}
    FROM ({with_physical_features(with_class_flags(folds_sql), "site_id, fold, split")})
    WINDOW same_fold AS (PARTITION BY site_id, fold)"""


PREPARED_HOLDOUT = f"SELECT * EXCLUDE (fold) FROM ({prepared_rows(HOLDOUT_ROWS)})"

PREPARED_FOLDS = prepared_rows(FOLD_ROWS)

PREPARED_SHEETS = f"""
WITH weather_readings AS (SELECT *, struct_pack(file_id, line_no) AS reading_id FROM ({WEATHER_SHEET_LINES})),
    pv_readings AS (SELECT *, struct_pack(file_id, line_no) AS reading_id FROM ({OUTPUT_SHEET_LINES}))
SELECT * FROM ({prepared_rows(HOLDOUT_ROWS)})"""

FEATURE_TABLES = f"""
SELECT site_id, split, ts, if(1 IN class_flags, 'weather_' || weather_class, NULL) AS class_column,
    [{format_columns("{0}::FLOAT", (*MEASURES, *CYCLICAL))}] || class_flags::FLOAT[] || [{format_columns("{0}::FLOAT", PHYSICAL)}]
        AS features
FROM ({with_physical_features(with_class_flags(HOLDOUT_ROWS), "site_id, split")})"""

_SAVED_SCALER = (
    "[scaler FOR scaler IN scalers IF scaler.feature = '{0}'][1] AS {0}_scaler"
)
_APPLY_SAVED_SCALER = """if(isfinite({0}_scaler.centre) AND isfinite({0}_scaler.span),
    ({0} - {0}_scaler.centre) / if({0}_scaler.span = 0, 1e-8, {0}_scaler.span), {0})::FLOAT AS {0}"""

VALIDATION_ROWS = f"""
SELECT *, 'train_val' AS split_mode FROM ({HOLDOUT_ROWS}) WHERE split = 'val'
UNION ALL BY NAME SELECT *, 'cv' AS split_mode FROM ({FOLD_ROWS}) WHERE split = 'val'"""

PREPARED_FROM_SAVED_STATE = f"""
SELECT site_id, split_mode, fold, ts, pos, {format_columns(_APPLY_SAVED_SCALER, (*MEASURES, *CYCLICAL))},
    [coalesce(known = weather_class, false)::INT FOR known IN coalesce(vocabulary, [])] AS class_flags,
    {format_columns(_APPLY_SAVED_SCALER, (*PHYSICAL, "kwp"))}
FROM ({with_physical_features(VALIDATION_ROWS, "site_id, split_mode, fold")})
JOIN (SELECT *, {format_columns(_SAVED_SCALER, (*FEATURES, "kwp"))} FROM saved_preparations) USING (site_id, split_mode, fold)"""

ENGINEERED_FEATURE_RANKING = f"""
SELECT site_id, feature,
    CASE WHEN feature IN {MEASURES} THEN 'measure' WHEN feature IN {CYCLICAL} THEN 'cyclical' ELSE 'physical' END
        AS family,
    count(*) AS n_pairs, corr(x, y) AS r,
    row_number() OVER (PARTITION BY site_id ORDER BY round(abs(corr(x, y)), 9) DESC, feature)::INT AS place
FROM (SELECT site_id, kwp::DOUBLE AS y, {unpivot_sql(FEATURES, "feature", "x")}
    FROM ({with_physical_features(HOLDOUT_ROWS, "site_id, split")}) WHERE split = 'train')
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY site_id, feature HAVING max(x) - min(x) > 1e-6 AND max(y) - min(y) > 1e-6"""
