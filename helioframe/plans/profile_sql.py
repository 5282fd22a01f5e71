"""DuckDB reference queries for the exact (non-approximate) `profile` jobs."""

from collections.abc import Sequence

from helioframe.columns import COORDINATES, MEASURES, MEASURES_AND_TARGET
from helioframe.plans.feeds_sql import (
    HOURLY_WEATHER,
    MATCHED_HOURS,
    TIMESTAMPED_OUTPUT,
    TIMESTAMPED_WEATHER,
)
from helioframe.plans.fragments_sql import format_columns, finite_or_null

_WEATHER_DATA = ("dt_iso", *COORDINATES, *MEASURES, "weather_description")
_QUARTILES = "quantile_cont(kwp, 0.25) AS q25, quantile_cont(kwp, 0.5) AS q50, quantile_cont(kwp, 0.75) AS q75"


def unpivot_sql(columns: Sequence[str], name_col: str, value_col: str) -> str:
    """Build SELECT expressions that unpivot `columns` into name/value rows, casting the values to DOUBLE."""
    return f"unnest({list(columns)}) AS {name_col}, unnest([{format_columns('{0}::DOUBLE', columns)}]) AS {value_col}"


PREVIEW_ROWS = f"""
SELECT site_id, feed, row_number() OVER (PARTITION BY site_id, feed ORDER BY reading_id)::INT AS row_no, reading_id,
    {format_columns("{0}", _WEATHER_DATA)}, date_time, kwp
FROM (SELECT 'wx' AS feed, * FROM weather_readings UNION ALL BY NAME SELECT 'pv' AS feed, * FROM pv_readings)
QUALIFY row_no <= 5"""

NULL_COUNTS = f"""
WITH cells AS (
    SELECT site_id, 'wx' AS feed, unnest({list(_WEATHER_DATA)}) AS column_name,
        unnest([dt_iso IS NULL, {format_columns("isnan({0}::DOUBLE) IS NOT FALSE", (*COORDINATES, *MEASURES))},
            weather_description IS NULL]) AS missing
    FROM weather_readings
    UNION ALL
    SELECT site_id, 'pv', unnest(['date_time', 'kwp']), unnest([date_time IS NULL, isnan(kwp) IS NOT FALSE])
    FROM pv_readings
)
SELECT site_id, feed, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing FROM cells GROUP BY ALL"""

MEASURE_VALUES = f"""
SELECT site_id, measure, {finite_or_null("x")} AS x
FROM (SELECT site_id, {unpivot_sql(MEASURES, "measure", "x")} FROM weather_readings)"""

NUMERIC_STATS = f"""
SELECT site_id, measure, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    mean_value - std_value AS band_low, mean_value + std_value AS band_high
FROM ({MEASURE_VALUES}) GROUP BY site_id, measure"""

MEASURE_HISTOGRAMS = f"""
WITH counts AS (
    SELECT site_id, measure, x, count(*) AS n FROM ({MEASURE_VALUES}) WHERE x IS NOT NULL GROUP BY ALL
), ranges AS (
    SELECT site_id, measure, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM counts GROUP BY ALL
), bins AS (
    SELECT site_id, measure, bin_no::INT AS bin_no, lo + bin_no * ((hi - lo) / 30) AS bin_low,
        if(bin_no = 29, hi, lo + (bin_no + 1) * ((hi - lo) / 30)) AS bin_high
    FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges)
)
SELECT site_id, measure, bin_no, bin_low, bin_high,
    sum(if(x >= bin_low AND (x < bin_high OR bin_no = 29), n, 0))::BIGINT AS n_values
FROM bins JOIN counts USING (site_id, measure) GROUP BY ALL"""

CLASS_FREQUENCIES = """
SELECT site_id, weather_description, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER site AS pct,
    row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, weather_description)::INT AS place
FROM weather_readings WHERE weather_description IS NOT NULL GROUP BY site_id, weather_description
WINDOW site AS (PARTITION BY site_id)
QUALIFY count(*) OVER site <= 30"""

OUTPUT_BY_CLASS = f"""
WITH pairs AS (
    SELECT site_id, weather_description, kwp FROM ({TIMESTAMPED_WEATHER}) JOIN ({TIMESTAMPED_OUTPUT}) USING (site_id, ts)
    WHERE weather_description IS NOT NULL AND isfinite(kwp)
), boxes AS (
    SELECT site_id, weather_description, count(*) AS n_pairs, {_QUARTILES} FROM pairs GROUP BY ALL
), fenced AS (
    SELECT *, kwp BETWEEN q25 - 1.5 * (q75 - q25) - 1e-9 AND q75 + 1.5 * (q75 - q25) + 1e-9 AS inside
    FROM pairs JOIN boxes USING (site_id, weather_description)
)
SELECT site_id, weather_description, n_pairs, q25, q50, q75, least(q25, min(kwp) FILTER (inside)) AS whisker_low,
    greatest(q75, max(kwp) FILTER (inside)) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY site_id, weather_description, n_pairs, q25, q50, q75"""


def _correlation_sql(hourly_sql: str, columns: Sequence[str], group_key: str) -> str:
    return f"""
    WITH cells AS (
        SELECT site_id, ts, {unpivot_sql(columns, "name", "x")} FROM ({hourly_sql})
    ), pairs AS (
        SELECT site_id, ts, a.name AS var_a, b.name AS var_b,
            if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
        FROM cells a JOIN cells b USING (site_id, ts)
    )
    SELECT {group_key}, var_a, var_b, count(x) AS n_pairs, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
    FROM pairs GROUP BY ALL"""


CORRELATION_MATRIX = _correlation_sql(MATCHED_HOURS, MEASURES_AND_TARGET, "site_id")

FLEET_CORRELATIONS = _correlation_sql(HOURLY_WEATHER, MEASURES, "year(ts)::INT AS year")

FEATURE_RANKING = f"""
WITH classed AS (
    SELECT site_id, weather_description, kwp, avg(kwp) OVER (PARTITION BY site_id) AS overall,
        avg(kwp) OVER (PARTITION BY site_id, weather_description) AS class_mean
    FROM ({MATCHED_HOURS}) WHERE kwp IS NOT NULL AND weather_description IS NOT NULL
), scores AS (
    SELECT site_id, var_a AS feature, 'numeric' AS kind, r AS score FROM ({CORRELATION_MATRIX})
    WHERE var_b = 'kwp' AND var_a != 'kwp' AND r IS NOT NULL
    UNION ALL
    SELECT site_id, 'weather_description', 'categorical',
        sqrt(sum((class_mean - overall) ** 2) / sum((kwp - overall) ** 2))
    FROM classed GROUP BY site_id HAVING count(DISTINCT weather_description) > 1 AND min(kwp) < max(kwp)
)
SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY round(abs(score), 9) DESC, feature)::INT AS place
FROM scores QUALIFY place <= 15"""

DAILY_PROFILE = f"""
SELECT site_id, hour(date_time)::INT AS hour_of_day, count(*) AS n_values, {_QUARTILES}
FROM pv_readings WHERE date_time IS NOT NULL AND isfinite(kwp) GROUP BY ALL"""

PROFILE_REPORT = f"""
SELECT * FROM (
    SELECT site_id, 'missing' AS section, feed || '.' || column_name AS item, 'n_missing' AS metric,
        n_missing::DOUBLE AS amount FROM ({NULL_COUNTS})
    UNION ALL SELECT site_id, 'stats', measure, {unpivot_sql(["mean_value", "std_value"], "metric", "amount")}
        FROM ({NUMERIC_STATS})
    UNION ALL SELECT site_id, 'correlation', var_a, 'r', r FROM ({CORRELATION_MATRIX})
        WHERE var_b = 'kwp' AND var_a != 'kwp'
    UNION ALL SELECT site_id, 'classes', weather_description, 'pct', pct FROM ({CLASS_FREQUENCIES})
    UNION ALL SELECT site_id, 'box', weather_description, 'q50', q50 FROM ({OUTPUT_BY_CLASS})
    UNION ALL SELECT site_id, 'daily', printf('%02d', hour_of_day), 'q50', q50 FROM ({DAILY_PROFILE})
) WHERE amount IS NOT NULL"""
