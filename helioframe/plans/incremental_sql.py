"""DuckDB reference queries for the `incremental` jobs' tables after all batches have been processed."""

from helioframe.columns import IRRADIANCE_INDICES, MEASURES
from helioframe.plans.backtests_sql import FORECAST_CELLS
from helioframe.plans.enrichment_sql import with_sky_features
from helioframe.plans.feeds_sql import (
    FILLED_HOURS,
    HOURLY_OUTPUT,
    OUTER_JOINED_HOURS,
    TIMESTAMPED_WEATHER,
)
from helioframe.plans.fragments_sql import format_columns, finite_or_null
from helioframe.plans.profile_sql import MEASURE_VALUES

MERGED_HOURS = f"SELECT * EXCLUDE (lat, lon) FROM ({OUTER_JOINED_HOURS})"

ALIGNED_HOURS = f"""
SELECT site_id, ts, wx_reading_id, pv_reading_id, {format_columns("{0}", MEASURES)}, weather_description, kwp
FROM ({FILLED_HOURS})"""

DISTINCT_READINGS = f"SELECT DISTINCT *, {finite_or_null('lat')} AS latitude FROM ({TIMESTAMPED_WEATHER}) WHERE ts IS NOT NULL"

ENRICHED_READINGS = f"""
SELECT reading_id, site_id, ts, solar_zenith::FLOAT AS solar_zenith, solar_azimuth::FLOAT AS solar_azimuth,
    {format_columns("{0}", IRRADIANCE_INDICES)}
FROM ({with_sky_features(DISTINCT_READINGS)})"""

MEASURE_STATISTICS = f"""
SELECT site_id, measure, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM ({MEASURE_VALUES}) GROUP BY ALL"""

LATEST_HISTORY = f"""
SELECT site_id, count(*)::INT AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, list(kwp ORDER BY ts) AS y_hist,
    count(*) = 72 AS is_ready
FROM (SELECT * FROM ({HOURLY_OUTPUT}) QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY ts DESC) <= 72)
GROUP BY site_id"""

DAILY_FORECAST_ERRORS = f"""
SELECT site_id, model_name, ts::DATE AS local_date, count(*) AS n_cells, avg(abs(pred_error)) AS mae,
    sqrt(avg(pred_error * pred_error)) AS rmse
FROM ({FORECAST_CELLS}) GROUP BY ALL"""
