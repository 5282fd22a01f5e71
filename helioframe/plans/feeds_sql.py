"""DuckDB SQL reference queries for the jobs in `feeds`."""

from helioframe.columns import COORDINATES, MEASURES
from helioframe.plans.fragments_sql import (
    format_columns,
    finite_or_null,
    local_time,
    nearest_hour,
)

# The twelve rare weather classes are deliberately duplicated here to catch mistakes in the library's list.
WEATHER_CLASS = """CASE WHEN weather_description IN (
    'drizzle', 'fog', 'haze', 'heavy intensity rain', 'light intensity drizzle', 'light intensity shower rain',
    'mist', 'proximity squalls', 'shower rain', 'smoke', 'thunderstorm', 'thunderstorm with rain'
) THEN 'other' ELSE weather_description END"""

TIMESTAMPED_WEATHER = f"""
SELECT *, {nearest_hour("local_time")} AS ts
FROM (SELECT *, {local_time("dt_iso")} AS local_time FROM weather_readings)"""

TIMESTAMPED_OUTPUT = f"SELECT *, {nearest_hour('date_time')} AS ts FROM pv_readings"

TIMESTAMPED_FEEDS = f"""
SELECT site_id, 'wx' AS feed, reading_id, ts FROM ({TIMESTAMPED_WEATHER})
UNION ALL SELECT site_id, 'pv', reading_id, ts FROM ({TIMESTAMPED_OUTPUT})"""

NORMALIZED_WEATHER_TIMES = f"SELECT reading_id, site_id, local_time, ts FROM ({TIMESTAMPED_WEATHER}) WHERE ts IS NOT NULL"

HOURLY_WEATHER = f"""
SELECT site_id, ts, reading_id, {format_columns(finite_or_null("{0}") + " AS {0}", (*COORDINATES, *MEASURES))}, weather_description
FROM ({TIMESTAMPED_WEATHER}) WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY reading_id) = 1"""

HOURLY_OUTPUT = f"""
SELECT site_id, ts, reading_id, {finite_or_null("kwp")} AS kwp
FROM ({TIMESTAMPED_OUTPUT}) WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY reading_id) = 1"""

LABEL_SERIES = """
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY date_time, reading_id) - 1 AS pos,
    reading_id, date_time, kwp
FROM pv_readings WHERE date_time IS NOT NULL AND isfinite(kwp)"""

BUCKETED_CLASSES = f"SELECT reading_id, site_id, {WEATHER_CLASS} AS weather_class FROM weather_readings"

SITE_COORDS = f"""
SELECT site_id, reading_id, {finite_or_null("lat")} AS lat, {finite_or_null("lon")} AS lon FROM weather_readings
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY reading_id) = 1"""

OUTER_JOINED_HOURS = f"""
SELECT site_id, ts, w.reading_id AS wx_reading_id, lat, lon, {format_columns("{0}", MEASURES)}, weather_description,
    o.reading_id AS pv_reading_id, kwp
FROM ({HOURLY_WEATHER}) w FULL JOIN ({HOURLY_OUTPUT}) o USING (site_id, ts)"""

MATCHED_HOURS = f"SELECT * FROM ({OUTER_JOINED_HOURS}) WHERE wx_reading_id IS NOT NULL AND pv_reading_id IS NOT NULL"

ALIGNMENT_REPORT = f"""
SELECT site_id, count(*) FILTER (wx_reading_id IS NOT NULL AND pv_reading_id IS NOT NULL) AS n_matched,
    count(*) FILTER (pv_reading_id IS NULL) AS n_weather_only, count(*) FILTER (wx_reading_id IS NULL) AS n_output_only
FROM ({OUTER_JOINED_HOURS}) GROUP BY site_id"""

UNMATCHED_HOURS = f"""
WITH lost AS (
    SELECT site_id, ts, if(pv_reading_id IS NULL, 'weather_only', 'output_only') AS side
    FROM ({OUTER_JOINED_HOURS}) WHERE wx_reading_id IS NULL OR pv_reading_id IS NULL
), marked AS (
    SELECT *, lag(ts) OVER (PARTITION BY site_id, side ORDER BY ts) IS DISTINCT FROM ts - INTERVAL 1 HOUR AS opens
    FROM lost
), runs AS (SELECT *, sum(opens::INT) OVER (PARTITION BY site_id ORDER BY ts) AS run FROM marked)
SELECT site_id, side, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_hours
FROM runs GROUP BY site_id, side, run"""

FEED_QUALITY_REPORT = f"""
WITH readings AS (
    SELECT site_id, feed, reading_id, ts, count(*) AS copies FROM ({TIMESTAMPED_FEEDS}) GROUP BY ALL
), ordered AS (
    SELECT *, max(ts) OVER (PARTITION BY site_id, feed ORDER BY reading_id) AS latest_ts FROM readings
)
SELECT site_id, feed, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
    count(*) - count(ts) AS n_unreadable, count(ts) - count(DISTINCT ts) AS n_superseded,
    count(DISTINCT ts) AS n_hours, count(*) FILTER (ts < latest_ts) AS n_late
FROM ordered GROUP BY site_id, feed"""

FILLED_HOURS = f"""
SELECT * REPLACE ({format_columns("{0}::FLOAT AS {0}", (*COORDINATES, *MEASURES, "kwp"))})
FROM (SELECT * REPLACE (coalesce(rain_1h, 0) AS rain_1h) FROM ({MATCHED_HOURS}))"""

PROCESSED_HOURS = f"""
SELECT site_id, ts, lat, lon, {format_columns("{0}", MEASURES)}, weather_description,
    sin(2 * pi() * hour(ts) / 24)::FLOAT AS hour_sin, cos(2 * pi() * hour(ts) / 24)::FLOAT AS hour_cos,
    sin(2 * pi() * month(ts) / 12)::FLOAT AS month_sin, cos(2 * pi() * month(ts) / 12)::FLOAT AS month_cos, kwp
FROM ({FILLED_HOURS})"""

EXPORTED_HOURS = f"SELECT site_id, ts, {format_columns('{0}', MEASURES)}, weather_description, kwp FROM ({FILLED_HOURS})"
