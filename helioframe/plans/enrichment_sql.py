"""DuckDB SQL reference queries for the jobs in `enrichment`."""

from helioframe.columns import IRRADIANCE_INDICES, PHYSICAL
from helioframe.plans.feeds_sql import HOURLY_WEATHER, PROCESSED_HOURS, SITE_COORDS
from helioframe.plans.fragments_sql import format_columns


def with_site_latitude(source_sql: str) -> str:
    return f"SELECT h.*, s.lat AS latitude FROM ({source_sql}) h JOIN ({SITE_COORDS}) s USING (site_id)"


def with_sky_features(source_sql: str) -> str:
    """Add solar geometry and the irradiance indices to rows with `ts`, `latitude`, irradiance and cloud cover."""
    return f"""
    WITH angles AS (
        SELECT *, 23.45 * sin(radians(360 * (284 + dayofyear(ts)) / 365)) AS declination,
            15::DOUBLE * (hour(ts) - 12) AS hour_angle,
            radians(latitude) AS l, radians(declination) AS d, radians(hour_angle) AS w
        FROM ({source_sql})
    ), geometry AS (
        SELECT *, CASE WHEN l IS NOT NULL THEN greatest(least(sin(l) * sin(d) + cos(l) * cos(d) * cos(w), 1), -1) END
                AS c,
            degrees(asin(c)) AS solar_elevation, 90 - solar_elevation AS solar_zenith,
            (degrees(atan2(-sin(w), cos(w) * sin(l) - tan(d) * cos(l))) + 360) % 360 AS solar_azimuth,
            1367 * (1 + 0.033 * cos(radians(360 * dayofyear(ts) / 365))) * if(c < 0, 0, c) AS etr
        FROM angles
    ), unclipped AS (
        SELECT *, dni * cos(radians(solar_zenith)) + dhi AS on_level, ghi * (1 - clouds_all::DOUBLE / 100) AS unclouded,
            CASE WHEN c IS NOT NULL THEN ghi / greatest(1000 * cos(radians(solar_zenith)), 1e-6) END AS of_clear
        FROM geometry
    )
    SELECT *, if(etr >= 1e-6 AND ghi IS NOT NULL, greatest(least(ghi / etr, 1.5), 0), 0)::FLOAT AS clearness_index,
        if(on_level < 0, 0, on_level)::FLOAT AS effective_irradiance,
        coalesce(if(dni + dhi = 0, (dni > 0)::INT, dni / (dni::DOUBLE + dhi)), 0)::FLOAT AS direct_fraction,
        CASE WHEN of_clear < 0 THEN 0 WHEN of_clear > 2 THEN 2 ELSE of_clear END::FLOAT AS clear_sky_index,
        if(unclouded < 0, 0, unclouded)::FLOAT AS cloud_effect
    FROM unclipped"""


def with_physical_features(source_sql: str, keys: str) -> str:
    """Add the nine physical features, computing sunrise and sunset per `keys` and date."""
    return f"""
    SELECT * REPLACE (solar_zenith::FLOAT AS solar_zenith, solar_azimuth::FLOAT AS solar_azimuth),
        (60 * greatest(hour(ts) - coalesce(min(lit_hour) OVER same_day, 0), 0))::FLOAT AS minutes_since_sunrise,
        (60 * greatest(coalesce(max(lit_hour) OVER same_day, 0) - hour(ts), 0))::FLOAT AS minutes_until_sunset
    FROM (SELECT *, CASE WHEN solar_zenith::FLOAT < 90 THEN hour(ts) END AS lit_hour
        FROM ({with_sky_features(with_site_latitude(source_sql))}))
    WINDOW same_day AS (PARTITION BY {keys}, ts::DATE)"""


SOLAR_GEOMETRY = f"""
SELECT site_id, ts, declination, hour_angle, solar_elevation, solar_zenith, solar_azimuth, etr
FROM ({with_sky_features(with_site_latitude(HOURLY_WEATHER))})"""

IRRADIANCE_FEATURES = f"""
SELECT site_id, ts, {format_columns("{0}", IRRADIANCE_INDICES)} FROM ({with_sky_features(with_site_latitude(HOURLY_WEATHER))})"""

SUN_TIMES = f"""
SELECT site_id, ts::DATE AS local_date, count(lit_hour)::INT AS n_daylight,
    coalesce(60 * min(lit_hour), 0)::INT AS sunrise_minute, coalesce(60 * max(lit_hour), 0)::INT AS sunset_minute
FROM (SELECT *, CASE WHEN solar_zenith::FLOAT < 90 THEN hour(ts) END AS lit_hour
    FROM ({with_sky_features(with_site_latitude(PROCESSED_HOURS))}))
GROUP BY ALL"""

FEATURE_BLOCK = f"""
SELECT site_id, ts, {format_columns("{0}", PHYSICAL)}, kwp FROM ({with_physical_features(PROCESSED_HOURS, "site_id")})"""
