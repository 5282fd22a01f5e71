"""Time and physical features for hourly data.

Solar formulas follow Duffie and Beckman, *Solar Engineering of Thermal Processes*. Angles are in degrees.
Solar time is approximated by clock time, so longitude is not used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import (
    IRRADIANCE_INDICES,
    SITE_KEY,
    SKY_MEASURES,
    SUN_POSITION,
    require_columns,
)
from helioframe.functions.numeric import clip
from helioframe.operators import cleaning

# Irradiances in W/m^2: extraterrestrial, clear-sky with the sun overhead, and the minimum used as a divisor.
SOLAR_CONSTANT = 1367
CLEAR_SKY_PEAK = 1000
IRRADIANCE_EPSILON = 1e-6
# Earth's axial tilt, and the amplitude of the annual irradiance variation due to orbital eccentricity.
AXIAL_TILT = 23.45
ECCENTRICITY_CORRECTION = 0.033
# Upper bounds for the clearness index and the clear-sky index.
MAX_CLEARNESS = 1.5
MAX_CLEAR_SKY = 2.0

# Minute of day for daylight hours, otherwise null. The zenith is compared at its stored float32 precision so that
# a sun exactly on the horizon does not count as daylight.
_DAYLIGHT_MINUTE = "if(float(solar_zenith) < 90, hour(ts) * 60, NULL)"


def add_cyclical_time(hourly_df: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of hour and month, so that 23:00 is adjacent to midnight."""
    return hourly_df.selectExpr(
        "*",
        "float(sin(2 * pi() * hour(ts) / 24)) AS hour_sin",
        "float(cos(2 * pi() * hour(ts) / 24)) AS hour_cos",
        "float(sin(2 * pi() * month(ts) / 12)) AS month_sin",
        "float(cos(2 * pi() * month(ts) / 12)) AS month_cos",
    )


def site_latitudes(weather: DataFrame) -> DataFrame:
    """Return each site's `site_lat`, taken from its first raw weather reading."""
    return cleaning.site_coordinates(weather).selectExpr("site_id", "lat AS site_lat")


def add_solar_geometry(hourly_df: DataFrame, latitude: str = "site_lat") -> DataFrame:
    """Add the solar position and `etr`, the extraterrestrial horizontal irradiance.

    Azimuth is 0 in the south, 90 in the east and 180 in the north. Zenith is over 90 at night.
    """
    require_columns(hourly_df, ["ts", latitude], "the input of solar geometry")
    lat = f"radians({latitude})"
    decl = "radians(declination)"
    hour_angle = "radians(hour_angle)"
    azimuth = f"atan2(-sin({hour_angle}), cos({hour_angle}) * sin({lat}) - tan({decl}) * cos({lat}))"
    eccentricity_factor = (
        f"1 + {ECCENTRICITY_CORRECTION}D * cos(radians(360 * dayofyear(ts) / 365))"
    )
    return (
        hourly_df.selectExpr(
            "*",
            f"{AXIAL_TILT}D * sin(radians(360 * (284 + dayofyear(ts)) / 365)) AS declination",
            "15D * (hour(ts) - 12) AS hour_angle",
        )
        .withColumn(
            "cos_zenith",
            clip(
                f"sin({lat}) * sin({decl}) + cos({lat}) * cos({decl}) * cos({hour_angle})",
                -1,
                1,
            ),
        )
        .selectExpr(
            "*",
            "degrees(asin(cos_zenith)) AS solar_elevation",
            "90 - degrees(asin(cos_zenith)) AS solar_zenith",
            f"(degrees({azimuth}) + 360) % 360 AS solar_azimuth",
            f"{SOLAR_CONSTANT} * ({eccentricity_factor}) * if(cos_zenith < 0, 0, cos_zenith) AS etr",
        )
    )


def add_irradiance_indices(geometry_df: DataFrame) -> DataFrame:
    """Add five irradiance indices to rows with solar geometry. None of them requires the panel tilt."""
    require_columns(geometry_df, SKY_MEASURES, "the input of the irradiance indices")
    clearness = clip(
        f"if(etr >= {IRRADIANCE_EPSILON} AND ghi IS NOT NULL, ghi / etr, 0)",
        0,
        MAX_CLEARNESS,
    )
    direct_fraction = (
        "if(double(dni) + dhi = 0, double(dni > 0), dni / (double(dni) + dhi))"
    )
    clear_sky_ghi = f"if(cos_zenith IS NULL, NULL, greatest({CLEAR_SKY_PEAK} * cos_zenith, {IRRADIANCE_EPSILON}))"
    indices = {
        "clearness_index": clearness,
        "effective_irradiance": clip("dni * cos_zenith + dhi", 0),
        "direct_fraction": F.expr(f"coalesce({direct_fraction}, 0)"),
        "clear_sky_index": clip(f"ghi / {clear_sky_ghi}", 0, MAX_CLEAR_SKY),
        "cloud_effect": clip("ghi * (1 - clouds_all / 100D)", 0),
    }
    return cleaning.to_float32(geometry_df.withColumns(indices), IRRADIANCE_INDICES)


def add_sky_features(hourly_df: DataFrame, latitude: str = "site_lat") -> DataFrame:
    """Add the seven row-level features: solar position and irradiance indices."""
    enriched = add_irradiance_indices(add_solar_geometry(hourly_df, latitude))
    position_exprs = (f"float({name}) AS {name}" for name in SUN_POSITION)
    return enriched.selectExpr(
        *(f"`{name}`" for name in hourly_df.columns),
        *position_exprs,
        *IRRADIANCE_INDICES,
    )


def daily_sun_times(geometry_df: DataFrame) -> DataFrame:
    """Return the minute of day of the first and last daylight hour present per site and date, or 0 if there is none."""
    return geometry_df.groupBy("site_id", F.expr("date(ts) AS local_date")).agg(
        F.expr(f"int(count({_DAYLIGHT_MINUTE})) AS n_daylight"),
        F.expr(f"coalesce(min({_DAYLIGHT_MINUTE}), 0) AS sunrise_minute"),
        F.expr(f"coalesce(max({_DAYLIGHT_MINUTE}), 0) AS sunset_minute"),
    )


def add_daylight_timing(
    geometry_df: DataFrame, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Add the minutes since sunrise and until sunset, as defined in `daily_sun_times`, per `keys` and date."""
    require_columns(geometry_df, ["solar_zenith"], "the input of daylight timing")
    day_window = f"OVER (PARTITION BY {', '.join(keys)}, date(ts))"
    sunrise = f"coalesce(min({_DAYLIGHT_MINUTE}) {day_window}, 0)"
    sunset = f"coalesce(max({_DAYLIGHT_MINUTE}) {day_window}, 0)"
    return geometry_df.selectExpr(
        "*",
        f"float(greatest(hour(ts) * 60 - {sunrise}, 0)) AS minutes_since_sunrise",
        f"float(greatest({sunset} - hour(ts) * 60, 0)) AS minutes_until_sunset",
    )
