"""Shared column names and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

SITE_KEY = ("site_id",)
HOUR_KEY = ("site_id", "ts")
FOLD_KEY = ("site_id", "fold")
SPLIT_KEY = ("site_id", "fold", "split")
MODEL_KEY = ("site_id", "split_mode", "fold")
SPLIT_BOUNDS = ("train_end", "val_end", "split_start", "split_end")

TARGET = "kwp"
COORDINATES = ("lat", "lon")
# Prefix for the column or channel name of a weather class.
CLASS_PREFIX = "weather_"

# Weather measures, in model input order.
MEASURES = (
    "temp_k",
    "dew_point",
    "pressure",
    "humidity",
    "wind_speed",
    "wind_deg",
    "rain_1h",
    "clouds_all",
    "dhi",
    "dni",
    "ghi",
)
MEASURES_AND_TARGET = (*MEASURES, TARGET)
SKY_MEASURES = ("dhi", "dni", "ghi", "clouds_all")

CYCLICAL = ("hour_sin", "hour_cos", "month_sin", "month_cos")
SUN_POSITION = ("solar_zenith", "solar_azimuth")
IRRADIANCE_INDICES = (
    "clearness_index",
    "effective_irradiance",
    "direct_fraction",
    "clear_sky_index",
    "cloud_effect",
)
DAYLIGHT_TIMING = ("minutes_since_sunrise", "minutes_until_sunset")
PHYSICAL = (*SUN_POSITION, *IRRADIANCE_INDICES, *DAYLIGHT_TIMING)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise `MissingColumnsError` if `df` is missing any of `names`. Does not trigger a Spark job."""
    present = df.columns
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
