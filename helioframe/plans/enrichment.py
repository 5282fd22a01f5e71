"""Physical feature engineering: solar geometry and irradiance indices."""

from pyspark.sql import DataFrame, SparkSession

from helioframe.columns import HOUR_KEY, IRRADIANCE_INDICES, PHYSICAL, SITE_KEY, TARGET
from helioframe.operators import (
    alignment,
    cleaning,
    correlation,
    features,
    model_input,
    skew,
)
from helioframe.sources.files import write_csv
from helioframe.sources.storage import job_folder, materialize
from helioframe.sources.tables import WEATHER, read_feeds

# A feature with a range below this is treated as constant, since its variation is floating-point noise.
_RANGE_TOLERANCE = 1e-6


def _weather_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    weather = WEATHER.read(spark, tables_dir)
    with_latitude = skew.fixed_salt_join(
        cleaning.deduplicate_weather(weather),
        features.site_latitudes(weather),
        SITE_KEY,
        "left",
    )
    return features.add_solar_geometry(with_latitude)


def _hours_with_latitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    weather, output = read_feeds(spark, tables_dir)
    hourly_df = alignment.aligned_hours(weather, output)
    return skew.fixed_salt_join(
        hourly_df, features.site_latitudes(weather), SITE_KEY, "left"
    )


def solar_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the solar position and extraterrestrial irradiance for every site and weather hour."""
    angle_cols = (
        "declination",
        "hour_angle",
        "solar_elevation",
        "solar_zenith",
        "solar_azimuth",
    )
    return _weather_geometry(spark, tables_dir).selectExpr(
        *HOUR_KEY, *angle_cols, "etr"
    )


def irradiance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute five sky and irradiance indices, independent of panel tilt, for every site and weather hour."""
    irradiance_df = features.add_irradiance_indices(
        _weather_geometry(spark, tables_dir)
    )
    return irradiance_df.selectExpr(*HOUR_KEY, *IRRADIANCE_INDICES)


def sun_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each site's daily sunrise and sunset from its aligned daylight hours."""
    return features.daily_sun_times(
        features.add_solar_geometry(_hours_with_latitude(spark, tables_dir))
    )


def feature_block(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the nine physical features and the output for every aligned hour. Saves the CSV export `features`."""
    enriched_df = features.add_daylight_timing(
        features.add_sky_features(_hours_with_latitude(spark, tables_dir))
    )
    features_df = materialize(
        enriched_df.selectExpr(*HOUR_KEY, *PHYSICAL, TARGET), "features"
    )
    write_csv(features_df, f"{job_folder(spark, 'features', out_dir)}/features")
    return features_df


def engineered_feature_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank cyclical and physical features alongside the raw measures by correlation with output on training rows."""
    train_df = model_input.enrich_folds(
        model_input.from_feeds(*read_feeds(spark, tables_dir))
    ).filter("split = 'train'")
    scores = correlation.score_features(
        train_df, model_input.FEATURES, min_range=_RANGE_TOLERANCE
    )
    family_cases = (
        f"WHEN feature IN {names} THEN '{family}'"
        for family, names in model_input.FEATURE_FAMILIES.items()
    )
    return correlation.rank_features(scores, top=None).selectExpr(
        "site_id",
        "feature",
        f"CASE {' '.join(family_cases)} END AS family",
        "n_pairs",
        "score AS r",
        "place",
    )
