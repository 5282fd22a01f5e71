"""Streaming queries over the weather feed: features per reading and running statistics per site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from helioframe.columns import HOUR_KEY, MEASURES, SKY_MEASURES
from helioframe.operators import cleaning, features, summaries
from helioframe.sources.merged_table import (
    DEFAULT_MAINTENANCE,
    MergedTable,
    MergeRule,
    MaintenancePolicy,
    partition_by_period,
    partition_by_site_bucket,
    keep_latest_by,
)
from helioframe.streaming.runner import StreamRunner

ENRICHED_SCHEMA = """reading_id bigint, site_id bigint, ts timestamp_ntz, solar_zenith float, solar_azimuth float,
    clearness_index float, effective_irradiance float, direct_fraction float, clear_sky_index float,
    cloud_effect float"""
STATISTICS_SCHEMA = """site_id bigint, measure string, n_values bigint, n_missing bigint,
    mean_value double, std_value double, min_value double, max_value double"""

_READING_KEY = (*HOUR_KEY, "reading_id")
_DEDUPLICATE_READINGS = MergeRule(
    _READING_KEY, lambda enriched: enriched.dropDuplicates(list(_READING_KEY))
)


def open_enriched(
    spark: SparkSession,
    path: str,
    period: str = "day",
    maintenance: MaintenancePolicy = DEFAULT_MAINTENANCE,
) -> MergedTable:
    """Open the enriched readings table at `path`, partitioned by `period`, with one row per reading."""
    return MergedTable(
        spark,
        path,
        ENRICHED_SCHEMA,
        partition_by_period("ts", period),
        _DEDUPLICATE_READINGS,
        maintenance,
    )


def start_enriching(
    weather: DataFrame, table: MergedTable, runner: StreamRunner
) -> StreamingQuery:
    """Store each parseable reading once, enriched with solar position and irradiance indices for its latitude.

    Duplicates of a reading have the same hour, so they land in the same table partition however late they arrive.
    This avoids a state store that tracks every reading ID.
    """
    timestamped = cleaning.add_weather_timestamps(weather).select(
        "reading_id", *HOUR_KEY, "lat", *SKY_MEASURES
    )
    return runner.start(
        features.add_sky_features(
            cleaning.null_non_finite(timestamped), latitude="lat"
        ),
        table.merge,
    )


def open_statistics(
    spark: SparkSession,
    path: str,
    n_buckets: int = 64,
    maintenance: MaintenancePolicy = DEFAULT_MAINTENANCE,
) -> MergedTable:
    """Open the running statistics table at `path`, with one row per site and measure."""
    return MergedTable(
        spark,
        path,
        STATISTICS_SCHEMA,
        partition_by_site_bucket(n_buckets),
        keep_latest_by("site_id"),
        maintenance,
    )


def start_statistics(
    weather: DataFrame, table: MergedTable, runner: StreamRunner
) -> StreamingQuery:
    """Start a stream that updates each site's counts, means, standard deviations and ranges.

    The state is one row of moments per site.
    """
    statistics = summaries.measure_statistics(weather.select("site_id", *MEASURES))
    return runner.start_aggregation(statistics, table.merge)
