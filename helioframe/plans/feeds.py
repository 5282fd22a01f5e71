"""Jobs that clean and align the weather and output feeds."""

from pyspark.sql import DataFrame, SparkSession

from helioframe.columns import HOUR_KEY, MEASURES, TARGET
from helioframe.operators import alignment, cleaning, distributions, encoding
from helioframe.settings import UTC_OFFSET_HOURS
from helioframe.sources.files import read_csv, write_csv
from helioframe.sources.storage import (
    job_folder,
    materialize,
    run_concurrently,
    save_report,
)
from helioframe.sources.tables import OUTPUT, WEATHER, read_feeds


def normalize_weather_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fixed-offset local time and nearest hour of every weather row with a parseable timestamp."""
    return cleaning.add_weather_timestamps(WEATHER.read(spark, tables_dir)).select(
        "reading_id", "site_id", "local_time", "ts"
    )


def hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the weather feed by site and hour, keeping the first reading to arrive."""
    return cleaning.deduplicate_weather(WEATHER.read(spark, tables_dir))


def hourly_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the meter feed, which has timestamp jitter, by site and hour, keeping the first reading to arrive."""
    return cleaning.deduplicate_output(OUTPUT.read(spark, tables_dir))


def label_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each site's valid raw output readings for plotting, indexed in time order."""
    return distributions.ordered_readings(OUTPUT.read(spark, tables_dir))


def bucket_rare_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the weather class of every raw row, with the twelve rare classes replaced by `other`."""
    return encoding.add_weather_class(WEATHER.read(spark, tables_dir)).select(
        "reading_id", "site_id", "weather_class"
    )


def site_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each site's coordinates, taken from its first weather reading."""
    return cleaning.site_coordinates(WEATHER.read(spark, tables_dir))


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the matched, weather-only and output-only hours per site."""
    return alignment.coverage_counts(
        alignment.hour_coverage(*read_feeds(spark, tables_dir))
    )


def unmatched_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the contiguous hour ranges that alignment drops because only one feed covers them."""
    return alignment.unmatched_runs(
        alignment.hour_coverage(*read_feeds(spark, tables_dir))
    )


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count raw rows per site and feed as duplicate, unparseable, superseded or retained; also count late arrivals."""
    return alignment.feed_quality_counts(*read_feeds(spark, tables_dir))


def aligned_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the processed hours present in both feeds, without saving anything. Most other jobs build on this."""
    return alignment.aligned_hours(*read_feeds(spark, tables_dir))


def preprocess_hours(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    offset_hours: int = UTC_OFFSET_HOURS,
    compression: str = "gzip",
) -> DataFrame:
    """Clean both feeds, align them by hour at a common UTC offset and add cyclical time columns.

    Saves the CSV exports `weather` and `output`, and `coverage`, which counts the matched and unmatched hours.
    With `compression="none"` the exports are plain text.
    """
    folder = job_folder(spark, "preprocess", out_dir)
    joined_df = materialize(
        alignment.join_feeds(*read_feeds(spark, tables_dir), offset_hours, how="full"),
        "paired-hours",
    )
    hourly_df = alignment.finish_hours(joined_df.filter("in_weather AND in_output"))
    run_concurrently(
        spark,
        lambda: write_csv(
            hourly_df.drop(TARGET), f"{folder}/weather", compression=compression
        ),
        lambda: write_csv(
            hourly_df.select(*HOUR_KEY, TARGET),
            f"{folder}/output",
            compression=compression,
        ),
        lambda: save_report(
            alignment.coverage_counts(joined_df),
            f"{folder}/coverage",
            alignment.COVERAGE_COUNTS,
        ),
    )
    return hourly_df


def csv_roundtrip(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the processed hours to the CSV folders `weather` and `output`, then read them back and join them."""
    folder = job_folder(spark, "csv-export", out_dir)
    selected_df = aligned_hours(spark, tables_dir).selectExpr(
        *HOUR_KEY, *MEASURES, "weather_description", TARGET
    )
    hourly_df = materialize(selected_df, "aligned-hours")

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        write_csv(df, f"{folder}/{name}", compression=compression)
        return read_csv(spark, f"{folder}/{name}", df.schema)

    weather, output = run_concurrently(
        spark,
        lambda: write_and_reload(hourly_df.drop(TARGET), "weather"),
        lambda: write_and_reload(hourly_df.select(*HOUR_KEY, TARGET), "output"),
    )
    return weather.join(output, list(HOUR_KEY))
