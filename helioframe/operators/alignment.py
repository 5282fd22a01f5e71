"""Hourly alignment of the weather and output feeds, with coverage and data quality metrics for dropped rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import COORDINATES, CYCLICAL, HOUR_KEY, MEASURES, TARGET
from helioframe.measures import get_extra_measure_columns
from helioframe.operators import cleaning, features, segments
from helioframe.settings import UTC_OFFSET_HOURS

ALIGNED_COLUMNS = (
    *HOUR_KEY,
    *COORDINATES,
    *MEASURES,
    "weather_description",
    *CYCLICAL,
    TARGET,
)
COVERAGE_COUNTS = ("n_matched", "n_weather_only", "n_output_only")


def join_hourly_tables(
    hourly_weather: DataFrame, hourly_output: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join two hourly tables on site and hour; `in_weather` and `in_output` flag which sides contain the hour.

    `deduplicate_by_hour` leaves both sides partitioned and sorted by the join key, so a sort-merge join needs
    no shuffle.
    """
    weather = hourly_weather.withColumnRenamed(
        "reading_id", "wx_reading_id"
    ).selectExpr("*", "true AS in_weather")
    output = hourly_output.withColumnRenamed("reading_id", "pv_reading_id").selectExpr(
        "*", "true AS in_output"
    )
    joined = weather.join(output.hint("merge"), list(HOUR_KEY), how)
    return (
        joined if how == "inner" else joined.fillna(False, ["in_weather", "in_output"])
    )


def join_feeds(
    weather: DataFrame,
    output: DataFrame,
    offset_hours: int = UTC_OFFSET_HOURS,
    how: str = "inner",
) -> DataFrame:
    """Deduplicate both raw feeds to the first reading per site and hour and join them, without imputing or casting."""
    return join_hourly_tables(
        *cleaning.deduplicate_feeds(weather, output, offset_hours), how
    )


def finish_hours(joined: DataFrame) -> DataFrame:
    """Prepare joined hourly rows for modeling: fill missing rain, cast to float32 and add cyclical time features."""
    prepared = features.add_cyclical_time(
        cleaning.to_float32(cleaning.fill_missing(joined))
    )
    return prepared.selectExpr(
        *ALIGNED_COLUMNS,
        *(f"float({name}) AS {name}" for name in get_extra_measure_columns(joined)),
    )


def aligned_hours(
    weather: DataFrame, output: DataFrame, offset_hours: int = UTC_OFFSET_HOURS
) -> DataFrame:
    """Return one processed row for each site and hour present in both raw feeds. No parameters are fitted."""
    return finish_hours(join_feeds(weather, output, offset_hours))


def union_feed_timestamps(
    weather: DataFrame, output: DataFrame, keep_unreadable: bool = False
) -> DataFrame:
    """Union the raw rows of both feeds, keeping `site_id`, `ts`, `reading_id` and `feed`."""
    return cleaning.union_feeds(
        cleaning.add_weather_timestamps(
            weather, keep_unreadable=keep_unreadable
        ).selectExpr(*HOUR_KEY, "reading_id"),
        cleaning.add_output_timestamps(
            output, keep_unreadable=keep_unreadable
        ).selectExpr(*HOUR_KEY, "reading_id"),
    )


def hour_coverage(weather: DataFrame, output: DataFrame) -> DataFrame:
    """Flag each site and hour in either raw feed with `in_weather` and `in_output`. Reads only the time columns."""
    feed_flags = [
        F.expr("bool_or(feed = 'wx') AS in_weather"),
        F.expr("bool_or(feed = 'pv') AS in_output"),
    ]
    return union_feed_timestamps(weather, output).groupBy(*HOUR_KEY).agg(*feed_flags)


def coverage_counts(coverage: DataFrame) -> DataFrame:
    """Count the matched, weather-only and output-only hours per site."""
    return coverage.groupBy("site_id").agg(
        F.expr("count_if(in_weather AND in_output) AS n_matched"),
        F.expr("count_if(NOT in_output) AS n_weather_only"),
        F.expr("count_if(NOT in_weather) AS n_output_only"),
    )


def unmatched_runs(coverage: DataFrame) -> DataFrame:
    """Group unmatched hours into maximal runs of consecutive hours from the same feed."""
    unmatched = coverage.filter("in_weather != in_output").selectExpr(
        *HOUR_KEY, "if(in_weather, 'weather_only', 'output_only') AS side"
    )
    # Gaps and islands: hour and rank increase together within a run, so their difference identifies the run.
    return (
        segments.add_running_aggregates(
            unmatched, {"rank": segments.COUNT}, keys=["site_id", "side"]
        )
        .groupBy("site_id", "side", F.expr("ts - INTERVAL 1 HOUR * rank AS run"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_hours"),
        )
        .drop("run")
    )


def feed_quality_counts(weather: DataFrame, output: DataFrame) -> DataFrame:
    """Count the duplicate, unparseable, superseded, retained and late raw rows per site and feed.

    A reading is late if it arrived after a reading for a later hour. This is determined from the first id of
    each hour, so only hourly aggregates are sorted, never a site's raw readings.
    """
    hour_key = ["site_id", "feed", "ts"]
    timestamped = union_feed_timestamps(weather, output, keep_unreadable=True)
    readings = segments.shared(
        timestamped.groupBy(*hour_key, "reading_id").agg(F.count("*").alias("copies"))
    )
    id_bounds = [
        F.min("reading_id").alias("first_id"),
        F.max("reading_id").alias("last_id"),
    ]
    hourly_stats = segments.add_running_aggregates(
        readings.filter("ts IS NOT NULL").groupBy(*hour_key).agg(*id_bounds),
        earlier={"first_later_id": ("min", "first_id")},
        overall={"n_hours": segments.COUNT},
        keys=["site_id", "feed"],
        backwards=True,
    )
    # Join back only the hours with a late reading, plus the latest hour, which supplies the hour count.
    hourly_stats = hourly_stats.filter(
        "last_id > first_later_id OR first_later_id IS NULL"
    )
    return (
        readings.join(hourly_stats, hour_key, "left")
        .groupBy("site_id", "feed")
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("sum(copies - 1) AS n_repeats"),
            F.expr("count(1) - count(ts) AS n_unreadable"),
            F.expr("count(ts) - coalesce(max(n_hours), 0) AS n_superseded"),
            F.expr("coalesce(max(n_hours), 0) AS n_hours"),
            F.expr("count_if(reading_id > first_later_id) AS n_late"),
        )
    )
