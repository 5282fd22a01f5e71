"""The hourly table, which stores the first weather reading and the first output reading for each site and hour.

Keeping the lowest reading ID makes merges idempotent and independent of batch order. The table itself
holds the state, so streaming into it needs no state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helioframe.columns import HOUR_KEY, MEASURES, TARGET
from helioframe.operators import cleaning
from helioframe.sources.merged_table import (
    DEFAULT_MAINTENANCE,
    MergedTable,
    MergeRule,
    MaintenancePolicy,
    partition_by_period,
)
from helioframe.streaming.runner import StreamRunner

SCHEMA = """site_id bigint, ts timestamp_ntz, wx_reading_id bigint, temp_k double, dew_point double, pressure bigint,
    humidity bigint, wind_speed double, wind_deg bigint, rain_1h double, clouds_all bigint, dhi bigint, dni bigint,
    ghi bigint, weather_description string, pv_reading_id bigint, kwp double"""

IN_BOTH_FEEDS = "wx_reading_id IS NOT NULL AND pv_reading_id IS NOT NULL"

_WEATHER_VALUES = (*MEASURES, "weather_description")


def _union_feed_hours(weather: DataFrame, output: DataFrame) -> DataFrame:
    weather = cleaning.add_weather_timestamps(weather).selectExpr(
        *HOUR_KEY, "reading_id AS wx_reading_id", *_WEATHER_VALUES
    )
    output = cleaning.add_output_timestamps(output).selectExpr(
        *HOUR_KEY, "reading_id AS pv_reading_id", TARGET
    )
    return cleaning.null_non_finite(
        weather.unionByName(output, allowMissingColumns=True)
    )


def _keep_first_readings(sides: DataFrame) -> DataFrame:
    return (
        sides.groupBy("part", *HOUR_KEY)
        .agg(
            F.min_by(
                F.struct("wx_reading_id", *_WEATHER_VALUES), "wx_reading_id"
            ).alias("weather"),
            F.min_by(F.struct("pv_reading_id", TARGET), "pv_reading_id").alias(
                "output"
            ),
        )
        .select("part", *HOUR_KEY, "weather.*", "output.*")
    )


def open_table(
    spark: SparkSession,
    path: str,
    period: str = "day",
    maintenance: MaintenancePolicy = DEFAULT_MAINTENANCE,
) -> MergedTable:
    """Open the hourly table at `path`, partitioned by `period`. A feed's columns are null until its reading arrives."""
    rule = MergeRule(HOUR_KEY, _keep_first_readings, in_ranges=True)
    return MergedTable(
        spark, path, SCHEMA, partition_by_period("ts", period), rule, maintenance
    )


def merge_batch(table: MergedTable, weather: DataFrame, output: DataFrame) -> None:
    """Merge a batch of raw readings, writing one row per site and hour in the batch without reading existing rows."""
    table.merge(_union_feed_hours(weather, output))


def start(
    weather: DataFrame, output: DataFrame, table: MergedTable, runner: StreamRunner
) -> StreamingQuery:
    """Merge two streams of raw readings into the table as they arrive."""
    return runner.start(_union_feed_hours(weather, output), table.merge)


def read_aligned_hours(table: MergedTable) -> DataFrame:
    """Read the hours present in both feeds, filling missing rain and casting to float32 to match the batch job."""
    matched = table.read().filter(IN_BOTH_FEEDS)
    selected = matched.selectExpr(
        *HOUR_KEY, "wx_reading_id", "pv_reading_id", *_WEATHER_VALUES, TARGET
    )
    return cleaning.to_float32(cleaning.fill_missing(selected))
