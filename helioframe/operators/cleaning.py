"""Clean and deduplicate raw readings into one row per site and hour, at a fixed UTC offset."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.columns import COORDINATES, HOUR_KEY, MEASURES, TARGET, require_columns
from helioframe.functions import clock
from helioframe.functions.numeric import finite_or_null
from helioframe.measures import get_extra_measure_columns
from helioframe.settings import UTC_OFFSET_HOURS
from helioframe.sources.storage import estimate_feed_tasks

# Defaults for missing values: the weather feed omits rain when it is dry.
FILL_DEFAULTS = {"rain_1h": 0.0}
# Sample one in N readings. A site-hour whose sample count reaches the threshold is a hot key, e.g. from a stuck clock.
_SKEW_SAMPLE_INTERVAL = 1024
_HOT_KEY_SAMPLE_THRESHOLD = 16


def _local_time_micros(
    readings: DataFrame, time_column: str, offset_hours: int, naive_is_local: bool
) -> Column:
    quoted_column = f"`{time_column}`"
    time_type = dict(readings.dtypes)[time_column]
    if time_type == "string":
        return clock.parse_micros(quoted_column, offset_hours, naive_is_local)
    if time_type == "timestamp":
        return clock.instant_to_micros(quoted_column, offset_hours)
    if time_type == "timestamp_ntz":
        return clock.to_micros(quoted_column, 0 if naive_is_local else offset_hours)
    raise TypeError(f"{time_column} must hold text or timestamps, not {time_type}")


def _add_timestamps(
    readings: DataFrame,
    time_column: str,
    offset_hours: int,
    naive_is_local: bool,
    keep_unreadable: bool,
) -> DataFrame:
    require_columns(readings, [time_column], "the feed")
    parsed = readings.withColumn(
        "micros",
        _local_time_micros(readings, time_column, offset_hours, naive_is_local),
    )
    # The explode blocks predicate pushdown on ts. Without it, Catalyst would inline the whole parsing
    # expression into every null check on ts, and each row would be parsed several times.
    timestamped = parsed.select(
        "*",
        clock.from_micros("micros").alias("local_time"),
        F.explode(F.array(clock.round_to_hour("micros"))).alias("ts"),
    ).drop("micros")
    return timestamped if keep_unreadable else timestamped.filter("ts IS NOT NULL")


def add_weather_timestamps(
    weather: DataFrame,
    offset_hours: int = UTC_OFFSET_HOURS,
    time_column: str = "dt_iso",
    keep_unreadable: bool = False,
) -> DataFrame:
    """Add `local_time` at the fixed UTC offset and its nearest hour `ts`. Naive timestamps are treated as UTC."""
    return _add_timestamps(
        weather,
        time_column,
        offset_hours,
        naive_is_local=False,
        keep_unreadable=keep_unreadable,
    )


def add_output_timestamps(
    output: DataFrame,
    offset_hours: int = UTC_OFFSET_HOURS,
    time_column: str = "date_time",
    keep_unreadable: bool = False,
) -> DataFrame:
    """Add `local_time` at the fixed UTC offset and its nearest hour `ts`. Naive timestamps are treated as local."""
    return _add_timestamps(
        output,
        time_column,
        offset_hours,
        naive_is_local=True,
        keep_unreadable=keep_unreadable,
    )


def _prefilter_hot_keys(readings: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Drop a hot key's rows that arrived after its earliest sampled row, without shuffling the readings.

    These rows cannot be first, so deduplication would drop them anyway.
    """
    sort_key = f"struct({', '.join(order_by)})"
    hot_keys = (
        readings.filter(f"xxhash64({sort_key}) % {_SKEW_SAMPLE_INTERVAL} = 0")
        .groupBy(F.col("site_id").alias("flood_site"), F.col("ts").alias("flood_ts"))
        .agg(F.expr(f"min({sort_key}) AS first_probe"), F.count("*").alias("n_probes"))
        .filter(f"n_probes >= {_HOT_KEY_SAMPLE_THRESHOLD}")
    )
    is_after_first_sample = F.expr(
        f"site_id = flood_site AND ts = flood_ts AND {sort_key} > first_probe"
    )
    return readings.join(F.broadcast(hot_keys), is_after_first_sample, "left_anti")


def deduplicate_by_hour(
    readings: DataFrame,
    order_by: Sequence[str] = ("reading_id",),
    n_tasks: int | None = None,
) -> DataFrame:
    """Keep the first row per site and hour, using at least `n_tasks` tasks (default: `estimate_feed_tasks`).

    If the session has enough shuffle partitions, Spark drops duplicates both before and after the shuffle.
    It cannot do so before a shuffle with a different partition count, so in that case hot keys are prefiltered.
    """
    n_tasks = estimate_feed_tasks(readings) if n_tasks is None else n_tasks
    if n_tasks > int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        readings = _prefilter_hot_keys(readings, order_by).repartition(
            n_tasks, *HOUR_KEY
        )
    rank = F.row_number().over(Window.partitionBy(*HOUR_KEY).orderBy(*order_by))
    return (
        readings.withColumn("arrival_rank", rank)
        .filter("arrival_rank = 1")
        .drop("arrival_rank")
    )


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def deduplicate_weather(
    weather: DataFrame, offset_hours: int = UTC_OFFSET_HOURS, n_tasks: int | None = None
) -> DataFrame:
    """Keep the first weather reading to arrive for each site and hour. Missing values are not filled."""
    timestamped = add_weather_timestamps(weather, offset_hours)
    measures = (*MEASURES, *get_extra_measure_columns(weather))
    selected = timestamped.selectExpr(
        *HOUR_KEY, "reading_id", *COORDINATES, *measures, "weather_description"
    )
    return null_non_finite(deduplicate_by_hour(selected, n_tasks=n_tasks))


def aggregate_hourly_classes(
    weather: DataFrame, offset_hours: int = UTC_OFFSET_HOURS
) -> DataFrame:
    """Return the raw row count `n_weather` and the first reading's id and measures per site, hour and weather class."""
    first_values = (F.min_by(name, "reading_id").alias(name) for name in MEASURES)
    grouped = add_weather_timestamps(weather, offset_hours).groupBy(
        *HOUR_KEY, "weather_description"
    )
    aggregated = grouped.agg(
        F.count("*").alias("n_weather"),
        F.min("reading_id").alias("reading_id"),
        *first_values,
    )
    return null_non_finite(aggregated)


def deduplicate_output(
    output: DataFrame, offset_hours: int = UTC_OFFSET_HOURS, n_tasks: int | None = None
) -> DataFrame:
    """Keep the first meter reading to arrive for each site and hour, even if its value is missing."""
    require_columns(output, [TARGET], "the output feed")
    selected = add_output_timestamps(output, offset_hours).selectExpr(
        *HOUR_KEY, "reading_id", TARGET
    )
    return null_non_finite(deduplicate_by_hour(selected, n_tasks=n_tasks))


def deduplicate_feeds(
    weather: DataFrame, output: DataFrame, offset_hours: int = UTC_OFFSET_HOURS
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate both feeds with the same partitioning, so joining them on site and hour needs no shuffle."""
    n_tasks = estimate_feed_tasks(weather, output)
    return deduplicate_weather(weather, offset_hours, n_tasks), deduplicate_output(
        output, offset_hours, n_tasks
    )


def fill_missing(
    df: DataFrame, defaults: Mapping[str, float] = FILL_DEFAULTS
) -> DataFrame:
    """Fill nulls in the columns of `defaults` that exist in `df`. No other columns are imputed."""
    fill_values = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    return df.fillna(fill_values) if fill_values else df


def to_float32(
    df: DataFrame, columns: Sequence[str] = (*COORDINATES, *MEASURES, TARGET)
) -> DataFrame:
    """Cast the `columns` that exist in `df` to float32, the precision the models use."""
    return df.selectExpr(
        *(
            f"float({name}) AS {name}" if name in columns else f"`{name}`"
            for name in df.columns
        )
    )


def site_coordinates(weather: DataFrame) -> DataFrame:
    """Return the `lat`, `lon` and `reading_id` of each site's first reading."""
    require_columns(weather, COORDINATES, "the weather feed")
    first_values = [
        F.expr(f"min_by({name}, reading_id) AS {name}") for name in COORDINATES
    ]
    return null_non_finite(
        weather.groupBy("site_id").agg(
            F.min("reading_id").alias("reading_id"), *first_values
        )
    )


def union_feeds(weather: DataFrame, output: DataFrame) -> DataFrame:
    """Union both feeds by column name, tagging each row with its `feed` (`wx` or `pv`). Missing columns are null."""
    tagged_weather = weather.selectExpr("*", "'wx' AS feed")
    return tagged_weather.unionByName(
        output.selectExpr("*", "'pv' AS feed"), allowMissingColumns=True
    )
