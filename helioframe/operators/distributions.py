"""Exact distribution statistics of raw readings for line plots, histograms and box plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import HOUR_KEY, MEASURES, SITE_KEY, TARGET, require_columns
from helioframe.functions.numeric import is_finite, name_at, typed_array
from helioframe.operators import cleaning, skew, summaries
from helioframe.settings import UTC_OFFSET_HOURS, require_positive
from helioframe.sources.storage import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
HISTOGRAM_BINS = 30
# Box-plot fences lie this many interquartile ranges (IQR) outside the box, widened by the tolerance.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def filter_valid_output(output: DataFrame) -> DataFrame:
    """Keep the raw meter rows that have a non-null timestamp and a finite value."""
    require_columns(output, ["date_time", TARGET], "the output feed")
    return output.filter(F.col("date_time").isNotNull() & is_finite(TARGET))


def ordered_readings(output: DataFrame) -> DataFrame:
    """Return the valid raw meter rows with `pos`, their index within the site by time and then arrival order."""
    readings = filter_valid_output(output).select(
        "site_id", "reading_id", "date_time", TARGET
    )
    indexed = skew.add_row_index(readings, SITE_KEY, ["date_time", "reading_id"])
    return indexed.select("site_id", "pos", "reading_id", "date_time", TARGET)


def _bin_search(first: int, last: int) -> str:
    """Build SQL that finds a value's bin by binary search over the edges; dividing by the width can be off by one."""
    if first == last:
        return str(first)
    middle = (first + last + 1) // 2
    return f"if(value < low + {middle} * width, {_bin_search(first, middle - 1)}, {_bin_search(middle, last)})"


def histograms(
    rows: DataFrame,
    columns: Sequence[str] = MEASURES,
    n_bins: int = HISTOGRAM_BINS,
    keys: Sequence[str] = SITE_KEY,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute equal-width histograms over the range of each column's finite values, including empty bins.

    The last bin includes the maximum. A constant column gets a range of width 1 centered on its value. Pass a
    materialized `summaries.summarize` of the same columns as `summary` to skip the scan that computes the ranges.
    """
    require_positive(n_bins=n_bins)
    values = cleaning.null_non_finite(rows.selectExpr(*keys, *columns))
    if summary is None:
        summary = materialize(
            summaries.summarize(rows, measured=columns, keys=keys), "ranges"
        )
    margin = "if(figures.min_value = figures.max_value, 0.5D, 0D)"
    ranges = summary.selectExpr(
        *keys,
        "n_rows",
        f"transform(statistics, figures -> figures.min_value - {margin}) AS lows",
        f"transform(statistics, figures -> figures.max_value + {margin}) AS highs",
    )
    exploded = (
        skew.salted_join(values, ranges, keys, size="n_rows")
        .select(
            *keys,
            "lows",
            "highs",
            F.posexplode(typed_array(columns)).alias("column_no", "value"),
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            "*",
            "lows[column_no] AS low",
            "highs[column_no] AS high",
            f"(high - low) / {n_bins} AS width",
        )
    )
    bounds = [F.min("low").alias("low"), F.min("high").alias("high")]
    bin_counts = (
        exploded.groupBy(
            *keys, "column_no", F.expr(_bin_search(0, n_bins - 1)).alias("bin_no")
        )
        .agg(F.count("*").alias("n"), *bounds)
        .groupBy(*keys, "column_no")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin_no, n))) AS counts"),
            *bounds,
        )
    )
    edge_expr = f"low + ({{}}) * ((high - low) / {n_bins})".format
    return bin_counts.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_no"
    ).select(
        *keys,
        name_at(columns, "column_no").alias("measure"),
        "bin_no",
        F.expr(f"{edge_expr('bin_no')} AS bin_low"),
        F.expr(
            f"if(bin_no = {n_bins - 1}, high, {edge_expr('bin_no + 1')}) AS bin_high"
        ),
        F.expr("coalesce(try_element_at(counts, bin_no), 0L) AS n_values"),
    )


def hour_of_day_quartiles(output: DataFrame) -> DataFrame:
    """Compute exact quartiles of raw output per site and hour of day."""
    values = filter_valid_output(output).selectExpr(
        "site_id", "hour(date_time) AS hour_of_day", f"{TARGET} AS value"
    )
    keys = ["site_id", "hour_of_day"]
    counts = values.groupBy(*keys, "value").agg(F.count("*").alias("n"))
    return skew.exact_quantiles(
        skew.range_partition_and_sort(counts, [*keys, "value"]), keys, QUARTILES
    )


def output_counts_by_class(
    hourly_classes: DataFrame, output: DataFrame, offset_hours: int = UTC_OFFSET_HOURS
) -> DataFrame:
    """Count co-occurrences of each output `value` and weather class over all raw row pairs sharing a site and hour.

    Takes the result of `cleaning.aggregate_hourly_classes`. Both feeds are aggregated before the join and their counts
    multiplied, so raw row pairs are never materialized. Adaptive query execution (AQE) splits skewed hours with many
    distinct values.
    """
    classified = hourly_classes.filter("weather_description IS NOT NULL")
    class_counts = classified.select(*HOUR_KEY, "weather_description", "n_weather")
    values = cleaning.add_output_timestamps(filter_valid_output(output), offset_hours)
    value_counts = values.groupBy(*HOUR_KEY, F.col(TARGET).alias("value")).agg(
        F.count("*").alias("n_output")
    )
    return (
        value_counts.join(class_counts.hint("merge"), list(HOUR_KEY))
        .groupBy("site_id", "weather_description", "value")
        .agg(F.expr("sum(n_weather * n_output) AS n"))
    )


def box_statistics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per group from distinct values and their counts."""
    counts = skew.range_partition_and_sort(counts, [*keys, "value"])
    quartiles = materialize(skew.exact_quantiles(counts, keys, QUARTILES), "quartiles")
    fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (q75 - q25)"
    is_inlier = f"value BETWEEN q25 - {fence_offset} - {FENCE_TOLERANCE} AND q75 + {fence_offset} + {FENCE_TOLERANCE}"
    return (
        skew.salted_join(counts, quartiles, keys, size="n_values")
        .groupBy(*keys, "n_values", *QUARTILES)
        .agg(
            F.expr(f"least(q25, min(if({is_inlier}, value, NULL))) AS whisker_low"),
            F.expr(f"greatest(q75, max(if({is_inlier}, value, NULL))) AS whisker_high"),
            F.expr(f"sum(if({is_inlier}, 0L, n)) AS n_outliers"),
        )
    )
