"""Autocorrelation and seasonality of each site's output. Lags and periods are row-based, so they span time gaps.

The definitions follow Brockwell and Davis, *Introduction to Time Series and Forecasting*.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.columns import HOUR_KEY, SITE_KEY, TARGET
from helioframe.operators import blocks, segments
from helioframe.operators.blocks import Record
from helioframe.settings import SEASON_ROWS, require_positive

MAX_ACF_LAG = 168
MAX_PACF_LAG = 40
TOP_RESIDUALS = 10
# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.96


def output_series(hourly_output: DataFrame) -> DataFrame:
    """Return each site's non-null hourly output with a row index, `deviation` from the mean and a `varies` flag."""
    site_aggs = {
        "n_hours": segments.COUNT,
        "total": ("sum", TARGET),
        "low": ("min", TARGET),
        "high": ("max", TARGET),
    }
    non_null = hourly_output.filter(f"{TARGET} IS NOT NULL").select(*HOUR_KEY, TARGET)
    deviation = f"if(low < high, {TARGET} - total / n_hours, 0D) AS deviation"
    return segments.add_running_aggregates(
        non_null, {"pos": segments.COUNT}, site_aggs
    ).selectExpr(*HOUR_KEY, "pos", "n_hours", TARGET, "low < high AS varies", deviation)


def autocorrelation(
    series: DataFrame, max_lag: int = MAX_ACF_LAG, block_rows: int = blocks.BLOCK_ROWS
) -> DataFrame:
    """Compute `acf` for each site with non-constant output and each `lag_rows` up to `max_lag`.

    `band` is the half-width of Bartlett's 95% confidence band. Partial sums of lagged products are computed
    per block and then aggregated in Spark.
    """
    require_positive(max_lag=max_lag)

    def sum_lagged_products(records: Iterator[Record]) -> Iterator[Record]:
        for block in records:
            values = block["deviation"][:block_rows]
            padded = np.pad(
                block["deviation"], (0, len(values) + max_lag - block["n_rows"])
            )
            yield block | {"products": np.correlate(padded, values)[: block["n_hours"]]}

    packed = blocks.pack(
        series.filter("varies"),
        ["site_id", "n_hours"],
        ["deviation"],
        max_lag,
        block_rows,
    )
    schema = "site_id bigint, n_hours bigint, products array<double>"
    sums = (
        blocks.map_records(packed, sum_lagged_products, schema)
        .repartition("site_id")
        .selectExpr("site_id", "n_hours", "posexplode(products) AS (lag_rows, product)")
        .groupBy("site_id", "n_hours", "lag_rows")
        .agg(F.sum("product").alias("product"))
    )
    by_lag = "PARTITION BY site_id ORDER BY lag_rows"
    sum_sq = f"sum(if(lag_rows > 0, acf * acf, 0)) OVER ({by_lag} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    acf = sums.selectExpr(
        "* EXCEPT (product)",
        f"try_divide(product, first(product) OVER ({by_lag})) AS acf",
    )
    return acf.selectExpr(
        "*",
        f"if(lag_rows = 0, 0D, {Z_95}D * sqrt((1 + 2 * {sum_sq}) / n_hours)) AS band",
    )


def _durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF as the last Yule-Walker coefficient of each order up to the maximum lag in `acf`."""
    pacf = np.ones(len(acf))
    coefficients, error_variance = np.empty(0), 1.0
    for order in range(1, len(acf)):
        reflection = pacf[order] = (
            acf[order] - coefficients @ acf[order - 1 : 0 : -1]
        ) / error_variance
        coefficients = np.append(
            coefficients - reflection * coefficients[::-1], reflection
        )
        error_variance *= 1 - reflection * reflection
    return pacf


def partial_autocorrelation(acf: DataFrame, max_lag: int = MAX_PACF_LAG) -> DataFrame:
    """Compute `pacf` and its 95% confidence `band` from the output of `autocorrelation`.

    Lags are capped at `max_lag` or half the series length, whichever is smaller.
    """

    def compute_pacf(records: Iterator[Record]) -> Iterator[Record]:
        return (site | {"pacf": _durbin_levinson(site["acf"])} for site in records)

    acf_by_site = (
        acf.filter(f"lag_rows <= least({max_lag}, n_hours div 2)")
        .groupBy("site_id", "n_hours")
        .agg(F.expr("sort_array(collect_list(struct(lag_rows, acf))).acf AS acf"))
    )
    return (
        blocks.map_records(
            acf_by_site,
            compute_pacf,
            "site_id bigint, n_hours bigint, pacf array<double>",
        )
        .selectExpr("site_id", "n_hours", "posexplode(pacf) AS (lag_rows, pacf)")
        .selectExpr(
            "site_id",
            "lag_rows",
            "pacf",
            f"if(lag_rows = 0, 0D, {Z_95}D / sqrt(n_hours)) AS band",
        )
    )


def significant_lags(
    acf: DataFrame, pacf: DataFrame, period: int = SEASON_ROWS
) -> DataFrame:
    """Summarize each site's statistically significant lags and the multiple of `period` with the highest `acf`."""
    daily_sort_key = f"if(lag_rows > 0 AND lag_rows % {period} = 0, struct(round(acf, 9), -lag_rows), NULL)"
    pacf_summary = pacf.groupBy("site_id").agg(
        F.expr(
            "sort_array(collect_list(if(lag_rows > 0 AND abs(pacf) > band, lag_rows, NULL))) AS pacf_lags"
        )
    )
    acf_summary = acf.groupBy("site_id").agg(
        F.expr(
            "max(if(lag_rows > 0 AND abs(acf) > band, lag_rows, NULL)) AS last_acf_lag"
        ),
        F.expr(f"max_by(lag_rows, {daily_sort_key}) AS best_daily_lag"),
        F.expr(f"max_by(acf, {daily_sort_key}) AS best_daily_acf"),
    )
    return pacf_summary.join(acf_summary, "site_id")


def decompose(series: DataFrame, period: int = SEASON_ROWS) -> DataFrame:
    """Decompose output into additive `trend`, `seasonal` and `residual` components.

    Sites with fewer than two full periods are dropped. The trend is a centred moving average over one period,
    so the trend and residual are null at both ends of the series.
    """
    require_positive(period=period)
    half = period // 2
    rolling_sum = f"sum({TARGET}) OVER ({{series}} ROWS BETWEEN {half} PRECEDING AND {half} FOLLOWING)"
    if period % 2 == 0:
        rolling_sum += f" - (lag({TARGET}, {half}) OVER ({{series}}) + lead({TARGET}, {half}) OVER ({{series}})) / 2"
    trend = f"if(pos >= {half} AND pos < n_hours - {half}, ({rolling_sum}) / {period}, NULL)"
    eligible_series = series.filter(f"n_hours >= {2 * period}").select(
        *HOUR_KEY, "pos", "n_hours", TARGET
    )
    with_trend = segments.add_sliding_aggregates(
        eligible_series, {"trend": trend}, before=half, after=half
    )
    seasonal_means = (
        with_trend.groupBy(
            "site_id", *segments.EXTENT, F.expr(f"pos % {period} AS phase")
        )
        .agg(F.expr(f"avg({TARGET} - trend) AS mean"))
        .groupBy("site_id", *segments.EXTENT)
        .agg(
            F.expr("sort_array(collect_list(struct(phase, mean))).mean AS cycle"),
            F.expr("avg(mean) AS cycle_mean"),
        )
    )
    return (
        segments.join_summary(with_trend, seasonal_means, SITE_KEY)
        .selectExpr(
            *HOUR_KEY,
            "pos",
            TARGET,
            "trend",
            f"cycle[int(pos % {period})] - cycle_mean AS seasonal",
        )
        .selectExpr("*", f"{TARGET} - trend - seasonal AS residual")
    )


def largest_residuals(decomposed: DataFrame, top: int = TOP_RESIDUALS) -> DataFrame:
    """Return each site's `top` hours with the largest non-zero absolute residuals, with their rank in `place`."""
    abs_residual = F.expr("abs(round(residual, 6))")
    rank = F.row_number().over(
        Window.partitionBy("site_id").orderBy(F.desc("size"), "ts")
    )
    ranked = decomposed.withColumn("size", abs_residual).withColumn("place", rank)
    return ranked.filter(f"place <= {top} AND size > 0").drop("size")
