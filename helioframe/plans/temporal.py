"""Time series analysis of each site's output, used to choose the model and its lookback window."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.columns import HOUR_KEY, TARGET
from helioframe.operators import cleaning, distributions, segments, series, spectrum
from helioframe.settings import SEASON_ROWS
from helioframe.sources.storage import (
    job_folder,
    materialize,
    run_concurrently,
    save_table,
)
from helioframe.sources.tables import OUTPUT, WEATHER


def _series(output: DataFrame) -> DataFrame:
    return series.output_series(cleaning.deduplicate_output(output))


def output_acf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the autocorrelation (ACF) of each site's output at lags of up to a week, with confidence bands."""
    return series.autocorrelation(_series(OUTPUT.read(spark, tables_dir))).drop(
        "n_hours"
    )


def output_pacf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of each site's output, which controls for shorter lags."""
    acf = series.autocorrelation(
        _series(OUTPUT.read(spark, tables_dir)), series.MAX_PACF_LAG
    )
    return series.partial_autocorrelation(acf)


def informative_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the statistically significant ACF and PACF lags of each site's output."""
    acf = segments.shared(
        series.autocorrelation(_series(OUTPUT.read(spark, tables_dir)))
    )
    return series.significant_lags(acf, series.partial_autocorrelation(acf))


def seasonal_decompose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose each site's output into trend, daily seasonality and residual."""
    return series.decompose(_series(OUTPUT.read(spark, tables_dir)))


def residual_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten hours per site with the largest absolute decomposition residuals, joined with their weather."""
    events = series.largest_residuals(seasonal_decompose(spark, tables_dir))
    weather = cleaning.deduplicate_weather(WEATHER.read(spark, tables_dir))
    return events.join(weather.hint("merge"), list(HOUR_KEY), "left").select(
        "site_id",
        "place",
        "ts",
        TARGET,
        "residual",
        "ghi",
        "clouds_all",
        "weather_description",
    )


def power_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the full power spectrum (periodogram) of each site's output."""
    return spectrum.periodogram(_series(OUTPUT.read(spark, tables_dir))).drop("n_hours")


def dominant_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each site's top five periods by spectral power, expected to be the daily cycle and its harmonics."""
    return spectrum.strongest_periods(
        spectrum.periodogram(_series(OUTPUT.read(spark, tables_dir)))
    )


def temporal_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one time series summary row per site, with nulls where the series is too short or constant.

    Saves `acf`, `pacf`, `decomposition`, `daily` and `spectrum`, and derives the summary from those tables.
    """
    folder = job_folder(spark, "temporal", out_dir)
    output = OUTPUT.read(spark, tables_dir)
    output_series = materialize(_series(output), "output-series")

    def save_autocorrelations() -> tuple[DataFrame, DataFrame]:
        saved_acf = save_table(series.autocorrelation(output_series), f"{folder}/acf")
        return saved_acf, save_table(
            series.partial_autocorrelation(saved_acf), f"{folder}/pacf"
        )

    (acf, pacf), decomposition, daily_profile, periodogram = run_concurrently(
        spark,
        save_autocorrelations,
        lambda: save_table(series.decompose(output_series), f"{folder}/decomposition"),
        lambda: save_table(
            distributions.hour_of_day_quartiles(output), f"{folder}/daily"
        ),
        lambda: save_table(spectrum.periodogram(output_series), f"{folder}/spectrum"),
    )
    # Each DataFrame has its own metric columns, so a union and a single aggregation combine them without joins.
    metric_dfs = [
        output_series.filter("pos = 0").select("site_id", "n_hours"),
        acf.filter("lag_rows IN (24, 168)").select("site_id", "lag_rows", "acf"),
        pacf.filter("lag_rows = 24").select("site_id", "pacf"),
        decomposition.filter(f"pos < {SEASON_ROWS}").select("site_id", "seasonal"),
        daily_profile.selectExpr(
            "site_id", "hour_of_day", "struct(round(q50, 9), -hour_of_day) AS height"
        ),
        spectrum.strongest_periods(periodogram, top=1).select(
            "site_id", "period_hours"
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("site_id")
        .agg(
            F.expr("max(n_hours) AS n_hours"),
            F.expr("max(acf) FILTER (WHERE lag_rows = 24) AS acf_24"),
            F.expr("max(acf) FILTER (WHERE lag_rows = 168) AS acf_168"),
            F.expr("max(pacf) AS pacf_24"),
            F.expr("max(seasonal) - min(seasonal) AS seasonal_range"),
            F.expr("max_by(hour_of_day, height) AS peak_hour"),
            F.expr("max(period_hours) AS main_period_hours"),
        )
        .filter("n_hours IS NOT NULL")
    )
