"""Data profiling jobs for the raw feeds. Each report chart is produced as a table, and no values are imputed."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from helioframe.columns import COORDINATES, MEASURES, MEASURES_AND_TARGET, TARGET
from helioframe.operators import (
    alignment,
    cleaning,
    correlation,
    distributions,
    estimates,
    summaries,
)
from helioframe.settings import UTC_OFFSET_HOURS
from helioframe.sources.files import write_csv
from helioframe.sources.storage import (
    estimate_feed_tasks,
    job_folder,
    materialize,
    run_concurrently,
    save_report,
    save_table,
)
from helioframe.sources.tables import OUTPUT, WEATHER, read_feeds

_WEATHER_COLUMNS = ("dt_iso", *COORDINATES, *MEASURES, "weather_description")
_OUTPUT_COLUMNS = ("date_time", TARGET)


@dataclass(frozen=True)
class _ReportSection:
    """A report section: `metrics` from a saved `table`, filtered by the `wanted` predicate and labelled by `item`."""

    name: str
    table: str
    item: str
    metrics: tuple[str, ...]
    wanted: str = "true"

    def figures(self, rows: DataFrame) -> DataFrame:
        id_exprs = "site_id", f"'{self.name}' AS section", f"{self.item} AS item"
        wide_df = rows.filter(self.wanted).selectExpr(
            *id_exprs, *(f"double({name}) AS {name}" for name in self.metrics)
        )
        return wide_df.unpivot(
            ["site_id", "section", "item"], list(self.metrics), "metric", "amount"
        )


_REPORT_SECTIONS = (
    _ReportSection(
        "missing",
        table="missing",
        item="concat(feed, '.', column_name)",
        metrics=("n_missing",),
    ),
    _ReportSection(
        "stats", table="statistics", item="measure", metrics=("mean_value", "std_value")
    ),
    _ReportSection(
        "correlation",
        table="correlations",
        item="var_a",
        metrics=("r",),
        wanted="var_b = 'kwp' AND var_a != 'kwp'",
    ),
    _ReportSection(
        "classes", table="classes", item="weather_description", metrics=("pct",)
    ),
    _ReportSection("box", table="boxes", item="weather_description", metrics=("q50",)),
    _ReportSection(
        "daily",
        table="daily",
        item="lpad(string(hour_of_day), 2, '0')",
        metrics=("q50",),
    ),
)


def _preview(weather: DataFrame, output: DataFrame) -> DataFrame:
    first_readings = cleaning.union_feeds(
        summaries.get_first_readings(weather), summaries.get_first_readings(output)
    )
    return first_readings.selectExpr(
        "site_id", "feed", "row_no", "reading_id", *_WEATHER_COLUMNS, *_OUTPUT_COLUMNS
    )


def _missing_counts(weather_summary: DataFrame, output: DataFrame) -> DataFrame:
    counts = summaries.explode_summary(
        weather_summary, "missing"
    ), summaries.missing_counts(output, _OUTPUT_COLUMNS)
    return cleaning.union_feeds(*counts).select(
        "site_id", "feed", "column_name", "n_rows", "n_missing"
    )


def _save_statistics(weather_summary: DataFrame, folder: str) -> DataFrame:
    statistics = summaries.explode_summary(weather_summary, "statistics").selectExpr(
        "site_id",
        "measure",
        "n_values",
        "mean_value",
        "std_value",
        "mean_value - std_value AS band_low",
        "mean_value + std_value AS band_high",
    )
    saved_statistics = save_table(statistics, f"{folder}/statistics")
    write_csv(
        saved_statistics.select("site_id", "measure", "mean_value", "std_value"),
        f"{folder}/statistics_csv",
    )
    return saved_statistics


def _correlations(
    class_hours: DataFrame, output: DataFrame, offset_hours: int
) -> DataFrame:
    n_tasks = estimate_feed_tasks(class_hours, output)
    hourly_weather = cleaning.deduplicate_by_hour(class_hours, n_tasks=n_tasks)
    joined = alignment.join_hourly_tables(
        hourly_weather, cleaning.deduplicate_output(output, offset_hours, n_tasks)
    )
    return correlation.correlation_pairs(joined, MEASURES_AND_TARGET)


def _box_plot_statistics(
    class_hours: DataFrame, output: DataFrame, offset_hours: int
) -> DataFrame:
    counts = distributions.output_counts_by_class(class_hours, output, offset_hours)
    box_stats = distributions.box_statistics(counts, ["site_id", "weather_description"])
    return box_stats.withColumnRenamed("n_values", "n_pairs")


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five raw rows per site and feed."""
    return _preview(*read_feeds(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count missing values per site in every data column of both raw feeds."""
    weather, output = read_feeds(spark, tables_dir)
    return _missing_counts(
        summaries.summarize(weather, counted=_WEATHER_COLUMNS), output
    )


def numeric_stats(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each raw measure's mean and standard deviation per site. Saves `statistics` and `statistics_csv`."""
    summary = summaries.summarize(WEATHER.read(spark, tables_dir), measured=MEASURES)
    return _save_statistics(summary, job_folder(spark, "statistics", out_dir))


def measure_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each raw weather measure per site."""
    return distributions.histograms(WEATHER.read(spark, tables_dir))


def class_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weather class frequencies per site, excluding sites where the column is high-cardinality free text."""
    return summaries.category_frequencies(
        WEATHER.read(spark, tables_dir), "weather_description"
    )


def output_by_class(
    spark: SparkSession, tables_dir: str, offset_hours: int = UTC_OFFSET_HOURS
) -> DataFrame:
    """Compute box-plot statistics of output per site and weather class."""
    weather, output = read_feeds(spark, tables_dir)
    return _box_plot_statistics(
        cleaning.aggregate_hourly_classes(weather, offset_hours), output, offset_hours
    )


def correlation_matrix(
    spark: SparkSession, tables_dir: str, offset_hours: int = UTC_OFFSET_HOURS
) -> DataFrame:
    """Compute each site's correlation matrix of weather measures and output."""
    joined = alignment.join_feeds(*read_feeds(spark, tables_dir), offset_hours)
    return correlation.correlation_pairs(joined, MEASURES_AND_TARGET)


def fleet_correlations(
    spark: SparkSession, tables_dir: str, offset_hours: int = UTC_OFFSET_HOURS
) -> DataFrame:
    """Compute the fleet-wide correlation matrix of weather measures per year, to reveal drift between inputs."""
    hourly_weather = cleaning.deduplicate_weather(
        WEATHER.read(spark, tables_dir), offset_hours
    )
    return correlation.correlation_pairs(hourly_weather, MEASURES, ["year"])


def daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the median and quartiles of output per site and hour of day."""
    return distributions.hour_of_day_quartiles(OUTPUT.read(spark, tables_dir))


def feature_ranking(
    spark: SparkSession,
    tables_dir: str,
    top: int = correlation.TOP_FEATURES,
    offset_hours: int = UTC_OFFSET_HOURS,
) -> DataFrame:
    """Rank numeric and categorical weather features together by their association with each site's output."""
    weather, output = read_feeds(spark, tables_dir)
    joined = alignment.join_feeds(weather, output, offset_hours)
    scores = correlation.score_features(joined, *summaries.feature_columns(weather))
    return correlation.rank_features(scores, top).drop("n_pairs")


def daily_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate the `daily_profile` quartiles in a single pass, with at most 1% rank error."""
    return estimates.hour_of_day_quartiles(OUTPUT.read(spark, tables_dir))


def measure_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate the fleet-wide percentiles of each measure, including the tails.

    Useful when sentinel values and spikes make histograms unreadable.
    """
    return estimates.fleet_percentiles(WEATHER.read(spark, tables_dir))


def coverage_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate the distinct site and site-hour counts per feed and month, as a quick check before alignment."""
    return estimates.monthly_coverage(*read_feeds(spark, tables_dir))


def profile_feeds(
    weather: DataFrame,
    output: DataFrame,
    folder: str,
    with_distributions: bool = True,
    with_daily: bool = True,
    offset_hours: int = UTC_OFFSET_HOURS,
) -> DataFrame:
    """Profile both raw feeds, save one table per chart in `folder`, and return the summary metrics.

    Always saves `preview`, `missing`, `statistics`, `statistics_csv`, `series` and `correlations`.
    `with_distributions` adds `histograms`, `classes` and `boxes`, and `with_daily` adds `daily`.
    The weather feed's missing counts, statistics and ranges share one aggregation, and its timestamps are parsed once.
    """
    spark, saved_tables = weather.sparkSession, {}
    enabled = {"daily": with_daily} | dict.fromkeys(
        ("histograms", "classes", "boxes"), with_distributions
    )

    def make_save_task(
        name: str, build: Callable[..., DataFrame], *args: object, **kwargs: object
    ) -> Callable[[], None]:
        def save() -> None:
            if enabled.get(name, True):
                saved_tables[name] = save_table(
                    build(*args, **kwargs), f"{folder}/{name}"
                )

        return save

    def save_summary_tables() -> None:
        summary = materialize(
            summaries.summarize(weather, _WEATHER_COLUMNS, MEASURES), "weather-summary"
        )
        saved_tables["missing"], saved_tables["statistics"], _ = run_concurrently(
            spark,
            lambda: save_report(
                _missing_counts(summary, output), f"{folder}/missing", ["n_missing"]
            ),
            lambda: _save_statistics(summary, folder),
            make_save_task(
                "histograms", distributions.histograms, weather, summary=summary
            ),
        )

    def save_correlations_and_box_stats() -> None:
        hourly_args = (
            materialize(
                cleaning.aggregate_hourly_classes(weather, offset_hours), "class-hours"
            ),
            output,
            offset_hours,
        )
        run_concurrently(
            spark,
            make_save_task("correlations", _correlations, *hourly_args),
            make_save_task("boxes", _box_plot_statistics, *hourly_args),
        )

    run_concurrently(
        spark,
        save_correlations_and_box_stats,
        save_summary_tables,
        make_save_task("preview", _preview, weather, output),
        make_save_task("series", distributions.ordered_readings, output),
        make_save_task(
            "classes", summaries.category_frequencies, weather, "weather_description"
        ),
        make_save_task("daily", distributions.hour_of_day_quartiles, output),
    )
    sections = (
        section.figures(saved_tables[section.table])
        for section in _REPORT_SECTIONS
        if section.table in saved_tables
    )
    return reduce(DataFrame.unionByName, sections).filter("amount IS NOT NULL")


def profile_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    with_distributions: bool = True,
    with_daily: bool = True,
    offset_hours: int = UTC_OFFSET_HOURS,
) -> DataFrame:
    """Run `profile_feeds` on both stored feeds and return each site's summary metrics in long format."""
    folder = job_folder(spark, "profile", out_dir)
    return profile_feeds(
        *read_feeds(spark, tables_dir),
        folder,
        with_distributions,
        with_daily,
        offset_hours,
    )
