"""Streaming queries over the meter feed: recent history per site and daily errors of issued forecasts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helioframe.columns import HOUR_KEY, SITE_KEY, TARGET
from helioframe.operators import cleaning, scoring
from helioframe.operators.scoring import DAY_KEY
from helioframe.settings import HOURLY_WINDOWS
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

HISTORY_SCHEMA = "site_id bigint, hours array<struct<ts: timestamp_ntz, reading_id: bigint, kwp: double>>"
ERRORS_SCHEMA = "site_id bigint, model_name string, local_date date, n_cells bigint, mae double, rmse double"

_HOUR_STRUCT = f"struct(ts, reading_id, {TARGET})"


def _clean_output(output: DataFrame) -> DataFrame:
    return cleaning.null_non_finite(
        cleaning.add_output_timestamps(output).select(*HOUR_KEY, "reading_id", TARGET)
    )


def open_histories(
    spark: SparkSession,
    path: str,
    history_hours: int = HOURLY_WINDOWS.history,
    n_buckets: int = 64,
    maintenance: MaintenancePolicy = DEFAULT_MAINTENANCE,
) -> MergedTable:
    """Open the table at `path` that holds each site's latest `history_hours` hours. Evicted hours never reappear."""
    recency_rank = F.row_number().over(
        Window.partitionBy("site_id").orderBy(F.desc("ts"))
    )
    sorted_hours = F.expr(f"sort_array(collect_list({_HOUR_STRUCT})) AS hours")

    def keep_latest(histories: DataFrame) -> DataFrame:
        hours = cleaning.deduplicate_by_hour(
            histories.selectExpr("site_id", "inline(hours)")
        )
        return (
            hours.withColumn("age", recency_rank)
            .filter(f"age <= {history_hours}")
            .groupBy("site_id")
            .agg(sorted_hours)
        )

    return MergedTable(
        spark,
        path,
        HISTORY_SCHEMA,
        partition_by_site_bucket(n_buckets),
        MergeRule(SITE_KEY, keep_latest),
        maintenance,
    )


def start_histories(
    output: DataFrame, table: MergedTable, runner: StreamRunner
) -> StreamingQuery:
    """Start a stream that updates each site's recent history. Each micro-batch writes only its own hours."""
    return runner.start(
        _clean_output(output).selectExpr("site_id", f"array({_HOUR_STRUCT}) AS hours"),
        table.merge,
    )


def forecast_inputs(
    table: MergedTable, history_hours: int = HOURLY_WINDOWS.history
) -> DataFrame:
    """Return each site's stored history as `y_hist`, oldest first, and whether it is long enough for a forecast."""
    return table.read().selectExpr(
        "site_id",
        "size(hours) AS n_rows",
        "array_min(hours.ts) AS first_ts",
        "array_max(hours.ts) AS last_ts",
        f"hours.{TARGET} AS y_hist",
        f"size(hours) = {history_hours} AS is_ready",
    )


def open_daily_errors(
    spark: SparkSession,
    path: str,
    period: str = "day",
    maintenance: MaintenancePolicy = DEFAULT_MAINTENANCE,
) -> MergedTable:
    """Open the table at `path` that backs `read_daily_errors`.

    A day without error metrics has a tombstone row of nulls, which supersedes its older rows.
    """
    return MergedTable(
        spark,
        path,
        ERRORS_SCHEMA,
        partition_by_period("local_date", period),
        keep_latest_by(*DAY_KEY),
        maintenance,
    )


def read_daily_errors(table: MergedTable) -> DataFrame:
    """Read the stored error metrics, with one row per site, model and date."""
    return table.read().filter("n_cells IS NOT NULL")


def start_daily_errors(
    output: DataFrame, forecasts: DataFrame, table: MergedTable, runner: StreamRunner
) -> StreamingQuery:
    """Start a stream that updates each model's daily error per site as measured output arrives.

    The state is one row per site and day, holding the first reading of each hour. A micro-batch rescores
    only the days it touches, so a corrected reading can also remove a result row.
    """
    first_readings = (
        f"struct({hour} AS hour_of_day, min_by({TARGET}, if(hour = {hour}, reading_id, NULL)) AS y_true)"
        for hour in range(24)
    )
    daily_actuals = (
        _clean_output(output)
        .selectExpr("*", "date(ts) AS local_date", "hour(ts) AS hour")
        .groupBy(*DAY_KEY)
        .agg(F.expr(f"array({', '.join(first_readings)}) AS measured"))
    )

    def score_days(updated_days: DataFrame) -> DataFrame:
        min_day, max_day = updated_days.selectExpr(
            "min(unix_date(local_date))", "max(unix_date(local_date))"
        ).first()
        start_day = F.expr("unix_date(date(first_hour))")
        candidate_forecasts = forecasts.filter(
            start_day.between(
                F.lit(min_day) - F.expr("ceil(size(y_pred) / 24)"), F.lit(max_day)
            )
        )
        errors = scoring.pooled_errors(
            scoring.join_daily_actuals(candidate_forecasts, updated_days),
            [*DAY_KEY, "model_name"],
        )
        return updated_days.select(*DAY_KEY).join(errors, list(DAY_KEY), "left")

    def write_batch(updated_days: DataFrame) -> None:
        # Persist the batch: it is read more than once, and each read would otherwise update the state again.
        updated_days.persist()
        try:
            table.merge(score_days(updated_days))
        finally:
            updated_days.unpersist()

    return runner.start_aggregation(daily_actuals, write_batch)
