"""Backfill jobs. Each replays the stored feeds through an incremental job in batches and returns the result table.

Rerunning with the same `out_dir` resumes an interrupted run and ingests any new feed files. For live
feeds, start the same jobs from `helioframe.streaming` on your own streams.
"""

from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from helioframe.operators import blocks
from helioframe.sources.merged_table import (
    DEFAULT_MAINTENANCE,
    MergedTable,
    MaintenancePolicy,
)
from helioframe.sources.storage import job_folder, run_concurrently, save_report
from helioframe.sources.tables import FORECASTS, OUTPUT, WEATHER
from helioframe.streaming import hours, output, weather
from helioframe.streaming.backfill import DEFAULT_BACKFILL, Backfill, BackfillSettings
from helioframe.streaming.moments import StoredMoments
from helioframe.streaming.runner import StreamRunner

# Partition by month: stored feeds hold years of readings, so a backfill batch spans months rather than days.
_PERIOD = "month"


def _backfill_feeds(
    spark: SparkSession, tables_dir: str, folder: str, deliveries: BackfillSettings
) -> list[Backfill]:
    tasks = (
        partial(Backfill, spark, table, tables_dir, folder, deliveries)
        for table in (WEATHER, OUTPUT)
    )
    return run_concurrently(spark, *tasks)


def _build_merged_hours(
    spark: SparkSession,
    tables_dir: str,
    folder: str,
    deliveries: BackfillSettings,
    upkeep: MaintenancePolicy,
) -> MergedTable:
    table = hours.open_table(spark, f"{folder}/hours", _PERIOD, upkeep)
    feeds = _backfill_feeds(spark, tables_dir, folder, deliveries)
    for batches in zip_longest(*(feed.pending() for feed in feeds)):
        hours.merge_batch(
            table,
            *(
                feed.nothing() if batch is None else batch
                for feed, batch in zip(feeds, batches)
            ),
        )
    return table


def upsert_hours(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: BackfillSettings = DEFAULT_BACKFILL,
    upkeep: MaintenancePolicy = DEFAULT_MAINTENANCE,
) -> DataFrame:
    """Upsert batches of new, late and duplicate readings into a stored hourly table."""
    return _build_merged_hours(
        spark,
        tables_dir,
        job_folder(spark, "upsert-hours", out_dir),
        deliveries,
        upkeep,
    ).read()


def compact_hours(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: BackfillSettings = DEFAULT_BACKFILL,
    upkeep: MaintenancePolicy = DEFAULT_MAINTENANCE,
) -> DataFrame:
    """Update and compact the `upsert_hours` table so that it can be read with a plain scan.

    Saves `superseded`, a list of obsolete folders from earlier runs that your retention job can delete.
    """
    folder = job_folder(spark, "compact-hours", out_dir)
    table = _build_merged_hours(spark, tables_dir, folder, deliveries, upkeep)
    table.compact()
    superseded = [{"folder": path} for path in table.superseded_folders()]
    save_report(
        blocks.from_records(spark, superseded, "folder string"), f"{folder}/superseded"
    )
    return table.read()


def upsert_correlations(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: BackfillSettings = DEFAULT_BACKFILL,
    upkeep: MaintenancePolicy = DEFAULT_MAINTENANCE,
) -> DataFrame:
    """Incrementally update each site's correlation matrix of weather measures and output.

    Updates the `upsert_hours` table and saves `moments` alongside it. A rerun recomputes the moments only
    for the sites and months written since the previous run.
    """
    folder = job_folder(spark, "upsert-correlations", out_dir)
    table = _build_merged_hours(spark, tables_dir, folder, deliveries, upkeep)
    moments = StoredMoments(spark, f"{folder}/moments", table, upkeep)
    moments.refresh()
    return moments.correlations()


def stream_aligned_hours(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: BackfillSettings = DEFAULT_BACKFILL,
) -> DataFrame:
    """Align the weather and output streams by site and hour, handling late and duplicate readings."""
    folder = job_folder(spark, "stream-hours", out_dir)
    table = hours.open_table(spark, f"{folder}/hours", _PERIOD)
    streams = (
        feed.stream() for feed in _backfill_feeds(spark, tables_dir, folder, deliveries)
    )
    hours.start(*streams, table, StreamRunner(f"{folder}/progress")).awaitTermination()
    return hours.read_aligned_hours(table)


def stream_irradiance_features(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: BackfillSettings = DEFAULT_BACKFILL,
) -> DataFrame:
    """Enrich the weather stream with solar position and irradiance indices, keeping one row per reading."""
    folder = job_folder(spark, "stream-irradiance", out_dir)
    table = weather.open_enriched(spark, f"{folder}/readings", _PERIOD)
    readings = Backfill(spark, WEATHER, tables_dir, folder, deliveries).stream()
    weather.start_enriching(
        readings, table, StreamRunner(f"{folder}/progress")
    ).awaitTermination()
    return table.read()


def stream_measure_stats(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: BackfillSettings = DEFAULT_BACKFILL,
) -> DataFrame:
    """Maintain running missing counts, means, standard deviations and ranges per site and weather measure."""
    folder = job_folder(spark, "stream-statistics", out_dir)
    table = weather.open_statistics(spark, f"{folder}/statistics")
    readings = Backfill(spark, WEATHER, tables_dir, folder, deliveries).stream()
    weather.start_statistics(
        readings, table, StreamRunner(f"{folder}/progress")
    ).awaitTermination()
    return table.read()


def stream_latest_history(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: BackfillSettings = DEFAULT_BACKFILL,
) -> DataFrame:
    """Maintain each site's latest 72 hours of output as forecast input, updating as meter readings arrive."""
    folder = job_folder(spark, "stream-history", out_dir)
    table = output.open_histories(spark, f"{folder}/histories")
    readings = Backfill(spark, OUTPUT, tables_dir, folder, deliveries).stream()
    output.start_histories(
        readings, table, StreamRunner(f"{folder}/progress")
    ).awaitTermination()
    return output.forecast_inputs(table)


def stream_forecast_errors(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    deliveries: BackfillSettings = DEFAULT_BACKFILL,
) -> DataFrame:
    """Track each external model's daily forecast error per site as the measured output arrives."""
    folder = job_folder(spark, "stream-errors", out_dir)
    table = output.open_daily_errors(spark, f"{folder}/errors", _PERIOD)
    readings = Backfill(spark, OUTPUT, tables_dir, folder, deliveries).stream()
    forecasts = FORECASTS.read(spark, tables_dir)
    output.start_daily_errors(
        readings, forecasts, table, StreamRunner(f"{folder}/progress")
    ).awaitTermination()
    return output.read_daily_errors(table)
