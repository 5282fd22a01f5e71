"""Validation and ingestion jobs for workbook sheets uploaded by sites without a feed.

Sheets are read from the `sheet_files` table, or from a folder of CSV files if `sheet_dir` is given (see
`sheet_pieces.read_folder` for its layout).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.columns import COORDINATES, HOUR_KEY, MEASURES, TARGET
from helioframe.operators import alignment, cleaning
from helioframe.sources import sheets
from helioframe.sources.storage import (
    job_folder,
    materialize,
    run_concurrently,
    save_report,
    save_table,
)


def validate_sheets(
    spark: SparkSession, tables_dir: str, sheet_dir: str | None = None
) -> DataFrame:
    """Validate each sheet's shape and required columns, and count its malformed lines."""
    return sheets.check_sheets(sheets.read_sheets(spark, tables_dir, sheet_dir))


def detect_time_column(
    spark: SparkSession, tables_dir: str, sheet_dir: str | None = None
) -> DataFrame:
    """Detect each sheet's time column from its header names and the fraction of cells that parse as timestamps."""
    return sheets.find_time_columns(sheets.read_sheets(spark, tables_dir, sheet_dir))


def load_weather_sheets(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    sheet_dir: str | None = None,
) -> DataFrame:
    """Load all weather sheets into one typed DataFrame, matching columns by name. Saves `malformed_lines`."""
    folder = job_folder(spark, "weather-sheets", out_dir)
    files = sheets.read_sheets(spark, tables_dir, sheet_dir).filter("feed = 'wx'")
    save_report(sheets.malformed_lines(files), f"{folder}/malformed_lines")
    return sheets.weather_lines(files)


def load_pv_sheets(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    sheet_dir: str | None = None,
) -> DataFrame:
    """Load all two-column PV output sheets into one typed DataFrame. Saves `rejected_files` and `malformed_lines`."""
    folder = job_folder(spark, "output-sheets", out_dir)
    files = sheets.read_sheets(spark, tables_dir, sheet_dir).filter("feed = 'pv'")
    run_concurrently(
        spark,
        lambda: save_report(
            sheets.check_sheets(files).filter("status = 'wrong_width'"),
            f"{folder}/rejected_files",
        ),
        lambda: save_report(sheets.malformed_lines(files), f"{folder}/malformed_lines"),
    )
    return sheets.output_lines(files)


def _summarize_dropped_lines(files: DataFrame, joined: DataFrame) -> DataFrame:
    """Report whether each file was rejected and how many of its lines produced no hourly record in its feed."""
    statuses = sheets.check_sheets(files)
    retained_counts = (
        joined.selectExpr("inline(array(wx_reading_id, pv_reading_id))")
        .groupBy("file_id")
        .count()
    )
    return statuses.join(retained_counts, "file_id", "left").select(
        *statuses.columns,
        F.col("status").isin(*sheets.REJECTED_STATUSES).cast("int").alias("rejected"),
        F.expr("n_lines - coalesce(count, 0) AS n_dropped"),
    )


def sheets_to_hours(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    sheet_dir: str | None = None,
) -> DataFrame:
    """Convert uploaded sheets to aligned hourly records, with source file and line number for lineage.

    Saves `hours`, `files` (rejected files and dropped lines) and `coverage` (matched and unmatched hours).
    """
    folder = job_folder(spark, "sheet-hours", out_dir)
    files = sheets.read_sheets(spark, tables_dir, sheet_dir)
    joined = materialize(
        alignment.join_feeds(*sheets.as_feeds(files), how="full"), "paired-lines"
    )
    matched = cleaning.to_float32(
        cleaning.fill_missing(joined.filter("in_weather AND in_output"))
    )
    lineage = (
        f"{feed}_reading_id.{name} AS {feed}_{name}"
        for feed in ("wx", "pv")
        for name in ("file_id", "line_no")
    )
    hours = matched.selectExpr(
        *HOUR_KEY, *lineage, *COORDINATES, *MEASURES, "weather_description", TARGET
    )
    saved_hours, _, _ = run_concurrently(
        spark,
        lambda: save_table(hours, f"{folder}/hours"),
        lambda: save_report(
            _summarize_dropped_lines(files, joined),
            f"{folder}/files",
            ["rejected", "n_dropped"],
        ),
        lambda: save_report(
            alignment.coverage_counts(joined),
            f"{folder}/coverage",
            alignment.COVERAGE_COUNTS,
        ),
    )
    return saved_hours
