"""Tests for the outputs and logs of end-to-end jobs, including overwriting on rerun."""

import gzip
import logging
from pathlib import Path

import pytest
from helioframe.operators import windows
from helioframe.plans import datasets, feeds, profile, temporal, uploads
from helioframe.sources.folds import load_fold
from tests.building import values


def names(directory):
    return {entry.name for entry in directory.iterdir() if entry.is_dir()}


def test_preprocessing_exports_both_tables_and_reports_coverage(
    spark, awkward_dir, tmp_path, caplog
):
    feeds.preprocess_hours(spark, awkward_dir, str(tmp_path))
    with caplog.at_level(logging.INFO, "helioframe"):
        n_hours = feeds.preprocess_hours(spark, awkward_dir, str(tmp_path)).count()
    assert f"'n_matched': {n_hours}," in caplog.text
    for export in ("weather", "output"):
        assert (
            spark.read.csv(
                f"{tmp_path}/{export}", header=True, multiLine=True, escape='"'
            )
            .select("ts")
            .count()
            == n_hours
        )


@pytest.mark.parametrize("job", [feeds.preprocess_hours, feeds.csv_roundtrip])
def test_hourly_exports_are_gzipped_unless_compression_is_disabled(
    spark, awkward_dir, tmp_path, job
):
    def read_lines(pattern, decode):
        return {
            line
            for file in tmp_path.glob(pattern)
            for line in decode(file.read_bytes()).splitlines()
        }

    job(spark, awkward_dir, f"{tmp_path}/packed")
    job(spark, awkward_dir, f"{tmp_path}/plain", compression="none")
    assert (
        read_lines("packed/*/*.csv.gz", gzip.decompress)
        == read_lines("plain/*/*.csv", bytes)
        != set()
    )


def test_rejected_experiments_include_rejection_reason(spark, awkward_dir, tmp_path):
    datasets.plan_experiments(spark, awkward_dir, str(tmp_path))
    assert values(
        spark.read.parquet(f"{tmp_path}/rejected"), "experiment_id", "rejection"
    ) == [
        (7, "n_splits must be at least 2"),
        (8, "val_size must be positive"),
        (9, "unknown split_mode"),
        (10, "unknown split_mode"),
        (11, "ratios must sum to 1"),
        (12, "ratios must be positive"),
        (13, "stride must be positive"),
        (14, "batch_size must be positive"),
        (15, "unknown scaling_mode"),
    ]


def test_sheet_jobs_quarantine_malformed_lines_and_rejected_files(
    spark, awkward_dir, tmp_path
):
    uploads.load_weather_sheets(spark, awkward_dir, f"{tmp_path}/wx")
    uploads.load_pv_sheets(spark, awkward_dir, f"{tmp_path}/pv")
    uploads.sheets_to_hours(spark, awkward_dir, f"{tmp_path}/hours")
    assert values(
        spark.read.parquet(f"{tmp_path}/wx/malformed_lines"), "file_id", "line_no"
    ) == [(10, 16), (10, 18), (10, 19)]
    assert values(spark.read.parquet(f"{tmp_path}/pv/rejected_files"), "file_id") == [
        16,
        17,
    ]
    audit_df = spark.read.parquet(f"{tmp_path}/hours/files").filter(
        "file_id IN (10, 13, 16)"
    )
    assert values(audit_df, "file_id", "rejected", "n_lines", "n_dropped") == [
        (10, 0, 19, 4),
        (13, 0, 15, 15),
        (16, 1, 2, 2),
    ]


def test_profile_sections_can_be_disabled(spark, awkward_dir, tmp_path):
    report = profile.profile_report(
        spark, awkward_dir, str(tmp_path), with_distributions=False, with_daily=False
    )
    assert set(values(report, "section")) == {"missing", "stats", "correlation"}
    assert names(tmp_path) == {
        "preview",
        "missing",
        "statistics",
        "statistics_csv",
        "series",
        "correlations",
    }


def test_temporal_report_writes_tables_for_empty_feed(spark, empty_dir, tmp_path):
    assert temporal.temporal_report(spark, empty_dir, str(tmp_path)).count() == 0
    assert names(tmp_path) == {"acf", "pacf", "decomposition", "daily", "spectrum"}


@pytest.mark.parametrize("job", [datasets.fold_store])
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
