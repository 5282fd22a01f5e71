"""Tests for the command-line interface."""

import pytest

from helioframe import cli

PREPARE_ARGS = ["prepare", "--weather-path", "w", "--pv-path", "o"]


@pytest.mark.parametrize(
    "options",
    [
        ["--split-mode", "random"],
        ["--split-train-ratio", "0.5"],
        ["--window-stride", "0"],
    ],
)
def test_invalid_settings_exit_before_spark_starts(options):
    with pytest.raises(SystemExit):
        cli.parse_command([*PREPARE_ARGS, *options])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_command(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_save_as_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    cli.main(
        ["site_coords", "--tables-dir", awkward_dir, "--save-as", f"{tmp_path}/sites"]
    )
    assert spark.read.parquet(f"{tmp_path}/sites").count() == 10
