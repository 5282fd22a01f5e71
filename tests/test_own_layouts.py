"""Tests for feeds with custom columns, atomic run commits, and exports with site-specific headers."""

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.columns import MEASURES
from helioframe.measures import Measures
from helioframe.operators import windows
from helioframe.sources import sheet_pieces, sheets
from helioframe.sources.layout import FeedLayout
from helioframe.sources.runs import RunFolder
from helioframe.sources.tables import OUTPUT, SHEET_FILES, WEATHER, read_feeds
from tests.building import make_df, hour, values

LAYOUT = FeedLayout("observed at", "read.at")
# Copies of standard measures, with names that need quoting or collide with the operators' intermediate columns.
CUSTOM_MEASURE_SOURCES = {
    "it's `m.s`": "wind_speed",
    "etr": "ghi",
    "measure_0": "temp_k",
    "Pressure": "pressure",
}
MEASURE_NAMES = (
    *(name for name in MEASURES if name != "pressure"),
    *CUSTOM_MEASURE_SOURCES,
)


def make_custom_feeds(spark, tables_dir):
    weather_df, output_df = read_feeds(spark, tables_dir)
    base_columns = [name for name in weather_df.columns if name != "pressure"]
    weather_df = weather_df.select(
        *base_columns,
        *(F.col(source).alias(name) for name, source in CUSTOM_MEASURE_SOURCES.items())
    )
    return weather_df.withColumnRenamed(
        "dt_iso", LAYOUT.weather_time
    ), output_df.withColumnRenamed("date_time", "read.at")


@pytest.fixture(scope="module")
def own_dir(spark, awkward_dir, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("own-layout"))
    for table, feed_df in zip((WEATHER, OUTPUT), make_custom_feeds(spark, awkward_dir)):
        feed_df.write.parquet(table.path(tables_dir))
    return tables_dir


def test_sheets_support_extra_measure_columns(spark):
    uploads = [
        (1, 1, "wx", "a", "dt_iso,UV index,Ghi\nt,7.5,1\nt,junk,2"),
        (2, 1, "wx", "b", "Ghi,dt_iso\n3,t"),
    ]
    weather_df, _ = sheets.as_feeds(
        sheet_pieces.as_single_chunks(make_df(spark, SHEET_FILES.schema, uploads)),
        10,
        ["UV index"],
    )
    assert Measures.of(weather_df).names == (*MEASURES, "UV index")
    assert values(weather_df, "ghi", "UV index") == [(1, 7.5), (2, None), (3, None)]


def test_failed_run_is_cleaned_up_and_never_becomes_current(spark, tmp_path):
    runs = RunFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no finished run"):
        runs.current()
    with runs.new_run({"attempt": 1}) as successful_run:
        Path(successful_run.path).mkdir()
    with pytest.raises(InterruptedError), runs.new_run({"attempt": 2}) as failed_run:
        Path(failed_run.path).mkdir()
        raise InterruptedError("stopped by the test")
    assert runs.current() == successful_run and runs.superseded_folders() == []
