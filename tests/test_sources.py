"""Tests for table schemas, CSV exports, sheet directories, the fold store and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from helioframe.columns import MissingColumnsError
from helioframe.plans import uploads
from helioframe.sources import folds, sheet_pieces, sheets, storage
from helioframe.sources.tables import SHEET_FILES, WEATHER
from tests.building import make_df, hour, values
from tests.comparison import assert_same_table

# Synthetic strings covering CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    "a\rb",
    "\\",
    '\\"',
    "#",
    "null",
    "\ufeff",
    "\x00",
    "a\x00b",
    "\t",
]


def test_missing_column_raises_if_required_and_is_null_if_optional(
    spark, awkward_dir, tmp_path
):
    weather = WEATHER.read(spark, awkward_dir)
    weather.drop("rain_1h").write.parquet(f"{tmp_path}/dry")
    weather.drop("dt_iso", "ghi").write.parquet(f"{tmp_path}/broken")
    assert set(values(WEATHER.read_path(spark, f"{tmp_path}/dry"), "rain_1h")) == {None}
    with pytest.raises(MissingColumnsError, match="dt_iso, ghi"):
        WEATHER.read_path(spark, f"{tmp_path}/broken")


def test_sheets_load_identically_from_directory_and_table(spark, awkward_dir, tmp_path):
    for sheet in SHEET_FILES.read(spark, awkward_dir).collect():
        partition_dir = tmp_path / f"site_id={sheet.site_id}" / f"feed={sheet.feed}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{sheet.file_id}_{sheet.sheet_name} +1.csv").write_bytes(
            (sheet.csv_text or "").encode()
        )
    for job in (uploads.load_weather_sheets, uploads.load_pv_sheets):
        assert_same_table(
            job(spark, "", sheet_dir=str(tmp_path)).toArrow(),
            job(spark, awkward_dir).toArrow(),
        )


def test_large_sheets_load_in_parallel_and_preserve_line_numbers(uncoalesced, tmp_path):
    uncoalesced.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    # Synthetic data with empty, short and oversized lines, repeated headers and mixed LF/CRLF line endings.
    bad_lines = {3: "", 5: "1,2,3,4", 7: "Ghi,dt_iso,lat", 11: "é" * 1500}
    lines = [
        bad_lines.get(i % 60, f"{i},{hour(i)},45") + ("\n", "\r\n")[i % 2]
        for i in range(600)
    ]
    file_contents = {
        ("wx", "1_a.csv"): "\r\n" * 3000
        + "Ghi,dt_iso,lat\r\n"
        + "".join(lines)
        + "1,cut",
        ("pv", "2_a.csv"): "\ufeffat,kw\n" + "".join(f"junk,{i}\n" for i in range(900)),
        ("pv", "3_b.csv"): "\n" * 5000,
    }
    for (feed, name), text in file_contents.items():
        (tmp_path / f"site_id=1/feed={feed}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"site_id=1/feed={feed}/{name}").write_bytes(text.encode())
    split_df, unsplit_df = (
        sheet_pieces.read_folder(uncoalesced, str(tmp_path), size, 50)
        for size in (1000, 10**9)
    )
    assert unsplit_df.count() == 3 and split_df.filter("lines_before > 0").count() > 30
    assert (
        sheets.weather_lines(split_df).select(F.spark_partition_id()).distinct().count()
        >= 8
    )
    loaders = sheets.weather_lines, sheets.output_lines, sheets.malformed_lines
    for load in (*loaders, sheets.check_sheets, sheets.find_time_columns):
        assert_same_table(load(split_df).toArrow(), load(unsplit_df).toArrow())


def test_fold_partitions_are_overwritten_and_loaded_independently(spark, tmp_path):
    schema = "kwp int, fold int, split string"
    path = str(tmp_path / "folds")
    folds.overwrite_folds(
        make_df(spark, schema, [(1, 0, "train"), (2, 0, "val"), (3, 1, "val")]), path
    )
    folds.overwrite_folds(make_df(spark, schema, [(4, 1, "val")]), path)
    assert values(spark.read.parquet(path), "kwp") == [1, 2, 4]

    # Add a corrupt file to fold 0 to verify that loading another fold never opens it.
    (tmp_path / "folds/fold=0/split=val/part-corrupt.parquet").write_text("not Parquet")
    assert values(folds.load_fold(spark, path, 1, "val", schema), "kwp") == [4]


def test_materialize_writes_to_checkpoint_dir(spark):
    files_df = storage.materialize(spark.range(3), "numbers").select(
        F.input_file_name().alias("file")
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in values(files_df, "file")
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(cluster_session)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        storage.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
