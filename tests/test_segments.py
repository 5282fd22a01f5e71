"""Tests that segmented window aggregates match a single window over the full series."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.columns import MODEL_KEY
from helioframe.operators import naive, segments, splits
from helioframe.settings import CROSS_VALIDATION, HOLDOUT
from helioframe.sources.storage import save_table, stored_bytes
from tests.building import make_df, values


@pytest.fixture
def patchy(spark):
    """Return readings for two sites with uneven row counts per year, missing years and an all-null year."""
    rng = np.random.default_rng(2)
    rows = [
        (
            site,
            datetime(year, 1, day),
            None if year == 2003 or day == 2 else float(rng.integers(100)),
        )
        for site in (1, 2)
        for year, n_days in ((2001, 9), (2002, 1), (2003, 2), (2007, 5 * site))
        for day in range(1, n_days + 1)
    ]
    return make_df(spark, "site_id bigint, ts timestamp_ntz, kwp double", rows)


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_running_and_overall_aggregates_match_unsegmented_window(patchy, direction):
    running_aggs = {"n": segments.COUNT, "total": ("sum", "kwp"), "low": ("min", "kwp")}
    actual = segments.add_running_aggregates(
        patchy, running_aggs, {"high": ("max", "kwp")}, backwards=direction == "DESC"
    )
    over_clause = f"OVER (PARTITION BY site_id ORDER BY ts {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = patchy.selectExpr(
        "*",
        f"count(1) {over_clause} AS n",
        f"zeroifnull(sum(kwp) {over_clause}) AS total",
        f"min(kwp) {over_clause} AS low",
        "max(kwp) OVER (PARTITION BY site_id) AS high",
    )
    assert values(actual, *expected.columns) == values(expected, *expected.columns)


@pytest.mark.parametrize("segment_rows", [2, 7])
def test_sliding_aggregates_span_segment_boundaries(patchy, segment_rows):
    aggs = {
        "back": "lag(kwp, 5) OVER ({series})",
        "around": "sum(kwp) OVER ({series} ROWS BETWEEN 1 PRECEDING AND 3 FOLLOWING)",
    }
    actual = segments.add_sliding_aggregates(
        splits.add_hour_index(patchy),
        aggs,
        before=5,
        after=3,
        segment_rows=segment_rows,
    )
    window_spec = "PARTITION BY site_id ORDER BY ts"
    expected = patchy.withColumns(
        {name: F.expr(expr.format(series=window_spec)) for name, expr in aggs.items()}
    )
    assert values(actual, *expected.columns) == values(expected, *expected.columns)


def test_join_summary_matches_left_join(patchy):
    df = splits.add_hour_index(patchy).withColumn("part", F.expr("pos % 3"))
    join_keys = ["site_id", "part"]
    summary = (
        df.filter("part > 0 AND pos < 6")
        .groupBy(*join_keys, *segments.EXTENT)
        .agg(F.sum("kwp").alias("sum"))
    )
    actual = segments.join_summary(df, summary, join_keys)
    expected = df.join(summary, join_keys, "left")
    assert values(actual, "site_id", "ts", "sum") == values(
        expected, "site_id", "ts", "sum"
    )


def test_single_long_series_is_distributed_across_partitions(uncoalesced):
    hourly_df = uncoalesced.range(300_000).selectExpr(
        "1L AS site_id",
        "TIMESTAMP_NTZ '1990-01-01 00:00:00' + INTERVAL 1 HOUR * id AS ts",
        "id",
    )
    indexed = (
        splits.add_hour_index(hourly_df)
        .select("id", "pos", F.spark_partition_id().alias("task"))
        .toArrow()
    )
    assert indexed["pos"].equals(indexed["id"])
    assert np.bincount(indexed["task"]).max() < len(indexed) / 3


def test_sort_partition_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    df = spark.range(600).selectExpr(
        "id % 60 AS site_id", "TIMESTAMP_NTZ '2020-01-01' + INTERVAL 1 DAY * id AS ts"
    )
    df = save_table(df, str(tmp_path))
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        segments, "HOUR_BYTES_PER_TASK", stored_bytes(df) // (2 * parallelism)
    )
    indexed_df = segments.add_running_aggregates(df, {"pos": segments.COUNT})
    assert indexed_df.rdd.getNumPartitions() >= 2 * parallelism
    assert values(indexed_df, "site_id", "pos") == [
        (site, pos) for site in range(60) for pos in range(10)
    ]


@pytest.mark.parametrize("season", [1, 4])
def test_segmented_naive_errors_span_short_and_missing_years(patchy, season):
    indexed_df = splits.add_hour_index(patchy)
    errors = values(
        naive.in_sample_errors(indexed_df, [HOLDOUT, CROSS_VALIDATION], season),
        *MODEL_KEY,
        "naive_mae",
    )
    for split in (HOLDOUT, CROSS_VALIDATION):
        expected = naive.in_sample_error(
            splits.assign_folds(naive.add_naive_error(indexed_df, season), split)
        )
        actual = [
            (site, fold, error)
            for site, mode, fold, error in errors
            if mode == split.mode
        ]
        assert actual == values(expected, "site_id", "fold", "naive_mae")
