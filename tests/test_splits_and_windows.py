"""Tests for time-based splits and their windows, batches and samples."""

import numpy as np
import pytest

from helioframe.functions.numeric import typed_array
from helioframe.operators import blocks, naive, splits, windows
from helioframe.plans import datasets
from helioframe.settings import SplitSettings, TrainingSettings, WindowSettings
from tests.building import make_hourly_output, values


@pytest.mark.parametrize(
    ("settings", "options"),
    [
        (SplitSettings, {"mode": "CV"}),
        (SplitSettings, {"train_ratio": 0.8, "val_ratio": 0.1}),
        (SplitSettings, {"train_ratio": 1.0, "val_ratio": 0.0}),
        (SplitSettings, {"train_ratio": float("nan")}),
        (SplitSettings, {"mode": "cv", "n_splits": 1}),
        (SplitSettings, {"mode": "cv", "val_size": 0}),
        (WindowSettings, {"stride": 0}),
        (WindowSettings, {"min_start": -1}),
        (TrainingSettings, {"epochs": 0}),
    ],
)
def test_invalid_settings_are_rejected(settings, options):
    with pytest.raises(ValueError):
        settings(**options)


def test_holdout_split_uses_double_arithmetic_and_skips_short_series(spark):
    split = SplitSettings(train_ratio=0.29, val_ratio=0.71)
    sizes = windows.split_sizes(
        splits.split_hours(make_hourly_output(spark, [0.0] * 100, [0.0] * 3), split)
    )
    assert values(sizes, "site_id", "split", "n_rows") == [
        (0, "train", 28),
        (0, "val", 72),
    ]


@pytest.mark.parametrize(
    ("options", "ends"),
    [({"n_splits": 2}, [(3, 6), (6, 9)]), ({"n_splits": 4, "val_size": 4}, [(4, 8)])],
)
def test_expanding_folds_stay_within_series_bounds(spark, options, ends):
    folds_df = splits.split_hours(
        make_hourly_output(spark, [0.0] * 11, [0.0] * 2),
        SplitSettings(mode="cv", **options),
    )
    assert values(folds_df, "site_id", "fold", "pos", "split") == [
        (0, fold, pos, "train" if pos < train_end else "val")
        for fold, (train_end, val_end) in enumerate(ends)
        for pos in range(val_end)
    ]


@pytest.mark.parametrize(
    ("window", "block_rows"),
    [
        (WindowSettings(3, 2), 1),
        (WindowSettings(3, 2, stride=2), 5),
        (WindowSettings(2, 1, stride=7, min_start=3), 4),
    ],
)
def test_samples_match_series_slices_for_any_block_size(spark, window, block_rows):
    series = [None if i % 9 == 4 else float(i) for i in range(50)]
    indexed_df = splits.add_hour_index(make_hourly_output(spark, series))
    folds_df = splits.assign_folds(indexed_df)
    samples = windows.build_samples(
        folds_df,
        typed_array(["-pos"], "float"),
        window,
        future_covariates=True,
        block_rows=block_rows,
    )
    starts = [
        split_start + offset
        for split_start, split_end in ((0, 40), (40, 50))
        for offset in range(
            0, split_end - split_start - window.length + 1, window.stride
        )
        if offset >= window.min_start
    ]
    expected = []
    for start in starts:
        past, future = range(start, start + window.history), range(
            start + window.history, start + window.length
        )
        expected.append(
            (
                start,
                [[-i, series[i]] for i in past],
                [[-i] for i in future],
                [series[i] for i in future],
            )
        )
    assert values(samples, "start_pos", "x_hist", "x_future", "y_future") == expected
    assert (
        values(windows.window_times(indexed_df, SplitSettings(), window), "start_pos")
        == starts
    )
    assert sum(values(windows.split_sizes(folds_df, window), "n_windows")) == len(
        starts
    )


@pytest.mark.parametrize(
    ("min_start", "first_targets"), [(0, [24, 25, 26, 27, 28]), (3, [27, 28])]
)
def test_validation_context_allows_forecasting_first_validation_hours(
    spark, min_start, first_targets
):
    context_df = splits.validation_context(
        splits.split_hours(make_hourly_output(spark, [float(i) for i in range(30)])),
        history=3,
    )
    samples = windows.build_samples(
        context_df,
        typed_array(["pos"], "float"),
        WindowSettings(3, 2, min_start=min_start),
    )
    assert [targets[0] for targets in values(samples, "y_future")] == first_targets


def test_batches_are_full_and_only_training_is_shuffled(spark, mixed_dir):
    batches = datasets.assign_batches(spark, mixed_dir).toPandas()
    sizes = values(
        datasets.split_summary(spark, mixed_dir, SplitSettings()),
        "site_id",
        "split",
        "n_windows",
    )
    assert batches.groupby(["site_id", "split"]).size().to_dict() == {
        (site, split): n for site, split, n in sizes if n
    }
    assert batches.slot.between(0, 63).all()
    for (_, split), group in batches.sort_values("start_pos").groupby(
        ["site_id", "split"]
    ):
        sample_order = (group.batch_no * 64 + group.slot).tolist()
        assert sorted(sample_order) == list(range(len(group)))
        assert (np.diff(group.start_pos) == 1).all()
        if split == "val":
            assert sample_order == sorted(sample_order)
        elif len(group) >= 200:
            assert abs(np.corrcoef(sample_order, group.start_pos)[0, 1]) < 0.4


def test_weighted_naive_backtest_matches_explicit_windows(spark):
    series = np.random.default_rng(1).random(60)
    window = WindowSettings(4, 3, stride=2, min_start=1)
    split = SplitSettings(train_ratio=0.5, val_ratio=0.5)
    folds_df = splits.assign_folds(
        naive.add_naive_error(
            splits.add_hour_index(make_hourly_output(spark, series.tolist())), 4
        ),
        split,
    )
    starts = range(32, 54, 2)
    errors = np.abs(
        [
            series[i] - series[i - 4]
            for start in starts
            for i in range(start + 4, start + 7)
        ]
    )
    in_sample_mae = np.abs(series[4:30] - series[:26]).mean()
    (actual,) = values(
        naive.backtest(folds_df, window), "n_windows", "n_cells", "mae", "mase"
    )
    assert actual == pytest.approx(
        (len(starts), len(errors), errors.mean(), errors.mean() / in_sample_mae)
    )


def test_block_task_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    in_memory_df = spark.range(500).selectExpr(
        "id % 5 AS site_id", "id div 5 AS pos", "float(id) AS kwp"
    )
    in_memory_df.write.parquet(str(tmp_path / "hours"))
    parquet_df = spark.read.parquet(str(tmp_path / "hours"))
    size_bytes = sum(part.stat().st_size for part in tmp_path.glob("hours/*.parquet"))
    monkeypatch.setattr(blocks, "STORED_BYTES_PER_TASK", 10)
    assert (
        blocks.task_count(parquet_df)
        == blocks.task_count(parquet_df.join(parquet_df, "pos"))
        == size_bytes // 10
    )
    assert blocks.task_count(in_memory_df) < size_bytes // 10


@pytest.mark.parametrize(
    "window", [WindowSettings(), WindowSettings(5, 3, stride=4, min_start=6)]
)
def test_concatenated_fragments_match_blocks_spanning_years(spark, window):
    key_exprs = (
        "0L AS site_id",
        "TIMESTAMP_NTZ '2020-01-01' + INTERVAL 7 DAY * id AS ts",
    )
    folds_df = splits.split_hours(
        spark.range(600).selectExpr(*key_exprs, "float(nullif(id % 50, 7)) AS kwp")
    )
    blocks_df = windows.window_blocks(folds_df, ["kwp"], window, block_rows=70).orderBy(
        "first_pos"
    )
    fragments_df = windows.window_block_fragments(
        folds_df, ["kwp"], window, block_rows=70
    ).orderBy("first_pos", "segment")
    expected, fragments = (
        list(blocks.collect_records(df.select(blocks_df.columns)))
        for df in (blocks_df, fragments_df)
    )
    assert len(fragments) > len(expected)
    np.testing.assert_equal(
        list(blocks.concat_block_fragments(fragments, ["first_pos"], ["kwp"])), expected
    )


def test_stored_in_sample_error_is_computed_without_join(spark, capsys):
    df = spark.range(20_000).selectExpr(
        "0L AS site_id", "int(id % 2) AS fold", "id div 2 AS pos", "sin(id) AS kwp"
    )
    errors = naive.stored_in_sample_error(
        df.selectExpr("*", "'train' AS split", "10000L AS train_end"), season=5
    )
    by_fold = np.sin(np.arange(20_000)).reshape(-1, 2)
    expected = [
        (fold, 9995, mae)
        for fold, mae in enumerate(np.abs(by_fold[5:] - by_fold[:-5]).mean(axis=0))
    ]
    np.testing.assert_allclose(values(errors, "fold", "n_pairs", "naive_mae"), expected)
    errors.explain()
    assert "Join" not in capsys.readouterr().out
