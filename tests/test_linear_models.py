"""Tests for the linear forecasters: parity with NumPy reference implementations and accuracy on held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from helioframe.functions.numeric import typed_array
from helioframe.models import linear, losses, per_site, ridge, same_hour
from helioframe.operators import blocks, features, model_input, splits
from helioframe.plans import baselines, training
from helioframe.plans.datasets_sql import EXPERIMENT_SIZES
from helioframe.plans.preparation_sql import FOLD_ROWS, HOLDOUT_ROWS, NUMBERED_HOURS
from helioframe.settings import HOURLY_WINDOWS, TrainingSettings, WindowSettings
from helioframe.sources.storage import materialize
from helioframe.sources.tables import read_feeds
from tests.building import hour, make_hourly_output, values
from tests.comparison import run_sql
from tests.samples import inputs_and_targets, load_non_constant_folds


def reference_adam(
    folds,
    epochs=10,
    learning_rate=1e-3,
    loss_fn=np.square,
    loss_grad=lambda errors: 2 * errors,
):
    """Run full-batch Adam and return the training loss and the validation loss, MAE and RMSE for each epoch."""
    x, y = inputs_and_targets(np.vstack([fold.samples("train") for fold in folds]))
    val_x, val_y = inputs_and_targets(
        np.vstack([fold.samples("val") for fold in folds])
    )
    weights, m, v = np.zeros((3, 73, 24))
    history = []
    for step in range(1, epochs + 1):
        errors = x @ weights - y
        gradient = x.T @ loss_grad(errors) / errors.size
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        weights = weights - learning_rate * m / (1 - 0.9**step) / (
            np.sqrt(v / (1 - 0.999**step)) + 1e-8
        )
        val_errors = val_x @ weights - val_y
        val_metrics = (
            loss_fn(val_errors).mean(),
            np.abs(val_errors).mean(),
            np.sqrt(np.mean(val_errors**2)),
        )
        history.append((loss_fn(errors).mean(), *val_metrics))
    return np.array(history)


def reference_ridge_errors(fold, history=72):
    x, y = inputs_and_targets(fold.samples("train"), history)
    weights = np.linalg.lstsq(
        np.vstack([x, np.eye(history, history + 1)]),
        np.vstack([y, np.zeros((history, 24))]),
    )[0]
    val_x, val_y = inputs_and_targets(fold.samples("val"), history)
    return val_x @ weights - val_y


@pytest.mark.parametrize(
    "settings", [TrainingSettings(), TrainingSettings(epochs=6, learning_rate=0.03)]
)
def test_fleet_training_matches_reference_adam(spark, mixed_dir, settings):
    folds = load_non_constant_folds(mixed_dir, HOLDOUT_ROWS)
    expected = reference_adam(folds, settings.epochs, settings.learning_rate)
    expected[:, 2] /= np.concatenate(
        [fold.naive_errors / fold.span for fold in folds]
    ).mean()
    history = (
        training.train_forecaster(spark, mixed_dir, training=settings)
        .toPandas()
        .sort_values("epoch_no")
    )
    np.testing.assert_allclose(
        history[["train_loss", "val_loss", "val_mase", "val_rmse"]], expected, rtol=1e-8
    )
    assert history.epoch_no[history.is_best].tolist() == [expected[:, 1].argmin() + 1]


def test_training_uses_custom_loss_and_seasonal_period(spark, mixed_dir):
    def huber(errors):
        return np.where(np.abs(errors) <= 1, errors**2 / 2, np.abs(errors) - 0.5)

    folds = load_non_constant_folds(mixed_dir, HOLDOUT_ROWS)
    settings = TrainingSettings(epochs=4, learning_rate=0.03, season=5)
    expected = reference_adam(folds, 4, 0.03, huber, lambda errors: errors.clip(-1, 1))
    naive_errors = [
        np.abs(fold.train[5:] - fold.train[:-5]) / fold.span for fold in folds
    ]
    expected[:, 2] /= np.nanmean(np.concatenate(naive_errors))
    history = (
        training.train_with_user_loss(spark, mixed_dir, training=settings)
        .toPandas()
        .sort_values("epoch_no")
    )
    np.testing.assert_allclose(
        history[["train_loss", "val_loss", "val_mase", "val_rmse"]], expected, rtol=1e-8
    )
    assert history.epoch_no[history.is_best].tolist() == [expected[:, 1].argmin() + 1]


def test_last_epoch_is_selected_without_validation_samples(spark, awkward_dir):
    history_df = training.train_forecaster(
        spark, awkward_dir, training=TrainingSettings(2), window=WindowSettings(150, 2)
    )
    assert values(history_df, "epoch_no", "val_loss", "val_mase", "is_best") == [
        (1, None, None, False),
        (2, None, None, True),
    ]


def test_history_is_empty_without_training_samples(spark, empty_dir):
    assert training.train_forecaster(spark, empty_dir).count() == 0


def test_cross_validation_trains_one_model_per_fold(spark, mixed_dir, tmp_path):
    folds = load_non_constant_folds(mixed_dir, FOLD_ROWS)
    sites_by_fold = [
        [site for site in folds if site.fold == fold_no] for fold_no in range(4)
    ]
    val_losses = np.array([reference_adam(sites)[:, 1] for sites in sites_by_fold])
    best_losses = val_losses.min(axis=1)
    counts = [
        [sum(len(site.samples(split)) for site in sites) for split in ("train", "val")]
        for sites in sites_by_fold
    ]
    result_df = training.train_cv_forecasters(spark, mixed_dir, str(tmp_path))
    assert values(result_df, *result_df.columns) == [
        pytest.approx(
            (
                fold,
                *counts[fold],
                val_losses[fold].argmin() + 1,
                best_losses[fold],
                best_losses.mean(),
                best_losses.std(),
            )
        )
        for fold in range(4)
    ]

    (saved_model,) = (
        training.load_fleet_fits(spark, str(tmp_path))
        .where("site_id = 1 AND fold = 2")
        .collect()
    )
    x, y = inputs_and_targets(
        np.vstack([site.samples("val") for site in sites_by_fold[2]])
    )
    assert np.mean(
        (x @ np.reshape(saved_model.weights, (73, 24)) - y) ** 2
    ) == pytest.approx(best_losses[2])


def test_history_length_search_averages_loss_across_folds(spark, mixed_dir):
    losses_by_site = {}
    for fold in load_non_constant_folds(mixed_dir, FOLD_ROWS):
        if fold.has_both_kinds_of_sample:
            losses_by_site.setdefault(fold.site_id, []).append(
                [np.mean(reference_ridge_errors(fold, h) ** 2) for h in (24, 48, 72)]
            )
    expected = []
    for site, fold_losses in losses_by_site.items():
        means, stds = np.mean(fold_losses, axis=0), np.std(fold_losses, axis=0)
        best_index = means.round(4).argmin()
        expected += [
            (
                site,
                24 * (i + 1),
                len(fold_losses),
                means[i],
                stds[i],
                bool(i == best_index),
            )
            for i in range(3)
        ]
    result_df = baselines.history_length_search(spark, mixed_dir)
    assert values(result_df, *result_df.columns) == [
        pytest.approx(row) for row in expected
    ]


def reference_experiment(kwp, experiment, n_train, n_val, penalty, season):
    """Return the sample counts and six metrics for one fold, or None if it cannot be scored."""
    history = experiment.history_hours
    window_size = experiment.history_hours + experiment.horizon_hours
    train = kwp[:n_train]
    if len(set(train[~np.isnan(train)])) < 2:
        return None
    offset, scale = {
        "standard": (np.nanmean(train), np.nanstd(train) + 1e-8),
        "minmax": (np.nanmin(train), np.nanmax(train) - np.nanmin(train)),
        None: (0, 1),
    }[experiment.scaling_mode]

    def build_samples(series, min_start):
        starts = [
            start
            for start in range(0, len(series) - window_size + 1, experiment.stride)
            if start >= min_start
        ]
        windows = (
            np.reshape(
                [series[start : start + window_size] for start in starts],
                (-1, window_size),
            )
            - offset
        ) / scale
        windows = windows[~np.isnan(windows).any(axis=1)]
        return np.c_[windows[:, :history], np.ones(len(windows))], windows[:, history:]

    (x, y), (val_x, val_y) = build_samples(train, 0), build_samples(
        kwp[max(n_train - history, 0) : n_train + n_val], history
    )
    if not len(x) or not len(val_x):
        return None
    errors = (
        val_x @ np.linalg.solve(x.T @ x + np.diag([penalty] * history + [0]), x.T @ y)
        - val_y
    )
    mse = np.mean(errors**2)
    mae = np.abs(errors).mean() * scale
    naive_errors = np.abs(train[season:] - train[:-season])
    mase = mae / np.nanmean(naive_errors) if np.nansum(naive_errors) else np.inf
    return (
        len(x),
        len(val_x),
        mse,
        mse**0.5,
        mae,
        mse * scale**2,
        mse**0.5 * scale,
        mase,
    )


def test_each_experiment_matches_reference_ridge(
    spark, mixed_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    hourly_output = run_sql(
        mixed_dir,
        f"SELECT site_id, kwp::DOUBLE AS kwp FROM ({NUMBERED_HOURS}) ORDER BY pos",
    ).to_pandas()
    series = {
        site: rows.kwp.to_numpy() for site, rows in hourly_output.groupby("site_id")
    }
    folds_sql = f"""SELECT * FROM (PIVOT ({EXPERIMENT_SIZES}) ON split IN ('train', 'val') USING first(n_rows)
        GROUP BY experiment_id, site_id, fold) JOIN experiments USING (experiment_id)"""
    expected = []
    for key, runs in (
        run_sql(mixed_dir, folds_sql).to_pandas().groupby(["experiment_id", "site_id"])
    ):
        results = (
            reference_experiment(series[key[1]], run, run.train, run.val, 2.5, 7)
            for run in runs.itertuples()
        )
        if len(scores := np.array([result for result in results if result])):
            expected.append(
                (
                    *key,
                    len(scores),
                    *scores[:, :2].sum(axis=0),
                    *scores[:, 2:].mean(axis=0),
                )
            )
    result_df = baselines.run_experiments(
        spark, mixed_dir, str(tmp_path), penalty=2.5, season=7
    )
    np.testing.assert_allclose(
        values(result_df, *result_df.columns), expected, rtol=1e-7
    )
    assert spark.read.parquet(f"{tmp_path}/fold_scores").count() == sum(
        row[2] for row in expected
    )
    assert spark.read.parquet(f"{tmp_path}/rejected").count() > 0


def test_fitting_large_site_is_distributed_across_partitions(spark):
    hourly_df = spark.range(190_000).selectExpr(
        "1L AS site_id",
        "TIMESTAMP_NTZ '2003-01-01' + INTERVAL 1 HOUR * id AS ts",
        "greatest(sin((id % 24 - 6) * pi() / 12), 0) * (1.5 + sin(id / 50)) AS light",
        "float(3 * light + if(id % 1000 = 0, 50, 0)) AS kwp",
    )
    blocks_df = ridge.add_window_settings(
        materialize(linear.build_target_blocks(hourly_df), "blocks"), HOURLY_WINDOWS
    )
    light_only_terms = typed_array(
        ["1", "light"] + ["0"] * (len(same_hour.TERMS) - 2), "float"
    )
    terms_df = materialize(
        splits.split_hours(hourly_df.withColumn("terms", light_only_terms)), "terms"
    )
    settings = TrainingSettings(epochs=2)
    for stage_df in (
        ridge.reduce_to_gram_matrices(blocks_df.where("split = 'train'")).where(
            "size(gram) > 0"
        ),
        per_site.train_shards(
            per_site.assign_shards(blocks_df, 8192),
            range(1),
            HOURLY_WINDOWS,
            settings,
            losses.huber,
        ),
        same_hour.build_normal_equations(terms_df),
    ):
        partition_counts = values(
            stage_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert (
            len(partition_counts) >= 6
            and max(partition_counts) <= sum(partition_counts) / 3
        )

    assert values(ridge.score(blocks_df, ridge.fit(blocks_df)), "n_train", "n_val") == [
        (152_000 - 95, 38_000 - 95)
    ]
    assert same_hour.fit(terms_df).first().coefficients[:2] == pytest.approx(
        [0, 3], abs=0.01
    )
    (model,) = per_site.fit_minibatch(
        blocks_df, training=settings, loss=losses.huber
    ).collect()
    assert model.val_loss[1] < model.val_loss[0] < model.val_mse[0] / 2


def test_ridge_solver_input_is_less_than_twice_the_series_length(spark, monkeypatch):
    key_exprs = (
        "0L AS site_id",
        "TIMESTAMP_NTZ '2020-01-01' + INTERVAL 1 HOUR * id AS ts",
    )
    hourly_df = spark.range(50_000).selectExpr(
        *key_exprs, "float(sin(id / 5) + cos(id * id)) AS kwp"
    )
    blocks_df = ridge.add_window_settings(
        materialize(linear.build_target_blocks(hourly_df), "blocks"), HOURLY_WINDOWS
    )
    input_size_df = ridge.reduce_to_gram_matrices(
        blocks_df.where("split = 'train'")
    ).selectExpr("sum(size(gram) + size(kwp))")
    assert input_size_df.first()[0] < 2 * 40_000
    default_fit = ridge.fit(blocks_df).toArrow()
    monkeypatch.setattr(ridge, "BLOCKS_PER_STRETCH", 100)
    np.testing.assert_allclose(
        default_fit["weights"][0].as_py(),
        ridge.fit(blocks_df).first().weights,
        atol=1e-10,
    )


def test_large_site_shards_span_training_period_and_are_averaged_each_epoch(spark):
    key_exprs = (
        "0L AS site_id",
        "TIMESTAMP_NTZ '2020-01-01' + INTERVAL 1 HOUR * id AS ts",
    )
    hourly_df = spark.range(5000).selectExpr(
        *key_exprs, "float(sin(id / 5) * (1 + id / 2000) + cos(id * id)) AS kwp"
    )
    blocks_df = materialize(
        linear.build_target_blocks(hourly_df, block_rows=100), "blocks"
    )
    shards = [[], []]
    for block in blocks.collect_records(
        per_site.assign_shards(blocks_df, 2000).orderBy("first_pos")
    ):
        shards[block["shard"]].append(block)
    assert all(
        {block["first_pos"] // 1000 for block in shard} == {0, 1, 2, 3}
        for shard in shards
    )

    # Each shard has a single batch per epoch, so sample order does not affect the result.
    samples = [
        np.vstack(
            [linear.extract_complete_samples(block, HOURLY_WINDOWS) for block in shard]
        )
        for shard in shards
    ]
    state = np.stack(
        [per_site.seasonal_mean_weights(HOURLY_WINDOWS), *np.zeros((2, 73, 24))]
    )
    for step in (1, 2, 3):
        shard_states = []
        for x, y in (np.hsplit(shard_samples, [73]) for shard_samples in samples):
            gradient = 2 * x.T @ (x @ state[0] - y) / y.size
            m = 0.9 * state[1] + 0.1 * gradient
            v = 0.999 * state[2] + 0.001 * gradient**2
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            shard_states.append([state[0] - 1e-3 * update, m, v])
        state = np.average(shard_states, axis=0, weights=list(map(len, samples)))
    settings = TrainingSettings(epochs=3, batch_size=5000, keep_best=False)
    (model,) = per_site.fit_minibatch(
        blocks_df, training=settings, shard_windows=2000
    ).collect()
    np.testing.assert_allclose(model.weights, state[0].ravel(), atol=1e-8)


def test_small_site_epochs_are_not_materialized_and_sites_without_training_samples_are_skipped(
    spark, monkeypatch
):
    sine_wave = np.sin(np.arange(600) / 5).tolist()
    materialized_counts = []
    wave_with_nulls = [
        None if i % 50 == 0 and i < 480 else value for i, value in enumerate(sine_wave)
    ]
    blocks_df = materialize(
        linear.build_target_blocks(
            make_hourly_output(spark, sine_wave, wave_with_nulls, kind="float"),
            block_rows=10,
        ),
        "blocks",
    )

    def materialize_and_count(df, name):
        materialized_df = materialize(df, name)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(per_site, "materialize", materialize_and_count)
    assert values(per_site.fit_minibatch(blocks_df), "site_id") == [0] and not any(
        materialized_counts
    )


def test_site_forecasters_outperform_training_mean_baseline(spark, fleet_dir, tmp_path):
    folds = {
        fold.site_id: fold
        for fold in load_non_constant_folds(fleet_dir, HOLDOUT_ROWS)
        if fold.has_both_kinds_of_sample
    }
    forecasts = (
        training.train_site_forecasters(spark, fleet_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    history = (
        spark.read.parquet(f"{tmp_path}/history").toPandas().sort_values("epoch_no")
    )
    assert set(forecasts.site_id) == set(folds)
    mse_ratios = {}
    for site, rows in forecasts.groupby("site_id"):
        fold, y_true = folds[site], np.vstack(rows.y_true)
        target_starts = rows.start_pos - len(fold.train) + 72
        assert len(rows) == len(fold.samples("val"))
        np.testing.assert_array_equal(
            y_true, [fold.val[start : start + 24] for start in target_starts]
        )
        mse = np.mean((np.vstack(rows.y_pred) - y_true) ** 2)
        val_losses = history.val_loss[history.site_id == site]
        assert set(rows.best_epoch_no) == {val_losses.argmin() + 1}
        assert mse / fold.span**2 == pytest.approx(val_losses.min(), rel=1e-4)
        mse_ratios[site] = mse / np.mean((np.nanmean(fold.train) - y_true) ** 2)
    assert np.median(list(mse_ratios.values())) <= 0.35


def test_weather_model_outperforms_training_mean_baseline_on_holdout(spark, fleet_dir):
    folds = load_non_constant_folds(fleet_dir, HOLDOUT_ROWS)
    eligible_folds = {
        fold.site_id: fold for fold in folds if np.isfinite(fold.train).sum() >= 240
    }
    predictions = (
        training.weather_to_output_model(spark, fleet_dir).toArrow().to_pandas()
    )
    assert predictions.groupby("site_id").size().to_dict() == {
        site: len(fold.val) for site, fold in eligible_folds.items()
    }
    assert np.isfinite(predictions.y_pred).all()
    mae_ratios = [
        (rows.y_pred - rows.y_true).abs().mean()
        / (np.nanmean(eligible_folds[site].train) - rows.y_true).abs().mean()
        for site, rows in predictions.groupby("site_id")
    ]
    assert np.nanmedian(mae_ratios) <= 0.1


def test_weather_model_predictions_are_finite_and_ignore_validation_targets(
    spark, awkward_dir
):
    def fit_predict(df):
        return values(
            same_hour.predict(df, same_hour.fit(df)), "site_id", "ts", "y_pred"
        )

    folds_df = splits.assign_folds(
        model_input.from_feeds(*read_feeds(spark, awkward_dir))
    )
    terms_df = same_hour.add_terms(
        features.add_solar_geometry(features.add_cyclical_time(folds_df))
    )
    predictions = fit_predict(terms_df)
    assert np.isfinite([y_pred for _, _, y_pred in predictions]).all()
    assert (
        fit_predict(
            terms_df.withColumn("kwp", F.expr("if(split = 'val', float(99), kwp)"))
        )
        == predictions
    )
