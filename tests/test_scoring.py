"""Tests for forecast scoring against hand-computed values."""

import pytest
from pyspark.sql import functions as F
from helioframe.operators import scoring
from helioframe.sources.tables import FORECASTS
from tests.building import make_df, hour, make_hourly_output, values

INF = float("inf")


def test_batch_and_pooled_metrics_differ_only_in_rmse(spark):
    forecasts = make_df(
        spark,
        FORECASTS.schema,
        [(i, 0, "m", 0, hour(i), [error]) for i, error in enumerate([0, 0, 3.0])],
    )
    joined_df = scoring.join_actuals(forecasts, make_hourly_output(spark, [0.0] * 3))
    (actual,) = values(
        scoring.batched_errors(joined_df, 2),
        "n_batches",
        "loss",
        "batch_rmse",
        "batch_mae",
        "pooled_rmse",
    )
    assert actual == pytest.approx((2, 3, 1, 1, 3**0.5))
    assert values(
        scoring.batched_errors(
            joined_df, 2, lambda y_pred, y_true: F.abs(y_pred - y_true)
        ),
        "loss",
    ) == [1]


def test_mase_baseline_uses_only_hours_before_first_forecast(spark):
    forecasts = make_df(
        spark,
        FORECASTS.schema,
        [(site, site, "m", 0, hour(4), [101.0]) for site in (0, 1)],
    )
    output_df = make_hourly_output(
        spark, [1.0, 3.0, 5.0, 7.0, 100.0], [5.0, 5.0, 5.0, 5.0, 101.0]
    )
    errors = scoring.run_errors(forecasts, output_df, season=1)
    assert values(errors, "site_id", "mae", "naive_mae", "mase") == [
        (0, 1, 2, 0.5),
        (1, 0, 0, INF),
    ]
