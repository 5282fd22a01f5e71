"""Tests for training and scoring from the prepared store, and for propagating settings to every stage."""

from datetime import timedelta

import numpy as np
import pytest
from helioframe.plans import datasets, training
from helioframe.plans.source import InputSource
from helioframe.settings import TrainingSettings
from tests.building import make_feeds, hour, values, write_tables

SUNLIGHT = [
    round(max(0, 800 * np.sin((i % 24 - 6) * np.pi / 12)) * (1.2 + np.sin(i / 40)))
    for i in range(600)
]
KWP = [ghi / 100 for ghi in SUNLIGHT]
RIDGE_METRICS = ("n_train", "n_val", "mse_scaled", "mae", "rmse", "mase")


@pytest.fixture(scope="module")
def eastern_european_dir(tmp_path_factory):
    """Write the same hourly data for a UTC+2 site as feeds and sheets, plus a second site with constant zero output."""
    tables = make_feeds(
        KWP,
        offset_hours=2,
        ghi=SUNLIGHT,
        weather_description=["fog", "hail", "sun"] * 200,
    )
    for name, rows in make_feeds([0.0] * 600, site_id=2).items():
        tables[name] += rows
    utc_times = [f"{hour(i) - timedelta(hours=2)}Z" for i in range(600)]
    lines_by_feed = {
        "wx": [
            "dt_iso,lat,lon,Dhi,Dni,Ghi,clouds_all",
            *(f"{t},45,25,0,0,{g},0" for t, g in zip(utc_times, SUNLIGHT)),
        ],
        "pv": ["time,output", *(f"{t},{kwp}" for t, kwp in zip(utc_times, KWP))],
    }
    tables["sheet_files"] = [
        {
            "file_id": file_id,
            "site_id": 1,
            "feed": feed,
            "sheet_name": "2024",
            "csv_text": "\n".join(lines),
        }
        for file_id, (feed, lines) in enumerate(lines_by_feed.items())
    ]
    return write_tables(tmp_path_factory.mktemp("utc-plus-two"), tables)


def test_training_treats_float_overflow_as_missing(spark, tmp_path):
    def train_with_reading(value):
        feeds = make_feeds(
            [value if i in (200, 599) else kwp for i, kwp in enumerate(KWP)]
        )
        tables_dir = write_tables(tmp_path / str(value), feeds)
        history = training.train_forecaster(
            spark, tables_dir, training=TrainingSettings(epochs=2)
        )
        return values(history, "epoch_no", "train_loss", "val_loss", "val_mase")

    overflow_history = train_with_reading(1e39)
    assert np.isfinite(
        overflow_history
    ).all() and overflow_history == train_with_reading(None)


def test_samples_support_future_covariates_without_past_target(
    spark, eastern_european_dir
):
    options = {
        "past_target": False,
        "future_covariates": True,
        "source": InputSource(offset_hours=2, rare_classes=()),
    }
    samples = datasets.training_samples(spark, eastern_european_dir, **options).filter(
        "site_id = 1"
    )
    first, second = samples.orderBy("start_pos").take(2)
    assert first.n_channels == 24 + 3
    assert first.x_future == second.x_hist[-24:]
