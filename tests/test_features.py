"""Tests for solar geometry and derived features against hand-calculated values."""

from datetime import datetime

import pytest

from helioframe.columns import DAYLIGHT_TIMING, IRRADIANCE_INDICES, MissingColumnsError
from helioframe.operators import features
from tests.building import make_df, values

SKY_SCHEMA = "ts timestamp_ntz, site_lat double, ghi bigint, dni bigint, dhi bigint, clouds_all bigint"


@pytest.mark.parametrize(
    ("reading", "expected"),
    [
        (
            (datetime(2023, 7, 1, 12), -35.0, 500, 700, 100, 20),
            (58.1205, 180, 698.1364, 0.7162, 469.6943, 0.875, 0.9467, 400),
        ),
        (
            (datetime(2023, 7, 1, 9), -35.0, 200, 300, 100, 50),
            (72.0925, 136.8884, 406.4564, 0.4921, 192.2443, 0.75, 0.6504, 100),
        ),
        (
            (datetime(2023, 7, 1, 6), -35.0, 5, 0, 5, 100),
            (103.0160, 109.2770, 0, 0, 5, 0, 2, 0),
        ),
        (
            (datetime(2023, 6, 21, 12), 45.0, 900, 800, 100, 0),
            (21.5502, 0, 1230.1672, 0.7316, 844.0768, 0.8889, 0.9676, 900),
        ),
        (
            (datetime(2023, 6, 21, 12), None, 900, 5, -5, None),
            (None, None, None, 0, None, 1, None, None),
        ),
    ],
    ids=[
        "southern noon",
        "southern morning",
        "night",
        "northern noon",
        "unknown latitude",
    ],
)
def test_solar_geometry_and_irradiance_indices(spark, reading, expected):
    enriched_df = features.add_irradiance_indices(
        features.add_solar_geometry(make_df(spark, SKY_SCHEMA, [reading]))
    )
    (actual,) = values(
        enriched_df, "solar_zenith", "solar_azimuth", "etr", *IRRADIANCE_INDICES
    )
    assert actual == pytest.approx(expected, abs=1e-3)


def solar_geometry_for_day(spark, month, day, latitude):
    rows = [(1, datetime(2023, month, day, hour), latitude) for hour in range(24)]
    return features.add_solar_geometry(
        make_df(spark, "site_id bigint, ts timestamp_ntz, site_lat double", rows)
    )


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        ((7, 1, -35.0), (9, 480, 960)),
        ((3, 22, -35.0), (11, 420, 1020)),
        ((12, 21, 78.0), (0, 0, 0)),
    ],
    ids=["winter", "sun exactly on the horizon", "polar night"],
)
def test_daily_sun_times(spark, day, expected):
    sun_times_df = features.daily_sun_times(solar_geometry_for_day(spark, *day))
    assert values(sun_times_df, "n_daylight", "sunrise_minute", "sunset_minute") == [
        expected
    ]


def test_time_since_sunrise_keeps_increasing_after_sunset(spark):
    timing = values(
        features.add_daylight_timing(solar_geometry_for_day(spark, 7, 1, -35.0)),
        "ts",
        *DAYLIGHT_TIMING
    )
    assert [timing[hour][1:] for hour in (0, 12, 23)] == [
        (0, 960),
        (240, 240),
        (900, 0),
    ]


def test_irradiance_columns_are_required(spark):
    with pytest.raises(MissingColumnsError, match="dni"):
        features.add_sky_features(make_df(spark, SKY_SCHEMA, []).drop("dni"))
