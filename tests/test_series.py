"""Tests for autocorrelation, decomposition and periodograms against hand-computed values and NumPy references."""

import numpy as np
import pytest

from helioframe.operators import series, spectrum
from tests.building import make_hourly_output, values


def collect_column(df, order_col, value_col):
    return [value for _, value in values(df, order_col, value_col)]


def make_noisy_daily_series(length):
    return np.sin(np.arange(length) * np.pi / 12) + np.random.default_rng(
        length
    ).normal(size=length)


def test_acf_and_pacf_of_linear_series(spark):
    acf = series.autocorrelation(
        series.output_series(
            make_hourly_output(spark, [1.0, 2.0, None, 3.0, 4.0, 5.0], [0.1] * 9)
        )
    )
    assert collect_column(acf, "lag_rows", "acf") == pytest.approx(
        [1, 0.4, -0.1, -0.4, -0.4]
    )
    assert collect_column(
        series.partial_autocorrelation(acf), "lag_rows", "pacf"
    ) == pytest.approx([1, 0.4, -0.309524], abs=1e-6)


def test_blockwise_acf_and_pacf_match_numpy(spark):
    x = make_noisy_daily_series(150) - make_noisy_daily_series(150).mean()
    expected = np.array([x[lag:] @ x[: len(x) - lag] for lag in range(31)]) / (x @ x)
    acf = series.autocorrelation(
        series.output_series(make_hourly_output(spark, (7 * x + 100).tolist())),
        max_lag=30,
        block_rows=11,
    )
    assert collect_column(acf, "lag_rows", "acf") == pytest.approx(expected)

    def solve_yule_walker(order):
        return np.linalg.solve(
            expected[abs(np.arange(order) - np.arange(order)[:, None])],
            expected[1 : order + 1],
        )[-1]

    assert collect_column(series.partial_autocorrelation(acf), "lag_rows", "pacf")[
        1:
    ] == pytest.approx([solve_yule_walker(order) for order in range(1, 31)])


def test_decomposition_with_an_even_period(spark):
    components = series.decompose(
        series.output_series(
            make_hourly_output(spark, [-1.0, 2.0, 1.0, 4.0, 3.0, 6.0], [1.0] * 3)
        ),
        period=2,
    )
    assert values(components, "pos", "trend", "seasonal", "residual") == [
        (0, None, -1, None),
        (1, 1, 1, 0),
        (2, 2, -1, 0),
        (3, 3, 1, 0),
        (4, 4, -1, 0),
        (5, None, 1, None),
    ]


def test_decomposition_with_an_odd_period(spark):
    cycle = [2.0, -3.0, 1.0]
    components = series.decompose(
        series.output_series(
            make_hourly_output(spark, [i + cycle[i % 3] for i in range(9)])
        ),
        period=3,
    )
    assert collect_column(components, "pos", "seasonal") == pytest.approx(cycle * 3)


@pytest.mark.parametrize("tile_size", [7, 64, spectrum.TILE_SIZE])
def test_periodogram_matches_numpy_fft_for_any_tile_size(spark, tile_size):
    all_series = [make_noisy_daily_series(length) for length in (1, 2, 97, 240)]
    power = spectrum.periodogram(
        series.output_series(
            make_hourly_output(spark, *(x.tolist() for x in all_series))
        ),
        tile_size,
    )
    expected = np.concatenate(
        [np.abs(np.fft.rfft(x - x.mean())) ** 2 / len(x) for x in all_series]
    )
    assert [
        row[2] for row in values(power, "site_id", "bin_no", "spectral_power")
    ] == pytest.approx(expected, abs=1e-9)


def test_strongest_periods_detects_daily_cycle_and_skips_constant_series(spark):
    power = spectrum.periodogram(
        series.output_series(
            make_hourly_output(spark, make_noisy_daily_series(480).tolist(), [0.1] * 50)
        )
    )
    assert values(
        spectrum.strongest_periods(power, top=1), "site_id", "period_hours"
    ) == [(0, 24)]
