"""Tests for the profiling operators and the error bounds of approximate statistics."""

import numpy as np
import pytest
from helioframe.operators import distributions, estimates
from helioframe.plans import feeds_sql, profile, profile_sql
from tests.building import make_df, hour, values
from tests.comparison import run_sql


def assert_rank_is_close(sample, estimate, quantile, relative_error):
    assert (sample < estimate).sum() <= (quantile + relative_error) * len(sample) + 1
    assert (sample <= estimate).sum() >= (quantile - relative_error) * len(sample) - 1


def test_histogram_binning_of_edge_values_matches_numpy(spark):
    samples = [[5.0] * 3, [round(0.1 * i, 1) for i in range(1, 32)]]
    df = make_df(
        spark,
        "site_id int, x double",
        [(site, x) for site, sample in enumerate(samples) for x in sample],
    )
    actual = values(
        distributions.histograms(df, ["x"]), "site_id", "bin_no", "bin_low", "n_values"
    )
    assert actual == [
        (site, bin_no, low, n)
        for site, sample in enumerate(samples)
        for bin_no, (n, low) in enumerate(zip(*np.histogram(sample, 30)))
    ]


def test_box_statistics(spark):
    counts = make_df(
        spark,
        "key int, value double, n bigint",
        [(0, value, 1) for value in (1.0, 2.0, 3.0, 10.0)],
    )
    box_stats = distributions.box_statistics(counts, ["key"])
    assert values(
        box_stats, "q25", "q50", "q75", "whisker_low", "whisker_high", "n_outliers"
    ) == [(1.75, 2.5, 4.75, 1, 4.75, 1)]


def test_approx_quartiles_are_within_error_bound(spark):
    sample = np.random.default_rng(5).lognormal(size=30_000)
    rows = [
        (i % 2, hour(3.99), value)
        for i, value in enumerate([*sample, float("nan"), None])
    ]
    output_df = make_df(
        spark, "site_id bigint, date_time timestamp_ntz, kwp double", rows
    ).repartition(7)
    actual = values(
        estimates.hour_of_day_quartiles(output_df),
        "site_id",
        "hour_of_day",
        "n_values",
        *distributions.QUARTILES,
    )
    assert [row[:3] for row in actual] == [(0, 3, 15_000), (1, 3, 15_000)]
    for site, _, _, *quartiles in actual:
        for quantile, estimate in zip(distributions.QUARTILES.values(), quartiles):
            assert_rank_is_close(sample[site::2], estimate, quantile, 0.01)


def test_approx_daily_profile_has_exact_counts(spark, mixed_dir):
    columns = ("site_id", "hour_of_day", "n_values")
    assert values(profile.daily_profile_approx(spark, mixed_dir), *columns) == values(
        profile.daily_profile(spark, mixed_dir), *columns
    )


def test_approx_fleet_percentiles_are_within_error_bound(spark, fleet_dir):
    by_measure = (
        run_sql(fleet_dir, profile_sql.MEASURE_VALUES)
        .to_pandas()
        .dropna()
        .groupby("measure")
        .x
    )
    actual = values(
        profile.measure_quantiles_approx(spark, fleet_dir),
        "measure",
        "pct",
        "n_values",
        "estimate",
    )
    assert len(actual) == 11 * len(estimates.TAIL_PERCENTILES)
    for measure, pct, n_values, estimate in actual:
        assert n_values == len(by_measure.get_group(measure))
        assert_rank_is_close(by_measure.get_group(measure), estimate, pct / 100, 0.001)


def test_approx_coverage_is_within_five_percent(spark, fleet_dir):
    exact = run_sql(
        fleet_dir,
        f"""SELECT feed, date_trunc('month', ts)::DATE, count(*), count(DISTINCT site_id), count(DISTINCT (site_id, ts))
        FROM ({feeds_sql.TIMESTAMPED_FEEDS}) WHERE ts IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    coverage = profile.coverage_approx(spark, fleet_dir)
    for actual, exact_row in zip(
        values(coverage, *coverage.columns), exact.to_pylist(), strict=True
    ):
        expected = tuple(exact_row.values())
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
