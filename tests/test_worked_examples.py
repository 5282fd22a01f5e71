"""End-to-end job tests on small tables with hand-computed expected values."""

from itertools import count

import pytest
from pytest import approx

from helioframe.plans import backtests, enrichment, feeds, profile, temporal, uploads
from tests.building import make_feeds, hour, values, write_tables

NAN, INF = float("nan"), float("inf")
NOON = "2024-01-01 12:00:00"


@pytest.fixture
def run(spark, tmp_path):
    run_ids = count()
    return lambda job, tables: job(
        spark, write_tables(tmp_path / str(next(run_ids)), tables)
    )


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_sheets(*files: tuple) -> dict:
    records = ((file_id, 1, "2024", *file) for file_id, file in enumerate(files))
    return {
        "sheet_files": make_rows("file_id site_id sheet_name feed csv_text", *records)
    }


def make_forecasts(*rows: tuple) -> dict:
    records = (
        (i, 1, name, fold, hour(first_hour), y_pred)
        for i, (name, fold, first_hour, y_pred) in enumerate(rows)
    )
    return {
        "forecasts": make_rows(
            "forecast_id site_id model_name fold first_hour y_pred", *records
        )
    }


def make_model_tables(
    models: list[tuple], scalers: list[tuple], weights: list[tuple]
) -> dict:
    return {
        "saved_models": make_rows(
            "model_id site_id split_mode fold keep_best", *models
        ),
        "saved_scalers": make_rows(
            "model_id feature scaling_mode mean_value std_value min_value max_value",
            *scalers,
        ),
        "model_weights": make_rows("model_id step channel hist_row weight", *weights),
    }


def test_class_frequencies_skip_sites_with_more_than_thirty_classes(run):
    at_limit = make_feeds(
        [0.0] * 41,
        1,
        weather_description=[*(f"c{n:02}" for n in range(30)), *["c07"] * 10, None],
    )
    over_limit = make_feeds(
        [0.0] * 31, 2, weather_description=[f"c{n:02}" for n in range(31)]
    )
    actual = run(
        profile.class_frequencies,
        {name: at_limit[name] + over_limit[name] for name in at_limit},
    )
    ranked = values(actual, "place", "site_id", "weather_description", "n_rows", "pct")
    assert len(ranked) == 30 and ranked[:2] == [
        (1, 1, "c07", 11, 27.5),
        (2, 1, "c00", 1, 2.5),
    ]


def test_reports_unmatched_hours_for_each_feed(run):
    full_feeds = make_feeds([None] * 10)
    tables = {
        "weather_readings": [
            full_feeds["weather_readings"][i] for i in (0, 1, 1, 2, 4, 5, 7)
        ],
        "pv_readings": [full_feeds["pv_readings"][i] for i in (2, 3, 9)],
    }
    assert values(
        run(feeds.alignment_report, tables),
        "n_matched",
        "n_weather_only",
        "n_output_only",
    ) == [(1, 5, 2)]
    assert values(
        run(feeds.unmatched_hours, tables), "first_ts", "last_ts", "side", "n_hours"
    ) == [
        (hour(0), hour(1), "weather_only", 2),
        (hour(3), hour(3), "output_only", 1),
        (hour(4), hour(5), "weather_only", 2),
        (hour(7), hour(7), "weather_only", 1),
        (hour(9), hour(9), "output_only", 1),
    ]


def test_preview_null_counts_and_statistics_of_raw_rows(run):
    tables = make_feeds(
        [1.0, None, NAN, INF, 5.0, 6.0],
        temp_k=[1.0, 1.0, 5.0, NAN, INF, None],
        ghi=[7, *[None] * 5],
    )
    tables["weather_readings"] = [
        *reversed(tables["weather_readings"]),
        tables["weather_readings"][1],
    ]
    preview = run(profile.preview_rows, tables).filter("feed = 'wx'")
    assert [
        reading_id % 10 for _, reading_id in values(preview, "row_no", "reading_id")
    ] == [0, 1, 1, 2, 3]
    null_counts = run(profile.null_counts, tables).filter(
        "column_name IN ('dt_iso', 'kwp', 'temp_k')"
    )
    assert values(null_counts, "column_name", "n_rows", "n_missing") == [
        ("dt_iso", 7, 0),
        ("kwp", 6, 2),
        ("temp_k", 7, 2),
    ]
    statistics = run(profile.numeric_stats, tables).filter(
        "measure IN ('dni', 'ghi', 'temp_k')"
    )
    assert values(statistics, *statistics.columns[1:]) == [
        ("dni", 0, None, None, None, None),
        ("ghi", 1, 7, None, None, None),
        approx(("temp_k", 4, 2, 2, 0, 4)),
    ]


def test_correlations_use_pairwise_complete_observations(run):
    tables = make_feeds(
        [1.0, 3.0, 2.0, None, 9.0],
        ghi=[1, 2, 3, 4, None],
        dni=[5] * 5,
        humidity=[9, 7, 8, 0, 99],
    )
    correlations = run(profile.correlation_matrix, tables)
    output_correlations = correlations.filter(
        "var_a = 'kwp' AND var_b IN ('dni', 'ghi', 'kwp')"
    )
    assert correlations.count() == 144
    assert values(output_correlations, "var_b", "n_pairs", "r") == [
        ("dni", 4, None),
        ("ghi", 3, approx(0.5)),
        ("kwp", 4, approx(1)),
    ]
    ranking = run(enrichment.engineered_feature_ranking, tables).filter(
        "family = 'measure'"
    )
    assert values(ranking, "feature", "n_pairs", "r") == [
        ("ghi", 3, approx(0.5)),
        ("humidity", 3, approx(-1)),
    ]
    assert values(ranking, "place", "feature")[0] == (1, "humidity")


def test_alternating_series_has_significant_pacf_only_at_lag_one(run):
    lags = run(temporal.informative_lags, make_feeds([1.0, -1.0] * 30))
    assert values(lags, "pacf_lags", "best_daily_lag", "best_daily_acf") == [
        ([1], 24, approx(36 / 60))
    ]


def test_spike_and_same_hour_of_previous_day_tie_for_largest_absolute_residual(run):
    """The trend absorbs 48 / 24 of the spike and seasonality half the rest, as two days have a trend at that hour."""
    events = run(
        temporal.residual_events,
        make_feeds([48.0 * (i == 36) for i in range(72)], ghi=range(72)),
    )
    assert values(events, "place", "ts", "kwp", "residual", "ghi")[:2] == [
        (1, hour(12), 0, approx(-23), 12),
        (2, hour(36), 48, approx(23), 36),
    ]


def test_error_by_step_error_by_class_and_model_comparison(run):
    observations = make_feeds(
        [10.0, 20.0, None, 40.0], weather_description=["fog", None, "sun", "mist"]
    )
    forecasts = make_forecasts(
        ("a", 0, 0, [13, 20]),
        ("a", 1, 0, [6, 22, 1, 41]),
        ("B", 0, 0, [11, NAN, 1, 47]),
    )
    by_step = run(backtests.error_by_step, observations | forecasts).filter(
        "model_name = 'a'"
    )
    assert values(by_step, "step", "n_sites", "n_cells", "bias", "mae", "rmse") == [
        approx((1, 1, 2, -0.5, 3.5, 12.5**0.5)),
        approx((2, 1, 2, 1, 1, 2**0.5)),
        approx((4, 1, 1, 1, 1, 1)),
    ]
    by_class = run(backtests.error_by_class, observations | forecasts).filter(
        "model_name = 'a'"
    )
    assert values(by_class, "weather_class", "n_cells", "bias", "mae") == [
        ("(none)", 2, 1, 1),
        approx(("other", 3, 0, 8 / 3)),
    ]
    comparison = run(backtests.model_comparison, observations | forecasts)
    assert values(comparison, *comparison.columns[1:]) == [
        approx(("B", "a", 2, 4, 2.5, 5, 8.5**0.5))
    ]


def test_sheet_validation_returns_first_matching_status(run):
    base_header = "dt_iso,lat,lon,Dhi,Dni"
    files = [
        ("xx", "\n"),
        ("xx", "a"),
        ("pv", "a,b,c\n1"),
        ("wx", "lat"),
        ("wx", "dt_iso,lat, lon"),
        ("wx", base_header),
    ]
    actual = run(
        uploads.validate_sheets,
        make_sheets(*files, ("wx", f"{base_header},Ghi,clouds_all\r\n\r\n,,,,,,\n1,2")),
    )
    assert values(
        actual, "file_id", "status", "n_columns", "n_lines", "n_malformed"
    ) == [
        (0, "empty", 0, 0, 0),
        (1, "unknown_feed", 1, 0, 0),
        (2, "wrong_width", 3, 1, 1),
        (3, "no_time_column", 1, 0, 0),
        (4, "no_coordinates", 3, 0, 0),
        (5, "no_irradiance", 5, 0, 0),
        (6, "ok", 7, 2, 1),
    ]


def test_time_column_is_chosen_by_name_priority_and_pv_falls_back_to_weather_sheet(run):
    half_parseable = ("wx", f"date,x\n{NOON},1\nn/a,2")
    named_time = (
        "wx",
        f"seen,Date,TIME\n{NOON},{NOON},{NOON}\n{NOON},n/a,{NOON}\n{NOON},{NOON},{NOON}",
    )
    missing_time = ("pv", "a,b\n1017,2")
    unnamed_time = ("pv", f"a,b\n2,{NOON}")
    actual = run(
        uploads.detect_time_column,
        make_sheets(half_parseable, named_time, missing_time, unnamed_time),
    )
    assert values(actual, *actual.columns) == [
        (0, None, None, None, None),
        (1, 1, 3, "TIME", 1),
        (2, 1, 3, "TIME", 1),
        (3, 3, 2, "b", 1),
    ]
