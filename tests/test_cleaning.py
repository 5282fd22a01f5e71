"""Tests for timestamp parsing and deduplication of raw readings into hourly records."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helioframe.columns import MissingColumnsError
from helioframe.operators import alignment, cleaning
from tests.building import make_df, hour, values


def parse_local_times(spark, texts, **options):
    readings_df = make_df(spark, "i int, dt_iso string", list(enumerate(texts)))
    parsed_df = cleaning.add_weather_timestamps(
        readings_df, keep_unreadable=True, **options
    )
    return [
        (local_time, ts)
        for _, local_time, ts in values(parsed_df, "i", "local_time", "ts")
    ]


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    timestamps = [
        "2024-03-10 02:00:00",
        "2024-03-10T02:00:00.000Z",
        " 2024-03-10 02:00:00 +0000 UTC ",
        "2024-03-10 11:30:00+09:30",
        "2024-03-09 23:00:00.0 -0300",
    ]
    assert set(parse_local_times(spark, timestamps)) == {
        (datetime(2024, 3, 10, 12),) * 2
    }


def test_strict_parsing_returns_null_for_ambiguous_or_invalid_timestamps(spark):
    texts = [
        "1017",
        "2024-03-10",
        "2024-3-10 02:00:00",
        "2023-02-29 02:00:00",
        "2024-03-10 02:00:00 CET",
        "now",
        None,
    ]
    assert set(parse_local_times(spark, texts)) == {(None, None)}


def test_utc_offset_is_configurable(spark):
    assert parse_local_times(spark, ["2024-01-01 12:00:00"], offset_hours=-3) == [
        (hour(9), hour(9))
    ]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31)),
            st.integers(-18 * 60, 18 * 60),
        ),
        min_size=40,
        max_size=40,
    )
)
def test_timestamps_are_converted_to_fixed_utc_offset(spark, instants):
    aware_times = [
        time.replace(tzinfo=timezone(timedelta(minutes=minutes)))
        for time, minutes in instants
    ]
    actual = parse_local_times(spark, [time.isoformat() for time in aware_times])
    expected = [
        time.astimezone(timezone(timedelta(hours=10))).replace(tzinfo=None)
        for time in aware_times
    ]
    assert [local_time for local_time, _ in actual] == expected
    assert all(
        abs(ts - local_time) <= timedelta(minutes=30) and ts.minute == 0
        for local_time, ts in actual
    )


def test_half_hours_round_to_even_hour(spark):
    tick = timedelta(microseconds=1)
    times = [
        hour(0.5),
        hour(0.5) + tick,
        hour(1.5) - tick,
        hour(1.5),
        hour(2.5),
        hour(3) - 15_000 * tick,
        hour(23.5),
    ]
    rounded_df = cleaning.add_output_timestamps(
        make_df(spark, "date_time timestamp_ntz", [(time,) for time in times])
    )
    assert values(rounded_df, "ts") == [
        hour(offset) for offset in (0, 1, 1, 2, 2, 3, 24)
    ]


def test_supported_time_column_types_resolve_to_same_hour(spark):
    readings_df = spark.sql(
        """SELECT TIMESTAMP '2023-12-31 14:00:00Z' AS zoned, TIMESTAMP_NTZ '2023-12-31 14:00:00' AS plain,
        '2024-01-01 00:00:00' AS text, 5 AS number"""
    )
    assert values(
        cleaning.add_output_timestamps(readings_df, time_column="zoned"), "ts"
    ) == [hour(0)]
    assert values(
        cleaning.add_output_timestamps(readings_df, time_column="text"), "ts"
    ) == [hour(0)]
    assert values(
        cleaning.add_weather_timestamps(readings_df, time_column="plain"), "ts"
    ) == [hour(0)]
    with pytest.raises(TypeError, match="number"):
        cleaning.add_output_timestamps(readings_df, time_column="number")
    with pytest.raises(MissingColumnsError, match="dt_iso"):
        cleaning.add_weather_timestamps(readings_df)


def test_deduplication_keeps_first_reading_even_if_null(spark):
    readings = [
        (9, 1, hour(0), 5.0),
        (3, 1, hour(0.2), None),
        (3, 1, hour(0.2), None),
        (4, 1, hour(1), float("inf")),
    ]
    output_df = make_df(
        spark,
        "reading_id bigint, site_id bigint, date_time timestamp_ntz, kwp double",
        readings,
    )
    assert values(
        cleaning.deduplicate_output(output_df), "ts", "reading_id", "kwp"
    ) == [(hour(0), 3, None), (hour(1), 4, None)]


def test_fill_missing_only_imputes_rain(spark):
    df = make_df(spark, "rain_1h double, ghi double", [(None, None)])
    assert values(cleaning.fill_missing(df), "rain_1h", "ghi") == [(0.0, None)]
    assert values(cleaning.fill_missing(df.drop("rain_1h")), "ghi") == [None]


def test_coordinates_are_required(spark):
    with pytest.raises(MissingColumnsError, match="lon"):
        cleaning.site_coordinates(
            make_df(spark, "site_id bigint, reading_id bigint, lat double", [])
        )


def test_feed_quality_counts_reconcile(spark):
    weather_df = make_df(
        spark,
        "reading_id bigint, site_id bigint, dt_iso string",
        [(1, 1, "junk"), (1, 1, "junk")],
    )
    reading_hours = [(1, 5), (2, 3), (2, 3), (3, 5), (4, 6), (5, 5), (6, None)]
    readings = [
        (reading_id, 1, None if offset is None else hour(offset))
        for reading_id, offset in reading_hours
    ]
    output_df = make_df(
        spark, "reading_id bigint, site_id bigint, date_time timestamp_ntz", readings
    )
    columns = (
        "feed",
        "n_rows",
        "n_repeats",
        "n_unreadable",
        "n_superseded",
        "n_hours",
        "n_late",
    )
    assert values(alignment.feed_quality_counts(weather_df, output_df), *columns) == [
        ("pv", 7, 1, 1, 2, 3, 2),
        ("wx", 2, 1, 1, 0, 0, 0),
    ]
