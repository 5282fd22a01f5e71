"""Tests that scalers and vocabularies are fitted on training rows only and give the same results when reloaded."""

import pytest
from pyspark.sql import functions as F

from helioframe.measures import STANDARD_MEASURES
from helioframe.operators import (
    alignment,
    encoding,
    features,
    model_input,
    scaling,
    splits,
)
from helioframe.settings import SplitSettings
from helioframe.sources.tables import read_feeds
from tests.building import make_df, hour, make_hourly_output, values
from tests.comparison import assert_same_table

EQUAL_SPLIT = SplitSettings(train_ratio=0.5, val_ratio=0.5)


def with_scaler(folds_df, mode):
    return scaling.attach(folds_df, scaling.fit(folds_df, ["kwp"], mode), ["kwp"])


@pytest.mark.parametrize(
    ("mode", "rising", "constant"),
    [
        ("standard", [-1.224745, 0, 1.224745, 3.674235], [0, 0, None, 1e8]),
        ("minmax", [0, 0.5, 1, 2], [0, 0, None, 1e8]),
        (None, [1, 2, 3, 5], [7, 7, None, 8]),
    ],
)
def test_scaling_modes(spark, mode, rising, constant):
    folds_df = splits.split_hours(
        make_hourly_output(spark, [1.0, 2.0, 3.0, 5.0], [7.0, 7.0, None, 8.0])
    )
    with_scaler_df = with_scaler(folds_df, mode)
    scalers_df = scaling.scaler_table(
        with_scaler_df.select("*", scaling.first_row_scalers()), ["kwp"], mode
    )
    for df in (with_scaler_df, scaling.attach(folds_df, scalers_df, ["kwp"])):
        scaled = values(scaling.scale(df, ["kwp"]), "site_id", "pos", "kwp")
        assert [kwp for _, _, kwp in scaled] == pytest.approx(rising + constant)


@pytest.mark.parametrize("mode", ["standard", "minmax", None])
def test_inverse_transform_restores_original_values(spark, mode):
    series = [-3.5, 0.25, 8.0, 19.0, 40.0]
    scaled_df = scaling.scale(
        with_scaler(splits.split_hours(make_hourly_output(spark, series)), mode),
        ["kwp"],
    )
    assert values(
        scaled_df.select(scaling.inverse_transform("kwp").alias("kwp")), "kwp"
    ) == pytest.approx(series, abs=1e-5)


def test_unknown_scaling_mode_is_rejected(spark):
    with pytest.raises(ValueError, match="robust"):
        scaling.fit(make_hourly_output(spark), ["kwp"], "robust")


@pytest.fixture
def classified(spark):
    descriptions = ["sky is clear", "fog", None, "mist", "snow", None]
    rows = [(1, hour(i), text) for i, text in enumerate(descriptions)]
    hourly_df = make_df(
        spark, "site_id bigint, ts timestamp_ntz, weather_description string", rows
    )
    return splits.add_hour_index(encoding.add_weather_class(hourly_df))


def test_unseen_and_null_classes_encode_as_zeros_with_either_vocabulary_key(classified):
    expected = list(enumerate([[0, 1], [1, 0], [0, 0], [1, 0], [0, 0], [0, 0]]))
    folds_df = splits.assign_folds(classified, EQUAL_SPLIT)
    vocabulary_df = encoding.fit_vocabulary(folds_df)
    segment_encoded_df = encoding.apply_vocabulary(
        folds_df, encoding.fit_vocabulary(folds_df, splits.FITTED_KEY)
    )
    assert values(segment_encoded_df, "pos", "class_flags") == expected
    assert (
        values(encoding.apply_vocabulary(folds_df, vocabulary_df), "pos", "class_flags")
        == expected
    )


@pytest.mark.parametrize(
    "split",
    [
        EQUAL_SPLIT,
        SplitSettings(mode="cv"),
        SplitSettings(mode="cv", n_splits=9, val_size=4),
    ],
)
def test_indexing_classes_before_fold_assignment_matches_per_fold_vocabulary(
    spark, split
):
    classes_by_site = [
        [None] * 7 + list("zz=") + ["", None, *"yézbAyabzzqcab"],
        [None] * 10,
        ["a"],
        list("edcbaabcde"),
    ]
    rows = [
        (site, hour(1000 * i), name)
        for site, names in enumerate(classes_by_site)
        for i, name in enumerate(names)
    ]
    hourly_df = splits.add_hour_index(
        make_df(spark, "site_id bigint, ts timestamp_ntz, weather_class string", rows)
    )
    folds_df = splits.assign_folds(hourly_df, split)
    preindexed_df = splits.assign_folds(
        encoding.index_classes_by_fold(hourly_df, splits.training_ends(split)), split
    )
    actual_df = encoding.one_hot_encode_classes(
        encoding.select_fold_indices(preindexed_df)
    )
    expected_df = encoding.apply_vocabulary(folds_df, encoding.fit_vocabulary(folds_df))
    columns = "site_id", "fold", "pos", "class_flags"
    assert values(actual_df, *columns) == values(expected_df, *columns) != []


def test_high_cardinality_encoding_avoids_collect_list(spark, capsys):
    class_expr = (
        "concat(lpad(id % 2500, 4, '0'), repeat('a long note ', 400)) AS weather_class"
    )
    ts_expr = "TIMESTAMP_NTZ '2023-12-01' + INTERVAL 1 HOUR * id AS ts"
    hourly_df = spark.range(4000).selectExpr("1L AS site_id", ts_expr, class_expr)
    folds_df = splits.split_hours(hourly_df, EQUAL_SPLIT)
    encoded_df = encoding.apply_vocabulary(
        folds_df, encoding.fit_vocabulary(folds_df, splits.FITTED_KEY)
    )
    actual_df = encoded_df.selectExpr(
        "pos",
        "size(class_flags) AS width",
        "array_position(class_flags, 1) - 1 AS class_no",
    )
    expected = [
        (pos, 2000, pos % 2500 if pos % 2500 < 2000 else -1) for pos in range(4000)
    ]
    assert values(actual_df, *actual_df.columns) == expected
    actual_df.explain()
    assert "collect_list" not in capsys.readouterr().out


@pytest.mark.parametrize("val_size", [None, 3])
def test_merged_moments_match_direct_per_fold_aggregation(spark, val_size):
    series = [
        [None] * 7 + [1e9 + (i * 7) % 5 for i in range(23)],
        [4.0] * 17 + [None, 5.0, 6.0],
    ]
    folds_df = splits.split_hours(
        make_hourly_output(spark, *series),
        SplitSettings(mode="cv", n_splits=5, val_size=val_size),
    )
    folds_df, columns = folds_df.withColumn("by_fold", F.expr("pos * fold")), [
        "kwp",
        "by_fold",
    ]
    merged, direct = (
        scaling.fit(folds_df, columns, nested=nested).toArrow()
        for nested in (["kwp"], [])
    )
    assert_same_table(merged, direct, 1e-6)


def test_validation_data_and_other_sites_do_not_leak_into_training_rows(
    spark, awkward_dir
):
    def collect_training_rows(hourly_df):
        prepared_df = model_input.prepare_folds(
            model_input.build_indexed_inputs(
                hourly_df, features.site_latitudes(weather_df)
            )
        )
        return (
            prepared_df.filter("site_id = 1 AND split = 'train'")
            .select(*STANDARD_MEASURES.prepared)
            .toArrow()
        )

    weather_df, output_df = read_feeds(spark, awkward_dir)
    hourly_df = alignment.aligned_hours(weather_df, output_df)
    expected = collect_training_rows(hourly_df)
    is_outside_training = F.expr(
        f"site_id != 1 OR ts > TIMESTAMP_NTZ '{max(expected['ts'].to_pylist())}'"
    )
    overrides = {
        "kwp": -F.col("ghi"),
        "ghi": F.col("pressure"),
        "weather_description": F.lit("a new class"),
    }
    perturbed_df = hourly_df.withColumns(
        {
            name: F.when(is_outside_training, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    assert_same_table(collect_training_rows(perturbed_df.repartition(3)), expected)
