"""Build model inputs from aligned hourly data: split, encode, enrich and scale it without data leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.columns import (
    CYCLICAL,
    DAYLIGHT_TIMING,
    HOUR_KEY,
    MEASURES,
    PHYSICAL,
    TARGET,
    quoted,
)
from helioframe.functions.numeric import typed_array
from helioframe.measures import STANDARD_MEASURES, Measures, get_extra_measure_columns
from helioframe.operators import alignment, encoding, features, scaling, splits
from helioframe.settings import HOLDOUT, SplitSettings

FEATURE_FAMILIES = {"measure": MEASURES, "cyclical": CYCLICAL, "physical": PHYSICAL}
FEATURES = (*MEASURES, *CYCLICAL, *PHYSICAL)


def build_indexed_inputs(
    hourly_df: DataFrame,
    latitudes: DataFrame,
    rare_classes: Sequence[str] = encoding.RARE_CLASSES,
) -> DataFrame:
    """Select the model columns and add the hour index, `weather_class` and the `site_lat` from `latitudes`."""
    value_cols = *MEASURES, *get_extra_measure_columns(hourly_df), TARGET
    inputs = encoding.add_weather_class(hourly_df, rare_classes).selectExpr(
        *HOUR_KEY, "weather_class", *value_cols
    )
    return splits.add_hour_index(inputs, latitudes)


def from_feeds(weather: DataFrame, output: DataFrame) -> DataFrame:
    """Align the raw weather and output feeds and apply `build_indexed_inputs`."""
    return build_indexed_inputs(
        alignment.aligned_hours(weather, output), features.site_latitudes(weather)
    )


def enrich_folds(indexed_df: DataFrame, split: SplitSettings = HOLDOUT) -> DataFrame:
    """Assign `build_indexed_inputs` rows to folds, and add the cyclical columns and the nine physical features.

    Row-level features are computed before the rows are replicated across folds. Sunrise and sunset
    are computed within each split, so that validation data does not leak into training rows.
    """
    folds_df = splits.assign_folds(
        features.add_sky_features(features.add_cyclical_time(indexed_df)), split
    )
    return features.add_daylight_timing(
        folds_df, ["site_id", "segment", "fold", "split"]
    )


def encode_folds(indexed_df: DataFrame, split: SplitSettings = HOLDOUT) -> DataFrame:
    """Apply `enrich_folds` and add the fold's vocabulary size (`n_classes`) and each row's index in it (`class_no`)."""
    encoded = encoding.index_classes_by_fold(indexed_df, splits.training_ends(split))
    return encoding.select_fold_indices(enrich_folds(encoded, split))


def prepare_folds(
    indexed_df: DataFrame,
    split: SplitSettings = HOLDOUT,
    mode: str | None = "standard",
    measures: Measures = STANDARD_MEASURES,
) -> DataFrame:
    """Apply `encode_folds`, add `class_flags` and scale by each fold's training statistics. Scaler columns are kept."""
    fold_invariant_cols = [
        name
        for name in measures.scaled
        if name not in DAYLIGHT_TIMING and split.n_folds > 1
    ]
    scalers = scaling.fit(
        enrich_folds(indexed_df, split), measures.scaled, mode, fold_invariant_cols
    )
    with_scalers = scaling.attach(
        encode_folds(indexed_df, split), scalers, measures.scaled
    )
    prepared = encoding.one_hot_encode_classes(
        scaling.scale(with_scalers, measures.scaled)
    )
    # The no-op lambda makes Spark split this projection. Fused with the join, it is too large for the JVM to compile.
    return prepared.withColumn(
        TARGET, F.expr(f"transform(array({TARGET}), same -> same)[0]")
    )


def covariate_channels(measures: Measures = STANDARD_MEASURES) -> Column:
    """Return a prepared row's covariates in model order: measures, cyclical columns, class flags, physical features."""
    flags = F.col("class_flags").cast("array<float>")
    return F.concat(
        typed_array([*map(quoted, measures.names), *CYCLICAL], "float"),
        flags,
        typed_array(PHYSICAL, "float"),
    )
