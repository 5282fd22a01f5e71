"""Standard and min-max scaling, fitted on training rows only.

A scaler is a table with one row per group and `feature`, holding `scaling_mode`, `mean_value`, `std_value`,
`min_value` and `max_value`. Both modes map x to (x - centre) / span. Attaching a newly fitted or saved scaler
adds the arrays `centres`, `spans` and `divisors` (spans with zeros replaced by `EPSILON`). Values are not clipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.columns import FOLD_KEY, TARGET
from helioframe.functions.numeric import name_at, typed_array
from helioframe.operators import segments
from helioframe.operators.splits import FITTED_KEY
from helioframe.settings import require_scaling_mode

# Added to a standard deviation, and used in place of a zero range, so that a constant column scales to 0.
EPSILON = 1e-8

IS_USABLE_SCALER = """CASE scaling_mode
    WHEN 'standard' THEN abs(mean_value) < double('inf') AND abs(std_value) < double('inf')
    WHEN 'minmax' THEN abs(min_value) < double('inf') AND abs(max_value) < double('inf') END"""
HAS_TRAINING_VARIANCE = f"""({IS_USABLE_SCALER}
    AND if(scaling_mode = 'standard', std_value > {EPSILON}, max_value > min_value)) IS TRUE"""


def training_statistics(
    folds_df: DataFrame, columns: Sequence[str], keys: Sequence[str] = FOLD_KEY
) -> DataFrame:
    """Compute statistics for both scaling modes over the non-null training values, per `keys` and `feature`."""
    return (
        folds_df.filter("split = 'train'")
        .select(*keys, F.posexplode(typed_array(columns)).alias("feature", "x"))
        .groupBy(*keys, "feature")
        .agg(
            F.expr("count(x) AS n_values"),
            F.expr("avg(x) AS mean_value"),
            F.expr(f"if(min(x) = max(x), 0, stddev_pop(x)) + {EPSILON} AS std_value"),
            F.expr("min(x) AS min_value"),
            F.expr("max(x) AS max_value"),
        )
        .withColumn("feature", name_at(columns, "feature"))
    )


def _nested_statistics(
    folds_df: DataFrame, columns: Sequence[str], nested: Sequence[str]
) -> DataFrame:
    """Compute `training_statistics` for all expanding folds, where the `nested` columns are fold-invariant.

    Their moments are computed incrementally, over the rows that each fold adds to the previous one, and then merged.
    """
    per_fold_cols = [name for name in columns if name not in nested]
    is_new_row = F.expr("pos >= 2 * train_end - val_end")
    values = F.when(is_new_row, typed_array([*per_fold_cols, *nested])).otherwise(
        typed_array(per_fold_cols)
    )
    moments = (
        "count(x) AS n",
        "avg(x) AS mean",
        "var_pop(x) AS variance",
        "min(x) AS low",
        "max(x) AS high",
    )
    running_window = f"OVER (PARTITION BY site_id, feature, if(feature < {len(per_fold_cols)}, fold, 0) ORDER BY fold)"
    return (
        folds_df.filter("split = 'train'")
        .select(*FITTED_KEY, F.posexplode(values).alias("feature", "x"))
        .groupBy(*FITTED_KEY, "feature")
        .agg(*map(F.expr, moments))
        .repartition("site_id")
        # Centre the sums of squares on the first mean to avoid catastrophic cancellation.
        .selectExpr(
            "*",
            f"first(mean, true) {running_window} AS origin",
            f"sum(n) {running_window} AS n_values",
        )
        .selectExpr(
            "*",
            f"try_divide(sum(n * (mean - origin)) {running_window}, n_values) AS drift",
            f"try_divide(sum(n * (variance + pow(mean - origin, 2))) {running_window}, n_values) AS square",
            f"min(low) {running_window} AS min_value",
            f"max(high) {running_window} AS max_value",
        )
        .select(
            *FITTED_KEY,
            name_at([*per_fold_cols, *nested], "feature").alias("feature"),
            "n_values",
            F.expr("origin + drift AS mean_value"),
            F.expr(
                f"if(min_value = max_value, 0, sqrt(abs(square - drift * drift))) + {EPSILON} AS std_value"
            ),
            "min_value",
            "max_value",
        )
    )


def fit(
    folds_df: DataFrame,
    columns: Sequence[str],
    mode: str | None = "standard",
    nested: Sequence[str] = (),
) -> DataFrame:
    """Fit a scaler per site and fold. If `mode` is None, return an empty scaler, which acts as a no-op.

    The result includes `segments.EXTENT` for joining back to `folds_df`. Drop those columns to use it on other data.
    If `folds_df` holds all expanding folds, pass the fold-invariant columns as `nested` so that each
    of their values is aggregated once instead of once per fold.
    """
    require_scaling_mode(mode)
    stats = (
        _nested_statistics(folds_df, columns, nested)
        if nested
        else training_statistics(folds_df, columns, FITTED_KEY)
    )
    return stats.withColumn("scaling_mode", F.lit(mode).cast("string")).filter(
        "scaling_mode IS NOT NULL"
    )


def attach(
    df: DataFrame,
    scalers: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = FOLD_KEY,
) -> DataFrame:
    """Join the `scalers` for `columns` on `keys`. For the target, also add `kwp_centre`, `kwp_span` and `kwp_divisor`.

    A column without a scaler row gets the identity transform. A column with null statistics scales to null.
    """
    params_expr = """if(scaling_mode = 'standard', struct(mean_value AS centre, std_value AS span),
        struct(min_value AS centre, max_value - min_value AS span))"""
    names = f"array({', '.join(map(repr, columns))})"
    ordered_params = f"transform({names}, name -> coalesce(by_feature[name], struct(0D AS centre, 1D AS span)))"
    scaler_arrays = (
        scalers.groupBy(
            *keys, *(name for name in segments.EXTENT if name in scalers.columns)
        )
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(feature, {params_expr}))) AS by_feature"
            )
        )
        .selectExpr(
            "* EXCEPT (by_feature)",
            f"{ordered_params}.centre AS centres",
            f"{ordered_params}.span AS spans",
        )
        .selectExpr(
            "*", f"transform(spans, span -> if(span = 0, {EPSILON}, span)) AS divisors"
        )
    )
    identity = {"centres": "0D", "spans": "1D", "divisors": "1D"}
    with_scalers = segments.join_summary(df, scaler_arrays, keys).withColumns(
        {
            name: F.expr(f"coalesce({name}, array_repeat({value}, {len(columns)}))")
            for name, value in identity.items()
        }
    )
    if TARGET not in columns:
        return with_scalers
    target_index = list(columns).index(TARGET)
    return with_scalers.selectExpr(
        "*",
        *(
            f"get({name}, {target_index}) AS {TARGET}_{name.removesuffix('s')}"
            for name in identity
        ),
    )


def first_row_scalers() -> Column:
    """Return a `scalers` column that concatenates `centres` and `spans` on a fold's first row and is null elsewhere."""
    return F.expr("if(pos = 0, concat(centres, spans), NULL) AS scalers")


def scaler_table(df: DataFrame, columns: Sequence[str], mode: str | None) -> DataFrame:
    """Reconstruct a scaler table from the `first_row_scalers` column of `df`."""
    centre = "scalers[i]"
    span = f"scalers[{len(columns)} + i]"
    is_standard = "scaling_mode = 'standard'"
    return (
        df.filter("split = 'train' AND pos = 0")
        .select(*FOLD_KEY, "scalers", F.lit(mode).cast("string").alias("scaling_mode"))
        .filter("scaling_mode IS NOT NULL")
        .select("*", F.posexplode(F.lit(list(columns))).alias("i", "feature"))
        .selectExpr(
            *FOLD_KEY,
            "feature",
            "scaling_mode",
            f"if({is_standard}, {centre}, NULL) AS mean_value",
            f"if({is_standard}, {span}, NULL) AS std_value",
            f"if({is_standard}, NULL, {centre}) AS min_value",
            f"if({is_standard}, NULL, {centre} + {span}) AS max_value",
        )
    )


def scale(with_scalers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `columns` with their scaled float32 values. `columns` must match the sequence passed to `attach`."""
    return with_scalers.withColumns(
        {
            name: F.expr(f"float(({name} - get(centres, {i})) / get(divisors, {i}))")
            for i, name in enumerate(columns)
        }
    )


def scaled(target_expr: str) -> Column:
    """Scale `target_expr` with the attached target scaler, in double precision."""
    return F.expr(f"({target_expr} - {TARGET}_centre) / {TARGET}_divisor")


def inverse_transform(target_expr: str) -> Column:
    """Convert the scaled `target_expr` back to its original units."""
    return F.expr(f"{target_expr} * {TARGET}_span + {TARGET}_centre")
