"""Estimate a plant's output from the weather and solar position in the same hour.

Output is approximately irradiance times an efficiency that varies with temperature, sun angle and cloud cover, so
each site gets a linear model on interactions between irradiance and those conditions. It is fitted by iteratively
reweighted least squares (IRLS) with a Huber loss, which is robust to meter spikes and outages.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import SITE_KEY, TARGET
from helioframe.functions.numeric import is_finite, typed_array
from helioframe.operators import blocks, skew
from helioframe.operators.blocks import Record

MIN_TRAINING_HOURS = 240

# Inputs at roughly unit scale. Physically impossible readings are sentinel values or spikes, treated as missing.
_CONDITION_EXPRS = {
    "sun_height": "greatest(cos_zenith, 0)",
    "direct": "if(dni BETWEEN 0 AND 1500, dni / 1000, 0)",
    "diffuse": "if(dhi BETWEEN 0 AND 1500, dhi / 1000, 0)",
    "light": "if(ghi BETWEEN 0 AND 1500, ghi / 1000, direct * sun_height + diffuse)",
    "heat": "if(temp_k BETWEEN 180 AND 340, (temp_k - 298) / 10, 0)",
    "cloud": "if(clouds_all BETWEEN 0 AND 100, clouds_all / 100 - 0.5, 0)",
}
TERMS = (
    "1",
    "light",
    "light * light",
    "light * heat",
    "light * cloud",
    "light * hour_sin",
    "direct",
    "diffuse",
)

_BLOCK_HOURS = 8192
_IRLS_ITERATIONS = 8
_L2_PENALTY = 1e-3
# Residuals above this fraction of the target's standard deviation are penalized linearly instead of quadratically.
_HUBER_DELTA_RATIO = 0.02


def add_terms(geometry_df: DataFrame) -> DataFrame:
    """Add `terms`, an array of finite model features, to aligned hourly rows with solar geometry."""
    conditions_df = geometry_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _CONDITION_EXPRS.items())
    )
    return conditions_df.withColumn("terms", typed_array(TERMS, "float")).drop(
        *_CONDITION_EXPRS
    )


def _solve(equations: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + _L2_PENALTY * np.eye(len(TERMS)), equations[:, -1]
    )


def build_normal_equations(folds_df: DataFrame) -> DataFrame:
    """Build the Huber-weighted normal `equations` for each block of a site's training hours.

    A block spans about a year, enough to detect outliers locally, so blocks are reweighted in parallel in one pass.
    """

    def run_irls(records: Iterator[Record]) -> Iterator[Record]:
        for block in records:
            samples = np.column_stack(
                [block["terms"].reshape(block["n_rows"], -1), block[TARGET]]
            ).astype(np.float64)
            terms, target = samples[:, :-1], samples[:, -1]
            huber_delta = _HUBER_DELTA_RATIO * target.std() or 1.0
            equations = terms.T @ samples
            for _ in range(_IRLS_ITERATIONS - 1):
                sample_weights = huber_delta / np.maximum(
                    np.abs(terms @ _solve(equations) - target), huber_delta
                )
                equations = terms.T * sample_weights @ samples
            yield block | {
                "low": target.min(),
                "high": target.max(),
                "equations": equations.ravel(),
            }

    train_df = folds_df.filter("split = 'train'").filter(is_finite(TARGET))
    blocks_df = blocks.pack(
        train_df, SITE_KEY, ["terms", TARGET], block_rows=_BLOCK_HOURS
    )
    schema = "site_id bigint, first_pos bigint, n_rows int, low double, high double, equations array<double>"
    return blocks.map_records(
        blocks_df.withColumn("terms", F.flatten("terms")), run_irls, schema
    )


def fit(folds_df: DataFrame, min_hours: int = MIN_TRAINING_HOURS) -> DataFrame:
    """Fit `coefficients` for each site with at least `min_hours` labelled training hours and a non-constant target."""

    def fit_site(records: Iterator[Record]) -> Iterator[Record]:
        n_hours = 0
        target_min = np.inf
        target_max = -np.inf
        equations = 0.0
        for block in records:
            n_hours = n_hours + block["n_rows"]
            equations = equations + block["equations"]
            target_min = min(target_min, block["low"])
            target_max = max(target_max, block["high"])
        if n_hours >= min_hours and target_min < target_max:
            yield block | {
                "n_hours": n_hours,
                "coefficients": _solve(equations.reshape(len(TERMS), -1)),
            }

    schema = "site_id bigint, n_hours bigint, coefficients array<double>"
    return blocks.map_groups(
        build_normal_equations(folds_df), SITE_KEY, ["first_pos"], fit_site, schema
    )


def predict(df: DataFrame, fits_df: DataFrame) -> DataFrame:
    """Return the rows of fitted sites with the predicted output added as `y_pred`. `df` must contain `terms`."""
    prediction_expr = " + ".join(
        f"terms[{i}] * coefficients[{i}]" for i in range(len(TERMS))
    )
    joined_df = skew.fixed_salt_join(
        df, fits_df.select("site_id", "coefficients"), SITE_KEY
    )
    return joined_df.selectExpr(
        "* EXCEPT (coefficients)", f"{prediction_expr} AS y_pred"
    )
