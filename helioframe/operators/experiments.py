"""Validate experiment configs, compute their split sizes, and build samples for all experiments at once."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from helioframe.columns import TARGET
from helioframe.operators import blocks, naive, scaling, windows
from helioframe.settings import RATIO_TOLERANCE, SCALING_MODES, SPLIT_MODES
from helioframe.sources.storage import materialize

# Capped because the configs are embedded in the query plan as a literal and sent to every task.
MAX_EXPERIMENTS = 10_000

# Maps each rejection reason to the SQL predicate that a valid experiment must satisfy.
VALIDATION_RULES = {
    "history_hours must be positive": "history_hours > 0",
    "horizon_hours must be positive": "horizon_hours > 0",
    "stride must be positive": "stride > 0",
    "batch_size must be positive": "batch_size > 0",
    "unknown scaling_mode": f"scaling_mode IS NULL OR scaling_mode IN {SCALING_MODES}",
    "unknown split_mode": f"split_mode IN {SPLIT_MODES}",
    "ratios must be positive": "split_mode = 'cv' OR train_ratio > 0 AND val_ratio > 0",
    "ratios must sum to 1": f"split_mode = 'cv' OR abs(train_ratio + val_ratio - 1) <= {RATIO_TOLERANCE}",
    "n_splits must be at least 2": "split_mode = 'train_val' OR n_splits >= 2",
    "val_size must be positive": "split_mode = 'train_val' OR val_size IS NULL OR val_size > 0",
}


def validate_experiments(experiments: DataFrame) -> DataFrame:
    """Add `rejection`: the reason for the first failed validation rule, or null if the experiment is valid."""
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in VALIDATION_RULES.items()
    )
    return experiments.withColumn("rejection", F.expr(f"CASE {when_clauses} END"))


def expand_splits(valid_df: DataFrame, site_lengths: DataFrame) -> DataFrame:
    """Return one row per valid experiment, site, fold and `split`, based on each site's `n_hours`.

    Each row has the experiment config plus `n_train` (training rows in the fold), `n_rows` (rows in the split),
    `n_context` (training rows prepended as context) and `first_start` (the earliest window start, as an offset from
    the start of the context). Every experiment runs at every site. Configs are hand-written, so few are collected.
    """
    val_size = "coalesce(val_size, n_hours div (n_splits + 1L))"
    n_folds = f"CASE WHEN split_mode != 'cv' THEN 1 WHEN {val_size} > 0 THEN least(n_splits, n_hours div {val_size} - 1) END"
    configs = [
        row.asDict() for row in valid_df.drop("remark").take(MAX_EXPERIMENTS + 1)
    ]
    if len(configs) > MAX_EXPERIMENTS:
        raise ValueError(
            f"there are over {MAX_EXPERIMENTS} valid experiments; run them in several jobs"
        )
    config_array = F.from_json(
        F.lit(json.dumps(configs)), ArrayType(valid_df.drop("remark").schema)
    )
    folds = (
        site_lengths.select("*", F.inline(config_array))
        .selectExpr(
            "*",
            f"explode(if({n_folds} > 0, sequence(0, int({n_folds}) - 1), NULL)) AS fold",
        )
        .selectExpr(
            "*",
            f"if(split_mode = 'cv', {val_size} * (fold + 1), floor(n_hours * train_ratio)) AS n_train",
            f"if(split_mode = 'cv', {val_size}, n_hours - n_train) AS n_val",
        )
        .filter("n_train > 0 AND n_val > 0")
    )
    return folds.selectExpr(
        "*",
        """stack(2, 'train', n_train, 0L, 0, 'val', n_val, least(history_hours, n_train), history_hours)
        AS (split, n_rows, n_context, first_start)""",
    )


def compute_split_sizes(valid_df: DataFrame, site_lengths: DataFrame) -> DataFrame:
    """Count the rows, windows and batches in each split returned by `expand_splits`."""
    splits = expand_splits(valid_df, site_lengths)
    last_start = "n_context + n_rows - history_hours - horizon_hours"
    return (
        splits.withColumn(
            "n_windows", windows.count_starts("first_start", last_start, "stride")
        )
        .withColumn("n_batches", windows.count_batches("batch_size"))
        .select(
            "experiment_id",
            "site_id",
            "fold",
            "split",
            "n_rows",
            "n_windows",
            "n_batches",
        )
    )


def _training_statistics(site_blocks: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute target statistics over each site's first `n_train` hours, once per distinct site and `n_train`."""
    train_blocks = site_blocks.join(
        splits.select("site_id", "n_train").distinct(), "site_id"
    ).filter("first_pos < n_train")
    train_slice = f"slice(arrays_zip({TARGET}, naive_error), 1, int(least({blocks.BLOCK_ROWS}, n_train - first_pos)))"
    return (
        train_blocks.selectExpr("site_id", "n_train", f"inline({train_slice})")
        .groupBy("site_id", "n_train")
        .agg(
            F.expr(f"avg({TARGET}) AS mean"),
            F.expr(f"stddev_pop({TARGET}) + {scaling.EPSILON} AS deviation"),
            F.expr(f"double(min({TARGET})) AS low"),
            F.expr(f"double(max({TARGET})) AS high"),
            F.expr("coalesce(avg(naive_error), 0D) AS naive_mae"),
        )
    )


def target_blocks(
    valid_df: DataFrame, indexed_output: DataFrame, season: int
) -> DataFrame:
    """Build window blocks of unscaled output for each experiment, site and fold with a non-constant training target.

    The hourly rows are packed once, with enough overlap for the longest window, and each run slices its blocks from
    the result. Each block includes its window dimensions, its fold's target scaler and the naive MAE.
    """
    max_length = (
        valid_df.agg(F.expr("max(bigint(history_hours) + horizon_hours)")).first()[0]
        or 1
    )
    hourly_df = naive.add_naive_error(indexed_output, season)
    packed = blocks.pack(
        hourly_df,
        ["site_id", "n_hours"],
        [TARGET, "naive_error"],
        max_length - 1,
        blocks.BLOCK_ROWS,
    )
    packed = materialize(packed, "site-blocks")
    splits = expand_splits(
        valid_df, packed.filter("first_pos = 0").select("site_id", "n_hours")
    )
    splits = splits.join(
        _training_statistics(packed, splits).filter("low < high"),
        ["site_id", "n_train"],
    ).selectExpr(
        "* EXCEPT (n_rows, n_train)",
        "if(split = 'val', n_train, 0L) - n_context AS origin",
        "origin + n_context + n_rows - history_hours - horizon_hours AS last_start",
    )
    min_offset = "greatest(first_pos - origin, first_start)"
    with_bounds = splits.join(
        packed.select("site_id", "first_pos", TARGET), "site_id"
    ).selectExpr(
        "*",
        f"origin + ({min_offset} + stride - 1) div stride * stride AS first_here",
        f"least(last_start, first_pos + {blocks.BLOCK_ROWS - 1}) AS last_here",
    )
    return with_bounds.filter("first_here <= last_here").selectExpr(
        "experiment_id",
        "site_id",
        "fold",
        "split",
        "history_hours AS history",
        "horizon_hours AS horizon",
        "stride",
        "int((last_here - first_here) div stride + 1) AS n_windows",
        "(n_windows - 1) * stride + history + horizon AS n_rows",
        f"slice({TARGET}, int(first_here - first_pos) + 1, n_rows) AS {TARGET}",
        "first_here AS first_pos",
        "CASE scaling_mode WHEN 'standard' THEN mean WHEN 'minmax' THEN low ELSE 0D END AS kwp_centre",
        "CASE scaling_mode WHEN 'standard' THEN deviation WHEN 'minmax' THEN high - low ELSE 1D END AS kwp_span",
        "naive_mae",
    )
