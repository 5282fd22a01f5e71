"""Per-site ridge baseline jobs: holdout evaluation, history length search, experiments and prepared-data runs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.columns import FOLD_KEY, TARGET
from helioframe.functions.numeric import finite_or_null
from helioframe.models import linear, ridge
from helioframe.models.scores import METRICS, fold_means
from helioframe.operators import experiments, naive, scaling, windows
from helioframe.operators.encoding import RARE_CLASSES
from helioframe.plans import datasets, preparation
from helioframe.plans.source import RAW_FEEDS, InputSource
from helioframe.settings import (
    CROSS_VALIDATION,
    HOLDOUT,
    HOURLY_WINDOWS,
    SEASON_ROWS,
    UTC_OFFSET_HOURS,
    WindowSettings,
)
from helioframe.sources.folds import PreparedStore
from helioframe.sources.storage import (
    job_folder,
    materialize,
    run_concurrently,
    save_report,
    save_table,
)
from helioframe.sources.tables import EXPERIMENTS, OUTPUT, WEATHER

HISTORY_LENGTHS = (24, 48, 72)


def ridge_baseline(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    penalty: float = ridge.DEFAULT_L2_PENALTY,
    window: WindowSettings = HOURLY_WINDOWS,
    season: int = SEASON_ROWS,
    source: InputSource = RAW_FEEDS,
) -> DataFrame:
    """Fit a ridge regression per site on its past output, and score it on the holdout. Saves `fits`."""
    blocks = linear.build_target_blocks(
        source.hours(spark, tables_dir), HOLDOUT, window, season=season
    )
    blocks = ridge.add_window_settings(materialize(blocks, "target-blocks"), window)
    fits = save_table(
        ridge.fit(blocks, penalty=penalty),
        f"{job_folder(spark, 'ridge-models', out_dir)}/fits",
    )
    return ridge.score(blocks, fits).select(
        "site_id", "n_train", "n_val", "mse_scaled", "mae", "rmse", "mase"
    )


def history_length_search(
    spark: SparkSession,
    tables_dir: str,
    histories: Sequence[int] = HISTORY_LENGTHS,
    source: InputSource = RAW_FEEDS,
) -> DataFrame:
    """Choose each site's history length by cross-validating the ridge baseline on the same samples."""
    window = WindowSettings(history=max(histories))
    blocks = linear.build_target_blocks(
        source.hours(spark, tables_dir), CROSS_VALIDATION, window
    )
    blocks = ridge.add_window_settings(materialize(blocks, "target-blocks"), window)
    return ridge.compare_histories(
        ridge.score(blocks, ridge.fit(blocks, histories=histories))
    )


def run_experiments(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    penalty: float = ridge.DEFAULT_L2_PENALTY,
    season: int = SEASON_ROWS,
    source: InputSource = RAW_FEEDS,
) -> DataFrame:
    """Run the ridge baseline for every valid experiment, and average each site's error metrics across folds.

    All experiments share one pass over the feeds. Saves `rejected`, with reasons, and `fold_scores`.
    """
    folder = job_folder(spark, "experiment-runs", out_dir)
    valid_df = datasets.filter_valid_experiments(
        EXPERIMENTS.read(spark, tables_dir), folder
    )
    blocks = experiments.target_blocks(
        valid_df, linear.index_target_rows(source.hours(spark, tables_dir)), season
    )
    blocks = materialize(blocks, "experiment-blocks")
    keys = ("experiment_id", *FOLD_KEY)
    scores = ridge.score(blocks, ridge.fit(blocks, keys, penalty=penalty), keys)
    scores = save_report(
        scores.select(*keys, "n_train", "n_val", *METRICS), f"{folder}/fold_scores"
    )
    return fold_means(scores, ["experiment_id", "site_id"], summed=["n_train", "n_val"])


def _load_split_blocks(
    store: PreparedStore, split: str, window: WindowSettings
) -> DataFrame:
    """Load a split's target as ridge blocks, inverse-transformed to original units with its saved scaler attached."""
    split_df = (
        store.rows()
        .filter(F.col("split") == split)
        .withColumn(TARGET, finite_or_null(TARGET))
    )
    blocks = windows.window_blocks(split_df, [TARGET], window)
    with_scalers = scaling.attach(
        blocks, store.scalers().filter(F.col("feature") == TARGET), [TARGET]
    )
    unscaled_df = with_scalers.withColumn(
        TARGET, F.expr(f"transform({TARGET}, scaled -> scaled * kwp_span + kwp_centre)")
    )
    nonconstant_df = unscaled_df.filter(
        f"kwp_span > {scaling.EPSILON} AND kwp_span < double('inf')"
    )
    return ridge.add_window_settings(
        nonconstant_df.drop("centres", "spans", "divisors"), window
    )


def train_prepared(
    spark: SparkSession,
    prepared_dir: str,
    out_dir: str,
    penalty: float = ridge.DEFAULT_L2_PENALTY,
    window: WindowSettings = HOURLY_WINDOWS,
) -> DataFrame:
    """Fit the ridge baseline to each prepared fold, reading only `prepared_dir`. Saves and returns `fits`."""
    blocks = materialize(
        _load_split_blocks(PreparedStore.open(spark, prepared_dir), "train", window),
        "target-blocks",
    )
    return save_table(ridge.fit(blocks, penalty=penalty), f"{out_dir}/fits")


def score_prepared(
    spark: SparkSession,
    prepared_dir: str,
    models_dir: str,
    out_dir: str,
    season: int = SEASON_ROWS,
    window: WindowSettings = HOURLY_WINDOWS,
) -> DataFrame:
    """Score the models from `train_prepared` on the saved validation rows, without refitting.

    Saves `scores` and `unscored`, which lists each prepared fold that could not be scored with its `reason`.
    """
    store = PreparedStore.open(spark, prepared_dir)
    fits = spark.read.parquet(f"{models_dir}/fits")
    naive_errors = naive.stored_in_sample_error(store.rows(), season).selectExpr(
        *FOLD_KEY, "naive_mae AS naive_scaled"
    )
    blocks = _load_split_blocks(store, "val", window).join(naive_errors, list(FOLD_KEY))
    scores = ridge.score(
        blocks.withColumn("naive_mae", F.expr("naive_scaled * kwp_span")), fits
    )
    scores = save_report(
        scores.select(*FOLD_KEY, "n_train", "n_val", *METRICS),
        f"{out_dir}/scores",
        ["n_val"],
    )

    constant_folds = store.scalers().filter(
        f"feature = '{TARGET}' AND NOT ({scaling.HAS_TRAINING_VARIANCE})"
    )
    reason_expr = """CASE WHEN feature IS NOT NULL THEN 'no varying, finite training output'
        WHEN n_train IS NULL THEN 'no training samples' ELSE 'no validation samples' END AS reason"""
    unscored_folds = (
        store.sizes().select(*FOLD_KEY).distinct().join(scores, list(FOLD_KEY), "anti")
    )
    diagnostics_df = unscored_folds.join(constant_folds, list(FOLD_KEY), "left").join(
        fits, list(FOLD_KEY), "left"
    )
    save_report(
        diagnostics_df.selectExpr(*FOLD_KEY, reason_expr), f"{out_dir}/unscored"
    )
    return scores


def evaluate_prepared(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    offset_hours: int = UTC_OFFSET_HOURS,
    rare_classes: tuple[str, ...] = RARE_CLASSES,
    season: int = SEASON_ROWS,
) -> DataFrame:
    """Run preparation, training and scoring for every site in the feeds and the uploaded sheets.

    The stages write to `prepared`, `models` and `evaluation`, each with a folder per source. Each stage can be
    rerun independently: `prepare` or `prepare_sheets`, then `train_prepared`, then `score_prepared`.
    """
    folder = job_folder(spark, "end-to-end", out_dir)
    prepare_by_source = {
        "feed": partial(
            preparation.prepare,
            spark,
            WEATHER.path(tables_dir),
            OUTPUT.path(tables_dir),
        ),
        "sheets": partial(preparation.prepare_sheets, spark, tables_dir),
    }

    def run_stages(source: str) -> DataFrame:
        prepared_dir, models_dir, eval_dir = (
            f"{folder}/{stage}/{source}"
            for stage in ("prepared", "models", "evaluation")
        )
        prepare_by_source[source](
            prepared_dir, offset_hours=offset_hours, rare_classes=rare_classes
        )
        train_prepared(spark, prepared_dir, models_dir)
        scores = score_prepared(spark, prepared_dir, models_dir, eval_dir, season)
        return scores.select(
            F.lit(source).alias("source"), "site_id", "n_train", "n_val", *METRICS
        )

    feed_scores, sheet_scores = run_concurrently(
        spark, *(partial(run_stages, source) for source in prepare_by_source)
    )
    return feed_scores.union(sheet_scores)
