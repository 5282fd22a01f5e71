"""Closed-form ridge regression per series.

Gram matrices are additive, so a long series is split into chunks of blocks (the `stretch` column) that are
pre-aggregated in parallel. One task sums the partial matrices and solves for the weights, which are then joined to the
validation blocks. A Gram matrix and a weight matrix are both larger than a block, so neither is shuffled per block.

Input blocks come from `linear.build_target_blocks`, with their window settings in the `history`, `horizon` and
`stride` columns (see `add_window_settings`), so that series with different windows can share a job.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.columns import FOLD_KEY, TARGET
from helioframe.functions.metrics import mase
from helioframe.models import linear, losses
from helioframe.operators import blocks
from helioframe.operators.blocks import Record
from helioframe.settings import WindowSettings, require_positive

DEFAULT_L2_PENALTY = 1.0
BLOCKS_PER_STRETCH = 8


def add_window_settings(blocks_df: DataFrame, window: WindowSettings) -> DataFrame:
    """Add columns recording the window settings that the blocks were packed with."""
    return blocks_df.withColumns(
        {
            name: F.lit(getattr(window, name))
            for name in ("history", "horizon", "stride")
        }
    )


def _samples(block: Record) -> np.ndarray:
    return linear.extract_complete_samples(
        block, WindowSettings(block["history"], block["horizon"], block["stride"])
    )


def _gram_matrix(block: Record) -> np.ndarray:
    if len(block["gram"]):
        return block["gram"]
    samples = _samples(block)
    return (samples.T @ samples).ravel()


def reduce_to_gram_matrices(
    train_df: DataFrame, keys: Sequence[str] = FOLD_KEY
) -> DataFrame:
    """Pre-aggregate each chunk of a series into one row with a flattened `gram` matrix.

    The blocks of the first chunk pass through for the solver to read directly.
    """

    def reduce_chunk(records: Iterator[Record]) -> list[Record]:
        first_block = next(records)
        return [
            first_block
            | {
                "gram": sum(map(_gram_matrix, records), _gram_matrix(first_block)),
                TARGET: [],
            }
        ]

    df = train_df.withColumn("gram", F.array().cast("array<double>"))
    chunk_id = F.expr(f"int(first_pos div {BLOCKS_PER_STRETCH * blocks.BLOCK_ROWS})")
    later_chunks_df = df.filter(chunk_id > 0).withColumn("stretch", chunk_id)
    n_partitions = blocks.task_count(df)
    partitioned_df = later_chunks_df.repartitionById(
        n_partitions, F.pmod(F.hash(*keys), F.lit(n_partitions)) + F.col("stretch")
    )
    partials_df = blocks.map_partitioned_groups(
        partitioned_df,
        [*keys, "stretch"],
        ["first_pos"],
        reduce_chunk,
        blocks.schema_ddl(df),
    )
    return partials_df.union(df.filter(chunk_id == 0))


def _solve(gram: np.ndarray, history: int, horizon: int, penalty: float) -> np.ndarray:
    input_slice = slice(-horizon - history - 1, -horizon)
    penalty_matrix = np.diag(
        [penalty] * history + [0.0]
    )  # The bias is not regularized.
    return np.linalg.solve(
        gram[input_slice, input_slice] + penalty_matrix, gram[input_slice, -horizon:]
    )


def fit(
    blocks_df: DataFrame,
    keys: Sequence[str] = FOLD_KEY,
    histories: Sequence[int] = (),
    penalty: float = DEFAULT_L2_PENALTY,
) -> DataFrame:
    """Fit each series that has training samples, returning its `weights`, `n_train` and target scaler.

    Produces one fit per value in `histories`, stored as `history_hours`: the number of most recent history rows
    the model uses (all by default). All history lengths share the same samples and Gram matrix.
    """
    require_positive(penalty=penalty, history=min(histories, default=1))

    def fit_series(records: Iterator[Record]) -> Iterator[Record]:
        first_block = next(records)
        max_history = first_block["history"]
        horizon = first_block["horizon"]
        gram = sum(map(_gram_matrix, records), _gram_matrix(first_block)).reshape(
            max_history + 1 + horizon, -1
        )
        if max(histories, default=0) > max_history:
            raise ValueError(
                f"a history of {max(histories)} rows does not fit windows with {max_history}"
            )
        if n_train := round(gram[max_history, max_history]):
            for history in histories or [max_history]:
                weights = _solve(gram, history, horizon, penalty).ravel()
                yield first_block | {
                    "history_hours": history,
                    "n_train": n_train,
                    "weights": weights,
                }

    passthrough_schema = blocks.schema_ddl(
        blocks_df.select(*keys, "kwp_centre", "kwp_span")
    )
    schema = f"{passthrough_schema}, history_hours int, n_train bigint, weights array<double>"
    train_df = reduce_to_gram_matrices(
        blocks_df.filter("split = 'train' AND n_windows > 0"), keys
    )
    return blocks.map_groups(train_df, keys, ["first_pos"], fit_series, schema)


def score(
    blocks_df: DataFrame, fits_df: DataFrame, keys: Sequence[str] = FOLD_KEY
) -> DataFrame:
    """Return `n_train`, `n_val` and error metrics in scaled and original units for each fit with validation samples."""

    def evaluate_blocks(records: Iterator[Record]) -> Iterator[Record]:
        for block in records:
            samples = _samples(block)
            weights = block["weights"].reshape(-1, block["horizon"])
            ((_, sq_error_sum, abs_error_sum),) = (
                linear.validation_sums(samples, [weights], losses.squared)
                / block["horizon"]
            )
            yield block | {
                "n_samples": len(samples),
                "squares": sq_error_sum,
                "distances": abs_error_sum,
            }

    weights_df = fits_df.select(*keys, "history_hours", "n_train", "weights")
    val_df = blocks_df.filter("split = 'val' AND n_windows > 0").join(
        weights_df, list(keys)
    )
    group_columns = (*keys, "history_hours", "n_train", "kwp_span", "naive_mae")
    schema = f"{blocks.schema_ddl(val_df.select(*group_columns))}, n_samples bigint, squares double, distances double"
    return (
        blocks.map_records(val_df, evaluate_blocks, schema)
        .filter("n_samples > 0")
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(n_samples) AS n_val"),
            F.expr("sum(squares) / sum(n_samples) AS mse_scaled"),
            F.expr("sum(distances * kwp_span) / sum(n_samples) AS mae"),
        )
        .selectExpr(
            "*",
            "sqrt(mse_scaled) AS rmse_scaled",
            "rmse_scaled * kwp_span AS rmse",
            "rmse * rmse AS mse",
        )
        .withColumn("mase", mase())
    )


def compare_histories(scores_df: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of scaled validation MSE across folds, per site and history length.

    `is_best` flags the lowest mean rounded to 4 decimals, with ties broken by the shortest history.
    """
    rank_window = Window.partitionBy("site_id").orderBy(
        F.round("mean_mse", 4), "history_hours"
    )
    return (
        scores_df.groupBy("site_id", "history_hours")
        .agg(
            F.expr("int(count(1)) AS n_folds"),
            F.avg("mse_scaled").alias("mean_mse"),
            F.stddev_pop("mse_scaled").alias("std_mse"),
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
