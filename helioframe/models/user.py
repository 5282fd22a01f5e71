"""Scoring of externally trained models.

A model declares its inputs by name (see `channels`), so it receives the same features at every site. It maps float32
histories of shape (windows, history, channels) to scaled forecasts of shape (windows, horizon).
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import MODEL_KEY
from helioframe.models import channels, losses, scores
from helioframe.models.losses import Loss
from helioframe.operators import blocks, segments
from helioframe.operators.blocks import Record
from helioframe.settings import WindowSettings

Predict = Callable[[np.ndarray], np.ndarray]

WINDOWS_PER_CALL = 256

_SUMS_SCHEMA = f"site_id bigint, split_mode string, fold int, {scores.SUMS_SCHEMA}"
_LOG_SEVERITY_FATAL = 4


@dataclass(frozen=True)
class UserModel:
    """A model shared by all sites: its input `channels` and a `load` function that is called once per task."""

    channels: Sequence[str]
    load: Callable[[], Predict]


def load_onnx(content: bytes) -> Predict:
    """Load an ONNX model with one input and one output. Requires `onnxruntime` on the executors."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    options.log_severity_level = _LOG_SEVERITY_FATAL
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    input_name = session.get_inputs()[0].name
    return lambda histories: session.run(None, {input_name: histories})[0]


def _score_block(
    block: Record,
    names: Sequence[str],
    predict: Predict,
    window: WindowSettings,
    loss: Loss,
) -> Record:
    forecasts = []
    for batch in channels.history_batches(
        block, channels.input_rows(block, names), window, WINDOWS_PER_CALL
    ):
        predicted = np.asarray(predict(batch.copy()), np.float64)
        if predicted.shape != (len(batch), window.horizon):
            raise ValueError(
                f"the model must return {window.horizon} values per window, not {predicted.shape[1:]}"
            )
        if not np.isfinite(predicted).all():
            raise ValueError("the model returned a value that is not finite")
        forecasts.append(predicted)
    return block | channels.error_sums(block, np.concatenate(forecasts), window, loss)


def score_global_model(
    packed: DataFrame,
    model: UserModel | Mapping[int, UserModel],
    window: WindowSettings,
    loss: Loss = losses.squared,
) -> DataFrame:
    """Score one model, or one per fold, on `channels.input_blocks` and aggregate the errors by site and fold.

    Any model error fails the job.
    """
    is_single_model = isinstance(model, UserModel)

    def score_partition(records: Iterator[Record]) -> Iterator[Record]:
        load_cached = cache(lambda load: load())
        for block in channels.whole_blocks(records):
            fold_model = model if is_single_model else model[block["fold"]]
            yield _score_block(
                block, fold_model.channels, load_cached(fold_model.load), window, loss
            )

    blocks_to_score = (
        packed if is_single_model else packed.filter(F.col("fold").isin(*model))
    )
    sorted_blocks = blocks.repartition_blocks(blocks_to_score).sortWithinPartitions(
        *channels.PIECE_ORDER
    )
    return scores.pool(
        blocks.map_records(sorted_blocks, score_partition, _SUMS_SCHEMA), MODEL_KEY
    )


def score_uploaded_models(
    packed: DataFrame,
    indexed: DataFrame,
    uploads: DataFrame,
    window: WindowSettings,
    loss: Loss = losses.squared,
) -> DataFrame:
    """Score each `user_models` row on the `channels.input_blocks` for its site and fold.

    Returns one row per model with its aggregated errors, or with the reason it could not be scored in `flaw`.
    One model's failure does not affect the others. Models are joined to the segments of `indexed`, the hourly rows
    the blocks were built from, so only blocks that have a model are shuffled, and only once.
    """

    def score_partition(records: Iterator[Record]) -> Iterator[Record]:
        get_model = lru_cache(maxsize=8)(load_onnx)
        for block in channels.whole_blocks(records, "user_model_id"):
            try:
                result = _score_block(
                    block, block["channels"], get_model(block["onnx"]), window, loss
                ) | {"flaw": None}
            except (ImportError, MemoryError):
                raise
            except Exception as error:
                # ONNX Runtime exceptions have no more specific common base class.
                result = (
                    block | scores.NO_ERRORS | {"flaw": " ".join(str(error).split())}
                )
            yield result

    complete_uploads = uploads.filter("channels IS NOT NULL AND onnx IS NOT NULL")
    segment_models = (
        indexed.select("site_id", "segment")
        .distinct()
        .join(complete_uploads, "site_id")
    )
    model_blocks = segments.join_by_segment(packed, segment_models, MODEL_KEY)
    sorted_blocks = blocks.repartition_blocks(model_blocks).sortWithinPartitions(
        "user_model_id", *channels.PIECE_ORDER
    )
    sums = blocks.map_records(
        sorted_blocks,
        score_partition,
        f"user_model_id bigint, flaw string, {_SUMS_SCHEMA}",
    )
    model_scores = scores.pool(sums, ["user_model_id"], F.min("flaw").alias("flaw"))
    missing_expr = "CASE WHEN channels IS NULL THEN 'no channels' WHEN onnx IS NULL THEN 'no file' END AS absent"
    results = uploads.selectExpr("user_model_id", *MODEL_KEY, missing_expr).join(
        model_scores, "user_model_id", "left"
    )
    failure_reason = "coalesce(absent, flaw, if(n_cells > 0, NULL, 'no prepared validation windows'))"
    return results.withColumn("flaw", F.expr(failure_reason)).drop("absent")
