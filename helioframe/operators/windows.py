"""Sliding windows over rows assigned to folds (see `splits.assign_folds`).

A window is a sequence of consecutive rows within one site, fold and split: the history followed by the forecast
horizon. Windows are row-based, so they span time gaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.columns import SPLIT_KEY, TARGET
from helioframe.functions import clock
from helioframe.operators import blocks, segments, skew, splits
from helioframe.settings import (
    BATCH_SIZE,
    HOURLY_WINDOWS,
    SplitSettings,
    WindowSettings,
    require_positive,
)


def is_window_start(window: WindowSettings = HOURLY_WINDOWS) -> Column:
    """Return a boolean column that is true for the rows of a split at which a window starts."""
    on_stride = f"pos - split_start >= {window.min_start} AND (pos - split_start) % {window.stride} = 0"
    return F.expr(f"{on_stride} AND pos + {window.length} <= split_end")


def window_times(
    indexed: DataFrame, split: SplitSettings, window: WindowSettings = HOURLY_WINDOWS
) -> DataFrame:
    """Return each window's `start_pos`, its start, first forecast and end timestamps, and its missing hour count.

    Takes indexed hours before fold assignment, so timestamps are looked up once rather than once per fold.
    """
    lead_offsets = {"origin_ts": window.history, "last_ts": window.length - 1}
    times = {
        name: f"lead(ts, {offset}) OVER ({{series}})"
        for name, offset in lead_offsets.items()
    }
    folds = splits.assign_folds(
        segments.add_sliding_aggregates(indexed, times, after=window.length - 1), split
    )
    starts = folds.filter(is_window_start(window)).selectExpr(
        *SPLIT_KEY, "pos AS start_pos", "ts AS first_ts", *times
    )
    return starts.withColumn(
        "missing_hours",
        clock.hours_between("first_ts", "last_ts") - (window.length - 1),
    )


def batch_windows(
    folds: DataFrame,
    window: WindowSettings = HOURLY_WINDOWS,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Assign each window a `batch_no` and `slot`, in random order for training and time order for validation.

    The random order comes from a hash of the window key and `seed`, so batches are deterministic across task retries.
    """
    require_positive(batch_size=batch_size)
    sort_key = f"if(split = 'train', xxhash64({seed}L, site_id, fold, pos), 0L) AS draw"
    starts = folds.filter(is_window_start(window)).selectExpr(
        *SPLIT_KEY, "pos AS start_pos", sort_key
    )
    return skew.add_row_index(starts, SPLIT_KEY, ["draw", "start_pos"]).selectExpr(
        *SPLIT_KEY,
        "start_pos",
        f"pos div {batch_size} AS batch_no",
        f"int(pos % {batch_size}) AS slot",
    )


def count_starts(first: str | int, last: str, stride: str | int) -> Column:
    """Count the multiples of `stride` between `first` and `last`, inclusive. `first` must be non-negative."""
    min_index = f"(bigint({first}) + {stride} - 1) div {stride}"
    max_index = f"({last}) div {stride}"
    return F.expr(f"if({last} < {first}, 0L, {max_index} - {min_index} + 1)")


def count_batches(batch_size: str | int) -> Column:
    """Count the batches needed for `n_windows` windows, including a final partial batch."""
    return F.expr(f"(n_windows + {batch_size} - 1) div {batch_size}")


def split_sizes(
    folds: DataFrame,
    window: WindowSettings = HOURLY_WINDOWS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Count the rows, windows and batches per site, fold and split."""
    require_positive(batch_size=batch_size)
    return (
        folds.groupBy(*SPLIT_KEY)
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "n_windows",
            count_starts(window.min_start, f"n_rows - {window.length}", window.stride),
        )
        .withColumn("n_batches", count_batches(batch_size))
    )


def window_blocks(
    folds: DataFrame,
    columns: Sequence[str],
    window: WindowSettings = HOURLY_WINDOWS,
    passthrough: Sequence[str] = (),
    block_rows: int = blocks.BLOCK_ROWS,
) -> DataFrame:
    """Pack `columns` into blocks so that each window is fully contained in exactly one block.

    A block has `n_windows` windows (possibly zero), starting at row 0 and every `stride` rows after that.
    `passthrough` lists columns to keep on each block; they must be constant within a split.
    """
    index = f"pos - split_start - {window.first_start}"
    block_size = -(-block_rows // window.stride) * window.stride
    packed = blocks.pack(
        folds.filter(f"{index} >= 0"),
        [*SPLIT_KEY, *passthrough],
        columns,
        window.length - 1,
        block_size,
        index,
    )
    return packed.withColumn(
        "n_windows",
        count_starts(0, f"n_rows - {window.length}", window.stride).cast("int"),
    )


def window_block_fragments(
    folds: DataFrame,
    columns: Sequence[str],
    window: WindowSettings = HOURLY_WINDOWS,
    passthrough: Sequence[str] = (),
    block_rows: int = blocks.BLOCK_ROWS,
) -> DataFrame:
    """Build `window_blocks` from segmented rows without a shuffle, as one fragment per block and `segment`.

    `first_pos`, `n_rows` and `n_windows` describe the whole block. Use this when blocks will be shuffled later
    anyway, such as in a join to their model, after which `blocks.concat_block_fragments` reassembles them.
    """
    origin = f"(split_start + {window.first_start})"
    size = -(-block_rows // window.stride) * window.stride
    first = f"greatest(pos - {origin} - {window.length - 1}, 0) div {size}"
    last = f"(pos - {origin}) div {size}"
    members = folds.filter(f"pos >= {origin}").withColumn(
        "member", F.struct("pos", *columns)
    )
    members = members.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS block_no"
    ).selectExpr(
        "*",
        f"{origin} + block_no * {size} AS first_pos",
        f"int(least(split_end - first_pos, {size + window.length - 1})) AS n_rows",
    )
    keys = (*SPLIT_KEY, "segment", *passthrough, "first_pos", "n_rows")
    fragments = members.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(member)) AS members")
    )
    n_windows = (
        count_starts(0, f"n_rows - {window.length}", window.stride)
        .cast("int")
        .alias("n_windows")
    )
    return fragments.select(*keys, n_windows, *(f"members.{name}" for name in columns))


def build_samples(
    folds: DataFrame,
    covariates: Column,
    window: WindowSettings = HOURLY_WINDOWS,
    past_target: bool = True,
    future_covariates: bool = False,
    block_rows: int = blocks.BLOCK_ROWS,
) -> DataFrame:
    """Build one sample per window, with `start_pos`, `origin_ts`, `x_hist`, `y_future` and optionally `x_future`.

    `covariates` is a float array column. `x_hist` holds its value for each history row, with the target
    appended if `past_target` is set. `x_future` holds its value for each horizon row and never includes the target.
    Samples are sliced from blocks after the last shuffle to avoid shuffling their overlapping data.
    """
    features = {
        "past": F.array_append(covariates, F.col(TARGET)) if past_target else covariates
    }
    if future_covariates and past_target:
        features["future"] = covariates
    packed = window_blocks(
        folds.withColumns(features),
        ["ts", TARGET, *features],
        window,
        block_rows=block_rows,
    )
    starts = f"sequence(0, (n_windows - 1) * {window.stride}, {window.stride})"
    exploded = packed.filter("n_windows > 0").selectExpr(
        "*", f"explode({starts}) AS start"
    )
    horizon = f"start + {window.history + 1}, {window.horizon}"
    x_future = (
        [f"slice({'future' if past_target else 'past'}, {horizon}) AS x_future"]
        if future_covariates
        else []
    )
    return exploded.selectExpr(
        *SPLIT_KEY,
        "first_pos + start AS start_pos",
        f"ts[start + {window.history}] AS origin_ts",
        f"slice(past, start + 1, {window.history}) AS x_hist",
        *x_future,
        f"slice({TARGET}, {horizon}) AS y_future",
    )


def forecast_cells(
    scored_blocks: DataFrame, window: WindowSettings = HOURLY_WINDOWS
) -> DataFrame:
    """Explode each block's `forecast` array (scaled predictions in window order) into one row per window and step.

    Adds `start_pos`, a one-based `step`, `pred_scaled` and `row_no`, the index of the predicted hour in the
    block's arrays.
    """
    start = f"int(cell div {window.horizon}) * {window.stride}"
    return scored_blocks.selectExpr(
        "* EXCEPT (forecast)", "posexplode(forecast) AS (cell, pred_scaled)"
    ).selectExpr(
        "* EXCEPT (cell)",
        f"first_pos + {start} AS start_pos",
        f"cell % {window.horizon} + 1 AS step",
        f"{start} + {window.history} + cell % {window.horizon} AS row_no",
    )
