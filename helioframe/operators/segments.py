"""Window functions over a site's hourly series that avoid loading the whole series into one task.

A series is split into numbered segments of at most one year, and shuffled once by site and segment.
Windows run within a segment. Cross-segment values, such as a running count or a fold's mean, are
aggregated into a small table and joined back on the same key, which avoids reshuffling the hourly rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import SITE_KEY
from helioframe.sources.storage import stored_bytes

# The segment range of a row's series. A summary also grouped by these can be joined back without shuffling the rows.
EXTENT = ("first_segment", "last_segment")
SLIDING_SEGMENT_ROWS = 8192
# On the order of 100,000 hourly rows in Parquet. Enriched and replicated across folds, they take 100x that in memory.
HOUR_BYTES_PER_TASK = 4 << 20

# An aggregate function name (`sum`, `min` or `max`) and the SQL expression to aggregate.
AggregateSpec = tuple[str, str]
COUNT = ("sum", "1")

_MERGE_EXPRS = {
    "sum": "zeroifnull({}) + zeroifnull({})",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def shared(shuffled_df: DataFrame) -> DataFrame:
    """Add an optimization barrier so that all consumers in a query reuse the same shuffle files.

    Spark reuses an exchange only if the plans below it are identical, and per-consumer predicate pushdown and
    column pruning make them differ. This always-true filter blocks both optimizations.
    """
    columns = ", ".join(f"`{name}`" for name in shuffled_df.columns)
    return shuffled_df.filter(f"spark_partition_id() >= 0 OR hash({columns}) = 0")


def estimate_partition_count(hours: DataFrame) -> int:
    """Estimate the partitions needed to sort `hours` in memory from its source table sizes; 0 for small inputs."""
    return stored_bytes(hours) // HOUR_BYTES_PER_TASK


def repartition_by_segment(
    hours: DataFrame, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Repartition `hours` by `keys` and `segment`, scaling the partition count with the source table sizes.

    Adaptive query execution sizes partitions by compressed bytes, before the rows are widened, and never adds any.
    """
    n_partitions = estimate_partition_count(hours)
    is_large = n_partitions > hours.sparkSession.sparkContext.defaultParallelism
    return (
        hours.repartition(n_partitions, *keys, "segment")
        if is_large
        else hours.repartition(*keys, "segment")
    )


def add_running_aggregates(
    hours: DataFrame,
    earlier: Mapping[str, AggregateSpec],
    overall: Mapping[str, AggregateSpec] | None = None,
    keys: Sequence[str] = SITE_KEY,
    order: Sequence[str] = ("ts",),
    backwards: bool = False,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Add the `earlier` aggregates over the preceding rows of each series, and the `overall` ones over all its rows.

    `order` must start with `ts`, and `backwards` reverses it. Segments are calendar years. Also adds `segment`,
    the `EXTENT` columns and the columns of `sites`, a table with one row per site. All columns of
    `hours` are shuffled, so select only those you need first.
    """
    overall, partition_cols, direction = (
        overall or {},
        ", ".join(keys),
        "DESC" if backwards else "ASC",
    )
    series_window = f"PARTITION BY {partition_cols} ORDER BY segment {direction}"
    segment_window = f"PARTITION BY {partition_cols}, segment ORDER BY {', '.join(f'{name} {direction}' for name in order)}"
    hours = hours.drop("segment", *EXTENT)
    segmented = shared(
        repartition_by_segment(hours.selectExpr("*", "year(ts) AS segment"), keys)
    )

    segment_totals = segmented.groupBy(*keys, "segment").agg(
        *(
            F.expr(f"{agg_fn}({expr}) AS {name}")
            for name, (agg_fn, expr) in {**earlier, **overall}.items()
        )
    )
    cross_segment_aggs = segment_totals.selectExpr(
        *keys,
        "segment",
        f"min(segment) OVER ({series_window} {_UNBOUNDED_FRAME}) AS first_segment",
        f"max(segment) OVER ({series_window} {_UNBOUNDED_FRAME}) AS last_segment",
        *(
            f"{agg_fn}({name}) OVER ({series_window} {_UNBOUNDED_FRAME}) AS {name}"
            for name, (agg_fn, _) in overall.items()
        ),
        *(
            f"{agg_fn}({name}) OVER ({series_window} {_PRECEDING_ROWS_FRAME}) AS {name}"
            for name, (agg_fn, _) in earlier.items()
        ),
    )
    if sites is not None:
        cross_segment_aggs = cross_segment_aggs.join(sites, "site_id", "left")

    local_exprs = (
        f"{agg_fn}({expr}) OVER ({segment_window} {_PRECEDING_ROWS_FRAME}) AS local_{name}"
        for name, (agg_fn, expr) in earlier.items()
    )
    merged = {
        name: F.expr(_MERGE_EXPRS[agg_fn].format(name, f"local_{name}"))
        for name, (agg_fn, _) in earlier.items()
    }
    joined = segmented.selectExpr("*", *local_exprs).join(
        cross_segment_aggs.hint("merge"), [*keys, "segment"]
    )
    return joined.withColumns(merged).drop(*(f"local_{name}" for name in earlier))


def add_sliding_aggregates(
    indexed_df: DataFrame,
    window_exprs: Mapping[str, str],
    before: int = 0,
    after: int = 0,
    segment_rows: int = SLIDING_SEGMENT_ROWS,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Add `window_exprs` spanning at most `before` preceding and `after` following rows. Requires `pos` and `n_hours`.

    In each expression, `{series}` is a placeholder for the window spec over rows with the same `keys`. Rows are
    re-segmented by position, and each segment is padded with copies of the neighbouring rows its windows need.
    """
    segment_ids = f"sequence(int(greatest(pos - {after}, 0) div {segment_rows}), int((pos + {before}) div {segment_rows}))"
    padded = indexed_df.drop("segment", *EXTENT).selectExpr(
        "*", f"explode({segment_ids}) AS segment"
    )
    window_spec = f"PARTITION BY {', '.join(keys)}, segment ORDER BY pos"
    return (
        shared(padded.repartition(*keys, "segment"))
        .selectExpr(
            "*",
            *(
                f"{expr.format(series=window_spec)} AS {name}"
                for name, expr in window_exprs.items()
            ),
        )
        .filter(f"segment = pos div {segment_rows}")
        .selectExpr(
            "*",
            "0 AS first_segment",
            f"int((n_hours - 1) div {segment_rows}) AS last_segment",
        )
    )


def replicate_per_segment(summary: DataFrame) -> DataFrame:
    """Replicate each row once per `segment` in its `EXTENT` range."""
    return summary.selectExpr(
        "*", "explode(sequence(first_segment, last_segment)) AS segment"
    ).drop(*EXTENT)


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `summary`, which has one row per `keys` and a few per site, to `rows`.

    A summary with the `EXTENT` columns is replicated to each of its site's segments to avoid shuffling segmented rows.
    It must have been computed from these same rows; drop the `EXTENT` columns to join it to other data.
    """
    if "segment" not in rows.columns or EXTENT[0] not in summary.columns:
        return rows.join(summary.drop(*EXTENT), list(keys), "left")
    return join_by_segment(rows, replicate_per_segment(summary), keys, "left")


def join_by_segment(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `summary` (a few rows per site and segment) on `keys` and `segment` without shuffling segmented `rows`."""
    aliases = {name: f"summary_{name}" for name in (*keys, "segment")}
    # Match extra keys with BETWEEN: as equi-join keys, they would change the partitioning and force a shuffle.
    conditions = (
        (
            f"{name} = {alias}"
            if name in ("site_id", "segment")
            else f"{name} BETWEEN {alias} AND {alias}"
        )
        for name, alias in aliases.items()
    )
    aliased_summary = summary.withColumnsRenamed(aliases)
    return rows.join(
        aliased_summary.hint("merge"), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())
