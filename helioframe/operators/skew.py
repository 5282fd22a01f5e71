"""Exact ranks, quantiles and joins for skewed data, where a group can be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.sources.storage import materialize

ROWS_PER_TASK = 2_000_000
MAX_SALTED_KEYS = 10_000
# Salts are hash-partitioned across tasks, so each task needs several to balance the load.
SALTS_PER_TASK = 8
SITE_SALT_BUCKETS = 16


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` into sorted partitions of roughly equal size, even if its values are unevenly distributed.

    Adds `slice`, the partition ID, and `turn`, a row ID that is consecutive within a partition. Spark samples the
    range boundaries, so the result is materialized to give all consumers the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = sorted_df.selectExpr(
        "*", "spark_partition_id() AS slice", "monotonically_increasing_id() AS turn"
    )
    return materialize(indexed, "slices")


def _join_partition_offsets(
    partitioned: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Join each group's `total` weight and per-partition offsets to its rows.

    `in_earlier_slices` is the group's weight in preceding partitions, and `first_turn` is its first row ID in the
    current partition.
    """
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND"
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(F.expr(f"sum({weight}) AS in_slice"), F.min("turn").alias("first_turn"))
        .selectExpr(
            "* EXCEPT (in_slice)",
            f"sum(in_slice) OVER ({window_prefix} CURRENT ROW) - in_slice AS in_earlier_slices",
            f"sum(in_slice) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total",
        )
    )
    # Materializing gives Spark the size of the offsets, so it can broadcast them when small and avoid another shuffle.
    return partitioned.join(materialize(offsets, "slice-offsets"), [*keys, "slice"])


def add_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `pos`, a zero-based index within each group, like `row_number` but without moving a group to one task.

    Rows that tie on `order_by` get consecutive indices. The source partition ID breaks ties, so even large numbers
    of duplicates are split across partitions. Keys must not be null.
    """
    partitioned = range_partition_and_sort(
        df.withColumn("origin", F.spark_partition_id()), [*keys, *order_by, "origin"]
    )
    with_offsets = _join_partition_offsets(partitioned, keys, weight="1")
    return with_offsets.selectExpr(
        *df.columns, "in_earlier_slices + turn - first_turn AS pos"
    )


def exact_quantiles(
    value_counts: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute `n_values` and a linearly interpolated quantile for each named level, per group.

    Expects one row per group and distinct finite `value` with its count `n`, ordered by group and value using
    `range_partition_and_sort`. Spark's `percentile` would hold all of a group's distinct values in one task's memory.
    """
    running_count = f"sum(n) OVER (PARTITION BY {', '.join(keys)}, slice ORDER BY turn ROWS UNBOUNDED PRECEDING)"
    ranked = _join_partition_offsets(value_counts, keys, "n").selectExpr(
        "*", f"in_earlier_slices + {running_count} - n AS before"
    )

    def quantile(name: str, level: float) -> Column:
        lower = f"max(if(before <= floor({level}D * (total - 1)), value, NULL))"
        upper = f"max(if(before <= ceil({level}D * (total - 1)), value, NULL))"
        return F.expr(
            f"{lower} + ({upper} - {lower}) * ({level}D * (max(total) - 1) % 1) AS {name}"
        )

    return ranked.groupBy(*keys).agg(
        F.max("total").alias("n_values"), *(quantile(*item) for item in levels.items())
    )


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join `summary` to `df`, salting skewed keys to distribute large groups across tasks.

    `summary` has one row per group, and `size` names its row count column. Only the salt counts of the
    largest groups are broadcast; all other groups join on salt 0.
    """
    n_salts = F.expr(
        f"if({size} > {rows_per_task}, ceil({size} / {rows_per_task} * {SALTS_PER_TASK}), 1)"
    )
    hot_keys = (
        summary.filter(n_salts > 1).orderBy(F.desc(size), *keys).limit(MAX_SALTED_KEYS)
    )
    # Column values distribute distinct rows and the partition ID distributes duplicates. Both are stable on retry.
    row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
    salted = df.join(
        F.broadcast(hot_keys.select(*keys, n_salts.alias("n_salts"))),
        list(keys),
        "left",
    ).withColumn(
        "salt",
        F.when(F.col("n_salts").isNull(), 0).otherwise(F.pmod(row_hash, "n_salts")),
    )
    replicated = summary.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "salt"]).drop("salt", "n_salts")


def fixed_salt_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "year(ts)",
) -> DataFrame:
    """Join a small per-site `summary` to `df`, salting `df` into `SITE_SALT_BUCKETS` buckets by `spread_by`."""
    salted = df.withColumn(
        "lane", F.expr(f"int(pmod({spread_by}, {SITE_SALT_BUCKETS}))")
    )
    replicated = summary.withColumn(
        "lane", F.expr(f"explode(sequence(0, {SITE_SALT_BUCKETS - 1}))")
    )
    return salted.join(replicated, [*keys, "lane"], how).drop("lane")
