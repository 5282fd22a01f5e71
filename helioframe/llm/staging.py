"""Staging tables that truncate lineage and record their size, to decide what is safe to broadcast or collect."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.batches import unique_column_name
from helioframe.sources.folder import ScratchFolder
from helioframe.sources.storage import scratch_folder

BROADCAST_BYTES = 16 << 20
TASK_BYTES = 256 << 20

_NARROW_ROW_BYTES = 64
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLING_HASH_RANGE = 1 << 53
_SALT_BUCKETS = 4096


@dataclass(frozen=True)
class StagedTable:
    """A table materialised in shared storage, with its row count and estimated in-memory size in bytes."""

    rows: DataFrame
    count: int
    size: int
    folder: ScratchFolder

    @property
    def lookup(self) -> DataFrame:
        """The rows, for use as the smaller side of a join.

        Tables up to `BROADCAST_BYTES` are broadcast. Larger ones use a shuffle join, and because this side is a
        plain scan, adaptive query execution can split the other side's skewed partitions.
        """
        return F.broadcast(self.rows) if self.size <= BROADCAST_BYTES else self.rows


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete an action's shuffle files when it finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stage(
    rows: DataFrame, name: str, variable_bytes: Column | None = None
) -> StagedTable:
    """Materialise `rows` in a scratch table that survives executor loss, collecting size metrics during the write.

    `variable_bytes` is the per-row size of strings and arrays, in addition to a few fixed-width columns.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, name)
    observation = Observation()
    variable_bytes_sum = F.sum(F.lit(0) if variable_bytes is None else variable_bytes)
    with _eager_shuffle_cleanup(spark):
        observed = rows.observe(
            observation, F.count("*").alias("count"), variable_bytes_sum.alias("wide")
        )
        observed.write.parquet(folder.path, mode="append", compression="zstd")
    num_rows = observation.get["count"]
    total_variable_bytes = observation.get["wide"] or 0
    staged = spark.read.schema(rows.schema).parquet(folder.path)
    return StagedTable(
        staged, num_rows, num_rows * _NARROW_ROW_BYTES + total_variable_bytes, folder
    )


def add_tiebreaker(docs: DataFrame, name: str) -> DataFrame:
    """Add a column `name` that is unique among rows with the same `doc_id` (including null) and 0 for other rows.

    Unlike a row hash, it can distribute exact duplicates across tasks. Only rows with duplicate ids are staged,
    which keeps their values stable across task retries.
    """
    id_counts = docs.groupBy("doc_id").count()
    duplicate_ids = stage(
        id_counts.filter("count > 1").select(F.col("doc_id").alias(name)), "shared-ids"
    )
    zero = F.lit(0).cast("long")
    if duplicate_ids.count == 0:
        return docs.withColumn(name, zero)
    ids_match = F.col("doc_id").eqNullSafe(F.col(name))
    duplicates = docs.join(duplicate_ids.lookup, ids_match, "left_semi").withColumn(
        name, F.monotonically_increasing_id()
    )
    return (
        docs.join(duplicate_ids.lookup, ids_match, "left_anti")
        .withColumn(name, zero)
        .union(stage(duplicates, "repeats").rows)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `rows` to `lookup`, which has one row per `key`, salting the join to handle skewed or null keys.

    The salt is a hash of `spread_by`. Each lookup row is replicated only for the salts that occur with its key.
    """
    salt_col = unique_column_name(rows, "lane")
    salted_rows = rows.withColumn(
        salt_col, F.pmod(F.xxhash64(spread_by), F.lit(_SALT_BUCKETS))
    )
    salted_lookup = salted_rows.select(key, salt_col).distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def broadcast_or_salted_join(
    rows: DataFrame, lookup: StagedTable, key: str, spread_by: str
) -> DataFrame:
    """Left-join `lookup` by broadcast, with no shuffle, if it fits in `BROADCAST_BYTES`; otherwise use `salted_join`."""
    if lookup.size <= BROADCAST_BYTES:
        return rows.join(lookup.lookup, key, "left")
    return salted_join(rows, lookup.rows, key, spread_by)


def estimate_num_partitions(spark: SparkSession, size: int) -> int:
    """Return the session's shuffle partition count, or more if `size` bytes would exceed `TASK_BYTES` per task."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(size / TASK_BYTES),
    )


def stratified_sample(rows: DataFrame, strata: list[str], limit: int) -> DataFrame:
    """Sample at most `limit` rows per stratum by a hash of `doc_id`. Intended for a small number of strata.

    Adds `weight`, the number of input rows each sampled row represents. A prefilter keeps about twice the limit,
    so applying the exact limit sorts few rows regardless of table size.
    """
    uniform_hash = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    stratum_filters, weight = [], F.lit(1.0)
    for *key, stratum_size in rows.groupBy(*strata).count().collect():
        stratum_filters.append(F.struct(*strata) == F.struct(*map(F.lit, key)))
        weight = F.when(stratum_filters[-1], max(stratum_size / limit, 1.0)).otherwise(
            weight
        )
    candidates = stage(
        rows.withColumn("weight", weight).filter(uniform_hash * F.col("weight") < 2),
        "sample",
    ).rows
    samples = (
        candidates.filter(in_stratum).orderBy(uniform_hash, "doc_id").limit(limit)
        for in_stratum in stratum_filters
    )
    return reduce(DataFrame.union, samples, candidates.limit(0))
