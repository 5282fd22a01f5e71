"""Helpers for saving results, and the shared directory used as the default job output location."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cache
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helioframe.columns import quoted
from helioframe.sources.folder import ScratchFolder

logger = logging.getLogger("helioframe")

# About half a million readings in Parquet. Sorting or shuffling them takes 10 to 30 times this size in memory.
FEED_BYTES_PER_TASK = 8 << 20

_ROOT_LOCK = threading.Lock()
_RELATION_NODE_NAME = "LogicalRelation"


@cache
def _temporary_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="helioframe-", ignore_cleanup_errors=True)


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a folder that lasts as long as Python runs.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _ROOT_LOCK:
        return _temporary_root().name


def job_folder(spark: SparkSession, job_name: str, out_dir: str | None = None) -> str:
    """Return a job's output directory: `out_dir` if given, otherwise a unique path under the shared root."""
    if out_dir is not None:
        return str(out_dir)
    return f"{shared_root(spark)}/helioframe/{job_name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, name: str) -> ScratchFolder:
    """Return a new scratch directory under the shared root. It is removed when the application ends."""
    return ScratchFolder(spark, f"{shared_root(spark)}/helioframe/scratch", name)


def _is_file_relation(relation: JavaObject) -> bool:
    return relation.getClass().getSimpleName() == "HadoopFsRelation"


def stored_bytes(rows: DataFrame) -> int:
    """Return the total size of the distinct source tables of `rows`, without opening any files."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = (
        leaf.relation()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == _RELATION_NODE_NAME
    )
    return sum(
        {
            rel.hashCode(): rel.sizeInBytes()
            for rel in relations
            if _is_file_relation(rel)
        }.values()
    )


def estimate_feed_tasks(*feeds: DataFrame) -> int:
    """Estimate how many tasks are needed to fit `feeds` in memory, based on the size of their source tables."""
    return sum(map(stored_bytes, feeds)) // FEED_BYTES_PER_TASK


def scan_feed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet feed with at least `estimate_feed_tasks` partitions, leaving the config of `spark` unchanged.

    Spark splits files using the config of the session that opened them, so a large table is opened in a separate
    session. A cached table keeps its existing partitioning.
    """
    df = spark.read.schema(schema).parquet(path)
    n_tasks = estimate_feed_tasks(df)
    is_large = (
        n_tasks > spark.sparkContext.defaultParallelism
        and n_tasks > df.rdd.getNumPartitions()
    )
    if not is_large or df.storageLevel != StorageLevel.NONE:
        return df
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Application-level configs cannot be set on a session and do not need to be copied.
        with suppress(AnalysisException):
            scan_session.conf.set(name, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", FEED_BYTES_PER_TASK)
    view = f"feed_{uuid.uuid4().hex}"
    scan_session.read.schema(schema).parquet(path).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        scan_session.catalog.dropGlobalTempView(view)


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a file at or under `path` is added, removed or rewritten. Opens no files."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    n_files, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for floating-point columns.

    On those columns it is expensive and usually falls back to plain encoding. Zstandard compresses their repeated
    values instead.
    """
    float_columns = (
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    )
    writer = rows.write.format("parquet").option("compression", "zstd")
    return writer.options(
        **{f"parquet.enable.dictionary#{name}": False for name in float_columns}
    )


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return it as read back from storage."""
    parquet_writer(rows).option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )
    logger.info("saved %s", path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.selectExpr(*map(quoted, rows.columns)) if partition_by else stored


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute `rows` once and save the result for reuse in a scratch table that survives executor loss."""
    return save_table(rows, scratch_folder(rows.sparkSession, name).path)


def save_report(
    rows: DataFrame, path: str, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Save a report table and log its row count and the totals of `sum_columns`, collected in the same pass."""
    observation = Observation()
    metrics = [
        F.count("*").alias("rows"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    stored = save_table(rows.observe(observation, *metrics), path)
    logger.info("%s: %s", path.rsplit("/", 1)[-1], observation.get)
    return stored


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
