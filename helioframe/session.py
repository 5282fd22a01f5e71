"""Spark session configuration and package distribution to executors."""

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from helioframe.sources.storage import scratch_folder

# Performance tuning for jobs with many stages of wide generated code. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Jobs share their initial stages, so cache generated classes to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of Parquet holds about 100,000 readings, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Fit a one-year segment of hourly rows in the in-memory window buffer, avoiding the spillable one.
    "spark.sql.windowExec.buffer.in.memory.threshold": "16384",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PACKAGE_DIR = Path(__file__).parent
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def session_builder(app_name: str = "helioframe") -> SparkSession.Builder:
    """Return a session builder configured with `RECOMMENDED_SETTINGS`. The jobs also run on any other session."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def ship_package(spark: SparkSession) -> None:
    """Ship this package's source to the executors once per SparkContext, so they do not need it installed.

    Does nothing if the package was imported from an archive, since `--py-files` already distributes it.
    """
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        uri = scratch_folder(spark, "package").publish(
            f"helioframe-{uuid.uuid4().hex}.zip", buffer.getvalue()
        )
        spark.sparkContext.addPyFile(uri)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
