"""Replay a stored table into an incremental job as batches, in arrival order."""

import io
import math
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from helioframe.functions import clock
from helioframe.settings import require_positive
from helioframe.sources.folder import Folder
from helioframe.sources.storage import parquet_writer
from helioframe.sources.tables import Table

# Three batches of four tasks per core at Spark's default split size.
INGEST_BYTES_PER_CORE = 3 * 4 * 128 << 20

# Approximate number of rows sampled to choose batch boundaries. Affects only how evenly the batches are sized.
_ARRIVAL_SAMPLE_SIZE = 4096
# A task writes to up to this many batches concurrently, and falls back to sorting its rows beyond that.
_MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class BackfillSettings:
    """Batch sizing: each ingest reads about `intake_bytes` of feed files and splits them into `per_intake` batches.

    By default, the ingest size scales with the number of cores.
    """

    intake_bytes: int | None = None
    per_intake: int = 3

    def __post_init__(self) -> None:
        require_positive(per_intake=self.per_intake)
        if self.intake_bytes is not None:
            require_positive(intake_bytes=self.intake_bytes)


DEFAULT_BACKFILL = BackfillSettings()


def _assign_batch_ids(df: DataFrame, n_rows: int, n_batches: int) -> Column:
    """Return a column that assigns each row to one of `n_batches` arrival-time ranges with similar row counts."""
    arrival_key = F.struct(clock.to_micros("received_at").alias("micros"), "reading_id")
    sample = df.select(arrival_key).sample(
        _ARRIVAL_SAMPLE_SIZE / max(n_rows, _ARRIVAL_SAMPLE_SIZE), seed=0
    )
    sorted_keys = sorted(
        {key for (key,) in sample.collect()},
        key=lambda key: [(value is not None, value) for value in key],
    )
    split_keys = (
        sorted_keys[len(sorted_keys) * i // n_batches]
        for i in range(1, n_batches)
        if sorted_keys
    )
    bounds = (
        F.struct(*map(F.lit, key)).cast("struct<micros: bigint, reading_id: bigint>")
        for key in split_keys
    )
    return sum(((arrival_key >= bound).cast("int") for bound in bounds), F.lit(0))


class Backfill:
    """Stages a feed's rows, unchanged, as batches of bounded size in the job's `folder`.

    Each batch covers a range of arrival times, so it touches few time partitions of the target table.
    Each source file is ingested once, whether the feed has one file or many. Later runs pick up new files
    but do not detect files modified in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        tables_dir: str,
        folder: str,
        settings: BackfillSettings = DEFAULT_BACKFILL,
    ) -> None:
        self._spark, self._settings = spark, settings
        self._schema = table.read(spark, tables_dir).schema
        self._inbox = Folder(spark, f"{folder}/deliveries/{table.name}")
        self._receipts = Folder(spark, f"{folder}/receipts/{table.name}")
        path = table.path(tables_dir)
        if not self._inbox.names("_source"):
            self._inbox.publish("_source", path.encode())
        elif self._inbox.read("_source") != path.encode():
            raise ValueError(
                f"{folder} holds a backfill of other {table.name}; use a new folder"
            )

        # A file stream needs a directory or a glob, so a single file is passed as a glob that matches only itself.
        source_path = (
            path
            if Folder(spark, tables_dir).is_folder(table.file_name)
            else f"{path[:-1]}[{path[-1]}]"
        )
        ingest_bytes = (
            settings.intake_bytes
            or INGEST_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = spark.readStream.schema(self._schema).option(
            "maxBytesPerTrigger", ingest_bytes
        )
        writer = (
            reader.option("maxFileAge", "36500d")
            .parquet(source_path)
            .writeStream.foreachBatch(self._cut)
        )
        writer = writer.option(
            "checkpointLocation", f"{folder}/intake/{table.name}"
        ).trigger(availableNow=True)
        writer.start().awaitTermination()

    def _cut(self, df: DataFrame, ingest_id: int) -> None:
        ingest_dir = f"intake-{ingest_id:08}"
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if self._inbox.names(ingest_dir):
            return
        # Spark has split the input by size, so cap each output file at the row count of an average split.
        n_rows = df.count()
        n_batches = self._settings.per_intake
        n_files = math.ceil(df.rdd.getNumPartitions() / n_batches or 1) * n_batches
        # The ingest stream runs in a cloned session, so this does not change the caller's config.
        df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        )
        writer = parquet_writer(
            df.withColumn("delivery", _assign_batch_ids(df, n_rows, n_batches))
        )
        writer = writer.option("maxRecordsPerFile", math.ceil(n_rows / n_files))
        writer.save(f"{self._inbox.path}/{staging_dir}/_cut", partitionBy="delivery")
        self._line_up(staging_dir)
        self._inbox.finish(staging_dir, ingest_dir)

    def _line_up(self, staging_dir: str) -> None:
        """Number the staged files in batch order.

        A stream reads a fixed number of files per trigger, so smaller batches are padded with empty files.
        Otherwise a trigger would read part of the next batch and write a second version of all its time partitions.
        """
        batch_dirs = (
            f"{staging_dir}/_cut/delivery={i}" for i in range(self._settings.per_intake)
        )
        batch_files = [
            [f"{folder}/{file}" for file in self._inbox.names(f"{folder}/part-*")]
            for folder in batch_dirs
        ]
        n_files = max(map(len, batch_files))
        padded_files = [
            file
            for files in batch_files
            if files
            for file in files + [None] * (n_files - len(files))
        ]
        empty_parquet = io.BytesIO()
        now_ms = round(time.time() * 1000)
        pq.write_table(to_arrow_schema(self._schema).empty_table(), empty_parquet)
        for i, file in enumerate(padded_files or [None]):
            name = f"part-{i:08}.parquet"
            if file is None:
                Folder(self._spark, f"{self._inbox.path}/{staging_dir}").publish(
                    name, empty_parquet.getvalue()
                )
            else:
                self._inbox.finish(file, f"{staging_dir}/{name}")
            # A file stream reads files in order of modification time.
            self._inbox.touch(f"{staging_dir}/{name}", now_ms + i)

    def _deliveries(self) -> dict[str, tuple[str, ...]]:
        """Map batch names to their files, in order. Names encode how the ingest was split, to avoid collisions."""
        batches = {}
        for ingest_dir in sorted(self._inbox.names("intake-*")):
            paths = [
                f"{self._inbox.path}/{ingest_dir}/{file}"
                for file in sorted(self._inbox.names(f"{ingest_dir}/part-*"))
            ]
            n_files = math.ceil(len(paths) / self._settings.per_intake)
            for i, files in enumerate(batched(paths, n_files)):
                batches[f"{ingest_dir}-{i}-of-{n_files}-files"] = files
        return batches

    def stream(self) -> DataFrame:
        """Return the rows as a stream that reads as many files per trigger as the largest batch contains."""
        n_files = max(map(len, self._deliveries().values()), default=1)
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", n_files
        )
        return reader.option("recursiveFileLookup", True).parquet(self._inbox.path)

    def pending(self) -> Iterator[DataFrame]:
        """Yield the batches that no run has committed. A batch is committed when the caller requests the next one."""
        for batch_name, files in self._deliveries().items():
            if not self._receipts.names(batch_name):
                yield self._spark.read.schema(self._schema).parquet(*files)
                self._receipts.publish(batch_name, b"")

    def nothing(self) -> DataFrame:
        """Return an empty batch with the feed's schema."""
        return self._spark.read.schema(self._schema).parquet()
