"""Storage for prepared rows, partitioned by fold and split so each can be read or overwritten independently."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helioframe.columns import SPLIT_BOUNDS, quoted
from helioframe.functions.numeric import one_hot
from helioframe.measures import Measures
from helioframe.settings import SplitSettings
from helioframe.sources.runs import Run, RunFolder
from helioframe.sources.storage import (
    parquet_writer,
    run_concurrently,
    save_report,
    save_table,
)

FOLD_PARTITION_COLUMNS = ("fold", "split")


def overwrite_folds(df: DataFrame, path: str) -> None:
    """Overwrite the fold and split partitions present in `df`, leaving all other partitions unchanged."""
    parquet_writer(df).option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(FOLD_PARTITION_COLUMNS)
    )


def load_fold(
    spark: SparkSession,
    path: str,
    fold: int,
    split: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load one fold and split. Partition pruning skips the files of the others."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).filter(
        (F.col("fold") == fold) & (F.col("split") == split)
    )


@dataclass(frozen=True)
class PreparedStore:
    """The tables from one run of the preparation job, or the subset that a training job saved with its model."""

    spark: SparkSession
    run: Run

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PreparedStore":
        """Open the latest committed run in a job's `out_dir`. The store stays pinned to that run."""
        return cls(spark, RunFolder(spark, folder).current())

    @classmethod
    @contextmanager
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        split: SplitSettings,
        measures: Measures,
        **settings: Any,
    ) -> Iterator["PreparedStore"]:
        """Yield an empty store that becomes the folder's current one only when the block exits successfully."""
        with RunFolder(spark, folder).new_run(
            {"split": asdict(split), "measures": measures.names} | settings
        ) as run:
            yield cls(spark, run)

    @property
    def path(self) -> str:
        return self.run.path

    @property
    def split(self) -> SplitSettings:
        """The split settings used to build the stored folds."""
        return SplitSettings(**self.run.settings["split"])

    @property
    def measures(self) -> Measures:
        return Measures(tuple(self.run.settings["measures"]))

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. Partitioned tables need a `schema` because an empty one has no files to infer it from."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path}/{name}")

    def hours(self) -> DataFrame:
        return self._read("hours")

    def sites(self) -> DataFrame:
        return self._read("sites")

    def sizes(self) -> DataFrame:
        return self._read("sizes")

    def rows(self) -> DataFrame:
        """Read the scaled rows. Only the class index is stored; `class_flags` is one-hot encoded on read."""
        channel_ddl = ", ".join(
            f"{quoted(name)} float" for name in self.measures.channels
        )
        position_ddl = ", ".join(
            f"{name} bigint" for name in ("site_id", "pos", *SPLIT_BOUNDS)
        )
        class_ddl = "weather_class string, n_classes int, class_no int"
        df = self._read(
            "folds",
            f"{position_ddl}, ts timestamp_ntz, {channel_ddl}, {class_ddl}, fold int, split string",
        )
        return df.withColumn("class_flags", one_hot("class_no", "n_classes"))

    def scalers(self) -> DataFrame:
        stats_ddl = (
            "mean_value double, std_value double, min_value double, max_value double"
        )
        return self._read(
            "scalers",
            f"site_id bigint, feature string, scaling_mode string, {stats_ddl}, fold int",
        )

    def vocabulary(self) -> DataFrame:
        return self._read(
            "vocabulary", "site_id bigint, weather_class string, class_no int, fold int"
        )

    def fingerprint(self) -> str:
        """Return a fingerprint of the run's hours, sites and settings, unaffected by rounding in aggregations."""
        tables = self.hours(), self.sites()
        hashes = (
            df.select(F.xxhash64(*map(quoted, df.columns)).alias("hash"))
            for df in tables
        )
        return json.dumps(
            [
                *DataFrame.union(*hashes).agg(F.count("*"), F.bit_xor("hash")).first(),
                self.run.settings,
            ]
        )

    def save_fitted(
        self, scalers: DataFrame, vocabulary: DataFrame, sizes: DataFrame
    ) -> None:
        """Save the fitted preprocessing state needed to apply the same transformations to new data."""
        run_concurrently(
            self.spark,
            lambda: save_table(scalers, f"{self.path}/scalers", ["fold"]),
            lambda: save_table(vocabulary, f"{self.path}/vocabulary", ["fold"]),
            lambda: save_report(
                sizes, f"{self.path}/sizes", ["n_rows", "n_windows", "n_batches"]
            ),
        )
