"""A merge-on-read Parquet table whose upsert cost is proportional to the size of the incoming batch.

A merge never reads existing rows. It writes the batch to a new version folder, then commits a small index of
each partition's versions. Readers use the latest index, so an incomplete merge is never visible, and partitions
with multiple versions are resolved at read time. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.settings import require_positive
from helioframe.sources.folder import ManagedFolder
from helioframe.sources.storage import parquet_writer, stored_bytes

# Maps partition number -> version -> size in bytes, with versions ordered oldest first.
Index = dict[int, dict[int, int]]

# Delta keys (from all but each partition's oldest version) are broadcast if the deltas are within both limits.
# Size on disk is free to check, but is a poor estimate for highly compressible rows.
SMALL_DELTA_BYTES = 8 << 20
SMALL_DELTA_ROWS = 1 << 19
# About a million readings in Parquet, small enough for a task to sort in memory.
BYTES_PER_RANGE = 16 << 20

_PERIOD_EXPRESSIONS = {
    "day": "year({0}) * 10000 + month({0}) * 100 + day({0})",
    "month": "year({0}) * 100 + month({0})",
    "year": "year({0})",
}


def partition_by_period(time_column: str, period: str) -> str:
    """Return a `day`, `month` or `year` partition expression. Choose a period close to a typical batch's time span."""
    if period not in _PERIOD_EXPRESSIONS:
        raise ValueError(
            f"period must be one of {tuple(_PERIOD_EXPRESSIONS)}, got {period!r}"
        )
    return _PERIOD_EXPRESSIONS[period].format(time_column)


def partition_by_site_bucket(n_buckets: int) -> str:
    """Return a partition expression that hashes `site_id` into buckets, for tables without a time column."""
    return f"pmod(xxhash64(site_id), {n_buckets})"


@dataclass(frozen=True)
class MergeRule:
    """Conflict resolution for rows with the same `keys`.

    `resolve` receives the rows with their `version` and `part` columns and returns the current ones. Resolving the
    newest versions first must not change the result. A rule that also groups by `part` can set `in_ranges` to use
    range partitioning, which shuffles rows only once, directly into storage order.
    """

    keys: tuple[str, ...]
    resolve: Callable[[DataFrame], DataFrame]
    in_ranges: bool = False


def keep_latest_by(*keys: str) -> MergeRule:
    """Return a last-write-wins rule: a version's rows replace all older rows with the same `keys`."""
    version_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("version")))
    return MergeRule(
        keys, lambda df: df.withColumn("age", version_rank).filter("age = 1")
    )


@dataclass(frozen=True)
class MaintenancePolicy:
    """Compaction and retention settings.

    A compaction merges at least `fan_in` versions. Files referenced by the last `kept_indexes` indexes are retained.
    """

    fan_in: int = 4
    kept_indexes: int = 4

    def __post_init__(self) -> None:
        require_positive(kept_indexes=self.kept_indexes)
        if self.fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, got {self.fan_in}")

    def due(self, sizes: Sequence[int]) -> int:
        """Return how many of a partition's newest versions to compact, given all sizes in bytes, oldest first.

        A version is rewritten only once the newer versions' combined size reaches its own, so both the version
        count and write amplification grow logarithmically with the number of merges.
        """
        eligible = (
            start
            for start in range(len(sizes) - self.fan_in + 1)
            if sizes[start] <= sum(sizes[start + 1 :])
        )
        return len(sizes) - next(eligible, len(sizes))


DEFAULT_MAINTENANCE = MaintenancePolicy()


def _partition_paths(index: Index) -> list[str]:
    return [
        f"version={version}/part={part}"
        for part, versions in index.items()
        for version in versions
    ]


def _slice_versions(index: Index, version_slice: slice) -> Index:
    return {
        part: dict(list(versions.items())[version_slice])
        for part, versions in index.items()
    }


def _parse_partition_value(name: str) -> int:
    return int(name.rpartition("=")[2])


class MergedTable:
    """A table at `path` with the given schema, partitioned by an integer SQL expression over its key columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: str,
        rule: MergeRule,
        policy: MaintenancePolicy,
    ) -> None:
        self._spark = spark
        self._folder = ManagedFolder(spark, path)
        self._schema = schema
        self._columns = spark.read.schema(schema).parquet().columns
        self._partitioning = partitioning
        self._rule = rule
        self._upkeep = policy

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge.

        Partitions with a single version are read without a shuffle. When the deltas are small, rows they do not
        affect also skip the shuffle.
        """
        return self._resolved(self._indexes(1)[-1])

    def latest_versions(self) -> dict[int, int]:
        """Return each partition's latest version, which incremental readers use as a checkpoint for `read_changed`."""
        return {
            part: max(versions, default=0)
            for part, versions in self._indexes(1)[-1].items()
        }

    def read_changed(
        self, checkpoint: Mapping[int, int], keys: Sequence[str]
    ) -> DataFrame:
        """Return all current rows, including `part`, for each partition and `keys` group written since `checkpoint`.

        Unchanged partitions are not scanned. Rows rewritten by compaction also count as changed. A partition
        whose versions are all newer than the checkpoint is read in full, without a join.
        """
        index = self._indexes(1)[-1]
        unread = {
            part: {
                version: size
                for version, size in versions.items()
                if version > checkpoint.get(part, 0)
            }
            for part, versions in index.items()
        }
        new = {
            part: versions
            for part, versions in index.items()
            if unread[part] == versions
        }
        updated = {
            part: versions
            for part, versions in index.items()
            if unread[part] and part not in new
        }
        new_df, updated_df = (
            self._resolved(idx).withColumn("part", F.expr(self._partitioning))
            for idx in (new, updated)
        )
        changed_keys = (
            self._scan({part: unread[part] for part in updated})
            .select("part", *keys)
            .distinct()
        )
        new_df = new_df.dropna(subset=changed_keys.columns)
        return (
            new_df.unionByName(
                updated_df.join(changed_keys, changed_keys.columns, "semi")
            )
            if updated
            else new_df
        )

    def merge(self, changes: DataFrame) -> None:
        """Write `changes` as a new version, then compact partitions according to the maintenance policy."""
        self._store(
            changes.withColumns(
                {"version": F.lit(0), "part": F.expr(self._partitioning)}
            ),
            replacing={},
        )
        self._compact(self._upkeep.due)

    def compact(self) -> None:
        """Compact every partition to a single version, for example before a read-heavy workload."""
        self._compact(len)

    def superseded_folders(self) -> list[str]:
        """List the folders not referenced by any retained index.

        This instance deletes the ones it wrote; any job may delete the rest.
        """
        in_use = {
            folder
            for index in self._indexes(self._upkeep.kept_indexes)
            for folder in _partition_paths(index)
        }
        versions = sorted(self._folder.names("version=*"), key=_parse_partition_value)
        folders = (
            f"{version}/{part}"
            for version in versions
            for part in self._folder.names(f"{version}/part=*")
        )
        return [
            f"{self._folder.path}/{folder}"
            for folder in folders
            if folder not in in_use
        ]

    def _resolved(self, index: Index) -> DataFrame:
        multi_version = {
            part: versions for part, versions in index.items() if len(versions) > 1
        }
        unchanged = self._scan(
            {part: index[part] for part in index.keys() - multi_version.keys()}
        )
        if not multi_version:
            return unchanged.select(self._columns)
        base_index = _slice_versions(multi_version, slice(1))
        delta_index = _slice_versions(multi_version, slice(1, None))
        base = self._scan(base_index)
        deltas = self._scan(delta_index)
        delta_bytes = sum(sum(sizes.values()) for sizes in delta_index.values())
        if delta_bytes <= SMALL_DELTA_BYTES and deltas.count() <= SMALL_DELTA_ROWS:
            delta_keys = F.broadcast(deltas.select(*self._rule.keys))
            keys = list(self._rule.keys)
            unchanged = unchanged.unionByName(base.join(delta_keys, keys, "anti"))
            base = base.join(delta_keys, keys, "semi")
        return unchanged.select(self._columns).union(
            self._apply_rule(base.unionByName(deltas)).select(self._columns)
        )

    def _apply_rule(self, df: DataFrame) -> DataFrame:
        if not self._rule.in_ranges:
            return self._rule.resolve(df)
        n_ranges = stored_bytes(df) // BYTES_PER_RANGE
        range_columns = ("part", *self._rule.keys)
        if n_ranges > int(self._spark.conf.get("spark.sql.shuffle.partitions")):
            return self._rule.resolve(df.repartitionByRange(n_ranges, *range_columns))
        return self._rule.resolve(df.repartitionByRange(*range_columns))

    def _scan(self, index: Index) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, version int, part int")
        paths = (f"{self._folder.path}/{folder}" for folder in _partition_paths(index))
        return (
            reader.option("basePath", self._folder.path).parquet(*paths)
            if index
            else reader.parquet()
        )

    def _compact(self, count_to_compact: Callable[[Sequence[int]], int]) -> None:
        to_compact = {
            part: dict(list(versions.items())[-count:])
            for part, versions in self._indexes(1)[-1].items()
            if (count := count_to_compact(list(versions.values()))) > 1
        }
        if to_compact:
            self._store(self._scan(to_compact), replacing=to_compact)

    def _store(self, df: DataFrame, replacing: Index) -> None:
        version_dir = self._claim_next("version")
        resolved = self._apply_rule(df)
        if not self._rule.in_ranges:
            resolved = resolved.selectExpr(
                *self._columns, f"{self._partitioning} AS part"
            ).hint("rebalance", "part")
        clustered = resolved.select(*self._columns, "part").sortWithinPartitions(
            "part", *self._rule.keys
        )
        parquet_writer(clustered).save(
            f"{self._folder.path}/{version_dir}", partitionBy="part"
        )
        partition_sizes = self._folder.bytes_by_folder(
            f"{version_dir}/part=*/*.parquet"
        )
        if not partition_sizes:
            self._folder.discard(version_dir)
            return
        index = self._indexes(1)[-1]
        for part, versions in replacing.items():
            index[part] = {
                version: size
                for version, size in index[part].items()
                if version not in versions
            }
        for part, size in partition_sizes.items():
            index.setdefault(_parse_partition_value(part), {})[
                _parse_partition_value(version_dir)
            ] = size
        metadata = {"partitioning": self._partitioning, "versions": index}
        self._folder.publish(self._claim_next("index"), json.dumps(metadata).encode())
        self._discard_expired()

    def _discard_expired(self) -> None:
        """Delete the newly expired index and the folders only it referenced, if this instance wrote them."""
        names = self._names("index")
        n_retained = self._upkeep.kept_indexes
        if len(names) <= n_retained:
            return
        expired, *retained = (
            set(_partition_paths(index)) for index in self._indexes(n_retained + 1)
        )
        self._folder.discard(names[-n_retained - 1])
        versions_in_use = {
            folder.partition("/")[0] for folders in retained for folder in folders
        }
        for folder in expired.difference(*retained):
            version = folder.partition("/")[0]
            self._folder.discard(folder if version in versions_in_use else version)

    def _names(self, prefix: str) -> list[str]:
        return sorted(self._folder.names(f"{prefix}=*"), key=_parse_partition_value)

    def _claim_next(self, prefix: str) -> str:
        return self._folder.claim(
            f"{prefix}={max(map(_parse_partition_value, self._names(prefix)), default=0) + 1}"
        )

    def _indexes(self, count: int) -> list[Index]:
        """Load the latest `count` indexes, oldest first. Returns a single empty index for a new table."""
        indexes = []
        for name in self._names("index")[-count:]:
            metadata = json.loads(self._folder.read(name))
            if (stored_expr := metadata["partitioning"]) != self._partitioning:
                raise ValueError(
                    f"{self._folder.path} is partitioned by {stored_expr}, not {self._partitioning}"
                )
            parts = metadata["versions"].items()
            indexes.append(
                {
                    int(part): {int(version): sizes[version] for version in sizes}
                    for part, sizes in parts
                }
            )
        return indexes or [{}]
