"""Assign indivisible groups to size-balanced shards with the Karmarkar-Karp largest differencing method.

Each group starts as its own partial solution, with one bin per shard. The two partial solutions with the largest
load spread are merged, pairing the fullest bin of one with the emptiest of the other, until one remains.

Groups are balanced in parallel, in buckets of bounded size. Groups too large to balance within a bucket are
assigned first, recursively. Each bucket then starts from its proportional share of the existing shard loads, as
an extra partial solution, and a final bucket evens out the remaining imbalance.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.batches import unique_column_name
from helioframe.llm.staging import stage, add_tiebreaker
from helioframe.session import ship_package

GROUPS_PER_BUCKET = 16_384

# The largest group a bucket can balance, as a fraction of its average load per shard.
_SMALL_GROUP_FRACTION = 0.25
_ROWS_PER_SLOT_RUN = 1024
_DUPLICATES_PER_BATCH = 16_384


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def difference(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Assign each item in `sizes` to a shard by largest differencing, given the existing shard `loads`.

    A bin is a tuple of its load and its highest-numbered node. Items are numbered before shards, so once all
    bins are merged, following `parents` from an item leads to its shard.
    """
    num_items, num_shards = len(sizes), len(loads)
    parents = list(range(num_items + num_shards))
    empty_bins = [(0, -1)] * (num_shards - 1)
    heap = [
        (-size, item, [*empty_bins, (size, item)]) for item, size in enumerate(sizes)
    ]
    heap.append(
        (
            min(loads) - max(loads),
            num_items,
            sorted((load, num_items + shard) for shard, load in enumerate(loads)),
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, entry_id, first_bins), (_, _, second_bins) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        merged_bins = []
        for (load, node), (other_load, other_node) in zip(
            first_bins, reversed(second_bins), strict=True
        ):
            child, root = (
                (node, other_node) if node < other_node else (other_node, node)
            )
            if child >= 0:
                parents[child] = root
            merged_bins.append((load + other_load, root))
        merged_bins.sort()
        heapq.heappush(
            heap, (merged_bins[0][0] - merged_bins[-1][0], entry_id, merged_bins)
        )
    for item in reversed(range(num_items)):
        parents[item] = parents[parents[item]]
    return [node - num_items for node in parents[:num_items]]


def _collect_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    load_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _balance_buckets(
    groups: DataFrame, loads: list[int], unassigned_bytes: int | None = None
) -> DataFrame:
    """Assign each bucket's groups to shards on top of `loads`, scaled by its share of `unassigned_bytes` if given."""

    def assign_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        sizes = bucket["size"].to_pylist()
        bucket_bytes = sum(sizes)
        # Rotate the shard order per bucket so that residual imbalance does not accumulate in one shard.
        shard_order = [
            (bucket["bucket"][0].as_py() + bin_id) % len(loads)
            for bin_id in range(len(loads))
        ]
        bin_ids = difference(
            sizes,
            [
                loads[shard] * bucket_bytes // (unassigned_bytes or bucket_bytes)
                for shard in shard_order
            ],
        )
        shard = pa.array([shard_order[bin_id] for bin_id in bin_ids], pa.int32())
        return bucket.select(["group", "size"]).append_column("shard", shard)

    return stage(
        groups.groupBy("bucket").applyInArrow(
            assign_bucket, "group binary, size long, shard int"
        ),
        "placed",
    ).rows


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_bucket: int
) -> DataFrame:
    """Add a `shard` column to rows of (`group`, `size`)."""
    num_groups, total_bytes = groups.agg(F.count("*"), F.sum("size")).first()
    num_buckets = math.ceil(num_groups / groups_per_bucket)
    if num_buckets <= 1:
        return _balance_buckets(groups.withColumn("bucket", F.lit(0)), [0] * num_shards)
    is_large = F.col("size") > _SMALL_GROUP_FRACTION * total_bytes / (
        num_buckets * num_shards
    )
    assignments = _assign_groups_to_shards(
        groups.filter(is_large), num_shards, groups_per_bucket
    )
    small_groups = groups.filter(~is_large).withColumn(
        "bucket", F.pmod(F.xxhash64("group"), F.lit(num_buckets))
    )
    loads = _collect_shard_loads(assignments, num_shards)
    assignments = assignments.union(
        _balance_buckets(
            small_groups.filter("bucket > 0"), loads, total_bytes - sum(loads)
        )
    )
    return assignments.union(
        _balance_buckets(
            small_groups.filter("bucket = 0"),
            _collect_shard_loads(assignments, num_shards),
        )
    )


def _with_first_slot(members: DataFrame, num_runs: int) -> DataFrame:
    """Add `first_slot`, the exclusive prefix sum of `copies` per shard, computed over short hash-partitioned runs."""

    def sum_preceding_copies(window: Window) -> Column:
        return F.sum("copies").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("copies")

    members = members.withColumn(
        "run", F.pmod(F.xxhash64("member.doc_id", "member.group"), F.lit(num_runs))
    )
    run_totals = members.groupBy("shard", "run").agg(F.sum("copies").alias("copies"))
    run_starts = run_totals.select(
        "shard",
        "run",
        sum_preceding_copies(Window.partitionBy("shard").orderBy("run")).alias("start"),
    )
    offset_in_run = sum_preceding_copies(
        Window.partitionBy("shard", "run").orderBy("member")
    )
    return members.join(run_starts, ["shard", "run"]).withColumn(
        "first_slot", F.col("start") + offset_in_run
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_by: str = "text",
    groups_per_bucket: int = GROUPS_PER_BUCKET,
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, the row's contiguous zero-based position within its shard.

    Rows with the same `group_by` value go to the same shard, with null treated as the empty string. Shards are as
    balanced by `stored_size` as those groups allow, and the result does not depend on partitioning. Duplicate
    rows and rows with null ids also get their own slots. Existing `shard` and `slot` columns are replaced, and
    empty input gives empty output. Text is never shuffled by group, and duplicates are shuffled in bounded batches.
    """
    require_columns(docs, ("doc_id", "text", group_by), "documents")
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    ship_package(docs.sparkSession)
    # With this minimum bucket size at most half of the groups count as large, so the recursion terminates.
    groups_per_bucket = max(
        groups_per_bucket, math.ceil(4 * num_shards / _SMALL_GROUP_FRACTION)
    )
    group_hash = F.unhex(
        F.sha2(F.coalesce(F.col(group_by).cast("string"), F.lit("")), 256)
    )
    tiebreaker_col, key_col, position_col = (
        unique_column_name(docs, name) for name in ("repeat", "member", "place")
    )
    batch_id = F.expr(f"{tiebreaker_col} DIV {_DUPLICATES_PER_BATCH}")
    member_key = F.struct(
        F.col("doc_id"), group_hash.alias("group"), batch_id.alias("lot")
    )
    keyed_docs = (
        add_tiebreaker(docs, tiebreaker_col)
        .withColumn(key_col, member_key)
        .drop(tiebreaker_col)
    )

    sizes = keyed_docs.select(
        F.col(key_col).alias("member"), stored_size().alias("size")
    )
    members = stage(
        sizes.groupBy("member").agg(
            F.sum("size").alias("size"), F.count("*").alias("copies")
        ),
        "members",
    )
    with_group = members.rows.withColumn("group", F.col("member.group"))
    groups = stage(
        with_group.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    ).rows
    with_shard = with_group.drop("size").join(
        _assign_groups_to_shards(groups, num_shards, groups_per_bucket), "group"
    )
    with_slot = _with_first_slot(
        with_shard, members.count // (num_shards * _ROWS_PER_SLOT_RUN) + 1
    )

    positions = with_slot.select(
        F.col("member").alias(key_col),
        F.struct("shard", "first_slot").alias(position_col),
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    )
    output_columns = {
        "shard": F.col(position_col)["shard"],
        "slot": F.col(position_col)["first_slot"] + duplicate_index,
    }
    return (
        keyed_docs.join(stage(positions, "places").rows, key_col)
        .withColumns(output_columns)
        .drop(key_col, position_col)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, group_by: str = "text"
) -> DataFrame:
    """Write the output of `assign_shards` to a new Parquet table partitioned by `shard`, and read it back."""
    sharded = assign_shards(docs, num_shards, group_by)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
