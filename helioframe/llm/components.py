"""Distributed connected components for graphs too large for a single task."""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm.staging import StagedTable, stage
from helioframe.session import ship_package

EDGES_PER_TASK = 250_000


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node reachable through that partition's edges."""
    edges = [np.column_stack((batch["a"], batch["b"])) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    while not np.array_equal(
        left := root[endpoints[0::2]], right := root[endpoints[1::2]]
    ):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> StagedTable:
    """Map every `node` in the edge list (`a`, `b`) to its `component`, the smallest reachable node.

    Each task contracts a bounded partition of edges. Local roots that share a node are then connected, and the
    contracted graph is solved recursively. Edges are range-partitioned by a randomly chosen endpoint. This
    co-locates the edges of most nodes, so long chains shrink geometrically, while still spreading the edges of a
    high-degree node across partitions.
    """
    ship_package(edges_df.sparkSession)
    edges = stage(edges_df.select("a", "b"), "links")
    range_key = F.least(F.xxhash64("a", F.lit(depth)), F.xxhash64("b", F.lit(depth)))
    n_partitions = math.ceil(edges.count / links_per_task)
    partitioned_df = (
        edges.rows.repartitionByRange(n_partitions, range_key, "a", "b")
        if n_partitions > 1
        else edges.rows.coalesce(1)
    )
    roots = stage(
        partitioned_df.mapInArrow(_find_local_roots, "node long, root long"), "roots"
    )
    if n_partitions <= 1:
        return replace(roots, rows=roots.rows.withColumnRenamed("root", "component"))

    parents = stage(
        roots.rows.groupBy("node").agg(F.min("root").alias("parent")), "parents"
    )
    root_edges_df = (
        roots.rows.join(parents.lookup, "node")
        .filter("root != parent")
        .selectExpr("root AS a", "parent AS b")
    )
    root_components_df = connected_components(
        root_edges_df.distinct(), links_per_task, depth + 1
    ).lookup
    labelled_df = parents.rows.join(
        root_components_df.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return stage(
        labelled_df.select(
            "node", F.coalesce("component", "parent").alias("component")
        ),
        "components",
    )
