"""Exact deduplication by distributed most-significant-digit radix partitioning.

All documents start in the root node. Each level splits every node by the next bytes of the text (the radix digit)
until a branch holds one document or its texts are exhausted. Equality is established by comparing every byte,
without hashing.

The digit width grows at each level, so depth is logarithmic in the longest common prefix. Each level is one
aggregation with a map-side combine plus one join, so a large duplicate group is never collected in one task.
Most documents are unique after the first level and skip the remaining levels.
"""

import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.staging import StagedTable, stage

FIRST_DIGIT_BYTES = 128
DIGIT_GROWTH = 8
WIDEST_DIGIT_BYTES = 1 << 22

_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def without_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text, treating null as an empty string."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        string.whitespace,
        F.coalesce(text, F.lit("")),
    )


def _refine_groups(
    rows: DataFrame, agg_exprs: Sequence[Column], columns: Sequence[Column | str]
) -> StagedTable:
    """Split rows into branches by (`node`, `digit`) and stage the selected `columns`.

    Rows in a multi-row branch get its `group_size`, the results of `agg_exprs` and a new node id, `child`.
    """
    branches = (
        rows.groupBy("node", "digit")
        .agg(F.count("*").alias("group_size"), *agg_exprs)
        .filter("group_size > 1")
    )
    branches = stage(
        branches.withColumn("child", F.monotonically_increasing_id()), "branches"
    )
    # Force a sort-merge join: branches grow with the corpus and contain text, so they must not be broadcast.
    level = stage(
        rows.join(branches.rows.hint("merge"), ["node", "digit"], "left").select(
            *columns
        ),
        "radix-level",
    )
    branches.folder.discard()
    return level


def _resolve_duplicate_groups(members: DataFrame, width: int) -> StagedTable:
    """Compute the deduplication columns for each (`node`, `rank`, `rest`) row. A group's lowest `rank` is kept."""
    levels: list[StagedTable] = []
    while not levels or not members.isEmpty():
        width = min(width * DIGIT_GROWTH, WIDEST_DIGIT_BYTES)
        split_df = members.withColumns(
            {
                "digit": F.substring("rest", 1, width),
                "rest": F.substr("rest", F.lit(width + 1)),
            }
        )
        is_unresolved = F.col("child").isNotNull() & (F.length("digit") == width)
        columns = (
            F.when(is_unresolved, F.col("child")).alias("node"),
            "rank",
            F.when(is_unresolved, F.col("rest")).alias("rest"),
            F.coalesce("best", "rank").alias("best"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
        levels.append(_refine_groups(split_df, [F.min("rank").alias("best")], columns))
        members = (
            levels[-1].rows.filter("node IS NOT NULL").select("node", "rank", "rest")
        )
    resolved_df = reduce(
        DataFrame.union, (level.rows.filter("node IS NULL") for level in levels)
    )
    output_exprs = (
        "rank.row_no",
        "best.doc_id AS keep_id",
        "group_size",
        "rank.row_no = best.row_no AS kept",
    )
    dedup_results = stage(resolved_df.selectExpr(*output_exprs), "copy-verdicts")
    for level in levels:
        level.folder.discard()
    return dedup_results


def mark_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_whitespace,
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every document, grouping texts that are equal after `normalize`.

    Each group keeps the text with the most code points before normalization, breaking ties by smallest `doc_id`
    (nulls last). Exactly one row per group is `kept`, even when rows are fully identical. Null and empty texts
    are equal. Existing columns with the output names are overwritten and all others pass through. Empty input
    returns no rows.
    """
    require_columns(docs, ("doc_id", "text"), "documents")
    text = F.coalesce("doc.text", F.lit(""))
    doc_id = F.col("doc.doc_id")
    dedup_key = normalize(text).cast("binary")
    root_df = docs.select(F.struct("*").alias("doc"), F.lit(0).alias("node"))
    root_df = root_df.withColumn("digit", F.substring(dedup_key, 1, first_digit_bytes))
    rank = F.struct(
        (-F.length(text)).alias("brevity"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    first_level_df = _refine_groups(
        root_df, [], ["doc", F.col("child").alias("node"), rank.alias("rank")]
    ).rows
    candidates_df = first_level_df.filter("node IS NOT NULL")
    key_suffix = F.substr(dedup_key, F.lit(first_digit_bytes + 1)).alias("rest")
    dedup_results = _resolve_duplicate_groups(
        candidates_df.select("node", "rank", key_suffix), first_digit_bytes
    )

    resolved_df = (
        candidates_df.select("doc", "rank.row_no")
        .join(dedup_results.lookup, "row_no")
        .select("doc", *_DEDUP_COLUMNS)
    )
    unique_df = first_level_df.filter("node IS NULL").select(
        "doc", doc_id, F.lit(1), F.lit(True)
    )
    passthrough_cols = [
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _DEDUP_COLUMNS
    ]
    return resolved_df.union(unique_df).select(*passthrough_cols, *_DEDUP_COLUMNS)
