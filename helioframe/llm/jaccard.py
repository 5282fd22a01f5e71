"""Exact Jaccard self-join of word shingles by grouped prefix filtering, returning connected components or pairs.

Implements GroupJoin (Bouros, Ge and Mamoulis, 2012): documents with the same size and prefix form a group,
the filters run on pairs of groups, and only the pairs that pass are expanded and verified.

Documents are deduplicated by shingle set, then bucketed into packs of bounded size. The unit of work is a tile,
which joins one pack with itself or with another pack. Components are found in two passes without enumerating
every pair in a large cluster. The first joins the packs of each family (blocking key) in a ring, which connects
most of a cluster at linear cost. The second is exhaustive: it joins every pair of packs with groups that pass
the filters and are not yet connected.
Tiles are planned without their texts and balanced across tasks by size in bytes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.batches import CHUNK_BYTES
from helioframe.llm.components import connected_components
from helioframe.llm.group_join import Link, Member, Tile
from helioframe.llm.prefixes import SHINGLE_BYTES, compute_shingle_prefixes
from helioframe.llm.staging import StagedTable, stage, estimate_num_partitions

PACK_SHINGLES = 1 << 17
POSTINGS_PER_CELL = 128

# Fixed cost added to each member's shingle count. It caps the number of members in a pack of short texts.
_MEMBER_OVERHEAD_SHINGLES = 256
_MIN_PACK_SHINGLES = 1 << 13
_LINKS_PER_BATCH = 50_000


def _total_weight() -> Column:
    return F.sum(F.col("size") + _MEMBER_OVERHEAD_SHINGLES)


def _assign_packs(sets_df: DataFrame, pack_shingles: int) -> DataFrame:
    """Split each family into packs, adding the family's pack count (`slices`) and each row's `slice` and `pack`."""
    slice_counts_df = (
        sets_df.groupBy("family")
        .agg(F.ceil(_total_weight() / pack_shingles).alias("slices"))
        .filter("slices > 1")
    )
    sized_df = sets_df.join(
        stage(slice_counts_df, "large-families").lookup, "family", "left"
    ).fillna({"slices": 1})
    salted_df = sized_df.withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    return salted_df.withColumn("pack", F.xxhash64("family", "slice"))


def _choose_pack_size(sets: StagedTable, max_shingles: int) -> int:
    """Return the pack size in shingles, reducing it from `max_shingles` if that would leave tasks idle."""
    shingles_per_task = (
        sets.rows.agg(_total_weight()).first()[0] or 0
    ) // estimate_num_partitions(sets.rows.sparkSession, sets.size)
    return min(max_shingles, max(shingles_per_task, _MIN_PACK_SHINGLES))


def _distribute_tiles(packed_df: DataFrame, tile_packs_df: DataFrame) -> DataFrame:
    """Attach `members` to each (`tile`, `pack`) row and repartition according to the total replicated size.

    Tiles are assigned round-robin, largest first. The assignment is staged so that task retries are deterministic.
    """
    sized_df = tile_packs_df.join(
        packed_df.groupBy("pack").agg(F.sum("bytes").alias("bytes")).hint("merge"),
        "pack",
    )
    tiles_df = (
        sized_df.groupBy("tile")
        .agg(F.sum("bytes").alias("bytes"))
        .sortWithinPartitions(F.desc("bytes"), "tile")
    )
    tile_id = F.monotonically_increasing_id() + F.pmod(
        F.xxhash64(F.spark_partition_id()), F.lit(1 << 32)
    )
    plan = stage(tiles_df.withColumn("turn", tile_id), "tile-turns", F.col("bytes"))
    n_partitions = estimate_num_partitions(packed_df.sparkSession, plan.size)
    assignments_df = plan.rows.selectExpr("explode(tile) AS pack", "turn")
    members_df = (
        packed_df.groupBy("pack")
        .agg(_members())
        .join(assignments_df.hint("shuffle_hash"), "pack")
    )
    return members_df.selectExpr("turn AS tile", "members").repartitionById(
        n_partitions, F.expr(f"int(tile % {n_partitions})")
    )


def _members() -> Column:
    return F.sort_array(F.collect_list(F.struct(*Member._fields))).alias("members")


def _build_neighbour_tiles(sets_df: DataFrame, pack_shingles: int) -> DataFrame:
    """Pair each pack with itself and the next pack in its family. Documents are replicated to all their families."""
    packed_df = _assign_packs(
        sets_df.withColumn("family", F.explode("families")), pack_shingles
    )
    joinable_df = (
        packed_df.groupBy("family", "slice", "slices", "pack")
        .count()
        .filter("slices > 1 OR count > 1")
    )
    next_pack = F.xxhash64("family", F.pmod(F.col("slice") + 1, "slices"))
    tiles_df = joinable_df.select(
        F.explode(F.array(F.array("pack"), _tile_key("pack", next_pack))).alias("tile")
    ).distinct()
    return _distribute_tiles(packed_df, tiles_df.withColumn("pack", F.explode("tile")))


def _tile_key(left_pack: Column | str, right_pack: Column | str) -> Column:
    return F.array_distinct(F.sort_array(F.array(left_pack, right_pack)))


def _self_join_postings(postings: StagedTable) -> DataFrame:
    """Self-join postings on shingle (aliased `one` and `other`), excluding pairs known to share a component.

    To limit skew, the pairs of a long posting list are split into a grid of bounded cells spread across tasks.
    Postings of the list's most frequent component appear only in the grid's columns, so a mostly connected list
    has few or no grid rows.
    """
    counts_df = postings.rows.groupBy("shingle", "component").count()
    list_stats_df = counts_df.groupBy("shingle").agg(
        F.expr("sum(count) AS length"),
        F.expr("max(if(component IS NULL, NULL, struct(count, component))) AS most"),
    )
    grids_df = list_stats_df.filter(F.col("length") > POSTINGS_PER_CELL).selectExpr(
        "shingle",
        "most.component AS commonest",
        f"ceil((length - zeroifnull(most.count)) / {POSTINGS_PER_CELL}) AS n_rows",
        f"ceil(length / {POSTINGS_PER_CELL}) AS n_columns",
    )
    grid_postings_df = postings.rows.join(
        stage(grids_df, "long-postings").lookup, "shingle", "left"
    )
    grid_postings_df = grid_postings_df.fillna(1, ["n_rows", "n_columns"]).filter(
        "n_rows > 0"
    )
    row_side_df = grid_postings_df.filter(
        "(component = commonest) IS NOT TRUE"
    ).selectExpr(
        "*",
        "pmod(pack, n_rows) AS row_no",
        "explode(sequence(0, n_columns - 1)) AS column_no",
    )
    column_side_df = grid_postings_df.selectExpr(
        "*",
        "explode(sequence(0, n_rows - 1)) AS row_no",
        "pmod(pack, n_columns) AS column_no",
    )
    join_keys = ["shingle", "row_no", "column_no"]
    n_partitions = estimate_num_partitions(grid_postings_df.sparkSession, postings.size)
    left_df, right_df = (
        df.repartition(n_partitions, *join_keys) for df in (row_side_df, column_side_df)
    )
    pairs_df = left_df.alias("one").join(
        right_df.alias("other").hint("merge"), join_keys
    )
    return pairs_df.filter("(one.component = other.component) IS NOT TRUE")


def _find_candidate_pack_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `tile` (one or two packs) in which groups from different components may pass the filters.

    A posting aggregates the groups in a pack that contain a shingle: their minimum size, the largest set size any
    of them can match (`reach`), and their component if they all share one.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    groups_df = sets_df.groupBy("pack", "size", "prefix").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    positions_df = groups_df.withColumn(
        "from_end",
        F.explode(F.expr(f"sequence(1, length(prefix) DIV {SHINGLE_BYTES})")),
    )
    shingle = F.substring(
        "prefix", -SHINGLE_BYTES * F.col("from_end").cast("int"), SHINGLE_BYTES
    )
    remaining_sql = (
        f"((size * {numerator} + {denominator - 1}) DIV {denominator} + from_end - 1)"
    )
    postings_df = positions_df.groupBy(shingle.alias("shingle"), "pack").agg(
        F.min("size").alias("size"),
        F.max(
            F.expr(
                f"{remaining_sql} * {numerator + denominator} DIV {numerator} - size"
            )
        ).alias("reach"),
        F.when(F.min("lowest") == F.max("highest"), F.min("lowest")).alias("component"),
    )
    candidates_df = _self_join_postings(stage(postings_df, "postings")).filter(
        "one.size <= other.reach AND other.size <= one.reach"
    )
    return candidates_df.select(
        _tile_key("one.pack", "other.pack").alias("tile")
    ).distinct()


def _build_remaining_tiles(
    sets_df: DataFrame, threshold: Fraction, pack_shingles: int
) -> DataFrame:
    """Build the tiles that may still contain a link. Large components get dedicated packs to skip internal joins."""
    large_components_df = (
        sets_df.groupBy("component")
        .agg(_total_weight().alias("weight"))
        .filter(F.col("weight") > pack_shingles / 2)
    )
    marked_df = sets_df.join(
        stage(large_components_df, "large-components").lookup, "component", "left"
    )
    family = F.when(F.col("weight").isNull(), F.col("families")[0]).otherwise(
        F.xxhash64("component")
    )
    packed_df = _assign_packs(marked_df.withColumn("family", family), pack_shingles)
    tile_packs = stage(
        _find_candidate_pack_pairs(packed_df, threshold).withColumn(
            "pack", F.explode("tile")
        ),
        "tiles",
    )
    return _distribute_tiles(
        packed_df.join(tile_packs.lookup, "pack", "left_semi"), tile_packs.rows
    )


def _join_tiles(
    tiles: DataFrame,
    find: Callable[[Tile], Iterator[Link]],
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Apply `find` to each tile from `_distribute_tiles` and return the resulting links."""

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Link]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["tile"].to_pylist(), batch["members"], strict=True)
        )
        for _, tile_rows in groupby(rows, itemgetter(0)):
            packs = [
                [Member(**member) for member in members.as_py()]
                for _, members in tile_rows
            ]
            yield from find(Tile(packs, width, threshold))

    def iter_link_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for links in batched(iter_links(batches), _LINKS_PER_BATCH):
            yield pa.record_batch(list(zip(*links, strict=True)), Link._fields)

    return tiles.sortWithinPartitions("tile").mapInArrow(
        iter_link_batches, "a long, b long, similarity double"
    )


def _threshold_to_fraction(docs: DataFrame, width: int, threshold: float) -> Fraction:
    require_columns(docs, ("doc_id", "text"), "documents")
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _deduplicate_shingle_sets(prefixes_df: DataFrame) -> StagedTable:
    """Keep the lowest-id `compute_shingle_prefixes` row per non-null fingerprint, each as its own `component`."""
    representative = F.min(
        F.struct("doc_id", "size", "families", "prefix", "text")
    ).alias("first")
    representatives_df = (
        prefixes_df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(representative)
    )
    sets_df = representatives_df.selectExpr(
        "fingerprint", "first.*", "first.doc_id AS component"
    )
    sized_df = sets_df.selectExpr(
        "*", "bigint(octet_length(text)) + length(prefix) AS bytes"
    )
    return stage(sized_df, "distinct-sets", F.col("bytes"))


def _assign_components(
    prefixes_df: DataFrame, sets_df: DataFrame, name: str
) -> DataFrame:
    """Set column `name` to the `component` of each document's set, or to its own id if it has no fingerprint."""
    components_df = stage(
        sets_df.select("fingerprint", "component"), "set-components"
    ).lookup
    matched_df = prefixes_df.join(components_df, "fingerprint").select(
        "doc_id", "size", "component"
    )
    singletons_df = prefixes_df.filter("fingerprint IS NULL").select(
        "doc_id", "size", "doc_id"
    )
    return matched_df.union(singletons_df).toDF("doc_id", "n_shingles", name)


def _merged(sets_df: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by `links`, relabelling their sets with the smallest component id."""
    mapping_df = connected_components(links).lookup.selectExpr(
        "node AS component", "component AS merged"
    )
    joined_df = sets_df.join(mapping_df, "component", "left")
    return joined_df.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def find_similar_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    pack_shingles: int = PACK_SHINGLES,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its component) for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct sequences
    of `width` words; a shorter text is one shingle. Two documents are linked if their Jaccard similarity is at
    least `threshold`, compared using integer arithmetic. Set sizes and equality use 64-bit shingle hashes, while
    links between different sets are verified on the actual words.

    Null or blank text has no shingles and is never linked. Rows with a null id are never linked either, and get a
    null component. Linked rows that share an id count as one document. Other columns are ignored, and empty input
    returns no rows. `pack_shingles` and `block_bytes` size the units of work and do not affect the result.
    """
    ratio = _threshold_to_fraction(docs, width, threshold)
    prefixes = stage(
        compute_shingle_prefixes(docs, width, ratio, block_bytes), "prefixes"
    )
    distinct_sets = _deduplicate_shingle_sets(prefixes.rows)
    join_args = (Tile.spanning_links, width, ratio)
    pack_shingles = _choose_pack_size(distinct_sets, pack_shingles)
    sets_df = _merged(
        distinct_sets.rows,
        _join_tiles(
            _build_neighbour_tiles(distinct_sets.rows, pack_shingles), *join_args
        ),
    )
    sets_df = _merged(
        sets_df,
        _join_tiles(_build_remaining_tiles(sets_df, ratio, pack_shingles), *join_args),
    )
    components = stage(
        _assign_components(prefixes.rows, sets_df, "component_id"),
        "near-copy-components",
    )
    for text_table in (prefixes, distinct_sets):
        text_table.folder.discard()
    return components.rows


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    pack_shingles: int = PACK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all links, as defined in `find_similar_components`, and a document-to-representative mapping.

    The first DataFrame has one (`a`, `b`, `similarity`) row per linked pair of distinct sets. Each set is
    represented by its smallest id, with `a` < `b`. The second has `doc_id`, `n_shingles` and `representative` for
    every input row. A cluster of n distinct near-duplicates has about n * n / 2 links, so prefer
    `find_similar_components` unless the pairs are needed.
    """
    ratio = _threshold_to_fraction(docs, width, threshold)
    prefixes_df = stage(compute_shingle_prefixes(docs, width, ratio), "prefixes").rows
    distinct_sets = _deduplicate_shingle_sets(prefixes_df)
    tiles_df = _build_remaining_tiles(
        distinct_sets.rows, ratio, _choose_pack_size(distinct_sets, pack_shingles)
    )
    return _join_tiles(tiles_df, Tile.all_links, width, ratio), _assign_components(
        prefixes_df, distinct_sets.rows, "representative"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each `find_similar_components` component, preserving all columns.

    Rows are dropped by id, so rows with a null id are kept, as are all rows that share a retained id.
    """
    duplicate_ids_df = (
        find_similar_components(docs, width, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    lookup_df = stage(duplicate_ids_df, "near-copies").lookup
    return docs.join(lookup_df, docs["doc_id"] == lookup_df["doc_id"], "left_anti")
