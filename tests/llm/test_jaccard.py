import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from helioframe.llm import jaccard, prefixes, staging
from helioframe.llm.components import connected_components
from helioframe.llm.jaccard import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from helioframe.llm.prefixes import compute_shingle_prefixes
from tests.building import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    mutate_text,
    make_documents_with_ids,
    generate_text,
    with_clashing_columns,
)


def smallest_reachable(nodes, edges):
    components = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        if low != high:
            components = {
                node: low if component == high else component
                for node, component in components.items()
            }
    return components


def build_shingles_and_edges(texts, width, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    min_similarity = Fraction(str(threshold))
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and overlap
        >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return shingle_sets, edges


def brute_force_clusters(texts, width, threshold):
    shingle_sets, edges = build_shingles_and_edges(texts, width, threshold)
    components = smallest_reachable(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def borderline_corpus():
    """Build near-duplicate groups on both sides of any threshold, a chain of edits and small-vocabulary texts."""
    rng = random.Random(7)
    header = generate_text(99, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed in range(8):
        base_text = generate_text(seed, rng.choice([12, 40, 150]))
        texts += [
            mutate_text(base_text, rng.random(), rng.randint(0, 6)) for _ in range(20)
        ]
    chain = [generate_text(50, 120)]
    for step in range(40):
        chain.append(mutate_text(chain[-1], step, 1))
    texts += chain + [f"{header} {generate_text(200 + n, n)}" for n in range(20)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 25))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "sizes"),
    [
        (3, 0.9, {"pack_shingles": 1500, "block_bytes": 4000}),
        (5, 0.8, {}),
        (1, 0.55, {"pack_shingles": 4000}),
    ],
)
def test_components_match_brute_force(spark, width, threshold, sizes):
    texts = borderline_corpus()
    result_df = find_similar_components(
        make_documents(spark, texts), width, threshold, **sizes
    )
    assert values(result_df, *result_df.columns) == brute_force_clusters(
        texts, width, threshold
    )


def test_representative_pairs_match_brute_force(spark):
    texts = borderline_corpus()
    shingle_sets, edges = build_shingles_and_edges(texts, 2, 0.75)
    representatives = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, texts), 2, 0.75, pack_shingles=3000
    )
    assert values(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert values(pairs_df, *pairs_df.columns) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if (representatives[a], representatives[b]) == (a, b)
    ]


def test_components_match_brute_force_with_broadcast_disabled(uncoalesced, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", -1)
    uncoalesced.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = borderline_corpus()
    result_df = find_similar_components(
        make_documents(uncoalesced, texts), 2, 0.7, pack_shingles=3000
    )
    assert values(result_df, *result_df.columns) == brute_force_clusters(texts, 2, 0.7)


def test_threshold_is_inclusive_and_exact_for_long_texts(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{number}" for number in range(n_shingles + 2))

    texts = [
        make_text("a", 100_000),
        make_text("a", 90_000),
        make_text("b", 100_000),
        make_text("b", 89_999),
    ]
    assert values(
        find_similar_components(make_documents(spark, texts), 3, 0.9),
        "doc_id",
        "component_id",
    ) == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_tile_count_is_linear_in_pack_count_for_large_cluster(spark, monkeypatch):
    original_join_tiles = jaccard._join_tiles
    tile_row_counts = []

    def spy_join_tiles(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_join_tiles(tiles, *args)

    monkeypatch.setattr(jaccard, "_join_tiles", spy_join_tiles)
    texts = [f"{generate_text(0, 200)} copy{number}" for number in range(2000)]
    n_packs = 100
    result_df = find_similar_components(
        make_documents(spark, texts), pack_shingles=450 * len(texts) // n_packs
    )
    assert set(values(result_df, "component_id")) == {0}
    # There are two groups, and each pack is compared with itself and two neighbours, so no tiles remain for the exhaustive pass.
    assert tile_row_counts == [pytest.approx(2 * 3 * n_packs, rel=0.05), 0]


def test_components_match_brute_force_with_relays_and_small_cells(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "FAN_OUT", 3)
    monkeypatch.setattr(jaccard, "POSTINGS_PER_CELL", 2)
    texts = borderline_corpus()
    result_df = find_similar_components(
        make_documents(spark, texts), 2, 0.7, pack_shingles=1000, block_bytes=2000
    )
    assert values(result_df, *result_df.columns) == brute_force_clusters(texts, 2, 0.7)


def test_request_count_is_linear_in_blocks_and_relays_preserve_prefixes(
    spark, monkeypatch
):
    original_answer = prefixes._answer
    request_counts = []

    def spy_answer(requests, *args):
        request_counts.append(requests.count())
        return original_answer(requests, *args)

    def collect_prefixes(n_blocks):
        texts = [
            mutate_text(generate_text(number // 2, 60), number, 1)
            for number in range(4 * n_blocks)
        ]
        block_bytes = sum(len(text.encode()) + 64 for text in texts) // n_blocks + 1
        prefixes_df = compute_shingle_prefixes(
            make_documents(spark, texts), 2, Fraction(1, 2), block_bytes
        )
        return values(prefixes_df, "doc_id", "size", "prefix")

    expected = collect_prefixes(144)
    monkeypatch.setattr(prefixes, "FAN_OUT", 6)
    monkeypatch.setattr(prefixes, "_answer", spy_answer)
    collect_prefixes(24)
    assert collect_prefixes(144) == expected
    assert request_counts == pytest.approx([6 * 24, 6 * 144, 6 * 144], rel=0.1)


def test_hot_shingle_in_unconnected_packs_is_split_across_tasks(
    uncoalesced, monkeypatch
):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_CELL", 20)
    component_expr = "CASE WHEN id < 100 THEN 0 WHEN id < 290 THEN id END AS component"
    postings_df = uncoalesced.range(300).selectExpr(
        "X'01' AS shingle", "id AS pack", component_expr
    )
    pairs_df = jaccard._self_join_postings(staging.stage(postings_df, "postings"))
    pairs_pdf = pairs_df.selectExpr(
        "one.pack AS a", "other.pack AS b", "spark_partition_id() AS task"
    ).toPandas()
    unconnected_pairs = {(a, b) for a, b in combinations(range(300), 2) if b >= 100} | {
        (a, a) for a in range(290, 300)
    }
    assert {
        (min(pair), max(pair)) for pair in zip(pairs_pdf.a, pairs_pdf.b)
    } == unconnected_pairs
    assert pairs_pdf.task.value_counts().max() < len(pairs_pdf) / 4


def test_tiles_are_partitioned_by_total_replicated_bytes(spark, monkeypatch):
    monkeypatch.setattr(staging, "TASK_BYTES", 2_010_000)
    member_exprs = "id AS component", "1L AS size", "X'' AS prefix", "'' AS text"
    packed_df = spark.range(400).selectExpr(
        "id AS pack", "if(id < 6, 1000000L, 10L) AS bytes", *member_exprs
    )
    tiles = [*combinations(range(6), 2), *((pack,) for pack in range(6, 400))]
    tile_packs_df = make_df(
        spark,
        "tile array<long>, pack long",
        [(tile, pack) for tile in tiles for pack in tile],
    )
    partitioned_df = jaccard._distribute_tiles(packed_df, tile_packs_df).selectExpr(
        "members[0].component < 6 AS heavy", "spark_partition_id() task"
    )
    large_packs_per_task = partitioned_df.toPandas().groupby("task").heavy.sum()
    assert large_packs_per_task.tolist() == [2] * 15


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_documents_with_ids(
        spark,
        [(2, "a b"), (2, "a b"), (5, "A  b"), (None, "a b"), (7, None), (8, None)],
    )
    result_df = find_similar_components(docs)
    assert values(result_df, *result_df.columns) == [
        (2, 1, 2),
        (2, 1, 2),
        (5, 1, 2),
        (7, 0, 7),
        (8, 0, 8),
        (None, 1, None),
    ]
    deduped_rows = collect_sorted_by_id(
        drop_near_duplicates(with_clashing_columns(docs, "component_id", "block"))
    )
    assert [row["doc_id"] for row in deduped_rows] == [2, 2, 7, 8, None]
    assert_input_columns_preserved(deduped_rows)


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_split_across_tasks(uncoalesced, doc_id):
    docs = make_documents_with_ids(
        uncoalesced,
        [(doc_id, "the same words again")] * 2000 + [(8, "three other words")],
    )
    prefixes_df = compute_shingle_prefixes(
        docs, 2, Fraction(4, 5), block_bytes=2000
    ).withColumn("task", F.spark_partition_id())
    rows = prefixes_df.toPandas()
    assert rows["size"].value_counts().to_dict() == {3: 2000, 2: 1}
    assert rows.task.value_counts().max() < len(rows) / 3


def test_connected_components_merges_chains_and_hubs_across_tasks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(150)] + [
        (999, leaf) for leaf in range(300, 400)
    ]
    edges += [(rng.randrange(-80, 0), rng.randrange(-80, 0)) for _ in range(50)]
    result_df = connected_components(
        make_df(spark, "a long, b long", edges), links_per_task=70
    ).rows
    nodes = {node for edge in edges for node in edge}
    assert dict(values(result_df, "node", "component")) == smallest_reachable(
        nodes, edges
    )
