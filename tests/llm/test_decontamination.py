import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helioframe.llm import decontamination
from helioframe.llm.decontamination import find_contamination, remove_contamination
from helioframe.llm.fm_index import FmIndex, suffix_array
from helioframe.llm.tables import BENCHMARK
from tests.building import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_clashing_columns,
)

SYMBOLS = st.integers(1, 5)
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def brute_force_contamination(text, items, ngram_size):
    matches = list(WORD.finditer(text or ""))
    words = [match[0].encode().lower() for match in matches]
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [word.encode().lower() for word in WORD.findall(item_text or "")]
        length = min(ngram_size, len(item_words))
        windows = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + length] in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(str(item_id))
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    return len(words), len(hit_positions), sorted(matched_ids - {"None"}), spans


@settings(deadline=None)
@given(
    st.lists(SYMBOLS, max_size=150),
    st.lists(SYMBOLS, min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_occurrences_match_brute_force(text, phrase, sample_rate):
    terminated_text = [*text, 0]
    assert suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    index = FmIndex(np.array(text, np.int32), sample_rate)
    query = np.array([symbol if symbol in text else 0 for symbol in phrase])
    (first_row,), (count,) = index.search(query, np.array([0]), np.array([len(phrase)]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 700, "block_bytes": 150}], ids=["whole", "in blocks"]
)
def test_spans_and_item_ids_match_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", 2)
    rng = random.Random(3)

    def make_random_text(n_words):
        words = rng.choices(["a", "B", "c3", "é", "É", "\U0001f600"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, make_random_text(rng.randint(3, 9))) for item_id in range(5, 25)]
    items += [
        items[0],
        (99, items[1][1]),
        (None, "two words"),
        (30, None),
        (31, "..."),
        (32, "nul"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randint(0, 90)) for _ in range(80)),
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents(spark, texts),
            make_df(spark, BENCHMARK.schema, items),
            4,
            **sizes,
        )
    )
    actual = [
        (
            r["n_words"],
            r["n_hit"],
            r["item_ids"],
            [tuple(span.values()) for span in r["spans"]],
        )
        for r in rows
    ]
    assert actual == [brute_force_contamination(text, items, 4) for text in texts]


def test_ngrams_do_not_match_across_document_boundaries(spark):
    docs = make_df(
        spark, "doc_id long, text string", [(0, "one two"), (1, "three four")]
    ).coalesce(1)
    assert values(
        find_contamination(docs, make_df(spark, BENCHMARK.schema, [(0, "two three")])),
        "n_hit",
    ) == [0, 0]


def test_removes_only_contaminated_spans(spark):
    passage = " ".join(f"wörd{number}" for number in range(12))
    long_text = generate_text(0, 500_000)
    rows = [
        (0, f"Äh, {passage}! Mid {passage}."),
        (1, passage),
        (2, None),
        (3, ""),
        (4, f"{long_text} {passage} end"),
    ]
    docs = with_clashing_columns(
        make_documents_with_ids(spark, [*rows, (None, "clean"), (None, "clean")]),
        "spans",
        "n_hit",
    )
    cleaned = collect_sorted_by_id(
        remove_contamination(docs, make_df(spark, BENCHMARK.schema, [(0, passage)]))
    )
    assert [row["text"] for row in cleaned] == [
        "Äh, ! Mid .",
        None,
        "",
        f"{long_text}  end",
        "clean",
        "clean",
    ]
    assert list(cleaned[0]) == docs.columns and cleaned[0]["spans"] == "mine"
    assert_input_columns_preserved(cleaned)


@pytest.mark.parametrize("blocks_per_pass", [1, 32])
def test_removes_matches_created_by_earlier_removals(
    spark, monkeypatch, blocks_per_pass
):
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", blocks_per_pass)
    benchmark_df = make_df(
        spark, BENCHMARK.schema, [(0, "one two three four"), (1, "inner item")]
    )
    clean_text = generate_text(0, 5000)
    nested = "inner one two inner item three four item"
    docs = make_documents(
        spark,
        [
            f"{clean_text} {nested}.",
            "So one two inner item four.",
            "one two three",
            f"{nested}!",
        ],
    )
    cleaned_df = remove_contamination(docs, benchmark_df, block_bytes=10)
    assert values(cleaned_df, "doc_id", "text") == [
        (0, f"{clean_text} ."),
        (1, "So one two  four."),
        (2, "one two three"),
    ]


def test_multi_block_benchmark_does_not_stage_corpus(spark, monkeypatch):
    monkeypatch.delattr(decontamination, "stage")
    benchmark_df = make_df(
        spark, BENCHMARK.schema, [(number, f"item {number}") for number in range(9)]
    )
    result_df = find_contamination(
        make_documents(spark, ["item 3 item 8"]), benchmark_df, block_bytes=20
    )
    assert values(result_df, "n_hit", "item_ids") == [(4, ["3", "8"])]


def test_empty_benchmark_returns_no_matches(spark):
    docs = with_clashing_columns(
        make_documents(spark, ["some words"]), "spans", "n_words"
    )
    (row,) = collect_sorted_by_id(
        find_contamination(docs, make_df(spark, BENCHMARK.schema, []))
    )
    assert (row["n_words"], row["n_hit"], row["spans"], row["item_ids"]) == (
        2,
        0,
        [],
        [],
    )
    assert_input_columns_preserved([row])
