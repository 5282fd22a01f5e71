"""Tests for token alignment against a byte-by-byte reference built from the libraries' full-text encodings."""

from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from helioframe.llm import bpe, jobs, token_alignment
from helioframe.llm.memo import MemoizedFunction
from helioframe.llm.vocabularies import Vocabulary
from tests.building import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_sorted_by_id,
    make_documents_with_ids,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = (
    *" \n\t\r\0\x1c\x85\xa0 　▁�'.1aé日한😀",
    *("  ", " the", "'s", "<s>", "<unk>", "<|endoftext|>", "<0x41>", "ingly"),
)


def tokenizer_paths():
    return [bpe.resolve_tokenizer_path(name) for name in jobs.ALIGNED_VOCABULARIES]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=tokenizer_paths()[1])


@cache
def vocabularies():
    return [Vocabulary.load(Path(path).read_bytes()) for path in tokenizer_paths()]


def aligned_by_bytes(text):
    tokenizer_a, tokenizer_b = libraries()
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return {"a_ids": [], "b_ids": [], "links": [], "groups": ""}
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (encoded.tokens, pieces)
    )
    links = sorted(set(zip(*byte_to_token, strict=True)))
    groups = []
    a_ids = encoded.ids
    for i, j in links:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
    serialized_groups = ";".join(
        "|".join(",".join(side.values()) for side in group) for group in groups
    )
    return {"a_ids": a_ids, "b_ids": b_ids, "links": links, "groups": serialized_groups}


def linked_ids(aligned):
    return [(aligned["a_ids"][i], aligned["b_ids"][j]) for i, j in aligned["links"]]


def support(alignments):
    counts = Counter(
        pair for alignment in alignments for pair in set(linked_ids(alignment))
    )
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            sum(counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(map(counts.get, pairs)),
        )
        for pairs in map(linked_ids, alignments)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_windowed_alignment_matches_full_text_alignment(texts):
    actual = pa.table(
        token_alignment.Aligner(*vocabularies()).align(pa.array(texts))
    ).to_pylist()
    for row, expected in zip(actual, map(aligned_by_bytes, texts), strict=True):
        row["links"] = list(zip(row["link_a"], row["link_b"], strict=True))
        assert {name: row[name] for name in expected} == expected
        assert row["n_groups"] == expected["groups"].count("|")
        pairs = np.frombuffer(row["id_pairs"], token_alignment.ID_PAIR_DTYPE).tolist()
        assert {(a_id, b_id): n for b_id, a_id, n in pairs} == Counter(
            linked_ids(expected)
        )


def test_window_alignments_are_cached_across_batches(monkeypatch):
    window_counts = []
    original_align_windows = token_alignment.Aligner._align_windows

    def spy_align_windows(aligner, windows):
        window_counts.append(len(windows))
        return original_align_windows(aligner, windows)

    monkeypatch.setattr(token_alignment.Aligner, "_align_windows", spy_align_windows)
    aligner = token_alignment.Aligner(*vocabularies())
    for texts in (["one two one", "two"], ["two one"], ["one three"]):
        aligner.align(pa.array(texts))
    assert window_counts == [2, 1]


def test_full_cache_evicts_least_recently_used_keys():
    cache_misses = []
    cached_reverse = MemoizedFunction(
        lambda keys: cache_misses.extend(keys.to_pylist()) or pc.binary_reverse(keys),
        limit=500,
    )
    for letters in ("aba", "b", "c", "cb", "ac", ""):
        keys = [letter.encode().ljust(100) for letter in letters]
        results, indices = cached_reverse(pa.array(keys, pa.binary()))
        assert results.take(indices).to_pylist() == [key[::-1] for key in keys]
    assert b"".join(cache_misses).split() == [b"a", b"b", b"c", b"a"]


@pytest.mark.parametrize("broadcast_pairs", [0, token_alignment.MAX_BROADCAST_PAIRS])
def test_edge_case_link_support_matches_for_broadcast_and_join(spark, broadcast_pairs):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "a▁b", generate_text(1, 3000), generate_text(2, 50)]
        ),
        *[(None, generate_text(2, 50))] * 2,
    ]
    docs = with_clashing_columns(
        make_documents_with_ids(spark, rows), "groups", "n_links", "n_best", "count_sum"
    )
    result_df = token_alignment.add_link_support(
        token_alignment.align_tokens(docs, *tokenizer_paths()), broadcast_pairs
    )
    actual = collect_sorted_by_id(result_df)
    assert [(row["n_best"], row["count_sum"]) for row in actual] == support(
        [aligned_by_bytes(text) for _, text in rows]
    )
    assert_input_columns_preserved(actual)


def test_translation_table_counts_documents_not_links(spark):
    aligned_df = token_alignment.align_tokens(
        make_documents_with_ids(spark, [(1, "the the"), (2, "the"), (3, None)]),
        *tokenizer_paths(),
    )
    (pair,) = linked_ids(aligned_by_bytes("the"))
    assert values(
        token_alignment.count_id_pairs(aligned_df), "a_id", "b_id", "n_docs", "is_best"
    ) == [(*pair, 2, True)]


def test_alignment_job_matches_brute_force_on_full_corpus(spark, corpus_dir):
    docs = pd.read_parquet(f"{corpus_dir}/documents.parquet").sort_values("doc_id")
    alignments = list(map(aligned_by_bytes, docs.text))
    expected = [
        (
            doc_id,
            len(alignment["a_ids"]),
            len(alignment["b_ids"]),
            alignment["groups"].count("|"),
            len(alignment["links"]),
            *support_stats,
        )
        + (alignment["groups"] and sha256(alignment["groups"].encode()).hexdigest(),)
        for doc_id, alignment, support_stats in zip(
            docs.doc_id, alignments, support(alignments)
        )
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(jobs.align_tokenizers(spark, corpus_dir))
    ] == expected
