import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from helioframe.llm import bpe
from helioframe.llm.merge_tree import ABSENT, MergeRules
from tests.building import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_sorted_by_id,
    make_documents_with_ids,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    " ",
    "  ",
    "\n",
    " ",
    "́",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "aaaaa",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=8), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return bpe.resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.BpeCodec(Path(path).read_text())


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    rules = MergeRules({(1, 2): (0, 12), (1, 1): (1, 11), (11, 12): (2, 99)})
    merged = rules.apply(np.array([1, 1, 1, 1, 1, 1, 2, 2]), np.array([3, 4, 0, 1]))
    assert merged.tolist() == [11, ABSENT, 1, 99, ABSENT, ABSENT, ABSENT, 2]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_and_decode_match_tokenizers_library(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids) == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_batched_and_single_word_merges_match_tokenizers_library(codec, library):
    long_words = " ".join(
        generate_text(seed, 30 + seed).replace(" ", "") for seed in range(60)
    )
    texts = [long_words, "a" * 50_001, generate_text(0, 20_000).replace(" ", "")]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_full_cache_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 50)
    for text in (generate_text(seed, 200) for seed in range(3)):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_special_tokens_can_be_encoded_as_plain_text(path):
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    ids = bpe.BpeCodec(Path(path).read_text(), match_special=False).encode(
        pa.array(["a<|endoftext|>b"])
    )
    assert ids.to_pylist() == [reference.encode("a<|endoftext|>b").ids]


def test_rejects_unsupported_pre_tokenizer(path):
    spec = json.loads(Path(path).read_text())
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}}))


def test_byte_level_encoding_round_trips(spark):
    path = bpe.resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000),
        generate_text(1, 3000).replace(" ", ""),
    ]
    docs_df = make_documents_with_ids(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")]
    )
    rows = collect_sorted_by_id(
        bpe.decode(
            bpe.encode(with_clashing_columns(docs_df, "ids", "decoded"), path), path
        )
    )
    assert [row["decoded"] for row in rows] == [
        text or "" for text in (*texts, "twice", "twice")
    ]
    assert (
        rows[len(texts) - 1]["ids"] == Tokenizer.from_file(path).encode(texts[-1]).ids
    )
    assert_input_columns_preserved(rows)


def test_decode_skips_invalid_token_ids(spark, path, library):
    id_lists = [None, [], [64, None, -5, 10**6, 65], [127]]
    rows = collect_sorted_by_id(
        bpe.decode(
            make_df(spark, "doc_id long, ids array<int>", list(enumerate(id_lists))),
            path,
        )
    )
    assert [row["decoded"] for row in rows] == [
        "",
        "",
        library.decode([64, 65]),
        library.decode([127]),
    ]
