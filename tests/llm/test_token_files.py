import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from helioframe.llm.bpe import resolve_tokenizer_path
from helioframe.llm.token_files import (
    TokenFormat,
    count_documents,
    count_tokens,
    encode_to_token_files,
    write_token_files,
)
from tests.building import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_with_ids,
    with_clashing_columns,
)

LAYOUT = TokenFormat(separator=0x0100)


def brute_force_document_index(tokens, separator):
    index, start = [], 0
    for pos, token in enumerate(tokens):
        if token == separator:
            index.append((len(index), start, pos - start, True))
            start = pos + 1
    return index + [(len(index), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("layout", "block_tokens"),
    [(LAYOUT, 1), (LAYOUT, 7), (TokenFormat(0x0100, 4), 1000)],
)
def test_count_tokens_merges_documents_across_block_boundaries(
    spark, tmp_path, layout, block_tokens
):
    sep = layout.separator
    files = {
        "mixed": np.random.default_rng(0).choice([0, 1, 2, sep], 300).tolist(),
        "long": [5] * 200 + [sep],
        "only_separators": [sep] * 14,
        "no separator": [1, 1, 1],
        "empty": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, layout.dtype).tobytes() + b"\x01" * (name == "long")
        )
    counts_df = count_tokens(spark, str(tmp_path), layout, block_tokens)
    actual = [
        (file.rsplit("/", 1)[1].replace("%20", " "), *rest)
        for file, *rest in values(counts_df, *counts_df.columns)
    ]
    assert actual == [
        (name, *doc)
        for name in sorted(files)
        for doc in brute_force_document_index(files[name], sep)
    ]


def test_token_files_are_flat_arrays_and_counts_round_trip(spark, tmp_path):
    sequences = [[10, 13, 0xFFFF], None, [], [7] * 100_000, [0], [0]]
    encoded_df = make_df(
        spark, "ids array<int>, packed string", [(ids, "mine") for ids in sequences]
    ).coalesce(1)
    write_token_files(encoded_df, str(tmp_path / "tokens"), LAYOUT)
    (file,) = tmp_path.glob("tokens/part-*")
    assert np.fromfile(file, "<u2").tolist() == [
        token for ids in sequences for token in (*(ids or []), LAYOUT.separator)
    ]
    counts_df = count_tokens(spark, str(tmp_path / "tokens"), LAYOUT, 4096)
    assert values(counts_df, "doc_no", "n_tokens") == [
        (doc_no, len(ids or [])) for doc_no, ids in enumerate(sequences)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|>b"]),
            *[(99, "again")] * 2,
            (None, "x"),
        ],
    ],
)
def test_encoded_files_preserve_doc_ids_when_input_splits_change(spark, tmp_path, rows):
    session = spark.newSession()
    layout = TokenFormat(50256)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    encode_to_token_files(
        with_clashing_columns(make_documents_with_ids(session, rows)),
        tokenizer_path,
        f"{tmp_path}/tokens",
        layout,
    )
    counts_df = count_documents(session, f"{tmp_path}/tokens", layout)
    session.conf.set("spark.sql.files.maxPartitionBytes", "50")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    assert values(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    ]


def test_count_tokens_reads_from_hadoop_filesystem(spark, tmp_path):
    tokens = [1, LAYOUT.separator, 2, 3, 4, LAYOUT.separator, 5]
    (tmp_path / "tokens").write_bytes(np.array(tokens, LAYOUT.dtype).tobytes())
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.mounted.link./corpus", tmp_path.as_uri())
    counts_df = count_tokens(session, "viewfs://mounted/corpus/tokens", LAYOUT, 2).drop(
        "file"
    )
    assert values(counts_df, *counts_df.columns) == brute_force_document_index(
        tokens, LAYOUT.separator
    )


@pytest.mark.parametrize("ids", [[LAYOUT.separator], [70_000], [None]])
def test_write_rejects_invalid_token_ids(spark, tmp_path, ids):
    with pytest.raises(PySparkException, match="cannot be stored"):
        write_token_files(
            make_df(spark, "ids array<int>", [(ids,)]), str(tmp_path / "tokens"), LAYOUT
        )


def test_empty_directory_has_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), LAYOUT).collect() == []
