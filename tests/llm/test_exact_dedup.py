from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helioframe.llm import exact_dedup, staging
from helioframe.llm.exact_dedup import mark_duplicates
from tests.building import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_clashing_columns,
)


def brute_force_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


@pytest.mark.parametrize("first_digit_bytes", [3, 128])
def test_distinguishes_texts_that_diverge_or_end_at_any_radix_level(
    spark, first_digit_bytes
):
    prefix_lengths = [
        first_digit_bytes * multiple + offset
        for multiple in (1, 9, 73)
        for offset in (-1, 0, 1)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "x" * length + suffix
            for length in prefix_lengths
            for suffix in ("", " ", "é", "è", "y", "y")
        ),
    ]
    marked_df = mark_duplicates(
        make_documents(spark, texts), first_digit_bytes=first_digit_bytes
    )
    assert values(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force_dedup(texts)


def test_compares_long_texts_in_full_alongside_large_duplicate_group(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        long_text + "a",
        long_text + "b",
        long_text.replace(" ", "\n") + " a",
        *["the same again"] * 3000,
    ]
    assert values(
        mark_duplicates(make_documents(spark, texts)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == brute_force_dedup(texts)


def test_skewed_duplicate_group_is_split_across_tasks_at_every_level(
    mostly_copies, monkeypatch
):
    max_rows_per_task = []

    def spy_stage(df, name):
        staged = staging.stage(df, name)
        if name == "radix-level":
            max_rows_per_task.append(
                max(values(staged.rows.groupBy(F.input_file_name()).count(), "count"))
            )
        return staged

    monkeypatch.setattr(exact_dedup, "stage", spy_stage)
    assert mark_duplicates(mostly_copies).filter("kept").count() == 4001
    assert len(max_rows_per_task) == 2 and max(max_rows_per_task) < 36_000 / 3


def test_keeps_one_duplicate_row_and_orders_null_ids_last(spark):
    marked_df = mark_duplicates(
        make_documents_with_ids(
            spark, [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c")]
        )
    )
    assert values(marked_df, "text", "doc_id", "keep_id", "group_size", "kept") == [
        ("a", 1, 1, 3, False),
        ("a", 1, 1, 3, True),
        ("a", None, 1, 3, False),
        ("b", 1, 1, 1, True),
        ("c", None, None, 1, True),
    ]


def test_preserves_input_columns_and_accepts_custom_normalizer(spark):
    docs = with_clashing_columns(
        make_documents(spark, ["a b", "ab", "ab"]), "KEPT", "keep_id", "group_size"
    )
    rows = collect_sorted_by_id(mark_duplicates(docs, normalize=lambda text: text))
    assert [(row["text"], row["kept"]) for row in rows] == [
        ("a b", True),
        ("ab", True),
        ("ab", False),
    ]
    assert_input_columns_preserved(rows)
