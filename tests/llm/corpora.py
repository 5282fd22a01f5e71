"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm.tables import DOCUMENTS
from tests.building import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "A",
    "two words",
    "Two\nWORDS ",
    "nul\x00byte and \x1f other \x7f controls",
    "no break spaces\u0085here   too",
    "Été été İstanbul ΟΔΟΣ straße ﬁn",
    "日本語の文 \U0001f600\U0001f680 ٣²",
    "12345 !!! ... it's we'LL",
)
# Intermediate column names used by the operators, plus one name that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "node",
    "digit",
    "rank",
    "member",
    "place",
    "group",
    "size",
    "result",
    "views",
    "earlier",
    "packed",
    "repeat",
    "row",
    "vector",
    "sums",
    "row_no",
    "pair",
    "lane",
    "page",
    "copy",
    "content",
    "original",
    "a.b",
)


def generate_text(
    seed: int,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, delete or insert up to `n_edits` words."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(30)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_documents_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame from (id, text) pairs, with null metadata."""
    return make_df(
        spark, DOCUMENTS.schema, [(*row, None, None, None) for row in rows]
    ).repartition(3)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_documents_with_ids(spark, list(enumerate(texts)))


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a column set to "mine" for each name in `INTERNAL_COLUMN_NAMES` and an operator's `output_columns`."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
        ),
    )


def assert_input_columns_preserved(rows: Sequence[dict]) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect all rows sorted by `doc_id`, with nulls last."""
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().sort_by("doc_id").to_pylist()
