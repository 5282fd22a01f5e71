from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

_TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")


@pytest.fixture(scope="session")
def corpus_dir(sample_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sample corpus with edge-case rows appended to each table, including one very long document."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 30_000)]
    vectors = [
        None,
        *(
            [value] + [-0.3] * 63
            for value in (None, float("nan"), float("-inf"), 0.0, 0.0, -1e-9)
        ),
    ]
    pages = [*["é" * 500] * 3, *["x" * 999] * 2]
    extra_rows = {
        "documents": [{"doc_id": -1 - i, "text": text} for i, text in enumerate(texts)],
        "labels": [
            {"doc_id": -1},
            {"doc_id": -2, "quality": 0, "toxic": 0},
            {"doc_id": -99, "quality": 1, "toxic": 1},
        ],
        "benchmark": [
            {"item_id": 100, "text": "two, words"},
            {"item_id": 101},
            {"item_id": 102, "text": "?"},
        ],
        "embeddings": [
            {"vec_id": -1 - i, "embedding": vector} for i, vector in enumerate(vectors)
        ],
        "pages": [
            {"page_id": -1 - i, "url": text, "html": text}
            for i, text in enumerate([*texts, *pages])
        ],
    }
    for name in _TABLES:
        sample_table = pq.read_table(sample_root / "sf0.01" / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows[name], sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, extra_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def mostly_copies(uncoalesced: SparkSession) -> DataFrame:
    """Return 40,000 documents, 90% of them duplicates, in a session with skew thresholds scaled down to match."""
    uncoalesced.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    uncoalesced.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    uncoalesced.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    uncoalesced.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    text_expr = "if(id % 10 = 0, string(id), 'the same again') AS text"
    return uncoalesced.range(40_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS doc_id", text_expr
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(
    sample_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in _TABLES:
        schema = pq.read_schema(sample_root / "sf0.01" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
