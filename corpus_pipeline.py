"""Pipeline from raw documents to token ids: quality filtering, exact and near deduplication, decontamination, encoding.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input directory that also contains the labels and
benchmark tables. All stages except the last return `DOCUMENT_COLUMNS`. Every stage processes texts without
truncation, drops extra columns, and returns an empty DataFrame for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm import bpe, decontamination, exact_dedup, jaccard, quality
from helioframe.llm.jobs import DEFAULT_VOCABULARY
from helioframe.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from helioframe.sources.folder import Folder
from helioframe.sources.storage import job_folder, stored_bytes

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including those with null or blank text.

    Duplicate rows get the same score, so they are either all kept or all dropped.
    """
    model = quality.fit_quality_model(docs, LABELS.read(spark, sf_dir))
    return quality.score_quality(docs, model).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows whose texts are identical or differ only in whitespace. Null text is treated as empty.

    Keeps one row per group: the longest text, with ties broken by smallest id.
    """
    return (
        exact_dedup.mark_duplicates(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Rows with no words or a null id are always kept.
    """
    return jaccard.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and update `n_chars` for changed texts. Drops only fully contaminated documents."""
    docs_with_length = docs.select(
        *DOCUMENT_COLUMNS, F.length("text").alias("length_before")
    )
    cleaned = decontamination.remove_contamination(
        docs_with_length, BENCHMARK.read(spark, sf_dir)
    )
    n_chars = F.when(
        F.length("text") != F.col("length_before"), F.length("text")
    ).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token `ids`, token count and decoded text. Null text yields no ids."""
    encoded = bpe.encode(
        docs, bpe.resolve_tokenizer_path(DEFAULT_VOCABULARY), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages, checkpointing each to a table in `out_dir` that the next stage reads.

    Each table is written to a temporary path and renamed on completion. Rerunning with the same `out_dir` resumes
    after the last completed stage, or raises `ValueError` if the directory was built from different input.
    """
    folder = Folder(spark, job_folder(spark, "corpus_pipeline", out_dir))
    docs = DOCUMENTS.read(spark, sf_dir)
    sizes = [
        stored_bytes(table.read(spark, sf_dir))
        for table in (DOCUMENTS, LABELS, BENCHMARK)
    ]
    fingerprint = f"{sf_dir} {sizes}".encode()
    if not folder.names("_source"):
        folder.publish("_source", fingerprint)
    elif folder.read("_source") != fingerprint:
        raise ValueError(f"{folder.path} was made from other tables; use a new folder")
    for name, apply_stage in STAGES:
        if not folder.names(name):
            temp_name = f"_draft-{uuid.uuid4().hex}"
            apply_stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{temp_name}")
            folder.finish(temp_name, name)
        docs = spark.read.parquet(f"{folder.path}/{name}")
    return docs
