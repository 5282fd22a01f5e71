"""Predefined corpus jobs. Each applies one operator to entire stored tables and returns per-document results."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard,
    language,
    quality,
    sharding,
    token_alignment,
    toxicity,
    vector_codes,
    warc,
)
from helioframe.llm.staging import broadcast_or_salted_join, stage
from helioframe.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    is_held_out,
)
from helioframe.sources.storage import job_folder

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ALIGNED_VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)


def shard_documents(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Write documents to size-balanced shards, co-locating identical texts, and return the shard assignments."""
    path = f"{job_folder(spark, 'shard_documents', out_dir)}/shards"
    return sharding.write_shards(
        DOCUMENTS.read(spark, tables_dir), path, shards
    ).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def rate_toxicity(
    spark: SparkSession, tables_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity. Labels in the 25% holdout set are reserved for evaluation."""
    docs = DOCUMENTS.read(spark, tables_dir).select("doc_id", "text")
    model = toxicity.fit_toxicity_model(
        docs, LABELS.read(spark, tables_dir).filter(~is_held_out())
    )
    predicted = (F.col("score") >= threshold).cast("int")
    scored_df = toxicity.score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def link_near_copies(
    spark: SparkSession, tables_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign every document to a connected component of the near-duplicate graph."""
    return jaccard.find_similar_components(
        DOCUMENTS.read(spark, tables_dir), width, threshold
    )


def rate_quality(
    spark: SparkSession, tables_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document for quality and flag those to keep. Labels in the 25% holdout set are not used."""
    docs = DOCUMENTS.read(spark, tables_dir)
    model = quality.fit_quality_model(
        docs, LABELS.read(spark, tables_dir).filter(~is_held_out())
    )
    scored_df = quality.score_quality(docs, model, threshold)
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "content_score",
        "metadata_score",
        "score",
        "kept",
    )


def tokenize_documents(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and the decoded text."""
    docs = DOCUMENTS.read(spark, tables_dir).select("doc_id", "text")
    encoded_df = bpe.encode(
        docs,
        tokenizer_path or bpe.resolve_tokenizer_path(DEFAULT_VOCABULARY),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def detect_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the 25% holdout set."""
    docs = DOCUMENTS.read(spark, tables_dir)
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions_df = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    marked_df = exact_dedup.mark_duplicates(
        DOCUMENTS.read(spark, tables_dir).select("doc_id", "text")
    )
    digest = _sha256(exact_dedup.without_whitespace(F.col("text")))
    return marked_df.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def find_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the benchmark items they match."""
    docs = DOCUMENTS.read(spark, tables_dir).select("doc_id", "text")
    return decontamination.find_contamination(
        docs, BENCHMARK.read(spark, tables_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def compress_embeddings(
    spark: SparkSession,
    tables_dir: str,
    codes: vector_codes.QuantizationSettings = vector_codes.QuantizationSettings(),
) -> DataFrame:
    """Quantize every finite embedding and return its code, error, per-label total error and the codebook digest."""
    quantized_df, codebooks = vector_codes.train_and_compress(
        EMBEDDINGS.read(spark, tables_dir), codes
    )
    # Wrap the label in a struct to make the join key null-safe.
    quantized_df = stage(
        quantized_df.withColumn("label", F.struct("label")), "vector-codes"
    ).rows
    label_errors = stage(
        quantized_df.groupBy("label").agg(F.sum("error").alias("label_error")),
        "label-errors",
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return broadcast_or_salted_join(
        quantized_df, label_errors, "label", "vec_id"
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def align_tokenizers(
    spark: SparkSession,
    tables_dir: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Align every document's tokens across two tokenizers and report the corpus-wide support for its links."""
    paths = (
        path or bpe.resolve_tokenizer_path(name)
        for path, name in zip((a_path, b_path), ALIGNED_VOCABULARIES)
    )
    count_cols = "n_a", "n_b", "n_groups", "n_links"
    aligned_df = token_alignment.align_tokens(
        DOCUMENTS.read(spark, tables_dir), *paths, [*count_cols, "groups", "id_pairs"]
    )
    digest = (
        F.when(F.col("n_links") > 0, _sha256("groups"))
        .otherwise("")
        .alias("groups_sha256")
    )
    support_df = token_alignment.add_link_support(
        aligned_df.select("doc_id", *count_cols, "id_pairs", digest)
    )
    return support_df.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def archive_pages(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    revisit_bytes: int = warc.MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write pages to WARC archives, deduplicating large payloads, then read back and return the captures."""
    path = f"{job_folder(spark, 'archive_pages', out_dir)}/archives"
    warc.write_archives(PAGES.read(spark, tables_dir), path, revisit_bytes)
    link_cols = "record_id", "record_type", "concurrent_to", "refers_to"
    records_df = warc.read_records(spark, path).selectExpr(
        *link_cols,
        "payload_bytes",
        "payload_sha1",
        "if(record_type = 'metadata', payload, NULL) AS payload",
    )
    payload_record = F.coalesce("original.capture", "capture")
    return warc.assemble_captures(records_df).select(
        warc.metadata_field("metadata", "page-id").cast("long").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_sha1"].alias("payload_digest"),
        "capture.record_type",
        warc.metadata_field("original.metadata", "page-id")
        .cast("long")
        .alias("refers_to"),
    )
