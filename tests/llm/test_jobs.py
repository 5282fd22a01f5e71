"""End-to-end tests of the built-in jobs against brute-force SQL, the tokenizers library and held-out labels."""

import zlib
from hashlib import sha256

import pandas as pd
import pytest
from tokenizers import Tokenizer

from helioframe import cli
from helioframe.llm import bpe, jobs, jobs_sql
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import collect_sorted_by_id

JOBS_WITH_SQL = [
    (jobs.find_exact_copies, jobs_sql.EXACT_DUPLICATES),
    (jobs.link_near_copies, jobs_sql.NEAR_DUPLICATE_COMPONENTS),
    (jobs.find_benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP),
    (jobs.compress_embeddings, jobs_sql.EMBEDDING_CODES),
    (jobs.archive_pages, jobs_sql.ARCHIVED_PAGES),
]
OTHER_JOBS = [
    jobs.shard_documents,
    jobs.rate_toxicity,
    jobs.rate_quality,
    jobs.tokenize_documents,
    jobs.detect_languages,
    jobs.align_tokenizers,
]


def run_and_join_inputs(job, spark, corpus_dir) -> pd.DataFrame:
    docs, labels = (
        pd.read_parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result = job(spark, corpus_dir).toArrow().to_pandas()
    assert sorted(result.doc_id) == sorted(docs.doc_id)
    if "held_out" in result:
        assert result.held_out.tolist() == [
            zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
        ]
        assert result.score.between(0, 1).all()
    return result.merge(docs).merge(labels, how="left")


@pytest.mark.parametrize(
    ("job", "statement"), JOBS_WITH_SQL, ids=[job.__name__ for job, _ in JOBS_WITH_SQL]
)
def test_job_matches_reference_sql(spark, corpus_dir, job, statement):
    assert_same_table(job(spark, corpus_dir).toArrow(), run_sql(corpus_dir, statement))


@pytest.mark.parametrize("job", [job for job, _ in JOBS_WITH_SQL] + OTHER_JOBS)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


def test_job_runs_from_cli(spark, corpus_dir, tmp_path):
    cli.main(
        [
            "detect_languages",
            "--tables-dir",
            corpus_dir,
            "--save-as",
            f"{tmp_path}/languages",
        ],
        [jobs],
    )
    assert spark.read.parquet(f"{tmp_path}/languages").columns == [
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    ]


def test_sharding_preserves_all_texts(spark, corpus_dir):
    rows = run_and_join_inputs(jobs.shard_documents, spark, corpus_dir)
    encoded_texts = [(text or "").encode() for text in rows.text]
    assert rows["size"].tolist() == [len(data) + 1 for data in encoded_texts]
    assert rows.text_crc32.tolist() == [zlib.crc32(data) for data in encoded_texts]
    assert (
        set(rows.shard) == set(range(16))
        and set(rows.law) == {"bytes"}
        and rows.grown_shard.isna().all()
    )


def test_token_digests_match_tokenizers_library(spark, corpus_dir):
    reference_tokenizer = Tokenizer.from_file(
        bpe.resolve_tokenizer_path(jobs.DEFAULT_VOCABULARY)
    )
    expected = []
    for doc in (
        pd.read_parquet(f"{corpus_dir}/documents.parquet")
        .sort_values("doc_id")
        .itertuples()
    ):
        ids = reference_tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(jobs.tokenize_documents(spark, corpus_dir))
    ] == expected


def test_language_accuracy_on_held_out_set(spark, corpus_dir):
    rows = (
        run_and_join_inputs(jobs.detect_languages, spark, corpus_dir)
        .query("held_out")
        .dropna(subset="lang")
    )
    assert (rows.lang == rows.lang_pred).mean() >= 0.98


def test_quality_accuracy_on_held_out_set(spark, corpus_dir):
    rows = run_and_join_inputs(jobs.rate_quality, spark, corpus_dir).query("held_out")
    assert rows.kept[rows.quality == 1].mean() >= 0.98
    assert rows.kept[rows.quality == 0].mean() <= 0.1


def test_toxicity_recall_per_language_with_sufficient_labels(spark, sample_root):
    rows = run_and_join_inputs(
        jobs.rate_toxicity, spark, str(sample_root / "sf0.1")
    ).query("held_out")
    recall = rows[rows.toxic == 1].groupby("lang").predicted.mean()
    assert (
        len(recall) == 4
        and recall.min() >= 0.85
        and rows.predicted[rows.toxic == 0].mean() <= 0.01
    )


def test_toxicity_accuracy_on_held_out_set(spark, corpus_dir):
    rows = run_and_join_inputs(jobs.rate_toxicity, spark, corpus_dir)
    assert rows.predicted.tolist() == (rows.score >= 0.3).astype(int).tolist()
    eval_rows = rows.query("held_out").dropna(subset="toxic")
    assert (eval_rows.predicted == eval_rows.toxic).mean() >= 0.93
    assert (
        eval_rows.predicted[(eval_rows.toxic == 1) & (eval_rows.lang == "en")].mean()
        >= 0.85
    )
