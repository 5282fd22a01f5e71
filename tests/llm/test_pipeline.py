import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from helioframe.llm import bpe, decontamination
from helioframe.llm.jobs import DEFAULT_VOCABULARY
from helioframe.llm.tables import BENCHMARK
from tests.llm import test_exact_dedup, test_jaccard
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_with_ids,
    generate_text,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    result_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    paths = [
        f"{corpus_dir}/documents.parquet",
        *(f"{tmp_path}/{name}" for name, _ in corpus_pipeline.STAGES),
    ]
    tables = [
        pd.read_parquet(path).sort_values("doc_id", ignore_index=True) for path in paths
    ]
    raw, filtered, exact_deduped, near_deduped, decontaminated, encoded = tables
    assert all(
        table.dtypes.equals(filtered.dtypes) and list(table) == list(raw)
        for table in tables[1:-1]
    )
    assert (
        len(raw)
        > len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
        >= len(decontaminated)
        == len(encoded)
        == result_df.count()
    )

    labels = (
        pd.read_parquet(f"{corpus_dir}/labels.parquet")
        .merge(raw)
        .dropna(subset="quality")
    )
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.98
    keep_mask = [
        is_kept
        for *_, is_kept in test_exact_dedup.brute_force_dedup(filtered.text.tolist())
    ]
    assert exact_deduped.equals(filtered[keep_mask].reset_index(drop=True))
    representative_mask = [
        index == component_id
        for index, _, component_id in test_jaccard.brute_force_clusters(
            exact_deduped.text.tolist(), 5, 0.8
        )
    ]
    assert near_deduped.equals(
        exact_deduped[representative_mask].reset_index(drop=True)
    )

    def find_contaminated_ids(path):
        contamination_df = decontamination.find_contamination(
            spark.read.parquet(path), BENCHMARK.read(spark, corpus_dir)
        )
        return {
            row.doc_id
            for row in contamination_df.filter("n_hit > 0").select("doc_id").collect()
        }

    changed_ids = set(near_deduped.doc_id) - set(
        near_deduped.merge(decontaminated).doc_id
    )
    assert (
        changed_ids
        == find_contaminated_ids(paths[3])
        != set()
        == find_contaminated_ids(paths[4])
    )
    changed_docs = decontaminated[decontaminated.doc_id.isin(changed_ids)]
    assert (changed_docs.n_chars == changed_docs.text.str.len()).all()
    reference_tokenizer = Tokenizer.from_file(
        bpe.resolve_tokenizer_path(DEFAULT_VOCABULARY)
    )
    assert [ids.tolist() for ids in encoded.ids] == [
        reference_tokenizer.encode(text).ids for text in decontaminated.text
    ]


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.drop_low_quality, [-5, -2, -2, None]),
        (corpus_pipeline.drop_exact_copies, [-5, -4, -2, None]),
        (corpus_pipeline.drop_near_copies, [-5, -4, -3, -2, -2, None]),
        (corpus_pipeline.remove_benchmark_passages, [-5, -4, -3, -2, -2, None]),
        (corpus_pipeline.encode_documents, [-5, -4, -3, -2, -2, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, stage, staying):
    rows = [
        (-5, generate_text(0, 100_000)),
        (-4, None),
        (-3, ""),
        (-2, "again"),
        (-2, "again"),
        (None, "nameless"),
    ]
    docs = with_clashing_columns(
        make_documents_with_ids(spark, rows),
        "kept",
        "score",
        "ids",
        "length_before",
        "component_id",
    )
    assert [
        row["doc_id"] for row in collect_sorted_by_id(stage(spark, docs, corpus_dir))
    ] == staying


def test_failed_run_resumes_in_same_directory(
    spark, corpus_dir, empty_corpus_dir, tmp_path, monkeypatch
):
    def halve_rows(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs.limit(input_counts[-1] // 2).filter(
            "raise_error('stopped by the test') IS NULL" if should_fail else "true"
        )

    input_counts, should_fail = [], False
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", halve_rows)])
    corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    should_fail = True
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    should_fail = False
    assert (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count()
        == input_counts[0] // 4
    )
    assert input_counts[1:] == [input_counts[0] // 2] * 2
    with pytest.raises(ValueError, match="use a new folder"):
        corpus_pipeline.run(spark, empty_corpus_dir, str(tmp_path))


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
