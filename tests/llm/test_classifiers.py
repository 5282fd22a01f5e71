"""Tests for the language, quality and toxicity classifiers. All languages, spam and insults are synthetic."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from helioframe.llm import language, quality, quality_views, toxicity
from helioframe.llm.logistic import fit_calibration, fit_logistic, sigmoid
from helioframe.llm.tables import DOCUMENTS, LABELS
from tests.building import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("ka", "rü", "zt"),
    "cc": ("жа", "до", "mi"),
}


def make_edge_case_rows(spark, *output_columns):
    """Build a DataFrame with edge-case texts, a very long text, duplicate null-ID rows and clashing column names."""
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 400_000)]),
        (None, "kalo"),
        (None, "kalo"),
    ]
    return with_clashing_columns(make_documents_with_ids(spark, rows), *output_columns)


def assert_edge_cases_scored(rows):
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3 and rows[-1] == rows[-2]
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert_input_columns_preserved(rows)


def ngrams(text):
    padded = [f" {word} " for word in text.lower().split()]
    return [
        word[i : i + n]
        for word in padded
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    ]


def test_language_posteriors_match_naive_bayes_on_unhashed_ngrams(spark):
    corpus = [
        (generate_text(seed, 4, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(["aa", "aa", "aa", "bb", "bb", "cc"])
    ]
    rows = [(0, text, lang, None, None) for text, lang in [*corpus, ("kakaka", None)]]
    model = language.fit_language_model(
        make_df(spark, DOCUMENTS.schema, rows), buckets=1 << 20, smoothing=1.0
    )
    queries = ["ka", "MI", "KARÜ", "Жа mi", "unseen"]
    for query, actual in zip(
        queries,
        collect_sorted_by_id(
            language.identify_languages(make_documents(spark, queries), model)
        ),
        strict=True,
    ):
        joint = {}
        for lang in SYLLABLES:
            texts = [text for text, text_lang in corpus if text_lang == lang]
            counts = Counter(ngrams(" ".join(texts)))
            joint[lang] = len(texts) * np.prod(
                [(counts[g] + 1) / (counts.total() + (1 << 20)) for g in ngrams(query)]
            )
        best_lang = max(joint, key=joint.get)
        assert (actual["lang_pred"], actual["score"]) == (
            best_lang,
            pytest.approx(joint[best_lang] / sum(joint.values()), 1e-4),
        )

    scored = collect_sorted_by_id(
        language.identify_languages(
            make_edge_case_rows(spark, "lang_pred", "score"), model
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in scored[:3]] == [("und", 0)] * 3
    assert {row["lang_pred"] for row in scored[3:]} <= set(SYLLABLES)
    assert_edge_cases_scored(scored)


def test_language_detection_handles_ties_and_missing_evidence(spark):
    same_text_df = make_df(
        spark,
        DOCUMENTS.schema,
        [(0, "same", "zz", None, None), (1, "same", "yy", None, None)],
    )
    docs = make_documents(spark, ["same", "12 € \U0001f600"])
    result_df = language.identify_languages(
        docs, language.fit_language_model(same_text_df)
    )
    assert values(result_df, "lang_pred", "score") == [("und", 0), ("yy", 0.5)]
    assert values(
        language.identify_languages(docs, language.fit_language_model(docs)),
        "lang_pred",
    ) == ["und", "und"]


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    def make_uppercase_spam(seed):
        return generate_text(seed, 60).upper()

    def make_numeric_spam(seed):
        return generate_text(seed, 60, ("12", "34", "56", "78", "90", "21", "43", "65"))

    pages = [(generate_text(n, 60), "library", 1) for n in range(150)] + [
        (make_uppercase_spam(n), "farm", 0) for n in range(150)
    ]
    pages += [(generate_text(n, 60), "library", None) for n in range(150, 400)]
    pages += [(make_numeric_spam(n), "farm", None) for n in range(200)]
    docs = make_df(
        spark,
        DOCUMENTS.schema,
        [(n, text, "aa", source, None) for n, (text, source, _) in enumerate(pages)],
    )
    labels_df = make_df(
        spark,
        LABELS.schema,
        [(n, label, None) for n, (_, _, label) in enumerate(pages)],
    )
    unseen_docs = make_documents(
        spark, [make_numeric_spam(999), generate_text(999, 60)]
    )

    baseline_model = quality.fit_quality_model(
        docs, labels_df, quality.CoTrainingSettings(exchanges=0, max_per_label=100)
    )
    assert [
        row["content_score"] > 0.5
        for row in collect_sorted_by_id(
            quality.score_quality(unseen_docs, baseline_model)
        )
    ] == [True, True]
    co_trained_model = quality.fit_quality_model(
        docs,
        labels_df,
        quality.CoTrainingSettings(exchanges=2, growth=50, confidence=0.95),
    )
    assert [
        row["content_score"] > 0.5
        for row in collect_sorted_by_id(
            quality.score_quality(unseen_docs, co_trained_model)
        )
    ] == [False, True]
    assert co_trained_model.pseudo_labels["content"] == 200

    scored = collect_sorted_by_id(
        quality.score_quality(
            make_edge_case_rows(spark, "score", "kept", "content_score"),
            co_trained_model,
        )
    )
    assert [(row["score"], row["kept"]) for row in scored[:3]] == [(0, False)] * 3
    assert_edge_cases_scored(scored)


def test_co_training_matches_single_node_reference(spark):
    true_labels = np.arange(240) % 2
    labelled_ids = np.r_[0:90:2, 1:90:2]
    pages = [
        (
            (generate_text(n, 30), "library")
            if is_good
            else (generate_text(n, 30).upper(), "farm")
        )
        for n, is_good in enumerate(true_labels)
    ]
    docs = make_df(
        spark,
        DOCUMENTS.schema,
        [(n, text, "aa", source, None) for n, (text, source) in enumerate(pages)],
    )
    slots = values(
        docs.withColumn(
            "slots", quality_views.hash_metadata_features(["source", "lang"])
        ),
        "doc_id",
        "slots",
    )
    views = (
        np.array(
            quality_views.extract_content_features(
                pa.array([text for text, _ in pages])
            ).to_pylist()
        ),
        np.array(
            [
                np.bincount(doc_slots, minlength=quality_views.METADATA_SLOTS)
                for _, doc_slots in slots
            ],
            float,
        ),
    )

    def compute_calibrated_log_odds(features, penalty, teacher_log_odds):
        """Return calibrated log-odds for all rows and out-of-fold log-odds for the labelled rows."""
        pseudo_labelled_ids = np.flatnonzero(
            (np.abs(teacher_log_odds) >= np.log(0.9 / 0.1)) & (np.arange(240) >= 90)
        )

        def fit_predict(train_ids):
            labels = np.append(
                true_labels[train_ids], teacher_log_odds[pseudo_labelled_ids] > 0
            )
            return fit_logistic(
                features[np.append(train_ids, pseudo_labelled_ids)], labels, penalty
            ).margins(features)[:, None]

        fold_margins = [
            fit_predict(np.delete(labelled_ids, slice(fold, None, 3)))
            for fold in range(3)
        ]
        held_out = np.array(
            [fold_margins[i % 3][doc_id] for i, doc_id in enumerate(labelled_ids)]
        )
        return map(
            fit_calibration(held_out, true_labels[labelled_ids]).margins,
            (fit_predict(labelled_ids), held_out),
        )

    log_odds = np.zeros((2, 240))
    for _ in range(3):
        log_odds, held_out = zip(
            *map(compute_calibrated_log_odds, views, (1e-3, 1.0), log_odds[::-1])
        )
    expected = sigmoid(
        fit_calibration(np.transpose(held_out), true_labels[labelled_ids]).margins(
            np.transpose(log_odds)
        )
    )
    labels_df = make_df(
        spark, LABELS.schema, [(n, true_labels[n], None) for n in labelled_ids]
    )
    model = quality.fit_quality_model(
        docs, labels_df, quality.CoTrainingSettings(exchanges=2, confidence=0.9)
    )
    assert model.pseudo_labels == {"content": 150, "metadata": 150}
    np.testing.assert_allclose(
        [
            row["score"]
            for row in collect_sorted_by_id(quality.score_quality(docs, model))
        ],
        expected,
        1e-4,
    )


def test_keeps_all_texts_when_a_quality_class_is_missing(spark):
    docs = with_clashing_columns(
        make_documents_with_ids(spark, [(0, "some"), (0, "some"), (None, "text")]),
        "label",
        "weight",
    )
    model = quality.fit_quality_model(
        docs,
        make_df(spark, LABELS.schema, [(0, 1, None), (0, 0, None), (None, 0, None)]),
    )
    assert (
        values(quality.score_quality(docs, model), "score", "kept") == [(0.5, True)] * 3
    )


def test_counterfactuals_replace_whole_words_only():
    counterfactuals = toxicity.generate_counterfactuals(
        "Elves, not shelves, like elves.", [("elves", "orcs", "ents")]
    )
    assert counterfactuals == [
        "orcs, not shelves, like orcs.",
        "ents, not shelves, like ents.",
    ]


def test_counterfactual_pairing_removes_false_positives_from_biased_labels(spark):
    rng = random.Random(0)
    insults = [f"{first}{second}urk" for first in "bdfg" for second in "lrwz"]
    texts = [
        f"{generate_text(n, 20)}. Those elves are {rng.choice(insults)}."
        for n in range(150)
    ]
    texts += [
        f"{generate_text(n, 20)}. You are {rng.choice(insults)}."
        for n in range(150, 170)
    ]
    texts += [
        f"{generate_text(n, 20)}. Those {rng.choice(['orcs', 'ents'])} are like you."
        for n in range(170, 600)
    ]
    docs = with_clashing_columns(
        make_documents(spark, texts), "label", "weight", "cues"
    )
    labels_df = make_df(
        spark,
        LABELS.schema,
        [(n, None, int(n < 170)) for n in range(len(texts))] + [(0, None, 0)],
    )
    eval_texts = [
        "Two elves live here.",
        "Two orcs live here.",
        "Those orcs are blurk.",
        f"{generate_text(1, 100_000)} GRURK!",
    ]

    def predict_scores(model):
        return [
            row["score"]
            for row in collect_sorted_by_id(
                toxicity.score_toxicity(make_documents(spark, eval_texts), model)
            )
        ]

    settings = toxicity.ToxicityTrainingSettings(
        identity_terms=(("elves", "orcs", "ents"),), max_per_label=300
    )
    assert (
        predict_scores(
            toxicity.fit_toxicity_model(docs, labels_df, replace(settings, pairing=0))
        )[0]
        > 0.5
    )
    paired_model = toxicity.fit_toxicity_model(docs, labels_df, settings)
    elves_score, orcs_score, insult_score, long_text_score = predict_scores(
        paired_model
    )
    assert (
        elves_score < 0.05
        and elves_score == pytest.approx(orcs_score, abs=0.01)
        and min(insult_score, long_text_score) > 0.7
    )

    scored = collect_sorted_by_id(
        toxicity.score_toxicity(make_edge_case_rows(spark, "score"), paired_model)
    )
    assert (
        scored[0]["score"] == scored[1]["score"] == min(row["score"] for row in scored)
    )
    assert_edge_cases_scored(scored)


def test_toxicity_model_learns_large_insult_vocabulary(spark):
    insults = [
        generate_text(seed, 4, "bcdfghjvwxyz").replace(" ", "") + "urk" * 2
        for seed in range(600)
    ]
    texts = [f"{generate_text(n, 6)} {insults[n % 600]}" for n in range(9000)] + [
        generate_text(n, 7) for n in range(9000, 18_000)
    ]
    labels_df = make_df(
        spark, LABELS.schema, [(n, None, int(n < 9000)) for n in range(len(texts))]
    )
    model = toxicity.fit_toxicity_model(make_documents(spark, texts), labels_df)
    eval_docs = make_documents(
        spark, [f"{generate_text(-1, 6)} {insult}" for insult in insults]
    )
    assert (
        len(model.cues) > 2048
        and min(values(toxicity.score_toxicity(eval_docs, model), "score")) > 0.3
    )


def reference_toxicity_features(text):
    words = re.findall("[a-z]+", text.lower())
    return {
        *words,
        *(
            f"{word[:n]}*"
            for word in words
            for n in toxicity.STEM_LENGTHS
            if n < len(word)
        ),
    }


def test_long_text_toxicity_is_max_passage_score(spark):
    weights = {"faint": 1.5, "vag*": 1.5, "slight": 1.5, "blurk": 6.0}
    model = toxicity.ToxicityModel(
        tuple(weights), np.array(list(weights.values())), -4.0
    )
    filler = generate_text(0, 600)
    clean_text = f" {filler} ".join(["faint", "vague", "slight"] * 70)
    texts = [
        clean_text,
        f"{clean_text} blurk {clean_text}",
        f"{filler} faint vaguely slight {filler}",
    ]

    def compute_max_passage_score(words):
        passages = (
            reference_toxicity_features(" ".join(words[start : start + 512]))
            for start in range(0, len(words), 256)
        )
        return 1 / (
            1
            + np.exp(
                4
                - max(
                    sum(weights.get(feature, 0) for feature in features)
                    for features in passages
                )
            )
        )

    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            toxicity.score_toxicity(make_documents(spark, texts), model)
        )
    ]
    assert scores == pytest.approx(
        [compute_max_passage_score(text.split()) for text in texts]
    )
    assert [score >= 0.3 for score in scores] == [False, True, True]


def test_toxicity_fit_minimizes_loss_over_all_counterfactual_pairs(spark):
    texts = [f"{generate_text(n, 3)} elves {('blurk', '')[n % 2]}" for n in range(60)]
    texts += [
        f"{generate_text(n, 3)} {('orcs', 'ents', 'elves')[n % 9 // 4]}"
        for n in range(60, 150)
    ]
    labels = np.arange(150) < 60
    terms = (("elves", "orcs", "ents"),)
    labels_df = make_df(
        spark, LABELS.schema, [(n, None, int(label)) for n, label in enumerate(labels)]
    )
    settings = toxicity.ToxicityTrainingSettings(pairing=0.002, identity_terms=terms)
    model = toxicity.fit_toxicity_model(
        make_documents(spark, texts), labels_df, settings
    )

    def vectorize(text):
        return np.isin(model.cues, list(reference_toxicity_features(text))).astype(
            float
        )

    features = np.array(list(map(vectorize, texts)))
    pairs = [
        (text, counterfactual)
        for text in texts
        for counterfactual in toxicity.generate_counterfactuals(text, terms)
    ]
    pair_diffs = np.array(
        [vectorize(text) - vectorize(counterfactual) for text, counterfactual in pairs]
    )
    errors = 1 / (1 + np.exp(-features @ model.weights - model.bias)) - labels
    pairing_gradient = settings.pairing * pair_diffs.T @ pair_diffs @ model.weights
    # Stem weights are regularized towards 0, so their gradients can be computed without the initial word weights.
    is_stem = np.char.endswith(model.cues, "*")
    assert pairing_gradient[model.cues.index("elv*")] > 0.1 and abs(errors.sum()) < 0.01
    np.testing.assert_allclose(
        (features.T @ errors + pairing_gradient + 0.1 + 0.1 * model.weights)[is_stem],
        0,
        atol=0.01,
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, None, 0), (1, None, 0)]], ids=["no labels", "only clean ones"]
)
def test_toxicity_is_near_zero_without_toxic_examples(spark, labels):
    docs = make_documents(spark, ["some words", None])
    model = toxicity.fit_toxicity_model(docs, make_df(spark, LABELS.schema, labels))
    assert max(values(toxicity.score_toxicity(docs, model), "score")) < 0.01
