"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another its metadata. In every round, each scores all unlabelled
documents, and a sample of its high-confidence predictions become pseudo-labels for the other. Both are
calibrated on held-out true labels, so a weak view is rarely confident and cannot degrade the strong one.
A final logistic layer combines the two calibrated views.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.batches import apply_kernel, unique_column_name, sanitize_text
from helioframe.llm.logistic import LinearModel, fit_calibration, fit_logistic
from helioframe.llm.quality_views import (
    CONTENT_FEATURES,
    METADATA_SLOTS,
    extract_content_features,
    hash_metadata_features,
)
from helioframe.llm.staging import stage, stratified_sample

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_VIEW_DIMENSIONS = {"content": CONTENT_FEATURES, "metadata": METADATA_SLOTS}
# Content features are small fractions and metadata features are one-hot, so they need different L2 penalties.
_PENALTIES = {"content": 1e-3, "metadata": 1.0}
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingSettings:
    """Settings for `fit_quality_model`.

    The classifiers are fitted on at most `max_per_label` labelled rows per class. Each round lets every view
    contribute `growth` more pseudo-labels per class, drawn from predictions with probability at least `confidence`.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    max_per_label: int = 5_000
    exchanges: int = 3
    growth: int = 250
    confidence: float = 0.98


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, the model combining them, and the number of pseudo-labels each trained on."""

    metadata: tuple[str, ...]
    views: dict[str, LinearModel]
    combination: LinearModel
    pseudo_labels: dict[str, int]


def _with_views(
    docs: DataFrame, metadata_cols: Sequence[str], views_col: str
) -> DataFrame:
    """Add a struct column named `views_col` with each document's content and metadata features."""
    features_df = apply_kernel(
        docs,
        sanitize_text(),
        lambda texts: [extract_content_features(texts)],
        f"{views_col} array<float>",
    )
    return features_df.withColumn(
        views_col,
        F.struct(
            F.col(views_col).alias("content"),
            hash_metadata_features(metadata_cols).alias("metadata"),
        ),
    )


def _build_feature_matrix(examples: pa.Table, view: str) -> np.ndarray:
    feature_lists = examples[view].combine_chunks()
    if view == "content":
        return feature_lists.flatten().to_numpy().reshape(-1, CONTENT_FEATURES)
    matrix = np.zeros((len(examples), METADATA_SLOTS), np.float32)
    np.add.at(
        matrix,
        (
            feature_lists.value_parent_indices().to_numpy(),
            feature_lists.flatten().to_numpy(),
        ),
        1,
    )
    return matrix


def _log_odds(features: Column, view: str, model: LinearModel) -> Column:
    weights = F.lit(model.weights)
    if view == "content":
        terms = F.zip_with(features, weights, lambda value, weight: value * weight)
    else:
        terms = F.transform(features, lambda slot: weights[slot])
    return F.aggregate(terms, F.lit(model.bias), lambda acc, term: acc + term)


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, prior_shift: float
) -> tuple[LinearModel, np.ndarray]:
    """Fit a view's calibrated classifier and return it with calibrated out-of-fold log-odds for the labelled rows."""
    features = np.concatenate(
        (
            _build_feature_matrix(labelled, view),
            _build_feature_matrix(pseudo_labelled, view),
        )
    )
    labels = np.concatenate((labelled["label"], pseudo_labelled["label"])).astype(float)
    folds = np.append(
        np.arange(len(labelled)) % _CALIBRATION_FOLDS, np.full(len(pseudo_labelled), -1)
    )
    oof_margins = np.zeros((len(labelled), 1))
    for fold in range(_CALIBRATION_FOLDS):
        fold_model = fit_logistic(
            features[folds != fold], labels[folds != fold], _PENALTIES[view]
        )
        oof_margins[fold::_CALIBRATION_FOLDS, 0] = fold_model.margins(
            features[folds == fold]
        )
    base_model = fit_logistic(features, labels, _PENALTIES[view])
    calibrator = fit_calibration(oof_margins, labels[: len(labelled)])
    slope = float(calibrator.weights[0])
    return LinearModel(
        slope * base_model.weights,
        slope * base_model.bias + calibrator.bias + prior_shift,
    ), calibrator.margins(oof_margins)


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    view_models: dict[str, LinearModel],
    min_confidence: float,
    limit: int,
) -> pa.Table:
    """Sample up to `limit` high-confidence examples per class and view. `pupil` names the view to train on each."""
    predictions = (
        F.struct(
            F.lit(_OTHER_VIEW[view]).alias("pupil"),
            _log_odds(F.col(view), view, model).alias("log_odds"),
        )
        for view, model in view_models.items()
    )
    scored_df = unlabelled_df.drop("label").select("*", F.inline(F.array(*predictions)))
    confident_df = scored_df.filter(_probability(F.abs("log_odds")) >= min_confidence)
    examples_df = confident_df.withColumn("label", (F.col("log_odds") > 0).cast("int"))
    return (
        stratified_sample(examples_df, ["pupil", "label"], limit)
        .toArrow()
        .sort_by("doc_id")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train on all documents, some of which have a `quality` of 0 or 1 in `labels`.

    Null and unmatched labels are ignored, and the highest label is used when an id has several. If either class
    has fewer examples than there are calibration folds, training is skipped and the model predicts 0.5 for every
    text. Null text is treated as empty. Duplicate rows count as separate examples and may fall into different
    calibration folds, so deduplicate first if they make up a large share of the labelled rows.
    """
    require_columns(docs, ("doc_id", "text", *settings.metadata), "documents")
    require_columns(labels, ("doc_id", "quality"), "labels")
    valid_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("label"))
    )
    views_col = unique_column_name(docs, "views")
    examples_df = _with_views(docs, settings.metadata, views_col).select(
        "doc_id", f"{views_col}.*"
    )
    examples_df = stage(
        examples_df.join(valid_labels_df.hint("merge"), "doc_id", "left"),
        "quality-views",
    ).rows
    labelled = stratified_sample(
        examples_df.filter("label IS NOT NULL"), ["label"], settings.max_per_label
    ).toArrow()
    labelled = labelled.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    true_labels = labelled["label"].to_numpy()
    if np.bincount(true_labels, minlength=2).min() < _CALIBRATION_FOLDS:
        zero_models = {
            view: LinearModel(np.zeros(num_features), 0.0)
            for view, num_features in _VIEW_DIMENSIONS.items()
        }
        return QualityModel(
            settings.metadata,
            zero_models,
            LinearModel(np.zeros(2), 0.0),
            dict.fromkeys(_VIEW_DIMENSIONS, 0),
        )

    # The two classes were sampled at different rates; this correction restores the corpus class prior.
    prior_shift = float(
        np.log(labelled["weight"][-1].as_py() / labelled["weight"][0].as_py())
    )
    pseudo_labelled = dict.fromkeys(_VIEW_DIMENSIONS, labelled.slice(0, 0))
    for iteration in range(settings.exchanges + 1):
        fits = {
            view: _fit_view(view, labelled, rows, prior_shift)
            for view, rows in pseudo_labelled.items()
        }
        view_models = {view: model for view, (model, _) in fits.items()}
        if iteration < settings.exchanges:
            limit = settings.growth * (iteration + 1)
            selected = _select_pseudo_labels(
                examples_df.filter("label IS NULL"),
                view_models,
                settings.confidence,
                limit,
            )
            pseudo_labelled = {
                view: selected.filter(pc.field("pupil") == view) for view in view_models
            }

    stacking_model = fit_calibration(
        np.column_stack(
            [oof_margins + prior_shift for _, oof_margins in fits.values()]
        ),
        true_labels,
    )
    combination = LinearModel(stacking_model.weights, stacking_model.bias + prior_shift)
    return QualityModel(
        settings.metadata,
        view_models,
        combination,
        {view: len(rows) for view, rows in pseudo_labelled.items()},
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `content_score`, `metadata_score` and the combined `score`, as probabilities of good quality.

    `kept` is true when `score` is at least `threshold`. Null or blank text gets a `score` of 0, and null metadata
    is treated as a regular value. Existing output columns are overwritten, duplicate rows are preserved, and
    empty input returns an empty DataFrame.
    """
    require_columns(docs, ("text", *model.metadata), "documents")
    views_col = unique_column_name(docs, "views")
    log_odds = [
        _log_odds(F.col(views_col)[view], view, view_model).alias(view)
        for view, view_model in model.views.items()
    ]
    scored_df = _with_views(docs, model.metadata, views_col).withColumn(
        views_col, F.struct(*log_odds)
    )
    view_weights = zip(model.views, model.combination.weights.tolist(), strict=True)
    combined_log_odds = sum(
        (F.col(views_col)[view] * weight for view, weight in view_weights),
        F.lit(model.combination.bias),
    )
    scores = {
        f"{view}_score": _probability(F.col(views_col)[view]) for view in model.views
    }
    scores["score"] = F.when(
        sanitize_text().rlike(r"\S"), _probability(combined_log_odds)
    ).otherwise(0.0)
    return (
        scored_df.withColumns(scores)
        .withColumn("kept", F.col("score") >= threshold)
        .drop(views_col)
    )
