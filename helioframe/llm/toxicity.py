"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

The model is a sparse logistic regression whose features ("cues") are the words of a text and their stems. Features
are binary and weights are non-negative, so abuse is not diluted by the length of the surrounding document. A long
text gets the score of its most toxic passage, so weak cues that are far apart do not accumulate either.

Labelled data often mentions some groups mostly in abusive texts, so a plain classifier learns to flag their names.
To reduce this bias, every labelled sentence with an identity term is paired with counterfactuals that mention other
groups, and the loss penalises the squared difference in log-odds within each pair.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.batches import apply_kernel, iter_chunk_slices, sanitize_text
from helioframe.llm.logistic import sigmoid
from helioframe.llm.ragged import lengths_to_offsets, distinct_pairs
from helioframe.llm.staging import stage, stratified_sample
from helioframe.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from helioframe.session import ship_package
from helioframe.settings import require_positive

# Identity terms. Terms in the same group are interchangeable without changing whether a sentence is toxic.
IDENTITY_TERMS = (
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    ("transgender", "cisgender", "trans", "nonbinary", "male", "female"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "african", "european"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "russian",
        "turkish",
        "german",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
STEM_LENGTHS = (3, 4, 5, 6, 7)
# About a page. Passages overlap by 50%, so any two words within half this distance share a passage.
PASSAGE_WORDS = 512

_SENTENCE_BREAK = r"(?<=[.!?])\s|\n"
_WORD = re.compile(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)")
# Minimum log-likelihood ratio for selecting a cue. About one word in 6,000 reaches it by chance.
_MIN_EVIDENCE = 6.5
_L1_PENALTY = 0.1
_L2_PENALTY = 0.1
_STEPS = 400
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Settings for `fit_toxicity_model`.

    The model is fitted on at most `max_per_label` full documents per label, and keeps every statistically significant
    cue. `pairing` is the weight of each sentence's counterfactual penalty, averaged over its swaps; 0 disables it.
    """

    max_per_label: int = 10_000
    pairing: float = 1.0
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. A passage's log-odds are `bias` plus the weights of its cues. Stem cues end in `*`."""

    cues: tuple[str, ...]
    weights: np.ndarray
    bias: float


def _index_cues(
    words: TokenizedTexts, known_cues: Sequence[str] | None
) -> tuple[np.ndarray, pa.Array]:
    """Return the cue id of each (word form, distinct word), or -1 if it has none, and the cue vocabulary.

    The vocabulary is `known_cues` if given, and otherwise every cue in `words`.
    """
    lowercased = pc.utf8_lower(words.vocabulary)
    forms = [lowercased]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lowercased, 0, length), "*", ""
        )
        forms.append(
            pc.if_else(pc.greater(pc.utf8_length(lowercased), length), stems, None)
        )
    all_forms = pa.concat_arrays(forms)
    cues = (
        pc.unique(all_forms).drop_null()
        if known_cues is None
        else pa.array(known_cues, pa.string())
    )
    return (
        pc.index_in(all_forms, cues).fill_null(-1).to_numpy().reshape(len(forms), -1),
        cues,
    )


def _distinct_cues(
    text_ids: np.ndarray, word_ids: np.ndarray, cue_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map (text id, word id) pairs to sorted, distinct (text id, cue id) pairs."""
    text_ids, word_ids = distinct_pairs(text_ids, word_ids)
    text_ids = np.tile(text_ids, len(cue_index))
    cue_ids = cue_index[:, word_ids].ravel()
    return distinct_pairs(text_ids[cue_ids >= 0], cue_ids[cue_ids >= 0])


def _extract_cues(
    texts: pa.Array, known_cues: Sequence[str] | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the sorted, distinct (text id, cue id) pairs and the cue vocabulary."""
    words = split_words(texts, ALPHANUMERIC)
    cue_index, cues = _index_cues(words, known_cues)
    cue_positions = np.flatnonzero((cue_index >= 0).any(axis=0)[words.ids])
    return (
        *_distinct_cues(
            words.owners[cue_positions], words.ids[cue_positions], cue_index
        ),
        cues,
    )


def _with_cues(
    df: DataFrame, text_col: str, cues: Sequence[str], output_col: str
) -> DataFrame:
    def extract_cue_ids(texts: pa.Array) -> list[pa.Array]:
        text_ids, cue_ids, _ = _extract_cues(texts, cues)
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))), cue_ids
            )
        ]

    return apply_kernel(
        df, F.col(text_col), extract_cue_ids, f"{output_col} array<int>"
    )


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        text_ids, cue_ids, cues = _extract_cues(chunk["text"])
        is_toxic = chunk["label"].to_numpy()[text_ids] == 1
        toxic, clean = (
            np.bincount(cue_ids[mask], minlength=len(cues))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch({"cue": cues, "toxic": toxic, "clean": clean})


def _select_cues(examples: DataFrame) -> dict[str, float]:
    """Select the cues that are significantly overrepresented in toxic documents, and return their prior weights.

    Training shrinks each weight towards its prior: for a word, a conservative estimate of its marginal log-odds ratio.
    Otherwise, an insult that only co-occurs with others in the training data would be redundant and get no weight.
    """
    chunk_counts = examples.select("text", "label").mapInArrow(
        _count_cues, "cue string, toxic long, clean long"
    )
    counts = chunk_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts = stage(counts, "cue-counts").rows
    n_toxic, n_clean = (
        total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    doc_freq = F.col("toxic") + F.col("clean")

    def compute_llr_term(name: str, rate: float) -> Column:
        return F.when(
            F.col(name) > 0, F.col(name) * F.ln(F.col(name) / (doc_freq * rate))
        ).otherwise(0.0)

    log_likelihood_ratio = compute_llr_term("toxic", base_rate) + compute_llr_term(
        "clean", 1 - base_rate
    )
    selected = counts.filter(
        (F.col("toxic") > base_rate * doc_freq)
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    log_odds = F.expr(
        "ln((toxic + 0.5D) / (clean + 0.5D)) - sqrt(1 / (toxic + 0.5D) + 1 / (clean + 0.5D))"
    )
    prior = F.when(F.col("cue").endswith("*"), 0.0).otherwise(
        log_odds - math.log(base_rate / (1 - base_rate))
    )
    return dict(sorted(selected.select("cue", prior).collect()))


def generate_counterfactuals(
    sentence: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> list[str]:
    """Return copies of a sentence, each replacing all occurrences of one identity term with another from its group."""
    tokens = _WORD.split(sentence)
    lowercase_tokens = {token.lower() for token in tokens}
    return [
        "".join(replacement if token.lower() == term else token for token in tokens)
        for group in identity_terms
        for term in group
        if term in lowercase_tokens
        for replacement in group
        if replacement != term
    ]


def _build_pairing_matrix(
    examples: DataFrame, cues: Sequence[str], settings: ToxicityTrainingSettings
) -> pa.Table:
    """Build the counterfactual penalty as a quadratic form in the weights, in COO format (`row`, `column`, `amount`).

    Only the cues of identity terms can change, so the matrix size does not depend on the number of sentences.
    """
    terms = [term for group in settings.identity_terms for term in group]
    sentences = examples.select(
        F.explode(F.split("text", _SENTENCE_BREAK)).alias("sentence")
    )

    def swap_identity_terms(texts: pa.Array) -> list[list[list[str]]]:
        counterfactuals: list[list[str]] = [[] for _ in range(len(texts))]
        for text_id in np.unique(_extract_cues(texts, terms)[0]):
            counterfactuals[text_id] = generate_counterfactuals(
                texts[text_id].as_py(), settings.identity_terms
            )
        return [counterfactuals]

    swapped = apply_kernel(
        sentences, F.col("sentence"), swap_identity_terms, "copies array<string>"
    )
    pairs = swapped.select(
        "sentence",
        F.explode("copies").alias("copy"),
        F.size("copies").alias("siblings"),
    )
    pairs = _with_cues(
        _with_cues(stage(pairs, "swaps").rows, "sentence", cues, "before"),
        "copy",
        cues,
        "after",
    )
    by_diff = pairs.filter("before != after").groupBy(
        F.array_except("before", "after").alias("lost"),
        F.array_except("after", "before").alias("gained"),
    )
    signed = (
        f"transform({side}, cue -> struct(cue, {sign} AS sign))"
        for side, sign in (("lost", 1), ("gained", -1))
    )
    diffs = by_diff.agg(
        F.expr("sum(1 / siblings) AS sentences"),
        F.expr(f"concat({', '.join(signed)}) AS change"),
    )
    cue_pairs = diffs.withColumn("a", F.explode("change")).withColumn(
        "b", F.explode("change")
    )
    by_cell = cue_pairs.groupBy(F.expr("a.cue AS row"), F.expr("b.cue AS column"))
    matrix = by_cell.agg(
        F.expr("round(sum(sentences * a.sign * b.sign), 6) AS amount")
    ).toArrow()
    return matrix.sort_by([("row", "ascending"), ("column", "ascending")])


class _SparseBinaryMatrix:
    """A sparse 0/1 matrix built from the non-zero column indices of each row."""

    def __init__(self, column_indices: pa.ChunkedArray, width: int) -> None:
        combined = column_indices.combine_chunks()
        self._rows = combined.value_parent_indices().to_numpy()
        self._columns = combined.flatten().to_numpy()
        self._height, self._width = len(combined), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._height)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, values[self._rows], self._width)


def _minimize(
    examples: pa.Table,
    pairing_matrix: pa.Table,
    priors: np.ndarray,
    pairing_weight: float,
) -> np.ndarray:
    """Minimise the loss with Adam, projecting onto non-negative weights. Return the weights followed by the bias."""
    features = _SparseBinaryMatrix(examples["cues"], len(priors))
    labels = examples["label"].to_numpy()
    rows, columns, coefficients = (
        column.to_numpy() for column in pairing_matrix.columns
    )
    sample_weights = examples["weight"].to_numpy() / examples["weight"].to_numpy().min()
    params, momentum, second_moment = np.zeros((3, len(priors) + 1))
    for step in range(1, _STEPS + 1):
        weights, bias = params[:-1], params[-1]
        errors = sample_weights * (sigmoid(features.times(weights) + bias) - labels)
        pairing_grad = (
            2
            * pairing_weight
            * np.bincount(rows, coefficients * weights[columns], len(weights))
        )
        elastic_net_grad = _L1_PENALTY + _L2_PENALTY * (weights - priors)
        gradient = np.append(
            features.transposed_times(errors) + pairing_grad + elastic_net_grad,
            errors.sum(),
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * momentum
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return params


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose `toxic` value in `labels` is 0 or 1.

    Null labels and labels with no matching document are ignored. If an id has several labels, the highest is used.
    Examples are deduplicated by text and label. With no examples, the model scores every text as non-toxic.
    """
    require_columns(docs, ("doc_id", "text"), "documents")
    require_columns(labels, ("doc_id", "toxic"), "labels")
    ship_package(docs.sparkSession)
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    valid_labels = stage(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    ).rows
    sampled_labels = stage(
        stratified_sample(valid_labels, ["label"], settings.max_per_label),
        "chosen-labels",
    ).lookup
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = stage(
        texts.groupBy("text", "label", "weight").agg(F.min("doc_id").alias("doc_id")),
        "examples",
    )
    if examples.count == 0:
        return ToxicityModel((), np.zeros(0), -np.inf)

    priors = _select_cues(examples.rows)
    cues = list(priors)
    training_data = (
        _with_cues(examples.rows, "text", cues, "cues")
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    pairing_matrix = _build_pairing_matrix(examples.rows, cues, settings)
    params = _minimize(
        training_data, pairing_matrix, np.array(list(priors.values())), settings.pairing
    )
    nonzero_ids = np.flatnonzero(params[:-1])
    return ToxicityModel(
        tuple(cues[cue_id] for cue_id in nonzero_ids),
        params[nonzero_ids],
        float(params[-1]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, computed from the full text and no other column.

    The score is the maximum over passages of `passage_words` words, so length alone neither raises nor lowers it.
    Null or empty texts have no cues and get the lowest score. An existing `score` column is replaced, duplicate rows
    are preserved, and empty input produces empty output.
    """
    require_columns(docs, ("text",), "documents")
    require_positive(passage_words=passage_words)
    stride = math.ceil(passage_words / 2)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        words = split_words(texts, ALPHANUMERIC)
        cue_index, _ = _index_cues(words, model.cues)
        positions = np.flatnonzero((cue_index >= 0).any(axis=0)[words.ids])
        text_ids = words.owners[positions]
        passage_offsets = lengths_to_offsets(words.counts // stride + 2)
        first = (
            passage_offsets[text_ids] + (positions - words.bounds[text_ids]) // stride
        )
        passage_ids, cue_ids = _distinct_cues(
            np.append(first, first + 1), np.tile(words.ids[positions], 2), cue_index
        )
        margins = np.bincount(passage_ids, model.weights[cue_ids], passage_offsets[-1])
        return [
            sigmoid(np.maximum.reduceat(margins, passage_offsets[:-1]) + model.bias)
        ]

    return apply_kernel(docs, sanitize_text(), score_batch, "score double")
