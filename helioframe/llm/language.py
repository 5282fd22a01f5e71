"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams are extracted from lowercased, space-padded words. A batch is therefore the product of two sparse
matrices, texts by distinct words and distinct words by n-grams, and each distinct word is hashed and scored once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.batches import (
    apply_kernel,
    flatten_bytes,
    iter_chunk_slices,
    sanitize_text,
)
from helioframe.llm.ragged import mix_hashes, lengths_to_segment_ids
from helioframe.llm.words import ALPHABETIC, split_words
from helioframe.session import ship_package

UNDETERMINED = "und"
LONGEST_NGRAM = 4
HASH_BUCKETS = 1 << 17
# Limit on languages times buckets. Bounds the per-task counts and the model that is collected and broadcast.
MAX_MODEL_CELLS = 1 << 25


@dataclass(frozen=True)
class LanguageModel:
    """Log priors by language, and log probabilities by language and n-gram bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _extract_ngrams(
    vocabulary: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every n-gram in each vocabulary word."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(vocabulary), "", " ")
    code_points = np.frombuffer(
        flatten_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_word_ids = lengths_to_segment_ids(pc.utf8_length(padded).to_numpy())
    rolling_hashes = np.zeros(len(code_points), np.uint64)
    word_ids = []
    bucket_ids = []
    for offset in range(LONGEST_NGRAM):
        last_chars = code_points[offset:]
        rolling_hashes = mix_hashes(rolling_hashes[: len(last_chars)] + last_chars)
        within_word = np.flatnonzero(
            char_word_ids[: len(last_chars)] == char_word_ids[offset:]
        )
        word_ids.append(char_word_ids[within_word])
        bucket_ids.append(rolling_hashes[within_word] % np.uint64(buckets))
    return np.concatenate(word_ids), np.concatenate(bucket_ids).astype(np.int64)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition by language and hash bucket."""
    totals: dict[str, np.ndarray] = {}
    for chunk in (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    ):
        words = split_words(chunk["text"], ALPHABETIC)
        word_ids, bucket_ids = _extract_ngrams(words.vocabulary, buckets)
        languages = chunk["lang"].dictionary_encode()
        word_language_ids = np.repeat(languages.indices.to_numpy(), words.counts)
        for language_id, language in enumerate(languages.dictionary.to_pylist()):
            word_counts = np.bincount(
                words.ids[word_language_ids == language_id],
                minlength=len(words.vocabulary),
            )
            totals[language] = totals.get(language, 0) + np.bincount(
                bucket_ids, word_counts[word_ids], buckets
            ).astype(np.int64)
    for language, counts in totals.items():
        used_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(used_buckets)),
                "bucket": used_buckets,
                "count": counts[used_buckets],
            }
        )


def fit_language_model(
    docs: DataFrame, buckets: int = HASH_BUCKETS, smoothing: float = 0.1
) -> LanguageModel:
    """Fit on the full text of every document with a non-null `lang`. If there are none, the model is empty."""
    require_columns(docs, ("text", "lang"), "documents")
    ship_package(docs.sparkSession)
    labelled_df = docs.filter("lang IS NOT NULL").select(
        sanitize_text("lang").alias("lang"), sanitize_text().alias("text")
    )
    max_languages = MAX_MODEL_CELLS // buckets
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"there are over {max_languages} languages; choose fewer buckets than {buckets}"
        )

    counts_df = labelled_df.mapInArrow(
        lambda batches: _count_ngrams(batches, buckets),
        "lang string, bucket long, count long",
    )
    language_id = (
        F.array_position(F.lit(list(doc_counts)).cast("array<string>"), F.col("lang"))
        - 1
    )
    cells = counts_df.groupBy(
        (language_id * buckets + F.col("bucket")).alias("cell")
    ).agg(F.sum("count").alias("count"))
    cells = cells.toArrow()
    counts = np.full((len(doc_counts), buckets), float(smoothing))
    counts.flat[cells["cell"].to_numpy()] += cells["count"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True)
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        tuple(doc_counts),
        np.log(priors / priors.sum()),
        np.log(counts, dtype=np.float32),
    )


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    if not model.languages:
        return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
    words = split_words(texts, ALPHABETIC)
    word_ids, bucket_ids = _extract_ngrams(
        words.vocabulary, model.log_probabilities.shape[1]
    )
    log_joint = np.empty((len(model.languages), len(texts)))
    for language_id, log_probabilities in enumerate(model.log_probabilities):
        word_log_probs = np.bincount(
            word_ids, log_probabilities[bucket_ids], len(words.vocabulary)
        )
        log_joint[language_id] = model.log_priors[language_id] + np.bincount(
            words.owners, word_log_probs[words.ids], len(texts)
        )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    predictions = pa.array(model.languages).take(log_joint.argmax(axis=0))
    return pc.if_else(
        has_letter, predictions, UNDETERMINED
    ), posterior * has_letter.to_numpy(zero_copy_only=False)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability, `score`, using the full text as the only input.

    Null texts and texts without letters get `und` and 0, as does every text if the model has no languages.
    Ties are broken alphabetically by language. Existing output columns are overwritten, duplicate rows are
    preserved, and empty input returns an empty DataFrame.
    """
    require_columns(docs, ("text",), "documents")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_kernel(
        docs,
        sanitize_text(),
        lambda texts: _predict(texts, broadcast_model.value),
        "lang_pred string, score double",
    )
