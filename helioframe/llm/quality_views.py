"""Feature extraction for the quality classifiers' two views of a document: content and metadata."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from helioframe.llm.batches import flatten_bytes, sanitize_text
from helioframe.llm.ragged import distinct_pairs, mark_run_starts
from helioframe.llm.words import NON_WHITESPACE, TokenizedTexts, split_words

METADATA_SLOTS = 512
WORD_BUCKETS = 64

_PROSE_PUNCTUATION = ".,'"
_SYMBOLS = list(
    string.punctuation.translate(dict.fromkeys(map(ord, _PROSE_PUNCTUATION))).encode()
)
_BYTE_CLASSES = (
    list(string.ascii_uppercase.encode()),
    list(string.digits.encode()),
    list(_PROSE_PUNCTUATION.encode()),
    _SYMBOLS,
    [*range(0x09), *range(0x0E, 0x20), 0x7F],
)
_REPETITION_NGRAM_SIZES = (2, 3, 8)
CONTENT_FEATURES = (
    len(_BYTE_CLASSES) + 1 + len(_REPETITION_NGRAM_SIZES) + 2 + WORD_BUCKETS
)

# Smooth the ratios as if each text had this much extra plain prose, so very short texts don't get extreme values.
_PRIOR_BYTES = 20
_PRIOR_WORDS = 5


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    """Return the smoothed ratio of each byte class and of the most frequent symbol, per text."""
    data, offsets = flatten_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = [
        byte_counts[:, byte_class].sum(axis=1) for byte_class in _BYTE_CLASSES
    ]
    return (
        np.column_stack((*class_counts, byte_counts[:, _SYMBOLS].max(axis=1)))
        / (np.diff(offsets) + _PRIOR_BYTES)[:, None]
    )


def _compute_repetition_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Count duplicate n-grams of each size, consecutive duplicate words and repeats of the top word, per text."""
    num_texts, features = len(words.counts), []
    for ngram_size in _REPETITION_NGRAM_SIZES:
        text_ids, hashes = words.shingles(ngram_size)
        deduped_text_ids, _ = distinct_pairs(text_ids, hashes.astype(np.uint32))
        features.append(
            np.bincount(text_ids, minlength=num_texts)
            - np.bincount(deduped_text_ids, minlength=num_texts)
        )
    word_keys = words.owners << 32 | words.ids
    features.append(
        np.bincount(words.owners[~mark_run_starts(word_keys)], minlength=num_texts)
    )
    unique_keys, key_counts = np.unique(word_keys, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, key_counts - 1)
    return [*features, max_repeats]


def extract_content_features(texts: pa.Array) -> pa.Array:
    """Return `CONTENT_FEATURES` ratios per text: character classes, repetition and hashed word frequencies."""
    words = split_words(texts, NON_WHITESPACE)
    flat_indices = words.owners * WORD_BUCKETS + (words.hashes % WORD_BUCKETS).astype(
        np.int64
    )
    frequencies = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    word_ratios = (
        np.column_stack((*_compute_repetition_features(words), frequencies))
        / (words.counts + _PRIOR_WORDS)[:, None]
    )
    features = np.column_stack((_compute_character_ratios(texts), word_ratios)).astype(
        np.float32
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * CONTENT_FEATURES, features.ravel()
    )


def hash_metadata_features(columns: Sequence[str]) -> Column:
    """Hash the metadata `columns` and the text's size and line statistics to one-hot indices. Words are not used."""
    num_bytes = F.octet_length(sanitize_text())
    num_lines = num_bytes - F.octet_length(F.replace(sanitize_text(), F.lit("\n"))) + 1
    layout_bins = [
        F.floor(2 * F.log2(metric + 1))
        for metric in (num_bytes, num_lines, num_bytes / num_lines)
    ]
    values = [*(F.col(name).cast("string") for name in columns), *layout_bins]
    hashes = (F.xxhash64(F.lit(index), value) for index, value in enumerate(values))
    return F.array(
        *(F.pmod(value, F.lit(METADATA_SLOTS)).cast("int") for value in hashes)
    )
