"""Vectorized tokenization of text batches, without allocating a Python object per token."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from helioframe.llm.batches import to_binary_array, flatten_bytes
from helioframe.llm.ragged import mix_hashes, lengths_to_segment_ids, concat_ranges

_SEPARATOR_BYTE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


NON_WHITESPACE = _build_translation_table(string.whitespace.encode())
# The next two tables treat all non-ASCII characters as word characters.
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
ALPHABETIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded tokens of a batch of texts.

    `ids` are indices into `vocabulary`, and the tokens of text `i` are `ids[bounds[i]:bounds[i + 1]]`.
    `byte_spans` holds each token's start and end offsets within its own text.
    """

    ids: np.ndarray
    vocabulary: pa.StringArray
    bounds: np.ndarray
    byte_spans: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, stable across batches."""
        vocab_bytes = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of every shingle of `width` tokens.

        A non-empty text with fewer tokens produces a single shingle.
        """
        shingle_counts = np.where(
            self.counts > 0, np.maximum(self.counts - width + 1, 1), 0
        )
        rolling_hashes = mix_hashes(self.hashes)
        for offset in range(1, min(width, len(rolling_hashes))):
            short_text_starts = self.bounds[:-1][
                (self.counts > 0) & (self.counts <= offset)
            ]
            short_text_hashes = rolling_hashes[short_text_starts]
            rolling_hashes[:-offset] = mix_hashes(
                rolling_hashes[:-offset] + self.hashes[offset:]
            )
            rolling_hashes[short_text_starts] = short_text_hashes
        return (
            lengths_to_segment_ids(shingle_counts),
            rolling_hashes[concat_ranges(self.bounds[:-1], shingle_counts)],
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize non-null texts using one of this module's translation tables."""
    data, text_bounds = flatten_bytes(texts)
    normalized = np.frombuffer(
        np.insert(data, text_bounds, _SEPARATOR_BYTE)
        .tobytes()
        .translate(translation_table),
        np.uint8,
    )
    text_starts = text_bounds + np.arange(1, len(text_bounds) + 1)
    is_token_byte = normalized != _SEPARATOR_BYTE
    token_edges = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
    tokens_and_separators = to_binary_array(
        normalized, np.append(token_edges, len(normalized))
    )
    encoded = tokens_and_separators.take(
        np.arange(0, len(token_edges), 2)
    ).dictionary_encode()
    bounds = np.searchsorted(token_edges, text_starts) // 2
    spans = (
        token_edges.reshape(-1, 2)
        - np.repeat(text_starts[:-1], np.diff(bounds))[:, None]
    )
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary.view(pa.string()), bounds, spans
    )
