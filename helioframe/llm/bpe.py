"""Byte-pair encoding and decoding of a corpus, using the vocabulary from a `tokenizers` JSON file.

Text is split into words by the file's own normaliser and pre-tokeniser, so results match for every Unicode character.
Merges are applied by `merge_tree`. Each task runs both steps only on distinct text chunks missing from its cache,
then gathers the chunk ids into documents in Arrow. No shuffle is required.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helioframe.columns import require_columns
from helioframe.llm.batches import (
    apply_kernel,
    to_binary_array,
    flatten_bytes,
    get_offsets,
    sanitize_text,
)
from helioframe.llm.merge_tree import ABSENT, MergeRules
from helioframe.llm.ragged import lengths_to_offsets

CACHED_CHUNKS = 250_000

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
}
_PROBE_TEXT = "It's 12 caf\u00e9s,\n\n  so\tgo! \r\nOn."


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where a space or newline follows a visible one- or two-byte character. Words are never split.

    Returns the chunks and each text's offsets into the chunk array.
    """
    data, text_offsets = flatten_bytes(texts)
    spaces = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    last_byte = data[spaces - 1]
    lead_byte = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (last_byte > 0x20) & (last_byte < 0x7F) | (
        lead_byte >= 0xC3
    ) & (lead_byte <= 0xDF)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )


class BpeCodec:
    """Byte-level BPE encoder and decoder. If `match_special` is false, special tokens are encoded as ordinary text."""

    def __init__(self, definition: str, match_special: bool = True) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        decoder = (spec["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(re.search(r"\s", token["content"]) for token in added_tokens)
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        self._symbols = np.zeros((2, ord(max(CHAR_TO_BYTE)) + 1), np.int64)
        for character in CHAR_TO_BYTE:
            self._symbols[:, ord(character)] = (
                vocab[character],
                vocab[character + suffix],
            )

        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._matched = {
            token["content"]: token["id"]
            for token in added_tokens
            if match_special or not token["special"]
        }
        longest_first = sorted(self._matched, key=len, reverse=True)
        self._split_matched = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        chunks = _split_into_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if [
            word for chunk in chunks for word in self._words(chunk.decode())
        ] != self._words(_PROBE_TEXT):
            raise ValueError(
                "vocabularies whose words run on into white space are not supported"
            )

        by_id = {id_: token for token, id_ in vocab.items()} | {
            token["id"]: token["content"] for token in added_tokens
        }
        tokens = [by_id.get(id_) for id_ in range(max(by_id) + 2)]
        self._joins_bytes = decoder == "ByteLevel"
        self._tokens = pa.array(
            [token and self._token_bytes(token) for token in tokens], pa.binary()
        )
        self._cache: dict[bytes, bytes] = {}

    def _token_bytes(self, token: str) -> bytes:
        if self._joins_bytes and all(character in CHAR_TO_BYTE for character in token):
            return bytes(map(CHAR_TO_BYTE.get, token))
        return token.encode()

    def _words(self, chunk: str) -> list[str | int]:
        """Split a chunk into words to merge, interleaved with the ids of any matched added tokens."""
        words: list[str | int] = []
        for i, part in enumerate(self._split_matched(chunk)):
            if i % 2:
                words.append(self._matched[part])
            else:
                words += [word for word, _ in self._pre_tokenize(self._normalize(part))]
        return words

    def _encode_chunks(self, chunks: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each chunk as packed 32-bit integers."""
        words_by_chunk = [self._words(chunk.decode()) for chunk in chunks]
        words = list(
            {
                word
                for chunk_words in words_by_chunk
                for word in chunk_words
                if isinstance(word, str)
            }
        )
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        is_word_end = np.zeros(offsets[-1], np.int64)
        is_word_end[offsets[1:] - 1] = 1
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        merged = self._rules.apply(self._symbols[is_word_end, code_points], lengths)
        present = merged != ABSENT
        packed = to_binary_array(
            merged[present], lengths_to_offsets(present)[offsets]
        ).to_numpy(zero_copy_only=False)
        ids = dict(zip(words, packed, strict=True)) | {
            id_: np.int32(id_).tobytes() for id_ in self._matched.values()
        }
        return [b"".join(map(ids.get, chunk_words)) for chunk_words in words_by_chunk]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_offsets = _split_into_chunks(texts)
        encoded = chunks.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._cache.get, distinct))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_chunks([distinct[i] for i in cache_misses]),
            strict=True,
        ):
            packed[i] = self._cache[distinct[i]] = ids
        if len(self._cache) > CACHED_CHUNKS:
            self._cache = dict(zip(distinct, packed, strict=True))
        ids, chunk_offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(encoded.indices)
        )
        return pa.ListArray.from_arrays(
            chunk_offsets[text_offsets] // 4, ids.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = get_offsets(ids) - get_offsets(ids)[0]
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens),
            b"" if self._joins_bytes else b" ",
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


@lru_cache(maxsize=2)
def _get_codec(definition: str, match_special: bool) -> BpeCodec:
    return BpeCodec(definition, match_special)


def broadcast_codec(
    rows: DataFrame, path: str, match_special: bool = True
) -> Callable[[], BpeCodec]:
    """Validate and broadcast the tokenizer file. Each worker builds its codec once and needs no local copy."""
    definition = Path(path).read_text(encoding="utf-8")
    _get_codec(definition, match_special)
    broadcast_definition = rows.sparkSession.sparkContext.broadcast(definition)
    return lambda: _get_codec(broadcast_definition.value, match_special)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    match_special: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Add `ids`, the token ids of the full text, without extra tokens, truncation or padding.

    Null or empty text yields no ids. Among pairs of equal rank, the leftmost is merged first. `with_decoded` also
    adds the `decoded` column (see `decode`) in the same pass. Existing columns with those names are replaced,
    duplicate rows are preserved, and empty input yields empty output.
    """
    require_columns(docs, ("text",), "documents")
    get_codec = broadcast_codec(docs, tokenizer_path, match_special)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)] if with_decoded else [ids]

    return apply_kernel(
        docs,
        sanitize_text(),
        encode_batch,
        "ids array<int>" + ", decoded string" * with_decoded,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded`, the text decoded from `ids`, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, a null
    array decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    require_columns(encoded, ("ids",), "encoded documents")
    get_codec = broadcast_codec(encoded, tokenizer_path)
    return apply_kernel(
        encoded,
        F.coalesce("ids", F.array()),
        lambda ids: [get_codec().decode(ids)],
        "decoded string",
    )
