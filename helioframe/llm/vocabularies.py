"""A common interface to byte-level and SentencePiece tokenizers: encode texts to token ids, and decode ids to bytes.

Encoding is delegated to the tokenizer libraries, which are called only for words missing from the worker's cache.
Encoding word by word matches encoding the full text because no token spans a visible character and a following space.
"""

import json
import os
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from helioframe.llm.batches import to_binary_array, flatten_bytes, get_offsets
from helioframe.llm.bpe import CHAR_TO_BYTE
from helioframe.llm.memo import MemoizedFunction

_SPACE_MARK = "\u2581"
_PROBE_TEXT = " It's 12 caf\u00e9s, \n\n  so\tgo! \r\n On  and on. "


def _words(prefixed_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each interior space whose preceding character is guaranteed not to be whitespace.

    Return the words and each text's offsets into them.
    """
    data, text_offsets = flatten_bytes(prefixed_texts)
    spaces = np.flatnonzero(data[3:] == 0x20) + 3
    lag1, lag2, lag3 = (data[spaces - lag] for lag in (1, 2, 3))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces] = (
        (lag1 > 0x20) & (lag1 < 0x7F)
        | (lag2 >= 0xC3) & (lag2 <= 0xDF)
        | (lag3 >= 0xE4) & (lag3 <= 0xEF)
    )
    is_split[text_offsets[1:] - 1] = False
    is_split[text_offsets] = True
    word_offsets = np.flatnonzero(is_split)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


class Vocabulary:
    """A tokenizer wrapper. `tokens` holds the bytes of each token id, and `encode_all` encodes space-prefixed texts."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        encode_all: Callable[[list[str]], Iterable[list[int]]],
    ) -> None:
        def encode_words(words: pa.Array) -> pa.Array:
            texts = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
            ids = pa.array(encode_all(texts), pa.list_(pa.int32()))
            return to_binary_array(ids.values.to_numpy(), get_offsets(ids))

        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.is_space_marked = np.array([token.startswith(b" ") for token in tokens])
        self._word_ids = MemoizedFunction(encode_words)
        has_multiword_tokens = any(
            " " in token.decode(errors="ignore").lstrip() for token in tokens
        )
        if has_multiword_tokens or self.encode(
            pa.array([_PROBE_TEXT])
        ).to_pylist() != list(encode_all([_PROBE_TEXT])):
            raise ValueError(
                "tokenizers whose tokens run on into the next word are not supported"
            )

    @classmethod
    def load(cls, content: bytes) -> "Vocabulary":
        """Load a byte-level `tokenizers` JSON file or a SentencePiece model. Special tokens are never matched."""
        return (
            cls._byte_level(content.decode())
            if content.startswith(b"{")
            else cls._sentence_piece(content)
        )

    @classmethod
    def _byte_level(cls, tokenizer_json: str) -> "Vocabulary":
        if "ByteLevel" not in json.dumps(json.loads(tokenizer_json)["pre_tokenizer"]):
            raise ValueError("only byte-level JSON vocabularies are supported")
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def to_bytes(token: str) -> bytes:
            is_byte_level = all(character in CHAR_TO_BYTE for character in token)
            return (
                bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
            )

        tokens = [
            to_bytes(tokenizer.id_to_token(id_) or "")
            for id_ in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        return cls(
            tokens,
            lambda texts: (
                encoded.ids
                for encoded in tokenizer.encode_batch_fast(texts, False, False)
            ),
        )

    @classmethod
    def _sentence_piece(cls, model: bytes) -> "Vocabulary":
        tokenizer = SentencePieceProcessor(model_proto=model)

        def to_bytes(id_: int) -> bytes:
            piece = tokenizer.id_to_piece(id_)
            return (
                bytes.fromhex(piece[3:-1])
                if tokenizer.is_byte(id_)
                else piece.replace(_SPACE_MARK, " ").encode()
            )

        tokens = list(map(to_bytes, range(tokenizer.get_piece_size())))
        dummy_prefix_len = int(tokens[tokenizer.encode("a")[0]].startswith(b" "))
        return cls(
            tokens,
            lambda texts: tokenizer.encode(
                [text[dummy_prefix_len:] for text in texts], num_threads=1
            ),
        )

    def encode(self, prefixed_texts: pa.Array) -> pa.ListArray:
        """Encode full texts to token ids. Each text must start with a space."""
        words, text_offsets = _words(prefixed_texts)
        ids, word_offsets = flatten_bytes(pc.take(*self._word_ids(words)))
        return pa.ListArray.from_arrays(
            word_offsets[text_offsets] // 4, ids.view(np.int32)
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        data, token_offsets = flatten_bytes(self.tokens.take(ids.values))
        return to_binary_array(data, token_offsets[ids.offsets.to_numpy()])
