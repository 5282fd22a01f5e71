"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Both encode the full text. An anchor is a byte offset where a space-prefixed token starts in both encodings, as
verified from the lengths of the preceding tokens. Anchors split the two id sequences into windows of about one
word. A window's alignment depends only on its ids, so each worker caches it by those ids. No text is shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.batches import (
    apply_kernel,
    to_binary_array,
    flatten_bytes,
    get_offsets,
    iter_chunk_slices,
    unique_column_name,
    sanitize_text,
)
from helioframe.llm.memo import MemoizedFunction
from helioframe.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    mark_run_starts,
)
from helioframe.llm.staging import salted_join, stage
from helioframe.llm.vocabularies import Vocabulary
from helioframe.session import ship_package

OUTPUT_TYPES = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "link_a": "array<int>",
    "link_b": "array<int>",
    "groups": "string",
    "id_pairs": "binary",
}
# One entry of `id_pairs`: two token ids and the number of links between them in the document.
ID_PAIR_DTYPE = np.dtype([("b_id", "<i4"), ("a_id", "<i4"), ("n_links", "<i4")])
MAX_BROADCAST_PAIRS = 1 << 21

_KEYED_PAIR_DTYPE = np.dtype([("pair", "<i8"), ("n_links", "<i4")])
_PAIR_CHUNK_BYTES = 16 << 20
# Links are listed in text order. A link's step is a bitmask of the sides that advance to a new token.
_NEW_A, _NEW_B, _NEW_GROUP = 1, 2, 3


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values)


class Aligner:
    """Aligns the tokens of two vocabularies over batches of texts."""

    def __init__(self, a_vocab: Vocabulary, b_vocab: Vocabulary) -> None:
        self._sides = a_vocab, b_vocab
        self._window_alignments = MemoizedFunction(self._align_windows)

    def _align_windows(self, windows: pa.Array) -> pa.Array:
        """Map each window (A ids, then bit-inverted B ids) to its link steps and group string, separated by NUL."""
        data, offsets = flatten_bytes(windows)
        is_a = data.view(np.int32) >= 0
        ids = data.view(np.int32)[is_a], ~data.view(np.int32)[~is_a]
        token_starts = [
            lengths_to_offsets(vocab.lengths[side_ids])
            for vocab, side_ids in zip(self._sides, ids)
        ]
        step_flags = np.zeros(token_starts[0][-1] + 1, np.uint8)
        step_flags[token_starts[0]] = _NEW_A
        step_flags[token_starts[1]] |= _NEW_B
        link_starts = np.flatnonzero(step_flags)
        group_starts = np.flatnonzero(step_flags == _NEW_GROUP)
        window_starts = token_starts[0][lengths_to_offsets(is_a)[offsets // 4]]

        joined_ids = (
            pc.binary_join(
                _to_list_array(
                    np.flatnonzero(step_flags[starts] == _NEW_GROUP),
                    pa.array(side_ids).cast(pa.string()),
                ),
                ",",
            )
            for starts, side_ids in zip(token_starts, ids)
        )
        groups = pc.binary_join_element_wise(
            next(joined_ids), "|", next(joined_ids), ";", ""
        )
        group_bytes, group_offsets = flatten_bytes(groups)
        steps = to_binary_array(
            step_flags[link_starts], np.searchsorted(link_starts, window_starts)
        )
        window_groups = to_binary_array(
            group_bytes, group_offsets[np.searchsorted(group_starts, window_starts)]
        )
        return pc.binary_join_element_wise(steps, window_groups, b"\0")

    def _tokenize(self, texts: pa.Array) -> list[pa.ListArray]:
        """Encode `texts` with both vocabularies. A text that fails to round-trip in either gets no ids from both."""
        prefixed_texts = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        encoded = [vocab.encode(prefixed_texts) for vocab in self._sides]
        is_valid = pc.greater(pc.binary_length(texts), 0)
        for vocab, ids in zip(self._sides, encoded):
            is_valid = pc.and_(is_valid, pc.equal(vocab.spell(ids), prefixed_texts))
        valid_mask = is_valid.to_numpy(zero_copy_only=False)
        return [
            _to_list_array(
                lengths_to_offsets(np.diff(get_offsets(ids)) * valid_mask),
                ids.filter(valid_mask).flatten(),
            )
            for ids in encoded
        ]

    def _windows(self, encoded: Sequence[pa.ListArray]) -> tuple[pa.Array, np.ndarray]:
        """Split the encodings at anchors, returning the windows and each text's offsets into them."""
        ids = [encoding.values.to_numpy() for encoding in encoded]
        candidates = []
        offsets = []
        for vocab, side_ids in zip(self._sides, ids):
            candidates.append(
                np.append(
                    np.flatnonzero(vocab.is_space_marked.take(side_ids)), len(side_ids)
                )
            )
            offsets.append(
                lengths_to_offsets(vocab.lengths.take(side_ids))[candidates[-1]]
            )
        side_counts = np.zeros(offsets[0][-1] + 1, np.uint8)
        for side_offsets in offsets:
            side_counts[side_offsets] += 1
        a_anchors, b_anchors = (
            indices[side_counts[side_offsets] == 2]
            for indices, side_offsets in zip(candidates, offsets)
        )
        windows = pc.binary_join_element_wise(
            to_binary_array(ids[0], a_anchors), to_binary_array(~ids[1], b_anchors), b""
        )
        return windows, np.searchsorted(a_anchors, get_offsets(encoded[0]))

    def _id_pairs(
        self, a_ids: np.ndarray, b_ids: np.ndarray, n_links: np.ndarray
    ) -> pa.Array:
        a_vocab_size, b_vocab_size = (len(vocab.tokens) for vocab in self._sides)
        text_base_keys = np.arange(len(n_links) + 1) * (a_vocab_size * b_vocab_size)
        keys = np.sort(
            np.repeat(text_base_keys[:-1], n_links)
            + a_ids.astype(np.int64) * b_vocab_size
            + b_ids
        )
        run_starts = np.flatnonzero(mark_run_starts(keys))
        pairs = np.empty(len(run_starts), ID_PAIR_DTYPE)
        keys = keys[run_starts]
        pairs["a_id"], pairs["b_id"] = (
            keys // b_vocab_size % a_vocab_size,
            keys % b_vocab_size,
        )
        pairs["n_links"] = np.diff(run_starts, append=len(a_ids))
        return to_binary_array(
            pairs.view(np.uint8),
            np.searchsorted(keys, text_base_keys) * ID_PAIR_DTYPE.itemsize,
        )

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Align each text and return the columns listed in `OUTPUT_TYPES`."""
        a_ids, b_ids = encoded = self._tokenize(texts)
        windows, text_offsets = self._windows(encoded)
        alignments, indices = self._window_alignments(windows)
        parts, indices = (
            pc.split_pattern(alignments, b"\0", max_splits=1).values,
            2 * indices.to_numpy(),
        )
        (steps, step_offsets), (groups, group_offsets) = (
            flatten_bytes(parts.take(indices + part)) for part in (0, 1)
        )

        link_offsets = step_offsets[text_offsets]
        n_a, n_b, n_links = (
            np.diff(offsets)
            for offsets in (get_offsets(a_ids), get_offsets(b_ids), link_offsets)
        )
        link_a, link_b = (
            np.cumsum(steps != other_step, dtype=np.int32) - 1
            for other_step in (_NEW_B, _NEW_A)
        )
        linked_ids = a_ids.values.to_numpy().take(link_a), b_ids.values.to_numpy().take(
            link_b
        )
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_a + n_b - n_links,
            "n_links": n_links,
            "a_ids": a_ids,
            "b_ids": b_ids,
            "link_a": _to_list_array(
                link_offsets, link_a - np.repeat(a_ids.offsets.to_numpy()[:-1], n_links)
            ),
            "link_b": _to_list_array(
                link_offsets, link_b - np.repeat(b_ids.offsets.to_numpy()[:-1], n_links)
            ),
            "groups": pc.ascii_rtrim(
                to_binary_array(groups, group_offsets[text_offsets]).view(pa.string()),
                ";",
            ),
            "id_pairs": self._id_pairs(*linked_ids, n_links),
        }


@lru_cache(maxsize=1)
def _get_aligner(a_content: bytes, b_content: bytes) -> Aligner:
    return Aligner(Vocabulary.load(a_content), Vocabulary.load(b_content))


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Encode each text, prefixed with a space, with two tokenizer files (see `Vocabulary.load`) and add `outputs`.

    - `a_ids`, `b_ids`: the token ids, counted by `n_a` and `n_b`.
    - `groups`: the ids between shared token boundaries, e.g. `a1,a2|b1;a3|b2,b3`, counted by `n_groups`.
    - `link_a`, `link_b`: the indices of each token pair whose bytes overlap, in text order, counted by `n_links`.
    - `id_pairs`: the distinct pairs of linked ids, packed as `ID_PAIR_DTYPE` entries.

    A text has no tokens if it is null, empty or does not round-trip byte for byte through both tokenizers. Existing
    columns named in `outputs` are replaced, duplicate rows are preserved, and empty input gives empty output.
    """
    require_columns(docs, ("text",), "documents")
    contents = Path(a_path).read_bytes(), Path(b_path).read_bytes()
    _get_aligner(*contents)
    broadcast_contents = docs.sparkSession.sparkContext.broadcast(contents)

    def align_chunk(texts: pa.Array) -> list:
        aligned = _get_aligner(*broadcast_contents.value).align(texts)
        return [aligned[name] for name in outputs]

    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return apply_kernel(docs, sanitize_text(), align_chunk, schema)


def _unpack_id_pairs(id_pairs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened entries, with both ids packed into one `pair` key, and each document's offsets."""
    data, offsets = flatten_bytes(id_pairs)
    return data.view(_KEYED_PAIR_DTYPE), offsets // _KEYED_PAIR_DTYPE.itemsize


def _preaggregate_pair_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count documents per pair map-side, so that a frequent pair is not shuffled once per document."""
    empty_table = totals = pa.schema(
        {"pair": pa.int64(), "n_docs": pa.int64()}
    ).empty_table()
    for chunk in (
        batch[0][row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch[0], _PAIR_CHUNK_BYTES)
    ):
        chunk_counts = pa.table(
            pc.value_counts(_unpack_id_pairs(chunk)[0]["pair"].copy()).flatten(),
            totals.schema,
        )
        merged = (
            pa.concat_tables([totals, chunk_counts])
            .group_by("pair", use_threads=False)
            .aggregate([("n_docs", "sum")])
        )
        totals = merged.rename_columns(totals.column_names)
        if len(totals) > MAX_BROADCAST_PAIRS:
            yield from totals.to_batches()
            totals = empty_table
    yield from totals.to_batches()


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Build the corpus translation table: the document frequency `n_docs` of each linked `a_id` and `b_id`.

    `is_best` flags the most frequent pair for each A id, including ties. `pair` packs both ids into one integer.
    """
    require_columns(aligned, ("id_pairs",), "aligned documents")
    ship_package(aligned.sparkSession)
    partial_counts = aligned.select("id_pairs").mapInArrow(
        _preaggregate_pair_counts, "pair long, n_docs long"
    )
    pair_counts = partial_counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    with_ids = pair_counts.selectExpr(
        "int(pair >> 32) AS a_id", f"int(pair & {2**32 - 1}) AS b_id", "*"
    )
    return with_ids.withColumn(
        "is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def _support_by_broadcast(aligned: DataFrame, pair_counts: DataFrame) -> DataFrame:
    table = pair_counts.select("pair", "n_docs", "is_best").toArrow().sort_by("pair")
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    def compute_support(id_pairs: pa.Array) -> list[np.ndarray]:
        (pairs, n_docs, is_best), (entries, offsets) = (
            broadcast_counts.value,
            _unpack_id_pairs(id_pairs),
        )
        lookup_keys = pa.array(entries["pair"].copy()).dictionary_encode()
        indices = np.searchsorted(pairs, lookup_keys.dictionary.to_numpy()).take(
            lookup_keys.indices.to_numpy()
        )
        return [
            np.diff(
                lengths_to_offsets(metric.take(indices) * entries["n_links"])[offsets]
            )
            for metric in (is_best, n_docs)
        ]

    return apply_kernel(
        aligned,
        F.col("id_pairs"),
        compute_support,
        "n_best long, count_sum long",
        _PAIR_CHUNK_BYTES,
    )


def _support_by_join(
    aligned: DataFrame, pair_counts: DataFrame, row_id_col: str
) -> DataFrame:
    """Compute link support with a salted join: a pair occurs at most once per document, but may be in all of them."""

    def explode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["id_pairs"])
        ):
            entries, offsets = _unpack_id_pairs(chunk["id_pairs"])
            row_ids = chunk[row_id_col].take(lengths_to_segment_ids(np.diff(offsets)))
            yield pa.record_batch(
                {row_id_col: row_ids}
                | {name: entries[name].copy() for name in _KEYED_PAIR_DTYPE.names}
            )

    doc_pairs = aligned.select(row_id_col, "id_pairs").mapInArrow(
        explode_pairs, f"{row_id_col} long, pair long, n_links int"
    )
    support = (
        salted_join(doc_pairs, pair_counts, "pair", row_id_col)
        .groupBy(row_id_col)
        .agg(
            F.expr("sum(if(is_best, n_links, 0)) AS n_best"),
            F.expr("sum(n_links * n_docs) AS count_sum"),
        )
    )
    return aligned.join(support, row_id_col, "left").withColumns(
        {name: F.zeroifnull(name) for name in support.columns[1:]}
    )


def add_link_support(
    aligned: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Score how common each document's links are, using `count_id_pairs` over all input rows.

    Adds or replaces `n_best`, the number of links whose pair is the most frequent for its A id, and `count_sum`,
    the sum of the links' document frequencies. Both are 0 without links, and duplicate rows count as separate
    documents. The input is staged once, so select the columns you need first. Up to `max_broadcast_pairs` pair
    counts are broadcast; larger tables use a salted join.
    """
    require_columns(aligned, ("id_pairs",), "aligned documents")
    row_id_col = unique_column_name(aligned, "row_no")
    with_row_id = aligned.drop("n_best", "count_sum").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    staged = stage(with_row_id, "aligned").rows
    pair_counts = stage(count_id_pairs(staged), "id-pairs")
    if pair_counts.count <= max_broadcast_pairs:
        return _support_by_broadcast(staged, pair_counts.rows).drop(row_id_col)
    return _support_by_join(staged, pair_counts.rows, row_id_col).drop(row_id_col)
