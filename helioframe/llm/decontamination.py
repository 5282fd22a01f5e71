"""Detect and remove benchmark contamination using one FM-index per training shard.

Each task splits its documents into shards of bounded size and indexes each shard's words. Every benchmark window
(word n-gram) is looked up by backward search, its matches are located from the sampled suffix array, and
overlapping or adjacent matches are merged into spans. Words are compared directly rather than by hash, and the
corpus is never shuffled.

The benchmark is broadcast in blocks of bounded size, which are searched one at a time against each shard's index.
Additional passes over the corpus are needed only if the benchmark exceeds `BLOCKS_PER_PASS` blocks (256 MiB).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.batches import (
    CHUNK_BYTES,
    apply_kernel,
    unique_column_name,
    sanitize_text,
)
from helioframe.llm.fm_index import FmIndex
from helioframe.llm.ragged import (
    lengths_to_offsets,
    distinct_pairs,
    lengths_to_segment_ids,
    concat_ranges,
)
from helioframe.llm.staging import stage
from helioframe.llm.words import ALPHANUMERIC, TokenizedTexts, split_words

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 8 << 20
BLOCKS_PER_PASS = 32

# Symbol 0 terminates the shard and 1 terminates a document, so matches cannot cross document boundaries.
_DOCUMENT_END_SYMBOL = 1
_FIRST_WORD_SYMBOL = 2
_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: int, end: int>>"


@dataclass(frozen=True)
class _Block:
    """Tokenized benchmark items: concatenated word `ids` into `vocabulary`, with per-item word `counts`."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table) -> "_Block":
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        return cls(
            words.vocabulary, words.ids, words.counts, items["item_id"].combine_chunks()
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word offset, length and item index of each sliding window."""
        lengths = np.minimum(self.counts, width)
        windows_per_item = (self.counts - lengths + 1) * (lengths > 0)
        item_indices = lengths_to_segment_ids(windows_per_item)
        return (
            concat_ranges(lengths_to_offsets(self.counts)[:-1], windows_per_item),
            lengths[item_indices],
            item_indices,
        )


def _plan_passes(
    docs: DataFrame, benchmark: DataFrame, width: int, block_bytes: int
) -> list[tuple[DataFrame, ...]]:
    """Validate the inputs, split the benchmark into blocks and group the blocks by corpus pass."""
    require_columns(docs, ("text",), "documents")
    require_columns(benchmark, ("item_id", "text"), "benchmark")
    if width < 1:
        raise ValueError("width must be at least 1")
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    )
    n_blocks = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / block_bytes
    )
    blocks = (
        items_df.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == n)
        for n in range(n_blocks)
    )
    return list(batched(blocks, BLOCKS_PER_PASS))


def _broadcast_blocks(blocks: Sequence[DataFrame]) -> list[Broadcast]:
    return [
        df.sparkSession.sparkContext.broadcast(_Block.of(df.distinct().toArrow()))
        for df in blocks
    ]


def _stage_and_release(rows: DataFrame, blocks: Sequence[Broadcast]) -> DataFrame:
    staged_df = stage(rows, "contamination").rows
    for block in blocks:
        block.destroy()
    return staged_df


def _group_into_lists(
    segment_ids: np.ndarray, values: pa.Array, count: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(segment_ids, minlength=count)), values
    )


def _merge_match_spans(
    texts: pa.Array, words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge the matches at word offsets `starts` into per-text spans with word and code point offsets."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    text_ids = words.owners[starts]
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    text_ids = text_ids[is_span_start]

    offsets = np.column_stack(
        (words.byte_spans[starts, 0], words.byte_spans[ends - 1, 1])
    )
    matched_rows, counts = np.unique(text_ids, return_counts=True)
    for row, row_offsets in zip(
        matched_rows, np.split(offsets, np.cumsum(counts)), strict=False
    ):
        continuation_bytes = np.flatnonzero(
            np.frombuffer(texts[row].as_buffer(), np.uint8) & 0xC0 == 0x80
        )
        row_offsets -= np.searchsorted(continuation_bytes, row_offsets)
    columns = [
        starts - words.bounds[text_ids],
        ends - words.bounds[text_ids],
        *offsets.T.astype(np.int32),
    ]
    return _group_into_lists(
        text_ids,
        pa.StructArray.from_arrays(columns, ["first_word", "end_word", "start", "end"]),
        len(texts),
    )


def _search_block(
    words: TokenizedTexts, index: FmIndex, block: _Block, width: int
) -> tuple[np.ndarray | pa.Array, ...]:
    """Return the word offset and length of every match, and the distinct (text index, item id) pairs."""
    starts, lengths, items = block.windows(width)
    symbols = (
        pc.index_in(block.vocabulary, words.vocabulary)
        .fill_null(-_FIRST_WORD_SYMBOL)
        .to_numpy()
        + _FIRST_WORD_SYMBOL
    )
    rows, counts = index.search(symbols[block.ids], starts, lengths)

    # Deduplicate windows by suffix array row and length, so a phrase shared by many items is located only once.
    matched = np.flatnonzero(counts)
    _, unique_windows, window_phrases = np.unique(
        rows[matched] << 32 | lengths[matched], True, True
    )
    unique_windows = matched[unique_windows]
    phrase_ids = lengths_to_segment_ids(counts[unique_windows])
    positions = index.locate(
        concat_ranges(rows[unique_windows], counts[unique_windows])
    )
    text_ids = np.searchsorted(
        words.bounds[1:] + np.arange(len(words.counts)), positions
    )

    hit_texts, hit_phrases = distinct_pairs(text_ids, phrase_ids)
    item_phrases, items = distinct_pairs(window_phrases, items[matched])
    items_per_phrase = np.bincount(item_phrases)
    hit_items = items[
        concat_ranges(
            lengths_to_offsets(items_per_phrase)[hit_phrases],
            items_per_phrase[hit_phrases],
        )
    ]
    hit_texts, hit_items = distinct_pairs(
        np.repeat(hit_texts, items_per_phrase[hit_phrases]), hit_items
    )
    return (
        positions - text_ids,
        lengths[unique_windows][phrase_ids],
        hit_texts,
        block.item_ids.take(hit_items),
    )


def _search_shard(
    texts: pa.Array, blocks: Sequence[Broadcast], width: int
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the word count, merged spans and matching benchmark item ids for each text."""
    words = split_words(texts, ALPHANUMERIC)
    index = FmIndex(
        np.insert(
            words.ids + _FIRST_WORD_SYMBOL, words.bounds[1:], _DOCUMENT_END_SYMBOL
        )
    )
    *match_arrays, item_ids = zip(
        *(_search_block(words, index, block.value, width) for block in blocks)
    )
    starts, lengths, hit_texts = map(np.concatenate, match_arrays)
    hit_items = pa.concat_arrays(item_ids).take(np.argsort(hit_texts))
    return (
        words.counts,
        _merge_match_spans(texts, words, starts, lengths),
        _group_into_lists(hit_texts, hit_items, len(texts)),
    )


def _iter_text_outside_spans(text: str, spans: list[dict]) -> Iterator[str]:
    start = 0
    for span in spans:
        yield text[start : span["start"]]
        start = span["end"]
    yield text[start:]


def _decontaminate_shard(
    texts: pa.Array, blocks: Sequence[Broadcast], width: int
) -> tuple[list[str | None], np.ndarray]:
    """Remove spans until none match. Return each cleaned text (None if unchanged) and whether it lost all words."""
    cleaned_texts, is_emptied, rows = (
        [None] * len(texts),
        np.zeros(len(texts), bool),
        np.arange(len(texts)),
    )
    while len(rows):
        n_words, spans, _ = _search_shard(texts, blocks, width)
        is_emptied[
            [row for row in rows[n_words == 0] if cleaned_texts[row] is not None]
        ] = True
        hit_indices = np.flatnonzero(spans.value_lengths())
        for i in hit_indices:
            cleaned_texts[rows[i]] = "".join(
                _iter_text_outside_spans(texts[i].as_py(), spans[i].as_py())
            )
        rows = rows[hit_indices]
        texts = pa.array([cleaned_texts[row] for row in rows], pa.string())
    return cleaned_texts, is_emptied


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans collected over multiple passes."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["first_word"] <= last["end_word"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(_SPANS_TYPE), merge_span)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find benchmark matches and add `n_words`, `spans`, `item_ids` and `n_hit` to every document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is `width`
    consecutive words of a benchmark item, or the whole item if it is shorter. `spans` holds the merged window
    matches as zero-based, half-open ranges of words and code points; `n_hit` counts the words they cover.
    `item_ids` lists the items with a matching window, sorted as strings.

    Null or empty text has no words in either table. Duplicate items count once, and an item with a null id
    contributes spans but is omitted from `item_ids`. Existing columns with the output names are overwritten.
    Empty input returns no rows, and an empty benchmark produces no spans. `shard_bytes` and `block_bytes` do not
    affect the result.
    """

    def run_pass(rows: DataFrame, blocks: list[Broadcast]) -> DataFrame:
        schema = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
        return apply_kernel(
            rows,
            sanitize_text(),
            lambda texts: _search_shard(texts, blocks, width),
            schema,
            shard_bytes,
        )

    first_pass, *remaining_passes = _plan_passes(docs, benchmark, width, block_bytes)
    result_df, previous_col = run_pass(
        docs, broadcasts := _broadcast_blocks(first_pass)
    ), unique_column_name(docs, "earlier")
    for pass_blocks in remaining_passes:
        staged_df = _stage_and_release(
            result_df.withColumn(previous_col, F.struct("spans", "item_ids")),
            broadcasts,
        )
        merged_cols = {
            name: F.concat(name, F.col(previous_col)[name])
            for name in ("spans", "item_ids")
        }
        merged_cols["spans"] = _merge_overlapping_spans(merged_cols["spans"])
        result_df = (
            run_pass(staged_df, broadcasts := _broadcast_blocks(pass_blocks))
            .withColumns(merged_cols)
            .drop(previous_col)
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return result_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": n_hit,
        }
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from `text`, leaving other columns unchanged.

    Documents without spans are unchanged, including those with null or empty text. A document is dropped only if
    removal leaves it with no words. Removing a span makes the surrounding words adjacent and can create new
    matches, so modified texts are reprocessed until no window matches. Duplicate rows are preserved, and empty
    input returns no rows.
    """
    cleaned_col = unique_column_name(docs, "remainder")
    emptied_col = unique_column_name(docs, "emptied")

    def run_pass(rows: DataFrame, blocks: list[Broadcast]) -> DataFrame:
        schema = f"{cleaned_col} string, {emptied_col} boolean"
        marked_df = apply_kernel(
            rows,
            sanitize_text(),
            lambda texts: _decontaminate_shard(texts, blocks, width),
            schema,
        )
        return (
            marked_df.filter(~F.col(emptied_col))
            .withColumn("text", F.coalesce(cleaned_col, "text"))
            .drop(emptied_col)
        )

    passes = _plan_passes(docs, benchmark, width, block_bytes)
    n_clean_passes = 0
    if len(passes) == 1:
        return run_pass(docs, _broadcast_blocks(passes[0])).drop(cleaned_col)
    for broadcasts in map(_broadcast_blocks, cycle(passes)):
        docs = _stage_and_release(run_pass(docs, broadcasts), broadcasts)
        n_clean_passes = (
            n_clean_passes + 1
            if docs.filter(F.col(cleaned_col).isNotNull()).isEmpty()
            else 1
        )
        if n_clean_passes == len(passes):
            break
    return docs.drop(cleaned_col)
