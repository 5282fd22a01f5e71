"""Prefix filtering for document shingle sets, with shingles ordered by ascending corpus-wide document frequency.

Two sets can reach a Jaccard threshold only if their prefixes overlap. Counting every shingle makes the filter
highly selective: most prefixes contain only shingles that occur once, so those documents can be pruned.

Documents are hash-partitioned into small blocks. Each block counts its shingles and sends them, packed, to their
hash buckets. A bucket sums the counts and responds with one byte per shingle, which the block uses to sort its
documents' shingles. With this pre-aggregation, a very common shingle costs one entry per block, not per document.

A block writes to at most `FAN_OUT` destinations. With more buckets, requests pass through relays, each of which
merges one hash range from many blocks and subdivides it. This keeps rows packed and their count linear in corpus size.
"""

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from helioframe.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_bytes,
    sanitize_text,
)
from helioframe.llm.ragged import (
    lengths_to_offsets,
    distinct_pairs,
    concat_ranges,
    mark_run_starts,
)
from helioframe.llm.staging import estimate_num_partitions, add_tiebreaker
from helioframe.llm.words import NON_WHITESPACE, split_words
from helioframe.session import ship_package

SHINGLE_BYTES = 8
FAN_OUT = 4096

_BLOCKS_PER_BUCKET = 4
_ROW_BYTES = 64
_LEVELS_PER_DOUBLING = 8
_FAMILIES = 2
_REQUEST_SCHEMA = "block long, bucket long, keys binary, counts binary"
_RESPONSE_SCHEMA = "block long, bucket long, levels binary"


@dataclass(frozen=True)
class _Block:
    """A block's sorted distinct shingle hashes, with one (`owners`, `ids`) entry per document-shingle pair."""

    hashes: np.ndarray
    owners: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, width: int) -> "_Block":
        doc_indices, hashes = split_words(
            docs["text"].combine_chunks(), NON_WHITESPACE
        ).shingles(width)
        distinct_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        return cls(distinct_hashes, *distinct_pairs(doc_indices, shingle_ids))


@dataclass(frozen=True)
class _Hop:
    """Hop `number` of `hops` in the shuffle to the buckets. Each hop splits every hash range into `fan` subranges."""

    fan: int
    hops: int
    number: int = 1

    @classmethod
    def first(cls, buckets: int, fan_out: int) -> "_Hop":
        hops = next(hops for hops in count(1) if fan_out**hops >= buckets)
        return cls(min(math.ceil(buckets ** (1 / hops)), fan_out), hops)

    @property
    def is_last(self) -> bool:
        return self.number == self.hops

    def requests(self, block: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build one request row per bucket, containing its sorted `hashes` and their document counts.

        The high 32 bits of a hash select the bucket, and the last hop sends only the low 32 bits. A collision inflates
        both shingles' frequencies equally for all documents, which adds a little work but never drops a match.
        """
        bucket_ids = ((hashes >> 32) * np.uint64(self.fan**self.number) >> 32).astype(
            np.int64
        )
        starts = np.flatnonzero(mark_run_starts(bucket_ids))
        offsets = np.append(starts, len(bucket_ids))
        return pa.table(
            {
                "block": np.full(len(starts), block),
                "bucket": bucket_ids[starts],
                "keys": to_binary_array(
                    hashes.astype(np.uint32) if self.is_last else hashes, offsets
                ),
                "counts": to_binary_array(
                    counts.clip(max=np.iinfo(np.uint16).max).astype(np.uint16), offsets
                ),
            }
        )


@dataclass(frozen=True)
class _Inbox:
    """Aggregated requests for one bucket or relay: the sorted distinct `keys` and their summed `counts`."""

    senders: pa.Table
    keys: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, requests: pa.Table, key_type: type) -> "_Inbox":
        packed_keys, offsets = flatten_bytes(requests["keys"].combine_chunks())
        keys, key_indices = np.unique(packed_keys.view(key_type), return_inverse=True)
        counts = np.bincount(
            key_indices,
            flatten_bytes(requests["counts"].combine_chunks())[0].view(np.uint16),
        )
        return cls(
            requests.select(["block", "bucket"]),
            keys,
            counts,
            key_indices,
            offsets // keys.itemsize,
        )

    def answers(self, levels: np.ndarray) -> pa.Table:
        """Build one response per request, containing the frequency `levels` of its keys."""
        return self.senders.append_column(
            "levels", to_binary_array(levels[self.places], self.bounds)
        )


def _levels(responses: pa.Table) -> np.ndarray:
    return np.frombuffer(
        b"".join(responses.sort_by("bucket")["levels"].to_pylist()), np.uint8
    )


def _count_block_shingles(docs: pa.Table, width: int, hop: _Hop) -> pa.Table:
    block = _Block.of(docs, width)
    return hop.requests(docs["block"][0].as_py(), block.hashes, np.bincount(block.ids))


def _compute_frequency_levels(requests: pa.Table) -> pa.Table:
    """Return the log-scaled corpus document frequency of each block's shingles, where 0 means one document."""
    inbox = _Inbox.of(requests, np.uint32)
    return inbox.answers(
        (_LEVELS_PER_DOUBLING * np.log2(inbox.counts)).clip(max=255).astype(np.uint8)
    )


def _repartition_and_group(rows: DataFrame, tasks: int, *keys: str) -> GroupedData:
    return rows.repartition(tasks, *keys).groupBy(*keys)


def _answer(requests: DataFrame, hop: _Hop, tasks: int) -> DataFrame:
    """Recursively compute the responses to the requests of `hop`. The next hop treats each relay as a block."""
    if hop.is_last:
        return _repartition_and_group(requests, tasks, "bucket").applyInArrow(
            _compute_frequency_levels, _RESPONSE_SCHEMA
        )
    next_hop = replace(hop, number=hop.number + 1)

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        inbox = _Inbox.of(relay_requests, np.uint64)
        return next_hop.requests(
            relay_requests["relay"][0].as_py(), inbox.keys, inbox.counts
        )

    def route_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _Inbox.of(relay_requests, np.uint64).answers(_levels(responses))

    relays = _repartition_and_group(
        requests.selectExpr("*", f"block DIV {hop.fan} AS relay"),
        tasks,
        "relay",
        "bucket",
    )
    responses_df = _answer(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_hop, tasks
    )
    rekeyed_df = responses_df.selectExpr("*", f"bucket DIV {hop.fan} AS wider_bucket")
    return relays.cogroup(
        _repartition_and_group(rekeyed_df, tasks, "block", "wider_bucket")
    ).applyInArrow(route_responses, _RESPONSE_SCHEMA)


def _extract_prefixes(
    docs: pa.Table, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    block = _Block.of(docs, width)
    levels = _levels(responses)[block.ids]
    sizes = np.bincount(block.owners, minlength=len(docs))
    singleton_counts = np.bincount(block.owners[levels == 0], minlength=len(docs))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_eligible = (sizes > 0) & docs["doc_id"].is_valid().to_numpy()
    prefix_lengths = (
        np.maximum(sizes - min_overlap + 1 - singleton_counts, 0) * is_eligible
    )
    is_candidate = prefix_lengths > 0
    offsets = lengths_to_offsets(sizes)

    ids_by_frequency = (
        np.sort(block.owners << 40 | levels.astype(np.int64) << 32 | block.ids)
        & 0xFFFFFFFF
    )
    prefixes = block.hashes[
        ids_by_frequency[concat_ranges(offsets[:-1] + singleton_counts, prefix_lengths)]
    ]
    fingerprints = [None] * len(docs)
    families = [None] * len(docs)
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        shingles = block.hashes[block.ids[doc_slice]].view(np.int64)
        fingerprints[row], families[row] = (
            xxhash.xxh3_128_digest(shingles),
            shingles[levels[doc_slice] > 0][:_FAMILIES],
        )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "prefix": to_binary_array(prefixes, lengths_to_offsets(prefix_lengths)),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "families": pa.array(families, pa.list_(pa.int64())),
            "text": pc.if_else(is_candidate, docs["text"], None),
        }
    )


def compute_shingle_prefixes(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per document, with `doc_id`, the `size` of its shingle set, and its `prefix` as packed hashes.

    Shingles unique to one document sort first in its prefix and cannot match, so they are omitted. Documents
    with a non-empty prefix also include their `text`, a `fingerprint` of the set, and `families`: the two smallest
    shared hashes. Similar documents usually have the same two, and if one is missing the other still matches.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    hop = _Hop.first(math.ceil(num_blocks / _BLOCKS_PER_BUCKET), FAN_OUT)
    tasks = estimate_num_partitions(spark, total_bytes)

    assigned_df = add_tiebreaker(texts_df, "repeat").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "repeat"), F.lit(num_blocks))
    )
    by_block = _repartition_and_group(assigned_df.drop("repeat"), tasks, "block")
    responses_df = _answer(
        by_block.applyInArrow(
            lambda block: _count_block_shingles(block, width, hop), _REQUEST_SCHEMA
        ),
        hop,
        tasks,
    )
    return by_block.cogroup(
        _repartition_and_group(responses_df, tasks, "block")
    ).applyInArrow(
        lambda block, responses: _extract_prefixes(block, responses, width, threshold),
        "doc_id long, size long, prefix binary, fingerprint binary, families array<long>, text string",
    )
