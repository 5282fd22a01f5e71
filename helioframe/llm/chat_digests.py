"""Conversation digests, computed by parsing the rendered text and applying its loss mask."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.llm import chat
from helioframe.llm.staging import stage
from helioframe.session import ship_package

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _render_and_parse(events: DataFrame) -> DataFrame:
    """Replay and render an event log, then extract the turns and loss text from each rendered part."""
    rendered = chat.render_messages(chat.replay_events(events)).withColumn(
        "parsed", chat.parse_turns(F.col("formatted"))
    )
    lines = F.transform(
        "parsed",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return rendered.select(
        "conv_id",
        "part",
        F.size("parsed").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        F.array_join(
            chat.extract_loss_text(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").alias("formatted_chars"),
    )


def _digest_parts(conv_id: int, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(part["turns"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each conversation's parts through SHA-256 in order, without buffering the whole conversation."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for rows in batched(
        (_digest_parts(*group) for group in groupby(parts, itemgetter("conv_id"))), 4096
    ):
        batch = pa.RecordBatch.from_pylist(list(rows))
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def digest_transcripts(events: DataFrame) -> DataFrame:
    """Replay and render each conversation, returning the sizes and SHA-256 digests of its turns and loss text.

    Nulls, ties, duplicate events and extra columns are handled as in `chat.replay_events`. Conversations with no
    remaining messages are omitted, and empty input yields empty output. Conversations that fit in the first part
    are hashed in the partition where they were rendered; only the others need another shuffle.
    """
    ship_package(events.sparkSession)
    log = events.select(*chat.EVENT_COLUMNS)
    overflow_ids = log.filter(
        f"NOT turn DIV {chat.TURNS_PER_SECTION} <=> 0"
    ).selectExpr("conv_id AS long_id")
    long_ids = stage(overflow_ids.distinct(), "long-conversations").lookup
    is_long = F.expr("conv_id <=> long_id")
    long_df, short_df = (
        _render_and_parse(log.join(long_ids, is_long, how))
        for how in ("left_semi", "left_anti")
    )
    sorted_parts = long_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("part")
    )
    digest_exprs = (
        "conv_id",
        "n_turns",
        "sha2(turns, 256)",
        "length(loss)",
        "sha2(loss, 256)",
        "formatted_chars",
    )
    return sorted_parts.mapInArrow(_digest_batches, _DIGEST_SCHEMA).union(
        short_df.selectExpr(*digest_exprs)
    )
