"""Flat token files: contiguous little-endian ids, with an end-of-document id after each document and no index.

To count tokens, each file is split into blocks that tasks read by byte range and scan for separators. A prefix
scan over one summary row per block then gives each block the number of preceding documents and the offset where
the last one ended, so documents can span any number of blocks and a single large file still uses every core.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helioframe.columns import require_columns
from helioframe.llm.batches import (
    apply_kernel,
    to_binary_array,
    get_offsets,
    unique_column_name,
    sanitize_text,
)
from helioframe.llm.bpe import broadcast_codec
from helioframe.llm.staging import stage, estimate_num_partitions
from helioframe.session import ship_package
from helioframe.sources.folder import Folder

BLOCK_TOKENS = 1 << 21

# The two partition folders that `encode_to_token_files` writes.
TOKENS_FOLDER = "content=tokens"
IDS_FOLDER = "content=ids"

_ROWS_PER_TASK = 1 << 33
_BLOCK_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first": pa.int64(),
        "file_tokens": pa.int64(),
        "separators": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class TokenFormat:
    """The binary format of a token file: the end-of-document id and the number of bytes per id."""

    separator: int
    token_bytes: int = 2

    def __post_init__(self) -> None:
        if (
            self.token_bytes not in (2, 4)
            or not 0 <= self.separator < 256**self.token_bytes
        ):
            raise ValueError(
                "ids take 2 or 4 bytes, and the separator must fit in them"
            )

    @property
    def dtype(self) -> str:
        return f"<u{self.token_bytes}"


def _pack_token_ids(ids: pa.Array, token_format: TokenFormat) -> list[pa.Array]:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    cast_ids = flat_ids.astype(token_format.dtype)
    if (cast_ids != flat_ids).any() or (cast_ids == token_format.separator).any():
        raise ValueError(
            f"a document holds an id that cannot be stored as {token_format}"
        )
    offsets = get_offsets(ids)
    return [to_binary_array(cast_ids, offsets - offsets[0])]


def _write_packed(
    rows: DataFrame,
    packed_col: str,
    path: str,
    token_format: TokenFormat,
    partition_by: Sequence[str],
) -> None:
    # The text writer copies bytes unchanged, so the separator can be its line delimiter. It also commits atomically.
    line_sep = token_format.separator.to_bytes(
        token_format.token_bytes, "little"
    ).decode("latin-1")
    writer = rows.select(
        F.col(packed_col).cast("string"), *partition_by
    ).write.partitionBy(*partition_by)
    writer.options(encoding="ISO-8859-1", maxRecordsPerFile=0).text(
        path, compression="none", lineSep=line_sep
    )


def write_token_files(
    encoded: DataFrame,
    path: str,
    token_format: TokenFormat,
    partition_by: Sequence[str] = (),
) -> None:
    """Write the `ids` column to a new folder of flat token files, one per task.

    A null list is written as an empty document. The job fails if an id is null, out of range or the separator.
    """
    require_columns(encoded, ("ids", *partition_by), "encoded documents")
    packed_col = unique_column_name(encoded, "packed")
    packed = apply_kernel(
        encoded,
        F.coalesce("ids", F.array()),
        lambda ids: _pack_token_ids(ids, token_format),
        f"{packed_col} binary",
    )
    _write_packed(packed, packed_col, path, token_format, partition_by)


def encode_to_token_files(
    docs: DataFrame, tokenizer_path: str, path: str, token_format: TokenFormat
) -> None:
    """Encode documents directly to flat token files in `TOKENS_FOLDER` under the new folder `path`.

    Each task also writes a sidecar file of the same name in `IDS_FOLDER`, with one `document <doc_no> <doc_id>`
    line per document. Both are committed together, so they stay consistent regardless of partitioning or retries.
    A null text becomes an empty document, a null id stays null, and duplicate rows are separate documents.
    Special token strings are encoded as ordinary text, so they never end a document.
    """
    require_columns(docs, ("doc_id", "text"), "documents")
    get_codec = broadcast_codec(docs, tokenizer_path, match_special=False)
    rows = docs.select("doc_id", "text")
    packed = apply_kernel(
        rows,
        sanitize_text(),
        lambda texts: _pack_token_ids(get_codec().encode(texts), token_format),
        "packed binary",
    )
    with_doc_no = packed.withColumn(
        "doc_no", F.monotonically_increasing_id() % _ROWS_PER_TASK
    )
    id_line_expr = "binary(format_string('\ndocument %s %s\n', doc_no, doc_id))"
    stacked = with_doc_no.selectExpr(
        "doc_no",
        f"stack(2, 'tokens', packed, 'ids', {id_line_expr}) AS (content, bytes)",
    )
    _write_packed(
        stacked.sortWithinPartitions("content", "doc_no"),
        "bytes",
        path,
        token_format,
        ["content"],
    )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)


def _supports_range_reads(uri: str) -> bool:
    try:
        _open(uri).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def _scan_blocks(
    spark: SparkSession, path: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Return one row per block, with the token offsets of its `first` token and its `separators` within the file."""

    def scan_block(
        file: str, file_tokens: int, first: int, stream: pa.NativeFile
    ) -> pa.RecordBatch:
        num_tokens = min(block_tokens, file_tokens - first)
        data = stream.read_at(
            num_tokens * token_format.token_bytes, first * token_format.token_bytes
        )
        separator_offsets = (
            np.flatnonzero(
                np.frombuffer(data, token_format.dtype, num_tokens)
                == token_format.separator
            )
            + first
        )
        return pa.record_batch(
            [[file], [first], [file_tokens], [separator_offsets]], _BLOCK_SCAN_SCHEMA
        )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            with _open(block["file"]) as stream:
                yield scan_block(**block, stream=stream)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, file_tokens, content in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            for first in range(0, file_tokens, block_tokens):
                yield scan_block(file, file_tokens, first, pa.BufferReader(content))

    schema = "file string, first long, file_tokens long, separators array<long>"
    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_exprs = (
        "_metadata.file_path AS file",
        f"length DIV {token_format.token_bytes} AS file_tokens",
    )
    files = binary_files.selectExpr(*file_exprs).filter("file_tokens > 0")
    files = stage(files, "token-files", F.col("file_tokens") * token_format.token_bytes)
    if files.count and not _supports_range_reads(files.rows.first().file):
        return binary_files.selectExpr(*file_exprs, "content").mapInArrow(
            scan_files, schema
        )
    blocks = files.rows.withColumn(
        "first", F.explode(F.expr(f"sequence(0L, file_tokens - 1, {block_tokens})"))
    )
    return blocks.repartition(
        estimate_num_partitions(spark, files.size), "file", "first"
    ).mapInArrow(scan_ranges, schema)


def count_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Index the token files at or below `path`: `file`, `doc_no`, `start`, `n_tokens`, `terminated` per document.

    `doc_no` and `start` are the zero-based document index and token offset within the file, and `n_tokens` excludes
    the separator. Consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document that is not `terminated`. A trailing partial token is ignored; empty files and folders give no rows.
    Executors read byte ranges through PyArrow. On a filesystem that only Spark can open, tasks fall back to reading
    whole files, which Spark limits to 2 GB each.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be at least 1")
    ship_package(spark)
    blocks = _scan_blocks(spark, path, token_format, block_tokens)
    last_separator = F.try_element_at("separators", F.lit(-1))
    blocks = stage(
        blocks.withColumns({"found": F.size("separators"), "last": last_separator}),
        "separators",
    ).rows

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = blocks.select(
        "file",
        "first",
        F.coalesce(F.sum("found").over(preceding_blocks), F.lit(0)).alias(
            "docs_before"
        ),
        F.coalesce(F.max("last").over(preceding_blocks), F.lit(-1)).alias(
            "last_before"
        ),
    )
    file_end = F.col("file_tokens")
    is_unterminated = (F.col("first") + block_tokens >= file_end) & ~F.col(
        "last"
    ).eqNullSafe(file_end - 1)
    doc_ends = F.when(
        is_unterminated, F.array_append("separators", file_end)
    ).otherwise(F.col("separators"))
    with_ends = blocks.join(prefix_stats, ["file", "first"]).withColumn(
        "ends", doc_ends
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("last_before")), 1, F.size("ends")
    )
    documents = with_ends.select(
        "*", F.posexplode(F.arrays_zip(previous_ends.alias("previous"), "ends"))
    )
    return documents.selectExpr(
        "file",
        "docs_before + pos AS doc_no",
        "col.previous + 1 AS start",
        "col.ends - col.previous - 1 AS n_tokens",
        "col.ends < file_tokens AS terminated",
    )


def count_documents(
    spark: SparkSession, path: str, token_format: TokenFormat
) -> DataFrame:
    """Run `count_tokens` on the output of `encode_to_token_files` at `path`, and add each document's `doc_id`."""
    has_documents = bool(Folder(spark, path).names(TOKENS_FOLDER))
    tokens_path, ids_path = (
        f"{path}/{folder}" if has_documents else path
        for folder in (TOKENS_FOLDER, IDS_FOLDER)
    )
    id_lines = spark.read.text(ids_path).filter("startswith(value, 'document ')")
    doc_ids = id_lines.selectExpr(
        "split(value, ' ') AS cells", "_metadata.file_name AS file"
    ).selectExpr(
        "try_cast(cells[2] AS bigint) AS doc_id", "file", "bigint(cells[1]) AS doc_no"
    )
    token_counts = count_tokens(spark, tokens_path, token_format).withColumn(
        "file", F.substring_index("file", "/", -1)
    )
    return token_counts.join(doc_ids, ["file", "doc_no"]).select(
        "doc_id", "n_tokens", "file", "doc_no", "start", "terminated"
    )
