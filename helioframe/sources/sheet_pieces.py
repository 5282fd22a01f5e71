"""Read sheets as chunks: CSV texts of bounded size, each starting with its file's header.

A chunk has the columns of `sheet_files`, plus `is_first` (true for one chunk per file) and `lines_before` (the number
of data lines in the file's earlier chunks). A small sheet is a single chunk. A large file is read in splits, with a
task count that scales with its size; a window over one summary row per chunk then assigns headers and line offsets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioframe.operators import blocks
from helioframe.sources.storage import materialize

WHOLE_FILE_BYTES = 4 << 20
LINES_PER_CHUNK = 8192

_FILE_NAME_PATTERN = r"\A(\d+)_(.*)\.csv\z"
_BYTE_ORDER_MARK = "\ufeff"
_CHUNK_KEY = ("file_id", "site_id", "feed", "sheet_name", "split_start", "piece")


def as_single_chunks(files: DataFrame) -> DataFrame:
    """Convert each row of `sheet_files` to a single chunk."""
    return files.selectExpr("*", "true AS is_first", "0L AS lines_before")


def _read(
    spark: SparkSession, folder: str, size_condition: str, **options: object
) -> DataFrame:
    reader = spark.read.schema("csv_text string, site_id bigint, feed string")
    files = reader.text(folder, pathGlobFilter="*.csv", **options).filter(
        f"_metadata.file_size {size_condition}"
    )
    return files.selectExpr(
        "*", "_metadata.file_name", "_metadata.file_block_start AS split_start"
    )


def _select_with_file_metadata(df: DataFrame, *columns: str) -> DataFrame:
    name = F.expr("url_decode(replace(file_name, '+', '%2B'))")
    name_error = F.raise_error(
        F.concat(F.lit("expected <file_id>_<sheet_name>.csv, got "), name)
    )
    file_id = F.when(
        name.rlike(_FILE_NAME_PATTERN), F.regexp_extract(name, _FILE_NAME_PATTERN, 1)
    ).otherwise(name_error)
    sheet_name = F.regexp_extract(name, _FILE_NAME_PATTERN, 2).alias("sheet_name")
    return df.select(
        file_id.cast("bigint").alias("file_id"),
        "site_id",
        "feed",
        sheet_name,
        *map(F.expr, columns),
    )


def _assemble_chunks(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Group lines into chunks and attach each chunk's header and line offset.

    The chunks are materialized before the offsets are computed, so both steps see the same splits.
    """
    indexed = lines.selectExpr("*", "monotonically_increasing_id() AS place")
    indexed = indexed.selectExpr("*", f"place div {lines_per_chunk} AS piece")
    keys = ("site_id", "feed", "file_name", "split_start", "piece")
    n_partitions = blocks.task_count(lines)
    sorted_lines = F.expr(
        "sort_array(collect_list(if(csv_text IN ('', '\r'), NULL, struct(place, csv_text)))) AS lines"
    )
    chunks = indexed.repartition(n_partitions, *keys).groupBy(*keys).agg(sorted_lines)
    content = (
        "size(lines) AS n_lines",
        "get(lines.csv_text, 0) AS top",
        "array_join(lines.csv_text, '\n') AS body",
    )
    chunks = materialize(
        _select_with_file_metadata(chunks, "split_start", "piece", *content),
        "sheet-pieces",
    )

    file_window = (
        "PARTITION BY file_id, site_id, feed, sheet_name ORDER BY split_start, piece"
    )
    over_preceding = (
        f"OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    chunk_metadata = chunks.selectExpr(
        *_CHUNK_KEY,
        f"first(top, true) OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS header",
        f"n_lines > 0 AND zeroifnull(sum(n_lines) {over_preceding}) = 0 AS has_header",
        f"row_number() OVER ({file_window}) = 1 AS is_first",
        f"greatest(sum(n_lines) {over_preceding} - 1, 0L) AS lines_before",
    ).repartition(n_partitions, *_CHUNK_KEY)
    text_with_header = (
        "concat_ws('\n', if(has_header, NULL, header), body, '') AS csv_text"
    )
    return chunks.join(chunk_metadata, list(_CHUNK_KEY)).selectExpr(
        *_CHUNK_KEY[:4], text_with_header, "is_first", "lines_before"
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read sheets stored as `site_id=<site>/feed=<wx|pv>/<file_id>_<sheet_name>.csv` into chunks.

    Files larger than `whole_file_bytes` are split, which does not affect results. A byte order mark is skipped.
    """
    text_without_bom = f"substring(csv_text, 1 + int(startswith(csv_text, '{_BYTE_ORDER_MARK}'))) AS csv_text"
    small_files = as_single_chunks(
        _select_with_file_metadata(
            _read(spark, folder, f"<= {whole_file_bytes}", wholetext=True),
            text_without_bom,
        )
    )
    return small_files.union(
        _assemble_chunks(
            _read(spark, folder, f"> {whole_file_bytes}", lineSep="\n"), lines_per_chunk
        )
    )
