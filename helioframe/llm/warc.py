"""Web archives: write pages as WARC files, read records back, and assemble them into transactions.

A capture is written as three records: the request, the response or revisit, and metadata. Archives from other
crawlers may store these in any order and across files, so they are reassembled by joining on their
WARC-Concurrent-To identifiers. Spark handles all file I/O, so any file system that it supports will work.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from helioframe.columns import require_columns
from helioframe.llm.batches import CHUNK_BYTES, iter_chunk_slices, sanitize_text
from helioframe.llm.staging import broadcast_or_salted_join, stage, add_tiebreaker
from helioframe.llm.warc_records import (
    BLANK_LINE,
    RECORD_START,
    Fields,
    serialize_fields,
    labelled_digest,
    parse_records,
    serialize_record,
)
from helioframe.session import ship_package
from helioframe.sources.folder import Folder

MIN_REVISIT_BYTES = 1000
CAPTURE_TYPES = ("response", "revisit", "resource")
RECORD_SCHEMA = """file string, record_no long, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, fields map<string, string>, http_head string,
    payload binary, payload_bytes long, payload_sha1 string"""

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")
_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_OPTIONS = {"level": 3, "wbits": 31}


def _target_uri(page: dict) -> str:
    return quote(page["url"], _URI_PUNCTUATION) or "about:blank"


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _build_transaction_records(
    page: dict, payload: bytes, original: dict | None, date: str
) -> list[bytes]:
    """Build a page's request, capture and metadata records. The capture is a revisit if `original` is given."""
    uri = _target_uri(page)
    capture_id = _record_id(date, page, "capture")

    def build_record(
        kind: str, record_id: str, content_type: str, block: bytes, extra_fields: dict
    ) -> bytes:
        common_fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return serialize_record(
            common_fields | extra_fields | {"Content-Type": content_type}, block
        )

    def build_concurrent_record(kind: str, content_type: str, block: bytes) -> bytes:
        return build_record(
            kind,
            _record_id(date, page, kind),
            content_type,
            block,
            {"WARC-Concurrent-To": capture_id},
        )

    http_head = _RESPONSE_HEAD % len(payload)
    capture_fields = {"WARC-Payload-Digest": labelled_digest(payload)}
    kind, block = (
        ("response", http_head + payload)
        if original is None
        else ("revisit", http_head)
    )
    if original is not None:
        capture_fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(date, original, "capture"),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    return [
        build_concurrent_record(
            "request", "application/http; msgtype=request", request
        ),
        build_record(
            kind,
            capture_id,
            "application/http; msgtype=response",
            block,
            capture_fields,
        ),
        build_concurrent_record(
            "metadata",
            "application/warc-fields",
            serialize_fields({"page-id": page["page_id"]}),
        ),
    ]


def _compress_records(records: list[bytes]) -> bytes:
    """Compress each record as a gzip member, omitting the final zero byte, which Spark writes as the line separator."""
    members = b"".join(zlib.compress(record, **_GZIP_OPTIONS) for record in records)
    return (members + zlib.compress(b"", **_GZIP_OPTIONS) if members[-1] else members)[
        :-1
    ]


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` and its `payload`, with the `original` page that it revisits, if any."""
    payload = F.expr("binary(coalesce(html, '')) AS payload")
    df = add_tiebreaker(
        pages.select(
            F.col("page_id").alias("doc_id"), sanitize_text("url").alias("url"), payload
        ),
        "copy",
    )
    df = df.selectExpr("struct(doc_id AS page_id, url, copy) AS page", "payload")
    hashed = df.selectExpr(
        "*",
        f"if(length(payload) >= {min_revisit_bytes}, unhex(sha2(payload, 256)), NULL) AS content",
    )
    groups = hashed.groupBy("content").agg(
        F.max("page").alias("original"), F.count("content").alias("size")
    )
    originals = stage(
        groups.filter("size > 1").drop("size"),
        "originals",
        F.octet_length("original.url") + 32,
    )
    joined = broadcast_or_salted_join(hashed, originals, "content", "page")
    return joined.selectExpr("page", "payload", "nullif(original, page) AS original")


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    crawled_at: datetime | None = None,
) -> None:
    """Write `page_id`, `url` and `html` to a new directory of `.warc.gz` files, one per task.

    The payload is the full HTML in UTF-8, or empty if it is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest `page_id` (nulls sort lowest, ties go to the largest URL) is written as a
    response and the others as revisits. URLs are percent-encoded, and null or empty ones become `about:blank`.
    The metadata record includes the `page-id` unless it is null. Duplicate rows become separate captures, other
    columns are ignored, and empty input produces no records. The directory is committed atomically.
    """
    require_columns(pages, ("page_id", "url", "html"), "pages")
    ship_package(pages.sparkSession)
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    parent_path, _, output_dir = path.rstrip("/").rpartition("/")
    parent = Folder(pages.sparkSession, parent_path if "/" in path else ".")
    temp_dir = f"_draft-{uuid.uuid4().hex}"
    if parent.names(output_dir):
        raise FileExistsError(path)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(temp_dir, TaskContext.get().partitionId()),
        }
        fields |= {"WARC-Date": date, "Content-Type": "application/warc-fields"}
        warcinfo = [
            [
                serialize_record(
                    fields,
                    serialize_fields(
                        {"software": "helioframe", "format": "WARC File Format 1.1"}
                    ),
                )
            ]
        ]
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["payload"])
        ):
            transactions = chain(
                warcinfo,
                (
                    _build_transaction_records(**row, date=date)
                    for row in chunk.to_pylist()
                ),
            )
            yield pa.record_batch(
                {"members": list(map(_compress_records, transactions))}
            )
            warcinfo = []

    gzip_members = _with_originals(pages, min_revisit_bytes).mapInArrow(
        serialize_partition, "members binary"
    )
    gzip_members.selectExpr("string(members)").write.text(
        f"{parent.path}/{temp_dir}", compression="none", lineSep="\0"
    )
    for file in parent.names(f"{temp_dir}/part-*"):
        parent.finish(
            f"{temp_dir}/{file}", f"{temp_dir}/{file.removesuffix('.txt')}.warc.gz"
        )
    parent.finish(temp_dir, output_dir)


def _record_to_row(fields: Fields, block: bytes) -> dict:
    headers, http_head = dict(fields), None
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, _, block = block.partition(BLANK_LINE)
        http_head = head.decode(errors="replace")

    def get_uri_field(name: str) -> str | None:
        return headers[name].strip("<>") if name in headers else None

    return {
        "record_id": get_uri_field("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": get_uri_field("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value.strip("<>") for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": get_uri_field("warc-refers-to"),
        "fields": list(headers.items()),
        "http_head": http_head,
        "payload": block,
        "payload_bytes": len(block),
        "payload_sha1": hashlib.sha1(block).hexdigest(),
    }


def _iter_record_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one row per record. Each file must stream through a single task, in chunks delimited by `RECORD_START`."""
    rows = (
        (file.as_py(), chunk.as_py())
        for batch in batches
        for file, chunk in zip(*batch.columns)
    )
    for file, file_rows in groupby(rows, itemgetter(0)):
        chunks = (
            RECORD_START + chunk if index else chunk
            for index, (_, chunk) in enumerate(file_rows)
        )
        try:
            for record_no, record in enumerate(parse_records(chunks)):
                yield {"file": file, "record_no": record_no} | _record_to_row(*record)
        except ValueError as error:
            raise ValueError(f"{file}: {error}") from None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the `.warc.gz` and `.warc` files at `path`, returning one `RECORD_SCHEMA` row per record.

    `payload` is the raw body after `http_head`, or the whole block for non-HTTP records; its size and SHA-1 are
    computed on read. Compressed files of any size are streamed, while uncompressed files are loaded fully into memory.
    A malformed or truncated record fails the job, reporting its file. Empty files and directories produce no rows.
    """
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in _iter_record_rows(batches):
            rows.append(row)
            buffered_bytes += row["payload_bytes"] + 64 * len(row["fields"])
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    gzipped = spark.read.text(
        path,
        lineSep=RECORD_START.decode(),
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    plain = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.warc", recursiveFileLookup=True
    )
    gzipped, plain = (
        df.selectExpr("_metadata.file_path", "binary(value)") for df in (gzipped, plain)
    )
    return gzipped.union(plain).mapInArrow(parse_partition, RECORD_SCHEMA)


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Return distinct (`capture_id`, `record_id`) pairs linking each capture to the records in its transaction."""
    links = records.selectExpr(
        "record_id", "record_type", "explode(concurrent_to) AS other_id"
    )
    id_pair_expr = f"if(record_type IN {CAPTURE_TYPES}, array(record_id, other_id), array(other_id, record_id))"
    capture_ids = records.filter(F.col("record_type").isin(*CAPTURE_TYPES)).selectExpr(
        "record_id AS capture_id"
    )
    direct_links = links.selectExpr(
        f"{id_pair_expr}[0] AS capture_id", f"{id_pair_expr}[1] AS record_id"
    )
    direct_links = direct_links.join(capture_ids, "capture_id", "semi").distinct()

    request_ids = records.filter("record_type = 'request'").selectExpr(
        "record_id AS other_id"
    )
    request_metadata = (
        links.filter("record_type = 'metadata'")
        .join(request_ids, "other_id", "semi")
        .distinct()
    )
    indirect_links = request_metadata.join(
        direct_links.withColumnRenamed("record_id", "other_id"), "other_id"
    )
    return direct_links.union(indirect_links.select(direct_links.columns)).distinct()


def assemble_captures(records: DataFrame) -> DataFrame:
    """Assemble the output of `read_records` into one nested row per response, revisit or resource record.

    - `capture`: the record, as a struct of all input columns. These are materialised and shuffled, so drop any that
      you do not need first.
    - `requests` and `metadata`: the records linked to it by WARC-Concurrent-To in either direction, sorted by id.
      Metadata may also be linked through the request. Either array may be empty.
    - `original`: for a revisit, the `capture` that it refers to and that capture's `metadata`. It is null for other
      record types and when the original is missing from the archives.

    Duplicate captures are preserved, while other records are deduplicated by id. Records that belong to no capture
    are dropped, and empty input produces empty output.
    """
    require_columns(
        records, ("record_id", "record_type", "concurrent_to", "refers_to"), "records"
    )
    staged = stage(records, "records").rows
    nested = staged.select(
        "record_id", "record_type", "refers_to", F.struct("*").alias("record")
    )
    concurrent_records = nested.filter("record_type IN ('request', 'metadata')").select(
        "record_id", "record"
    )
    members = concurrent_records.dropDuplicates(["record_id"]).join(
        _map_records_to_captures(staged), "record_id"
    )
    id_comparator = "(left, right) -> if(left.record_id < right.record_id, -1, int(left.record_id > right.record_id))"
    grouped = members.groupBy("capture_id").agg(
        F.expr(f"array_sort(collect_list(record), {id_comparator}) AS members")
    )

    def build_type_filter(kind: str) -> str:
        return f"coalesce(filter(members, member -> member.record_type = '{kind}'), array())"

    captures = nested.filter(
        F.col("record_type").isin(*CAPTURE_TYPES)
    ).withColumnRenamed("record_id", "capture_id")
    transactions = captures.join(grouped, "capture_id", "left").selectExpr(
        "capture_id",
        "if(record_type = 'revisit', refers_to, NULL) AS original_id",
        "record AS capture",
        f"{build_type_filter('request')} AS requests",
        f"{build_type_filter('metadata')} AS metadata",
    )
    transactions = stage(transactions, "transactions").rows

    candidates = transactions.selectExpr(
        "capture_id AS original_id", "struct(capture, metadata) AS original"
    )
    referenced = candidates.join(
        transactions.select("original_id").distinct(), "original_id", "semi"
    )
    originals = stage(
        referenced.dropDuplicates(["original_id"]),
        "revisited",
        F.octet_length(F.to_json("original")),
    )
    resolved = broadcast_or_salted_join(
        transactions, originals, "original_id", "capture_id"
    )
    return resolved.select("capture", "requests", "metadata", "original")


def metadata_field(metadata: Column | str, name: str) -> Column:
    """Return the first value of the field `name` in an array of metadata records, or null if there is none."""
    lines = F.array_join(
        F.transform(metadata, lambda record: record["payload"].cast("string")), "\n"
    )
    return F.nullif(
        F.regexp_extract(lines, rf"(?im)^{re.escape(name)}:[ \t]*(.*)$", 1), F.lit("")
    )
