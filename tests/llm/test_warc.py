"""Tests for WARC round trips and capture assembly from hand-written files. All pages and records are synthetic."""

import gzip
import zlib
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from helioframe.llm import staging, warc, warc_records
from helioframe.llm.tables import PAGES
from tests.building import make_df, values
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

EMBEDDED_WARC_TEXT = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\nWARC/1."


def make_record(record_type, record_id, *extra_headers, block=""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n <{record_id}>",
        *extra_headers,
    ]
    return "\r\n".join(
        [*lines, f"Content-Length: {len(block)}", "", block, "", ""]
    ).encode()


def concurrent_to_header(record_id):
    return f"WARC-Concurrent-To: <{record_id}>"


def read_pages(spark, path):
    return warc.assemble_captures(warc.read_records(spark, path)).select(
        warc.metadata_field("metadata", "page-id").cast("long").alias("page_id"),
        F.coalesce("original.capture.payload", "capture.payload")
        .cast("string")
        .alias("html"),
        warc.metadata_field("original.metadata", "page-id")
        .cast("long")
        .alias("original_id"),
        F.col("requests.http_head").alias("requests"),
        "capture.*",
    )


@given(st.lists(st.binary() | st.just(EMBEDDED_WARC_TEXT.encode())), st.integers(1, 50))
def test_records_round_trip_for_any_chunk_size(blocks, chunk_size):
    content = b"".join(
        warc_records.serialize_record({"WARC-Type": "resource"}, block)
        for block in blocks
    )
    chunks = (
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    )
    assert [block for _, block in warc_records.parse_records(chunks)] == blocks


@pytest.mark.parametrize("broadcast_bytes", [0, staging.BROADCAST_BYTES])
def test_pages_round_trip_through_archives(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        EMBEDDED_WARC_TEXT,
        generate_text(0, 500_000),
        "x" * 999,
        "x" * 999,
    ]
    duplicates = [
        (page_id, "http://example.com/", "é" * 500)
        for page_id in (100, 101, 102, 102, None)
    ]
    rows = [
        *((i, None if i % 2 else "a b\r\n\r\n", text) for i, text in enumerate(texts)),
        *duplicates,
    ]
    warc.write_archives(
        with_clashing_columns(make_df(spark, PAGES.schema, rows), "payload"),
        f"{tmp_path}/out",
    )
    result_df = read_pages(spark, f"{tmp_path}/out")
    assert values(result_df, "page_id", "html") == [
        (page_id, html or "") for page_id, _, html in rows
    ]
    assert values(
        result_df.filter("record_type = 'revisit'"),
        "page_id",
        "original_id",
        "payload_bytes",
    ) == [(page_id, 102, 0) for page_id in (100, 101, 102, None)]
    assert set(values(result_df, "target_uri")) == {
        "about:blank",
        "a%20b%0D%0A%0D%0A",
        "http://example.com/",
    }
    assert len(set(values(result_df, "record_id"))) == len(rows)


def test_writes_one_gzip_member_per_warc_record(spark, tmp_path):
    pages_df = make_df(
        spark, PAGES.schema, [(7, "https://example.org/é?q=1#top", "<p>")]
    ).coalesce(1)
    warc.write_archives(
        pages_df, f"{tmp_path}/out", crawled_at=datetime(2024, 5, 6, tzinfo=UTC)
    )
    (file,) = tmp_path.glob("out/*.warc.gz")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member.split(b"\r\n")[:2] for member in members] == [
        [b"WARC/1.1", b"WARC-Type: " + record_type]
        for record_type in (b"warcinfo", b"request", b"response", b"metadata")
    ]
    assert values(
        read_pages(spark, f"{tmp_path}/out"), "date", "requests", "payload_sha1"
    ) == [
        (
            "2024-05-06T00:00:00Z",
            ["GET /%C3%A9?q=1 HTTP/1.1\r\nHost: example.org"],
            sha1(b"<p>").hexdigest(),
        )
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, f"{tmp_path}/out")


def test_related_records_are_joined_across_files_in_either_reference_direction(
    spark, tmp_path
):
    captures = [
        make_record("response", "c1", concurrent_to_header("q1")),
        make_record("response", "c2", concurrent_to_header("q2"), block="two"),
        make_record("revisit", "c3", "WARC-Refers-To: <c2>"),
        make_record(
            "revisit", "c4", "WARC-Refers-To: <lost>", concurrent_to_header("lost")
        ),
    ]
    related_records = [
        make_record(
            "metadata", "m2", concurrent_to_header("c1"), concurrent_to_header("c2")
        ),
        make_record("metadata", "m1", concurrent_to_header("q1")),
        make_record("request", "q1"),
        *[make_record("request", "q2", concurrent_to_header("c2"))] * 2,
        make_record("request", "stray", concurrent_to_header("nobody")),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(captures))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(related_records)))
    (tmp_path / "empty.warc.gz").touch()
    assembled_df = warc.assemble_captures(
        with_clashing_columns(warc.read_records(spark, str(tmp_path)), "capture")
    )
    id_columns = (
        f"{name}.record_id"
        for name in ("capture", "requests", "metadata", "original.capture")
    )
    assert values(assembled_df, *id_columns) == [
        ("c1", ["q1"], ["m1", "m2"], None),
        ("c2", ["q2"], ["m2"], None),
        ("c3", [], [], "c2"),
        ("c4", [], [], None),
    ]


@pytest.mark.parametrize(
    "content", [make_record("resource", "r", block="long enough")[:-8], b"junk\r\n\r\n"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="damaged.warc"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_salted_join_spreads_skewed_key_across_partitions(uncoalesced):
    uncoalesced.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = uncoalesced.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    joined_df = staging.salted_join(
        skewed_df,
        uncoalesced.range(9000).selectExpr("id AS key", "-id AS value"),
        "key",
        "id",
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(value <=> -key) AS n")
    )
    assert (
        sum(values(partition_counts_df, "n")) == 9000
        and max(values(partition_counts_df, "n")) < 1400
    )
