"""Test WARC round trips and capture assembly for different record linking styles. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
import uuid
import zlib
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from broadsheet.llm import warc
from broadsheet.llm.queries import archived_pages, corpus_table
from broadsheet.llm.warc import assemble_captures, field_value, read_records
from broadsheet.llm.warc_writer import (
    ArchiveOptions,
    build_page_inventory,
    write_archives,
)
from broadsheet.sources import scratch
from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support import to_multiset, data_dir, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
OPTIONS = ArchiveOptions(datetime(2025, 7, 1, 4, 12))
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n𠮷\0" * 3
)


def test_deduplicated_payloads_round_trip(at_scale, tmp_path):
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "long " * 2_000_000,
        *[WARC_LIKE_PAYLOAD] * 130,
    ]
    htmls += [
        row.html
        for row in corpus_table(at_scale, data_dir("sf0.01"), "pages").collect()
    ]
    pages_df = make_df(
        at_scale, [(i, None, html) for i, html in enumerate(htmls)], PAGES_SCHEMA
    )
    write_archives(pages_df, f"{tmp_path}/archives", OPTIONS)
    captures_df = assemble_captures(read_records(at_scale, f"{tmp_path}/archives"))
    page_id = field_value(F.expr("string(metadata[0].body)"), "page-id").cast("int")
    actual = sorted(
        captures_df.select(
            page_id, "response.record_type", "response.payload"
        ).collect()
    )
    assert [row.payload for row in actual] == [(html or "").encode() for html in htmls]
    assert [row[0] for row in actual if row.record_type == "revisit"] == [
        3,
        *range(8, 137),
    ]


def test_edge_case_rows_round_trip_as_complete_captures(spark, tmp_path):
    rows = [
        (None, "http://a.test/x y?q#top", WARC_LIKE_PAYLOAD),
        *[(2, "http://b.test\r\nWARC-Type: x", WARC_LIKE_PAYLOAD)] * 2,
        (3,),
    ]
    archive_dir = tmp_path / "a folder"
    assert (
        write_archives(
            with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)),
            str(archive_dir),
            OPTIONS,
        )
        == 12
    )
    captures_df = assemble_captures(read_records(spark, str(archive_dir)))
    captures = {bytes(row.metadata[0].body): row for row in captures_df.collect()}
    revisit, original, blank = (
        captures.pop(body) for body in (b"", b"page-id: 2\r\n", b"page-id: 3\r\n")
    )
    assert not captures and len(original.requests) == len(original.metadata) == 1
    assert (revisit.response.record_type, revisit.response.refers_to) == (
        "revisit",
        original.capture_id,
    )
    assert (
        revisit.response.payload
        == original.response.payload
        == WARC_LIKE_PAYLOAD.encode()
    )
    assert revisit.requests[0].http_head == "GET /x%20y?q HTTP/1.1\r\nHost: a.test"
    assert (blank.response.target_uri, blank.response.payload) == ("about:blank", b"")
    assert uuid.UUID(original.capture_id).version == 8

    first_member = zlib.decompressobj(31).decompress(
        next(archive_dir.glob("*.warc.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
        and first_member.count(b"WARC/1.1") == 1
    )
    assert b"WARC-Date: 2025-07-01T04:12:00Z\r\n" in first_member
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, rows, PAGES_SCHEMA), str(archive_dir), OPTIONS)


def test_generated_pages_round_trip_through_viewfs_mount(
    at_scale, tmp_path, monkeypatch
):
    mount = f"mount{uuid.uuid4().hex}"
    at_scale._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        scratch, "_shared_folder", lambda spark: f"viewfs://{mount}/shared"
    )
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        *[WARC_LIKE_PAYLOAD] * 130,
    ]
    pages_df = corpus_table(at_scale, data_dir("sf0.01"), "pages")
    pages_df = pages_df.union(
        make_df(
            at_scale,
            [(-1 - i, None, html) for i, html in enumerate(htmls)],
            PAGES_SCHEMA,
        )
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_reference_sql("archived_pages", pages=pages_df)
    assert sum(row[3] == "revisit" for row in expected) == 130
    assert to_multiset(
        archived_pages(at_scale, f"viewfs://{mount}/shared")
    ) == expected and any(tmp_path.rglob("*.warc.gz"))


def test_archives_roll_over_by_size_and_remain_valid_gzip_with_16_mib_record(
    spark, tmp_path
):
    rng = random.Random(1)
    htmls = [*(rng.randbytes(500).hex() for _ in range(60)), "x" * (1 << 24)]
    pages_df = make_df(
        spark, [(i, None, html) for i, html in enumerate(htmls)], PAGES_SCHEMA
    )
    assert (
        write_archives(
            pages_df, f"{tmp_path}/archives", replace(OPTIONS, archive_bytes=10_000)
        )
        == 183
    )
    *small, _ = archives = sorted(
        (path.read_bytes() for path in tmp_path.glob("archives/*.warc.gz")), key=len
    )
    assert (
        len(small) > 5
        and len(small[-1]) < 11_500
        and len(list(tmp_path.glob("archives/*"))) == len(archives) + 1
    )
    assert (
        sum(gzip.decompress(archive).count(b"WARC/1.1\r\n") for archive in archives)
        == 183
    )
    inventory_df = build_page_inventory(read_records(spark, f"{tmp_path}/archives"))
    assert to_multiset(inventory_df.select("page_id", "payload_bytes")) == to_multiset(
        enumerate(map(len, htmls))
    )


def test_streaming_preserves_payloads_containing_version_line_fragments(
    spark, tmp_path
):
    rng = random.Random(2)
    fragments = [b"W", b"WA", b"WAR", b"WARC", b"WARC/", b"C/", b"\r\n", b"\xff", b"\0"]
    blocks = [
        b"".join(rng.choices(fragments, k=rng.choice([0, 3, 30_000])))
        for _ in range(200)
    ]
    stream = b"".join(
        make_warc_record("resource", i, block=block) for i, block in enumerate(blocks)
    )
    offsets = [0, *sorted(rng.sample(range(len(stream)), 5000)), len(stream)]
    members = [
        gzip.compress(stream[start:end], 1) for start, end in zip(offsets, offsets[1:])
    ]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(members))
    assert [
        row.payload
        for row in read_records(spark, str(tmp_path)).select("payload").collect()
    ] == blocks


def make_warc_record(record_type, record_id, *fields, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_concurrent_to_links_resolve_bidirectionally_across_files_and_via_requests(
    spark, tmp_path
):
    content_type = "Content-Type: application/http;msgtype=response"
    link = "WARC-Concurrent-To: <{}>".format
    payload = b"\xff\0\r\n\r\n"
    first_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "response",
            "r1",
            content_type,
            link("q1"),
            link("m1"),
            block=b"HTTP/1.1 200 OK\r\n\r\n" + payload,
        ),
        make_warc_record("request", "q2", link("r2")),
        make_warc_record("metadata", "m2", link("q2")),
        make_warc_record("metadata", "m3", link("r2"), link("r1")),
        make_warc_record("request", "unanswered", link("missing")),
        make_warc_record("revisit", "v", "WARC-Refers-To: <missing>"),
    ]
    # The second file is deliberately malformed: it has a stray line, and its last record is truncated.
    truncated = make_warc_record("resource", "r2", block=b"abcdef")[:-7]
    second_records = [
        make_warc_record("request", "q1"),
        b"stray\n",
        make_warc_record("metadata", "m1"),
        truncated,
    ]
    (tmp_path / "first.warc.gz").write_bytes(gzip.compress(b"".join(first_records)))
    (tmp_path / "second.warc").write_bytes(b"".join(second_records))
    captures = assemble_captures(
        with_conflicting_columns(read_records(spark, str(tmp_path)))
    ).collect()
    assert {
        row.capture_id: [record.record_id for record in row.requests + row.metadata]
        for row in captures
    } == {
        "r1": ["q1", "m1", "m3"],
        "r2": ["q2", "m2"],
        "unanswered": ["unanswered"],
        "v": [],
    }
    responses = {row.capture_id: row.response for row in captures}
    assert (
        responses["r1"].payload == payload
        and responses["r1"].payload_digest == hashlib.sha256(payload).hexdigest()
    )
    assert (responses["r2"].payload, responses["r2"].whole) == (b"abc", False)
    assert responses["unanswered"] is None and responses["v"].payload is None


def test_heavily_duplicated_record_does_not_skew_partitions(
    at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        warc,
        "_companions_with_captures",
        join_spy := Mock(wraps=warc._companions_with_captures),
    )
    link = "WARC-Concurrent-To: <{}>".format
    records = [
        make_warc_record("response", f"r{n}")
        + make_warc_record("request", f"q{n}", link(f"r{n}"), link("none"))
        for n in range(100)
    ]
    records += [
        make_warc_record("response", "r0")
        + make_warc_record("metadata", "m", link("q0"))
    ] * 1000
    (tmp_path / "repeats.warc").write_bytes(b"".join(records))
    captures = assemble_captures(read_records(at_scale, str(tmp_path))).collect()
    actual = to_multiset(
        (row.capture_id, *(record.record_id for record in row.requests + row.metadata))
        for row in captures
    )
    assert actual == to_multiset(
        [("r0", "q0", "m"), *((f"r{n}", f"q{n}") for n in range(1, 100))]
    )
    joined_df = join_spy(*join_spy.mock_calls[0].args).select(
        F.spark_partition_id(), "capture_id"
    )
    partition_counts = to_multiset(row[:1] for row in joined_df.collect())
    assert partition_counts.total() == 1100 and max(partition_counts.values()) < 550


def test_handles_empty_table(spark, tmp_path):
    assert (
        write_archives(make_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/none", OPTIONS)
        == 0
    )
    records_df = read_records(spark, f"{tmp_path}/none")
    assert (
        assemble_captures(records_df).collect()
        == build_page_inventory(records_df).collect()
        == []
    )
