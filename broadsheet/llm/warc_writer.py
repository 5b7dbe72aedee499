"""Write web pages to WARC files, deduplicating identical payloads.

Spark's text writer writes and commits the files, so any file system Spark supports will work and task retries leave
no duplicate output. That writer appends a separator to every row, so each row is a chunk of gzip members with its
final byte (always zero) removed, and a NUL separator restores that byte.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from broadsheet.llm.warc import assemble_captures, field_value
from broadsheet.llm.warc_records import compress_record
from broadsheet.llm.workers import ship_library
from broadsheet.operators.joins import skew_join
from broadsheet.session import map_concurrently
from broadsheet.sources import files
from broadsheet.sources.scratch import materialize

_CHUNK_BYTES = 1 << 20
# Pads chunks that don't end in zero. A gzip member ends with the high byte of its uncompressed size, zero below 16 MiB.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PARTS = r"^(?:\w+://([^/?#]*))?/?([^#]*)"


@dataclass(frozen=True)
class ArchiveOptions:
    """WARC writer options. ``captured_at`` is the UTC timestamp of every record.

    Payloads under ``min_revisit_bytes`` are never deduplicated. Files roll over at about ``archive_bytes``, always
    on a record boundary.
    """

    captured_at: datetime
    min_revisit_bytes: int = 100
    compression_level: int = 1
    archive_bytes: int = 1 << 28


def _record_id(capture_hash: Column, type_index: int) -> Column:
    """Build a deterministic, name-based UUIDv8 so that retried tasks write the same IDs."""
    pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{11}).*"
    return F.regexp_replace(
        capture_hash, pattern, f"<urn:uuid:$1-$2-8$3-8$4-$5\\{type_index}>"
    )


def _add_payload_and_hashes(pages_df: DataFrame) -> DataFrame:
    """Normalize pages and add the ``payload``, its ``digest``, and a ``capture`` hash of the whole row."""
    pages_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        r"replace(replace(replace(coalesce(string(url), 'about:blank'), ' ', '%20'), '\r', '%0D'), '\n', '%0A') AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("digest", F.sha2("payload", 256))
    return pages_df.withColumn(
        "capture", F.sha2(F.concat_ws(" ", "digest", "url", "page_id"), 256)
    )


def _build_records(options: ArchiveOptions) -> Column:
    """Build a page's request, response (or revisit) and metadata records as ``(head, block)`` structs."""
    date = F.lit(f"{options.captured_at:%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = F.col("original").isNotNull()
    request_id, response_id, metadata_id = (
        _record_id(F.col("capture"), type_index) for type_index in range(3)
    )

    def build_record(
        record_type: Column, record_id: Column, fields: dict[str, Column], block: Column
    ) -> Column:
        all_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": "url",
            **fields,
        }
        header = F.concat_ws(
            "\r\n",
            *(
                F.concat(F.lit(f"{name}: "), value)
                for name, value in all_fields.items()
            ),
        )
        return F.struct(
            header.cast("binary").alias("head"), block.cast("binary").alias("block")
        )

    host, path = (F.regexp_extract("url", _URL_PARTS, group) for group in (1, 2))
    request = build_record(
        F.lit("request"),
        request_id,
        {
            "WARC-Concurrent-To": response_id,
            "Content-Type": F.lit("application/http; msgtype=request"),
        },
        F.format_string("GET /%s HTTP/1.1\r\nHost: %s\r\n\r\n", path, host),
    )
    response_header = F.format_string(_RESPONSE_HEAD, F.length("payload")).cast(
        "binary"
    )
    response = build_record(
        F.when(is_revisit, "revisit").otherwise("response"),
        response_id,
        {
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": _record_id(F.col("original"), 1),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(is_revisit, response_header).otherwise(
            F.concat(response_header, "payload")
        ),
    )
    metadata = build_record(
        F.lit("metadata"),
        metadata_id,
        {
            "WARC-Concurrent-To": response_id,
            "Content-Type": F.lit("application/warc-fields"),
        },
        F.expr(r"coalesce(concat('page-id: ', page_id, '\r\n'), '')"),
    )
    return F.array(request, response, metadata)


def _compress_chunks(
    batches: Iterable[pa.RecordBatch], level: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compress records into chunks of at least ``chunk_bytes`` (except the last), each minus its trailing zero byte."""

    def build_chunk_row(members: list[bytes]) -> pa.RecordBatch:
        chunk = b"".join([*members, _EMPTY_MEMBER] if members[-1][-1] else members)
        return pa.record_batch({"chunk": [chunk[:-1]], "records": [len(members)]})

    members, buffered_bytes = [], 0
    for batch in batches:
        for header, block in zip(
            *(batch[name].to_numpy(zero_copy_only=False) for name in ("head", "block"))
        ):
            members.append(compress_record(header, block, level))
            if (buffered_bytes := buffered_bytes + len(members[-1])) >= chunk_bytes:
                yield build_chunk_row(members)
                members, buffered_bytes = [], 0
    if members:
        yield build_chunk_row(members)


def _write_records(
    records_df: DataFrame, output_dir: str, options: ArchiveOptions
) -> int:
    """Write records to a hidden staging directory, move the files to ``output_dir``, and return the record count."""
    spark = records_df.sparkSession
    observation = Observation()
    chunk_bytes = min(_CHUNK_BYTES, options.archive_bytes)
    ship_library(spark)
    level = options.compression_level
    staging_dir = files.allocate_folder(output_dir, "_draft")
    chunks_df = records_df.mapInArrow(
        lambda batches: _compress_chunks(batches, level, chunk_bytes),
        "chunk binary, records bigint",
    )
    lines_df = chunks_df.observe(
        observation, F.expr("coalesce(sum(records), 0) AS records")
    ).selectExpr("string(chunk)")
    writer = lines_df.write.option(
        "maxRecordsPerFile", options.archive_bytes // chunk_bytes
    )
    try:
        writer.text(f"{staging_dir}/parts", compression="none", lineSep="\0")
        parts_df = (
            spark.read.load(f"{staging_dir}/parts", "binaryFile")
            .where("length > 0")
            .select("_metadata.file_name")
        )
        indexed_names = enumerate(sorted(parts_df.toArrow()["file_name"].to_pylist()))
        moves = (
            (f"{staging_dir}/parts/{name}", f"{output_dir}/part-{index:06d}.warc.gz")
            for index, name in indexed_names
        )
        map_concurrently(spark, lambda move: files.move(spark, *move), moves)
    finally:
        files.delete_if_owned(spark, staging_dir)
    files.write_text(spark, f"{output_dir}/_SUCCESS", "")
    return observation.get["records"]


def write_archives(
    pages_df: DataFrame, output_dir: str, options: ArchiveOptions
) -> int:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files in a new directory and return the record count.

    Each page produces a request, a response and a metadata record holding its ID, linked by ``WARC-Concurrent-To``.
    Among pages with identical payloads, the lowest ID gets the response record and the rest get revisit records.

    Payloads are never truncated. Null payloads are stored as empty and null URLs as ``about:blank``. A null page ID
    is omitted from the metadata and sorts last when choosing the original. Duplicate rows get the same record IDs
    and are read back as one capture. Extra columns are ignored, and empty input produces no archives.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    pages_df = _add_payload_and_hashes(pages_df)
    originals_df = (
        pages_df.where(F.length("payload") >= options.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.expr(
                "min(struct(page_id IS NULL, page_id, capture)).capture AS original"
            ),
            F.expr("count(*) AS copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    joined_df = skew_join(
        pages_df, materialize(originals_df, "originals"), ["digest"], "left"
    )
    records_df = joined_df.withColumn(
        "original", F.nullif("original", "capture")
    ).select(F.inline(_build_records(options)))
    return _write_records(records_df, output_dir, options)


def build_page_inventory(records_df: DataFrame) -> DataFrame:
    """Build a page inventory using only the records written by ``write_archives``.

    Returns one row per capture with ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``,
    ``record_type`` and, for revisits, the original's page ID as ``refers_to``. Missing page IDs stay null, as do values
    from a missing original. Duplicate records count once, and empty input returns no rows.
    """
    captures_df = assemble_captures(records_df, payloads=False).select(
        field_value(F.expr("string(get(metadata, 0).body)"), "page-id")
        .try_cast("bigint")
        .alias("page_id"),
        *(
            "capture_id",
            "response.payload_bytes",
            "response.payload_digest",
            "response.record_type",
        ),
        F.col("response.refers_to").alias("original_id"),
    )
    pages_df = materialize(captures_df, "captures")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals_df = pages_df.selectExpr(
        "capture_id AS original_id", "page_id AS refers_to"
    )
    revisits_df = skew_join(
        pages_df.where(is_revisit), originals_df, ["original_id"], "left"
    )
    return (
        pages_df.where(~is_revisit)
        .unionByName(revisits_df, allowMissingColumns=True)
        .drop("capture_id", "original_id")
    )
