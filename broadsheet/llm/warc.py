"""Read WARC files and assemble their records into one nested row per capture.

A crawler writes each fetch as several records, possibly in different files: the request, the response (or a revisit
of an earlier one), and metadata. They are linked only by their ``WARC-Concurrent-To`` headers. Crawlers differ in
which record references which, so assembly joins on those references in both directions.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from broadsheet.llm.warc_records import VERSION_PREFIX, parse_records, split_message
from broadsheet.llm.workers import ship_library
from broadsheet.operators.joins import JoinGrid, skew_join
from broadsheet.operators.limits import limit_per_key
from broadsheet.operators.skew import find_hot_keys
from broadsheet.sources.scratch import materialize

_BATCH_BYTES = 8 << 20
_PARSED_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "whole": pa.bool_(),
    }
)
_IS_CAPTURE = "record_type IN ('response', 'revisit', 'resource')"
_IS_REQUEST_OR_METADATA = "record_type IN ('request', 'metadata')"
_IS_REVISIT = "record_type = 'revisit'"
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def _read_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``archive`` in a single task as ordered, uncompressed fragments.

    Gzip files use the text reader, delimited by the version prefix; it never splits them across tasks or validates
    bytes. Plain files are read whole because, once split, a record start is indistinguishable from similar payload.
    """
    read_options = {"recursiveFileLookup": True}
    gzip_df = spark.read.text(
        folder,
        lineSep=VERSION_PREFIX.decode(),
        pathGlobFilter="*.warc.gz",
        **read_options,
    )
    plain_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc", **read_options
    )
    gzip_fragments_df = gzip_df.selectExpr(
        "_metadata.file_path AS archive", "binary(value) AS fragment"
    )
    return gzip_fragments_df.union(plain_df.select("_metadata.file_path", "content"))


class _FragmentStream(io.RawIOBase):
    """Reassembles ``fragments`` into the original byte stream, restoring the version prefixes between them."""

    def __init__(self, fragments: Iterable[bytes]):
        self._parts = (
            VERSION_PREFIX + fragment if index else fragment
            for index, fragment in enumerate(fragments)
        )
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._unread = self._unread or memoryview(next(filter(None, self._parts), b""))
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse ``_read_fragments`` output incrementally, buffering one batch of records regardless of file size."""
    fragments = (
        row
        for batch in batches
        for row in zip(*(values.to_numpy(False) for values in batch.columns))
    )
    for uri, archive_rows in groupby(fragments, itemgetter(0)):
        rows, buffered_bytes = [], 0
        for position, record in enumerate(
            parse_records(
                io.BufferedReader(_FragmentStream(map(itemgetter(1), archive_rows)))
            )
        ):
            http_header, body = split_message(record)
            headers = (
                header if header is None else header.decode(errors="replace")
                for header in (record.head, http_header)
            )
            rows.append(
                (
                    uri,
                    position,
                    *headers,
                    body,
                    len(body),
                    hashlib.sha256(body).hexdigest(),
                    record.whole,
                )
            )
            buffered_bytes += len(record.head) + len(record.block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), _PARSED_SCHEMA)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), _PARSED_SCHEMA)


def field_values(lines: Column | str, name: str) -> Column:
    """Extract all values of the field ``name`` (case-insensitive) from ``name: value`` lines."""
    return F.regexp_extract_all(
        lines, F.lit(rf"(?imd)^\Q{name}\E:[ \t]*<?([^\r\n]*?)>?[ \t]*\r?$"), 1
    )


def field_value(lines: Column | str, name: str) -> Column:
    """Extract the first value of the field ``name``, or null if it is absent."""
    return F.get(field_values(lines, name), 0)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``folder`` into one row per record.

    Each row has ``archive``, ``position``, ``record_id``, ``record_type``, ``target_uri``, ``date``,
    ``concurrent_to``, ``refers_to`` and the full WARC header as ``head``. HTTP messages are split into ``http_head``
    and the raw ``payload``; any other block is all payload. ``payload_bytes`` and ``payload_digest`` (SHA-256) are
    computed rather than read from headers. Truncated records have ``whole`` set to false, a missing record ID is
    derived from the archive and position, and a corrupt gzip stream fails the read.

    Spark's built-in readers open the files, so any file system Spark supports will work. Compressed files of any
    size are streamed. Uncompressed files are loaded fully into a task's memory and must be under 2 GB.
    """
    ship_library(spark)
    parsed_df = _read_fragments(spark, folder).mapInArrow(
        _parse_archives, from_arrow_schema(_PARSED_SCHEMA)
    )
    return parsed_df.withColumns(
        {
            "record_id": F.coalesce(
                field_value("head", "WARC-Record-ID"),
                F.concat_ws("#", "archive", "position"),
            ),
            "record_type": F.lower(field_value("head", "WARC-Type")),
            "target_uri": field_value("head", "WARC-Target-URI"),
            "date": field_value("head", "WARC-Date").try_cast("timestamp"),
            "concurrent_to": field_values("head", "WARC-Concurrent-To"),
            "refers_to": field_value("head", "WARC-Refers-To"),
        }
    )


def _companions_with_captures(records: DataFrame) -> DataFrame:
    """Return request and metadata records with the ``capture_id`` they link to, directly or via one other record.

    Hot record IDs are spread across tasks to avoid skew. ``place`` makes duplicate records' edges distinct for this.
    """
    ids_df = records.selectExpr(
        "explode(array_append(concurrent_to, record_id)) AS record_id"
    )
    hot_keys = find_hot_keys(ids_df, ["record_id"])
    source_grid = JoinGrid(["record_id"], hot_keys)
    target_grid = JoinGrid(["other"], hot_keys)
    refs_df = records.selectExpr(
        "record_id",
        "explode(concurrent_to) AS other",
        "xxhash64(archive, position) AS place",
    )
    edges_df = refs_df.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)", "place"
    )
    captures_df = records.where(_IS_CAPTURE).selectExpr("record_id AS other")
    companions_df = records.where(_IS_REQUEST_OR_METADATA)
    capture_edges_df = target_grid.join(edges_df, captures_df.distinct(), "semi")
    direct_df = capture_edges_df.groupBy("record_id").agg(
        F.min("other").alias("capture_id")
    )
    companion_edges_df = source_grid.join(
        edges_df, companions_df.select("record_id").distinct(), "semi"
    )
    indirect_df = target_grid.join(
        source_grid.join(companion_edges_df, direct_df, "anti"),
        direct_df.toDF("other", "capture_id"),
    )
    return source_grid.join(
        companions_df,
        direct_df.union(indirect_df.groupBy("record_id").agg(F.min("capture_id"))),
        "left",
    )


def _resolve_revisit_payloads(captures_df: DataFrame) -> DataFrame:
    """Deduplicate captures and fill in revisit payloads, using a skew join as one original may have many revisits."""
    captures_df = captures_df.selectExpr(
        "*", "record_id AS capture_id", "response.refers_to AS original_id"
    )
    deduped_df = limit_per_key(captures_df, ["capture_id"], ["archive", "position"])
    stored_df = deduped_df.where(f"NOT {_IS_REVISIT}")
    revisits_df = deduped_df.where(_IS_REVISIT)
    originals_df = stored_df.selectExpr(
        "capture_id AS original_id", "response AS original"
    )
    joined_df = skew_join(
        revisits_df,
        originals_df,
        ["original_id"],
        "left",
        profile=captures_df.where(_IS_REVISIT),
    )
    resolved_response = F.col("response")
    for name in _PAYLOAD_COLUMNS:
        resolved_response = resolved_response.withField(name, F.col(f"original.{name}"))
    return stored_df.select("capture_id", "response").union(
        joined_df.select("capture_id", resolved_response)
    )


def assemble_captures(records: DataFrame, payloads: bool = True) -> DataFrame:
    """Group ``read_records`` output by capture into ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``response`` is the response, revisit or resource record. A revisit takes the payload of its ``refers_to`` record,
    or null if that is missing. ``requests`` and ``metadata`` are possibly empty arrays sorted by record ID. With
    ``payloads=False``, responses keep only the payload's size and digest, which shuffles far less data.

    An orphaned request or metadata record becomes a capture with a null ``response``; one linked to several responses
    is assigned to the lowest ID. Duplicate IDs resolve to the first record by archive and position. Other record
    types and extra columns are ignored. Empty input returns no rows.
    """
    is_capture = F.expr(_IS_CAPTURE)
    response = F.struct(
        *("record_type", "target_uri", "date", "refers_to", "http_head"),
        (F.col("payload") if payloads else F.lit(None).cast("binary")).alias("payload"),
        *("payload_bytes", "payload_digest", "whole"),
    )
    companion = F.struct(
        "record_id", "record_type", "http_head", F.col("payload").alias("body")
    )
    records = materialize(
        records.where(f"{_IS_CAPTURE} OR {_IS_REQUEST_OR_METADATA}").select(
            *("archive", "position", "record_id", "record_type", "concurrent_to"),
            F.when(is_capture, response).alias("response"),
            F.when(~is_capture, companion).alias("companion"),
        ),
        "records",
    )
    companions_df = (
        _companions_with_captures(records)
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(F.expr("sort_array(collect_set(companion)) AS companions"))
    )

    def filter_companions(record_type: str, name: str) -> Column:
        matching = F.filter(
            F.coalesce("companions", F.array()),
            lambda record: record["record_type"] == record_type,
        )
        return F.transform(
            matching, lambda record: record.dropFields("record_type")
        ).alias(name)

    captures_df = _resolve_revisit_payloads(records.where(_IS_CAPTURE)).join(
        companions_df, "capture_id", "full"
    )
    return captures_df.select(
        "capture_id",
        "response",
        filter_companions("request", "requests"),
        filter_companions("metadata", "metadata"),
    )
