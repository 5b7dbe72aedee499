"""Parse and serialize WARC 1.1 records (ISO 28500): version line, headers, blank line, content block and two CRLFs."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

VERSION_PREFIX = b"WARC/"

_LINE_END = b"\r\n"
_BLANK_LINE = _LINE_END * 2
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24
_GZIP_WBITS = 31


class Record(NamedTuple):
    """A WARC record's header lines and content block. ``whole`` is true if the block's size matches Content-Length."""

    head: bytes
    block: bytes
    whole: bool


def compress_record(header: bytes, block: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member so readers can seek to it. ``header`` must omit Content-Length."""
    record = b"WARC/1.1\r\n%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        header,
        len(block),
        block,
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def _read_at_most(stream: BinaryIO, size: int) -> Iterable[bytes]:
    """Read up to ``size`` bytes in chunks, so a corrupt length cannot trigger an oversized allocation."""
    while size > 0 and (chunk := stream.read(min(size, _READ_BYTES))):
        size -= len(chunk)
        yield chunk


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, skipping any data between a block and the next version line."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(VERSION_PREFIX):
            continue
        header_lines, content_length = [], None
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            header_lines.append(line)
            if line[:15].lower() == b"content-length:" and line[15:].strip().isdigit():
                content_length = int(line[15:])
        block = b"".join(_read_at_most(stream, content_length or 0))
        yield Record(b"".join(header_lines), block, len(block) == content_length)


def split_message(record: Record) -> tuple[bytes | None, bytes]:
    """Split a record's HTTP message into ``(header, body)``, or return ``(None, block)`` for a non-HTTP record."""
    if b"content-type:application/http" not in record.head.lower().replace(b" ", b""):
        return None, record.block
    header, _, body = record.block.partition(
        _BLANK_LINE if _BLANK_LINE in record.block else b"\n\n"
    )
    return header, body
