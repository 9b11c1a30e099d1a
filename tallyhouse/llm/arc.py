"""Parser for the legacy ARC web archive format, versions 1 and 2, plain or gzipped.

A record consists of a header line, a payload of the declared length, and a line break. The file
starts with a `filedesc` record whose version determines the fields of subsequent header lines.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

# URL, IP address, date and content type. Old crawlers wrote spaces in URLs and content types.
_LEADING_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_HEADER_PATTERNS = {
    b"1": re.compile(_LEADING_FIELDS + rb" ?(?<= )(?P<length>\d{1,10})\r?\n"),
    # Version 2 adds result code, checksum, location, offset and file name before the length.
    b"2": re.compile(
        _LEADING_FIELDS + rb" \S+ \S+ \S+ [-\d]+ \S+ (?P<length>\d{1,10})\r?\n"
    ),
}
_FILE_HEADER = b"filedesc:"
_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 16 << 20
# A compressed chunk of this size can expand to about 8 MB.
_INFLATE_BYTES = 8 << 10
_NOT_PADDING = re.compile(rb"[^\0]")

# Exceptions raised when reading a truncated or corrupt gzip stream.
STREAM_ERRORS = (EOFError, zlib.error)


class ArcRecord(NamedTuple):
    """A fetched resource, with the byte `offset` of its record in the uncompressed file."""

    offset: int
    url: str
    ip: str
    fetched_at: datetime
    content_type: str
    content: bytes


class ParseFailure(NamedTuple):
    """A section of a file that could not be parsed."""

    offset: int
    reason: str


def _decompress_members(data: bytes) -> Iterator[bytes]:
    position = 0
    while match := _NOT_PADDING.search(data, position):
        decompressor = zlib.decompressobj(wbits=31)
        position = match.start()
        while not decompressor.eof:
            if not (chunk := data[position : position + _INFLATE_BYTES]):
                raise EOFError("the file ends inside a gzip member")
            yield decompressor.decompress(chunk)
            position += len(chunk) - len(decompressor.unused_data)


class _GzipMemberReader(io.RawIOBase):
    """Streaming reader for multi-member gzip data.

    Archives have one gzip member per record, and `GzipFile` would copy a large buffer for each.
    """

    def __init__(self, data: bytes) -> None:
        self._pieces = filter(None, _decompress_members(data))
        self._piece = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._piece.readinto(buffer):
            return bytes_read
        self._piece = io.BytesIO(next(self._pieces, b""))
        return self._piece.readinto(buffer)


def open_stream(data: bytes) -> BinaryIO:
    """Open a file's bytes as a stream, decompressing lazily if they are gzipped."""
    return (
        io.BufferedReader(_GzipMemberReader(data))
        if data.startswith(b"\x1f\x8b")
        else io.BytesIO(data)
    )


def read_in_chunks(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so that a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise EOFError("the file ends inside a record")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _parse_timestamp(digits: bytes) -> datetime:
    text = digits.decode().ljust(14, "0")
    return datetime.fromisoformat(f"{text[:8]}T{text[8:14]}").replace(tzinfo=UTC)


def parse_arc(data: bytes) -> Iterator[ArcRecord | ParseFailure]:
    """Yield the records of an ARC file, resuming at the next header after a malformed line."""
    stream = open_stream(data)
    version = b"1"
    position = 0
    out_of_sync = False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            offset, position = position, position + len(line)
            if line.isspace():
                continue
            # The length is the last field in both versions, so the v1 pattern suits any file header.
            pattern = _HEADER_PATTERNS[
                b"1" if line.startswith(_FILE_HEADER) else version
            ]
            header = pattern.fullmatch(line)
            if not header and not out_of_sync:
                yield ParseFailure(offset, "unreadable header line")
            if out_of_sync := not header:
                continue
            content = read_in_chunks(stream, int(header["length"]))
            position += len(content)
            if line.startswith(_FILE_HEADER):
                version = content.partition(b" ")[0]
                if version not in _HEADER_PATTERNS:
                    yield ParseFailure(offset, "unknown version")
                    return
                continue
            terminator = stream.readline(_MAX_LINE_BYTES)
            position += len(terminator)
            if out_of_sync := bool(terminator.strip()):
                yield ParseFailure(offset, "wrong declared length")
                continue
            raw_fields = header.group("url", "ip", "content_type")
            url, ip, content_type = (
                field.decode(errors="replace") for field in raw_fields
            )
            try:
                yield ArcRecord(
                    offset,
                    url,
                    ip,
                    _parse_timestamp(header["date"]),
                    content_type,
                    content,
                )
            except ValueError:
                yield ParseFailure(offset, "impossible date")
    except STREAM_ERRORS:
        yield ParseFailure(position, "cut off or damaged")
