"""Encode and parse WARC records, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

# A gzip member header with one extra field, "sl", which the WARC standard suggests for skipping:
# it holds the member's compressed and uncompressed lengths.
_GZIP_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_SKIP_LENGTHS_STRUCT = struct.Struct("<II")
_MEMBER_HEADER_BYTES = (
    len(_GZIP_MEMBER_PREFIX) + len(_SKIP_FIELD) + _SKIP_LENGTHS_STRUCT.size
)

_MAX_HEADER_LINE = 1 << 24
_PEEK_BYTES = 1024

Headers = dict[str, str]
Record = tuple[int, Headers, bytes | None]


class WarcFormatError(ValueError):
    """Raised when an archive is truncated or contains a malformed record."""


def encode_record(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC record, adding its ``Content-Length`` header."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers)]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError("A header of a record holds a line break")
    header_text = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its length, so readers can skip it."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = _SKIP_LENGTHS_STRUCT.pack(zlib.crc32(record), len(record))
    lengths = _SKIP_LENGTHS_STRUCT.pack(
        _MEMBER_HEADER_BYTES + len(compressed) + len(trailer), len(record)
    )
    return b"".join([_GZIP_MEMBER_PREFIX, _SKIP_FIELD, lengths, compressed, trailer])


def scan_records(
    archive: io.BufferedReader,
    predicate: Callable[[Headers], bool],
    include_blocks: bool,
) -> Iterator[Record]:
    """Yield ``(index, headers, block)`` for matching records, with lowercase header names.

    Headers are parsed first and passed to ``predicate``. Unneeded blocks are skipped in
    uncompressed archives and in gzip members that store their length. In any other gzip stream
    they must be decompressed and discarded.
    """
    try:
        yield from _scan(archive, predicate, include_blocks)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError(f"The archive cannot be inflated: {error}") from error


def _scan(
    archive: io.BufferedReader,
    predicate: Callable[[Headers], bool],
    include_blocks: bool,
) -> Iterator[Record]:
    index = 0
    for stream, is_single_record in _iter_streams(archive):
        while (headers := _read_headers(stream)) is not None:
            length = _parse_content_length(headers)
            block = None
            is_match = predicate(headers)
            if is_match and include_blocks:
                block = stream.read(length)
                if len(block) < length:
                    raise WarcFormatError("The archive ends inside a record")
            elif length and not is_single_record:
                stream.seek(length - 1, io.SEEK_CUR)
                if not stream.read(1):
                    raise WarcFormatError("The archive ends inside a record")
            if is_match:
                yield index, headers, block
            index += 1
            if is_single_record and block is None:
                break


def _iter_streams(archive: io.BufferedReader) -> Iterator[tuple[BinaryIO, bool]]:
    """Yield each decompressed stream and whether it is known to contain a single record."""
    while header := archive.read(_MEMBER_HEADER_BYTES):
        has_skip_field = (
            header[:4] == _GZIP_MEMBER_PREFIX[:4] and header[10:16] == _SKIP_FIELD
        )
        if not has_skip_field or len(header) < _MEMBER_HEADER_BYTES:
            archive.seek(-len(header), io.SEEK_CUR)
            yield (
                gzip.GzipFile(fileobj=archive) if header[:2] == b"\x1f\x8b" else archive
            ), False
            return
        length, _ = _SKIP_LENGTHS_STRUCT.unpack(header[-_SKIP_LENGTHS_STRUCT.size :])
        member = header + archive.read(max(length - len(header), 0))
        if len(member) != length:
            raise WarcFormatError("The archive ends inside a record")
        yield io.BufferedReader(_LazyGzipMember(member), _PEEK_BYTES), True


class _LazyGzipMember(io.RawIOBase):
    """A gzip member that is decompressed incrementally as it is read."""

    def __init__(self, member: bytes) -> None:
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._rest = member

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflater.decompress(self._rest, len(buffer))
        self._rest = self._inflater.unconsumed_tail
        if not data and not self._inflater.eof:
            raise EOFError("a gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)


def _read_headers(stream: BinaryIO) -> Headers | None:
    while (version := stream.readline(_MAX_HEADER_LINE)) in (b"\r\n", b"\n"):
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise WarcFormatError(f"A record starts with {version[:20]!r}")
    lines = []
    while (line := stream.readline(_MAX_HEADER_LINE)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise WarcFormatError("The archive ends inside a record's headers")
        lines.append(line)
    return _parse_fields(b"".join(lines))


def _parse_fields(raw_headers: bytes) -> Headers:
    """Parse header fields, joining continuation lines with spaces and repeated fields with commas."""
    fields: Headers = {}
    name = ""
    for line in raw_headers.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            value = value.strip(" \t\r")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_content_length(headers: Headers) -> int:
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise WarcFormatError(f"A record has the Content-Length {length!r}")
    return int(length)


def split_http(headers: Headers, block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (if any) and payload, decoding chunked transfer encoding."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    first_line_end = block.find(b"\n")
    separator = (
        b"\r\n\r\n" if block[first_line_end - 1 : first_line_end] == b"\r" else b"\n\n"
    )
    head, _, payload = block.partition(separator)
    if b"chunked" in head.lower() and "transfer-encoding" in _parse_fields(head):
        return head, _decode_chunked(payload)
    return head, payload


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Some crawlers keep the header but store the decoded body, which is returned unchanged.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().split(b";")[0], 16)) > 0:
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
    except ValueError:
        return b"".join(chunks) if chunks else body
    return b"".join(chunks)
