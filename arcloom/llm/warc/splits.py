"""Split an archive into byte ranges that tasks can read independently.

Each record belongs to the split it starts in. Record boundaries are detected heuristically, since a
payload may contain a nested archive. Adjacent splits always choose the same boundary, so a false
positive truncates a record in the earlier split and raises an error. A successful read therefore
returns every record exactly once.
"""

from __future__ import annotations

import io
import re
import zlib
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_VERSION = re.compile(rb"WARC/1\.")
_RECORD_HEAD = re.compile(rb"WARC/1\.\d\r?\n(?:[^\r\n]++\r?\n)*?(?i:warc-type):")

_SEARCH_BYTES = 1 << 18
_PROBE_BYTES = 1 << 12


class Split(NamedTuple):
    """The byte range ``[start, end)`` of a file."""

    path: str
    start: int
    end: int


def open_split(file: pa.NativeFile, start: int, end: int) -> io.BufferedReader:
    """Open the records that start in ``[start, end)`` as a standalone archive.

    A file compressed as a single gzip member is not splittable, so its first split reads all of it.
    """
    aligned_start = _find_next_record_start(file, start, end) if start else 0
    aligned_end = (
        _find_next_record_start(file, end, file.size())
        if aligned_start < end
        else aligned_start
    )
    return io.BufferedReader(
        _FileRangeReader(file, aligned_start, aligned_end - aligned_start),
        _SEARCH_BYTES,
    )


def _find_next_record_start(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first likely record start in the range, or ``end`` if none."""
    for chunk_start in range(start, end, _SEARCH_BYTES):
        is_gzip = _GZIP_MAGIC.match(file.read_at(3, 0))
        data = file.read_at(_SEARCH_BYTES + _PROBE_BYTES, chunk_start)
        for match in (_GZIP_MAGIC if is_gzip else _VERSION).finditer(data):
            if match.start() >= min(_SEARCH_BYTES, end - chunk_start):
                break
            probe = data[match.start() : match.start() + _PROBE_BYTES]
            if _RECORD_HEAD.match(_decompress_probe(probe) if is_gzip else probe):
                return chunk_start + match.start()
    return end


def _decompress_probe(probe: bytes) -> bytes:
    try:
        return zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(probe, _PROBE_BYTES)
    except zlib.error:
        return b""


class _FileRangeReader(io.RawIOBase):
    """A seekable file-like view over a byte range of a file."""

    def __init__(self, file: pa.NativeFile, offset: int, length: int) -> None:
        self._file = file
        self._offset = offset
        self._length = length
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {io.SEEK_SET: 0, io.SEEK_CUR: self._at, io.SEEK_END: self._length}
        self._at = origins[whence] + offset
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._length - self._at)
        data = (
            self._file.read_at(read_size, self._offset + self._at)
            if read_size > 0
            else b""
        )
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)
