"""Streaming recovery of records from a partially corrupt WARC file.

A file is a sequence of units: gzip members, uncompressed records, or both. When a unit fails validation, the reader
resynchronizes by scanning from its second byte for the next gzip signature or version line that starts a valid unit.
Every byte therefore belongs to either a valid unit or a gap (a corrupt byte range).
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import BinaryIO

from pledgelake.llm.warc_records import (
    HELD_BYTES,
    VERSION_LINE,
    CorruptRecordError,
    Record,
    read_record,
)

_GZIP_SIGNATURE = b"\x1f\x8b\x08"
_UNIT_START = re.compile(_GZIP_SIGNATURE + b"|" + VERSION_LINE.pattern)
_MAX_SIGNATURE_BYTES = len(b"WARC/1.1\r\n")
_READ_BYTES = 1 << 14


@dataclass(frozen=True)
class Extent:
    """A byte range containing either a valid ``record`` or a gap, with the gap's first error in ``fault``.

    Records and gaps inside a gzip member use the offset and length of that member.
    """

    offset: int
    length: int
    record: Record | None = None
    fault: str | None = None


def recover_records(
    stream: BinaryIO, size: int, in_member: bool = False
) -> Iterator[Extent]:
    """Yield records and gaps in order from a seekable stream of ``size`` bytes. A corrupt gzip member is one gap."""
    offset, gap = 0, None
    while offset < size:
        stream.seek(offset)
        try:
            if not in_member and _is_gzip_member_start(stream):
                extents, end = _open_gzip_member(stream)
            else:
                extents, end = [Extent(0, 0, read_record(stream, size))], stream.tell()
        except CorruptRecordError as error:
            gap = gap or (offset, str(error))
            offset = _find_next_unit_start(stream, offset + 1, size)
            continue
        if gap:
            yield Extent(gap[0], offset - gap[0], fault=gap[1])
        yield from (
            Extent(offset, end - offset, extent.record, extent.fault)
            for extent in extents
        )
        offset, gap = end, None
    if gap:
        yield Extent(gap[0], size - gap[0], fault=gap[1])


def _is_gzip_member_start(stream: BinaryIO) -> bool:
    signature = stream.read(len(_GZIP_SIGNATURE))
    stream.seek(stream.tell() - len(signature))
    return signature == _GZIP_SIGNATURE


def _open_gzip_member(stream: BinaryIO) -> tuple[Iterator[Extent], int]:
    """Verify the checksum of the gzip member at the current position and return its extents and end offset.

    Large members, such as a file compressed as a whole, are decompressed a second time instead of buffered in memory.
    """
    start = stream.tell()
    decompressor = zlib.decompressobj(wbits=31)
    content = BytesIO()
    uncompressed_size = 0
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise CorruptRecordError("gzip member is cut off")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        uncompressed_size += len(chunk)
        if uncompressed_size <= HELD_BYTES:
            content.write(chunk)
    end = stream.tell() - len(decompressor.unused_data)
    if uncompressed_size > HELD_BYTES:
        content = gzip.GzipFile(fileobj=_BoundedReader(stream, start, end), mode="rb")
    return recover_records(content, uncompressed_size, in_member=True), end


def _find_next_unit_start(stream: BinaryIO, offset: int, size: int) -> int:
    """Return the position of the first gzip signature or version line at or after ``offset``, or ``size`` if none."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[-_MAX_SIGNATURE_BYTES:] + chunk
        if match := _UNIT_START.search(buffer):
            return stream.tell() - len(buffer) + match.start()
    return size


class _BoundedReader:
    """A file-like view of a stream's byte range, implementing only the methods ``GzipFile`` needs."""

    def __init__(self, stream: BinaryIO, start: int, end: int):
        self._stream = stream
        self._start = start
        self._end = end
        self.seek(0)

    def seek(self, offset: int) -> None:
        self._stream.seek(self._start + offset)

    def read(self, size: int) -> bytes:
        return self._stream.read(min(size, self._end - self._stream.tell()))
