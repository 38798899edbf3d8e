"""Serialize, parse and validate individual WARC records (ISO 28500)."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Mapping
from dataclasses import dataclass
from typing import BinaryIO

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_END = b"\r\n\r\n"
# Maximum number of bytes to buffer in memory based on unvalidated input.
HELD_BYTES = 16 << 20

_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_FIELD = re.compile(r"([!-9;-~]+):([^\r\n]*)\r\n")
_CONTINUATION = re.compile(r"[ \t]([^\r\n]*)\r\n")
_END_OF_HTTP_HEADER = re.compile(rb"\r?\n\r?\n")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when archive data fails validation. The message identifies the failed check."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record: header fields keyed by lowercase name, and the content block."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes | None:
        """The raw body for HTTP messages, the entire block for other content, or None for revisit records."""
        if self.fields["warc-type"] == "revisit":
            return None
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        separator = _END_OF_HTTP_HEADER.search(self.block)
        return self.block[separator.end() :] if separator else b""


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length and omitting ``fields`` that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, RECORD_END])


def read_record(stream: BinaryIO, stream_size: int) -> Record:
    """Read the record at the current stream position, raising ``CorruptRecordError`` if it is invalid."""
    if not VERSION_LINE.fullmatch(stream.read(len(b"WARC/1.1\r\n"))):
        raise CorruptRecordError("no version line")
    fields = _read_fields(stream)
    if not fields.keys() >= _REQUIRED_FIELDS or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("incomplete header")
    record = Record(
        fields, _read_block(stream, int(fields["content-length"]), stream_size)
    )
    if not _matches_digest(record.block, fields.get("warc-block-digest")):
        raise CorruptRecordError("wrong block digest")
    # The block digest already covers the payload, and crawlers differ on whether to dechunk payloads before hashing.
    if "warc-block-digest" not in fields and not _matches_digest(
        record.payload, fields.get("warc-payload-digest")
    ):
        raise CorruptRecordError("wrong payload digest")
    return record


def _read_block(stream: BinaryIO, content_length: int, stream_size: int) -> bytes:
    """Read the content block. For large blocks, verify the record terminator before loading the block into memory."""
    start = stream.tell()
    if start + content_length + len(RECORD_END) > stream_size:
        raise CorruptRecordError("record is cut off")
    if content_length > HELD_BYTES:
        stream.seek(start + content_length)
        _read_record_end(stream)
        stream.seek(start)
    block = stream.read(content_length)
    _read_record_end(stream)
    return block


def _read_record_end(stream: BinaryIO) -> None:
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise CorruptRecordError("wrong content length")


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the blank line. A duplicate required field indicates two concatenated headers."""
    fields, name = {}, None
    while (raw_line := stream.readline(HELD_BYTES)) != b"\r\n":
        line = raw_line.decode(errors="replace")
        if name and (continuation := _CONTINUATION.fullmatch(line)):
            fields[name] += f" {continuation[1].strip()}"
            continue
        field = _FIELD.fullmatch(line)
        if not field or (
            (name := field[1].lower()) in fields and name in _REQUIRED_FIELDS
        ):
            raise CorruptRecordError("malformed header")
        fields[name] = (
            f"{fields[name]}, {field[2].strip()}"
            if name in fields
            else field[2].strip()
        )
    return fields


def _matches_digest(content: bytes | None, digest_header: str | None) -> bool:
    """Check ``content`` against a Base32 or hex digest such as ``sha1:...``. Return True if it can't be checked."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if content is None or algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )
