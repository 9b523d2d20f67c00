"""Parse and serialize WARC records (ISO 28500), either uncompressed or as one gzip member per record.

Headers are parsed first and the content block is read lazily. Unread blocks are skipped with a seek in uncompressed
files, and are never decompressed if their gzip member declares its length in the `sl` extra field.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO

RECORD_MAGIC = b"WARC/"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
GZIP_WINDOW = 16 + zlib.MAX_WBITS

_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with no timestamp and a single 8-byte extra subfield, "sl", which holds the member and record sizes.
_SIZED_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_SIZED_HEADER_BYTES = len(_SIZED_HEADER) + 8
_INFLATE_CHUNK_BYTES = 1024


class Record:
    """A WARC record with header `fields` (keyed by lowercase name) and a lazily read block of `length` bytes.

    `buffer` holds the start of the block. `read(n)` returns at least the block's next n bytes and is only valid
    until the reader advances to the next record.
    """

    def __init__(
        self, header: bytes, read: Callable[[int], bytes], buffer: bytes = b""
    ) -> None:
        _, self.fields = parse_head(header)
        if (
            not header.lstrip().startswith(RECORD_MAGIC)
            or not self.fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"not the start of a WARC record: {header[:40]!r}")
        self.length = int(self.fields["content-length"])
        self._read, self._seen = read, buffer

    def block(self, max_bytes: int | None = None) -> bytes:
        """Return the content block, limited to the first `max_bytes` if given."""
        n_bytes = self.length if max_bytes is None else min(max_bytes, self.length)
        if len(self._seen) < n_bytes or n_bytes == self.length:
            self._seen += self._read(max(n_bytes - len(self._seen), 0))
        return _require_complete_block(self._seen, n_bytes)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + b32encode(sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields set to None and replacing line breaks in values with spaces."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_lines = [
        "WARC/1.1",
        *(re.sub("[\r\n]", " ", line) for line in lines),
        f"Content-Length: {len(block)}",
    ]
    return b"%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(header_lines).encode(), block)


def gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _SIZED_HEADER
        + struct.pack("<II", _SIZED_HEADER_BYTES + len(body), len(record))
        + body
    )


def parse_head(header: bytes) -> tuple[str, dict[str, str]]:
    """Parse a WARC or HTTP header into its first line and a dict of fields keyed by lowercase name."""
    first_line, *lines = (
        _FOLDED_LINE.sub(" ", header.decode(errors="replace")).strip().split("\n")
    )
    fields = (line.partition(":") for line in lines)
    return first_line, {
        name.strip().lower(): value.strip() for name, _, value in fields
    }


def read_records(stream: io.BufferedReader) -> Iterator[Record]:
    """Yield the WARC records in `stream`. Non-WARC data and truncated records raise an error."""
    while member := _read_sized_member(stream):
        yield _inflate_headers(member)
    yield from _read_uncompressed_records(
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _require_complete_block(block: bytes, length: int) -> bytes:
    if len(block) < length:
        raise ValueError("a WARC record is cut off")
    return block[:length]


def _read_uncompressed_records(stream: BinaryIO) -> Iterator[Record]:
    for line in stream:
        if not line.strip():
            continue
        header_lines = [line]
        while line.startswith(RECORD_MAGIC) and header_lines[-1].strip():
            header_lines.append(stream.readline())
        record = Record(b"".join(header_lines), stream.read)
        block_end = stream.tell() + record.length
        yield record
        stream.seek(block_end)
        _require_complete_block(stream.read(2), 2)


def _read_sized_member(stream: BinaryIO) -> bytes | None:
    """Return the next gzip member, still compressed, if it declares its size. Otherwise seek back and return None."""
    start = stream.tell()
    header = stream.read(_SIZED_HEADER_BYTES)
    if header[:4] == _SIZED_HEADER[:4] and header[10:-8] == _SIZED_HEADER[10:]:
        size, _ = struct.unpack("<II", header[-8:])
        member = header + stream.read(max(size - len(header), 1))
        if len(member) == size and member[-4:] == header[-4:]:
            return member
    stream.seek(start)
    return None


def _inflate_headers(member: bytes) -> Record:
    decompressor, buffer = zlib.decompressobj(GZIP_WINDOW), b""

    def decompress(n_bytes: int) -> bytes:
        # Read slightly past the end of the block so that zlib verifies the member's checksum.
        return decompressor.decompress(
            decompressor.unconsumed_tail if buffer else member,
            n_bytes + _INFLATE_CHUNK_BYTES,
        )

    while not (separator := BLANK_LINE.search(buffer)):
        if not (chunk := decompress(len(buffer))):
            raise ValueError("a WARC record is cut off")
        buffer += chunk
    return Record(buffer[: separator.start()], decompress, buffer[separator.end() :])
