"""Header parsing and payload decoding for HTTP messages stored in WARC records."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from dataclasses import dataclass

from stopboard.llm import warc_format
from stopboard.llm.warc_format import Record

# Guard against decompression bombs: payloads that would exceed this size are left compressed.
MAX_DECODED_BYTES = 256 * 2**20

_HEAD_CHUNK_BYTES = 512
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


@dataclass(frozen=True)
class HttpHead:
    """A parsed HTTP header section of `length` bytes. `codings` are listed in the order the server applied them."""

    length: int = 0
    status: int | None = None
    media_type: str | None = None
    codings: tuple[str, ...] = ()

    @classmethod
    def of(cls, record: Record) -> HttpHead:
        """Parse a record's HTTP headers with limited read-ahead. A non-HTTP block is treated entirely as payload."""
        if (
            not record.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return cls()
        n_bytes = _HEAD_CHUNK_BYTES
        while (
            not (
                separator := warc_format.BLANK_LINE.search(
                    buffer := record.block(n_bytes)
                )
            )
            and n_bytes < record.length
        ):
            n_bytes *= 4
        length = separator.end() if separator else len(buffer)
        first_line, fields = warc_format.parse_head(buffer[:length])
        status_match = _STATUS_LINE.match(first_line)
        declared_encodings = f"{fields.get('content-encoding', '')} {fields.get('transfer-encoding', '')}"
        encodings = tuple(
            name
            for name in declared_encodings.lower().replace(",", " ").split()
            if name != "identity"
        )
        return cls(
            length,
            status_match and int(status_match[1]),
            fields.get("content-type"),
            encodings,
        )


def format_head(status: int, media_type: str | None, encodings: str | None) -> bytes:
    """Serialize an HTTP response's status line and headers. `encodings` is a comma-separated list of payload encodings."""
    encoding_names = (encodings or "").replace(",", " ").split()
    fields = {
        "Content-Type": " ".join((media_type or "").split()),
        "Content-Encoding": ", ".join(
            name for name in encoding_names if name != "chunked"
        ),
        "Transfer-Encoding": "chunked" if "chunked" in encoding_names else "",
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"HTTP/1.1 {status} \r\n{lines}\r\n".encode()


def decode(
    payload: bytes, encodings: tuple[str, ...], max_bytes: int = MAX_DECODED_BYTES
) -> tuple[bytes, tuple[str, ...]]:
    """Decode chunked, gzip and deflate encodings in reverse order. Return the payload and any remaining encodings.

    Decoding stops without data loss if an encoding is unsupported, the data is malformed, or the output would
    exceed `max_bytes`.
    """
    while encodings and encodings[-1] in _DECODERS:
        try:
            decoded = _DECODERS[encodings[-1]](payload, max_bytes + 1)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            break
        if len(decoded) > max_bytes:
            break
        payload, encodings = decoded, encodings[:-1]
    return payload, encodings


def _decode_chunked(payload: bytes, n_bytes: int) -> bytes:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)[:n_bytes]
        offset = size_match.end() + size
        chunks.append(payload[size_match.end() : offset])
    raise EOFError("the last chunk is missing")


def _gunzip(payload: bytes, n_bytes: int) -> bytes:
    return gzip.GzipFile(fileobj=io.BytesIO(payload)).read(n_bytes)


def _inflate(payload: bytes, n_bytes: int) -> bytes:
    # Servers send deflate data both with and without the zlib wrapper.
    has_zlib_header = (
        len(payload) >= 2
        and payload[0] & 15 == zlib.DEFLATED
        and int.from_bytes(payload[:2]) % 31 == 0
    )
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
    )
    decoded = decompressor.decompress(payload, n_bytes)
    if not decompressor.eof and len(decoded) < n_bytes:
        raise EOFError("the deflated payload is cut off")
    return decoded


_DECODERS = {
    "chunked": _decode_chunked,
    "gzip": _gunzip,
    "x-gzip": _gunzip,
    "deflate": _inflate,
}
