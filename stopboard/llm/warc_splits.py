"""Read byte ranges of a compressed archive so that large files can be split across tasks.

Both ends of a range are advanced to the next gzip member that starts with a WARC record. Adjacent ranges resolve
their shared boundary to the same offset, so each record is read exactly once. If a boundary ever fell inside a record,
the preceding range would fail with a truncation error rather than silently return incorrect results.
"""

from __future__ import annotations

import io
import re
import zlib

import pyarrow as pa

from stopboard.llm import shared_files
from stopboard.llm.warc_format import GZIP_WINDOW, RECORD_MAGIC

_GZIP_MEMBER_PATTERN = re.compile(rb"\x1f\x8b\x08")
_READ_CHUNK_BYTES = 2**14
# Upper bound on the size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 2**16


def open_range(file: pa.NativeFile, start: int, stop: int) -> io.BufferedReader:
    """Open a stream over the records assigned to the byte range [`start`, `stop`). Offsets match those of `file`."""
    aligned_start = start and _find_next_boundary(file, start, stop)
    aligned_stop = (
        _find_next_boundary(file, stop, file.size())
        if aligned_start < stop
        else aligned_start
    )
    file.seek(aligned_start)
    return io.BufferedReader(
        _BoundedReader(file, aligned_stop), shared_files.BUFFER_BYTES
    )


def _find_next_boundary(file: pa.NativeFile, start: int, stop: int) -> int:
    """Return the offset of the first record boundary in [`start`, `stop`), or `stop` if there is none."""
    for chunk_start in range(start, stop, shared_files.BUFFER_BYTES):
        data = file.read_at(
            min(shared_files.BUFFER_BYTES, stop - chunk_start) + 2, chunk_start
        )
        for offset in (
            chunk_start + match.start() for match in _GZIP_MEMBER_PATTERN.finditer(data)
        ):
            if _is_record_boundary(file, offset):
                return offset
    return stop


def _is_record_boundary(file: pa.NativeFile, offset: int) -> bool:
    """Check whether a WARC record starts at `offset`.

    Valid gzip members must continue far enough to rule out an archive embedded in a payload.
    """
    try:
        prefix = zlib.decompressobj(GZIP_WINDOW).decompress(
            file.read_at(_READ_CHUNK_BYTES, offset), len(RECORD_MAGIC)
        )
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES, file.size())
        while prefix == RECORD_MAGIC and offset < lookahead_end:
            offset = _find_member_end(file, offset)
    except (zlib.error, EOFError):
        return False
    return prefix == RECORD_MAGIC


def _find_member_end(file: pa.NativeFile, offset: int) -> int:
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    while not decompressor.eof:
        if not (data := file.read_at(_READ_CHUNK_BYTES, offset)):
            raise EOFError
        decompressor.decompress(data)
        offset += len(data)
    return offset - len(decompressor.unused_data)


class _BoundedReader(io.RawIOBase):
    """A file wrapper that reports EOF at offset `stop`."""

    def __init__(self, file: pa.NativeFile, stop: int) -> None:
        self._file, self._stop = file, stop

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        data = self._file.read(max(0, min(len(buffer), self._stop - self._file.tell())))
        buffer[: len(data)] = data
        return len(data)
