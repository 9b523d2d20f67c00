"""File I/O for Python tasks on shared cluster storage: mounted disks, HDFS and object stores."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

BUFFER_BYTES = 2**20

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?:([a-z][\w+.-]*):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri_path)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}{quote(uri_path)}"
    )


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. Concurrent attempts are safe if they write the same bytes."""
    filesystem, fs_path = resolve_filesystem(path)
    directory, _, filename = fs_path.rpartition("/")
    temp_path = f"{directory}/_{filename}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
