"""Spark data source for the `warc` format.

Read options, in addition to the file or directory path:

    header_columns    extra columns to extract from header fields, as `column=Field-Name,...`
    payloads          `false` reads only the WARC and HTTP headers and leaves `payload` null
    decode_payloads   `true` dechunks and decompresses payloads. `codings` always lists the remaining encodings
    push_down         `true` evaluates filters on header columns, `http_status` and `media_type` before reading the
                      payload. Spark would also apply pushed filters to later queries on the same DataFrame, so use
                      `warc.read_records` instead of setting this directly
    verify_digests    `true` fails if a response's stored payload does not match its declared SHA-1
    partition_bytes   files are packed into partitions of up to this size, and larger `.gz` files are split.
                      Uncompressed files are not splittable: a record embedded in a payload looks like a real one
    least_partitions  target minimum partition count; the partition size is reduced if there would be fewer

Within a `path`, record order is given by `split_start` (a byte offset in the file), then `record_no`.

Write options: `compression_level` (0 disables compression) and `file_bytes` (the size at which a task rolls over to
a new file).
"""

from __future__ import annotations

import io
import operator
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopboard.llm import shared_files, warc_format, warc_http, warc_splits

FILE_BYTES = 128 * 2**20

# Maps column names to standard WARC header fields.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

_HTTP_COLUMNS = ("http_status", "media_type")
_MIN_SPLIT_BYTES = 8 * 2**20
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 * 2**20
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        fields = ", ".join(
            f"`{column}` STRING" for column in _header_columns(self.options)
        )
        return f"""path STRING, split_start BIGINT, record_no BIGINT, {fields}, content_length BIGINT,
                   headers MAP<STRING, STRING>, http_status INT, media_type STRING, codings STRING, payload BINARY"""

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options)


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    pairs = (
        pair.split("=") for pair in options.get("header_columns", "").split(",") if pair
    )
    return {
        column.strip(): field.strip().lower()
        for column, field in chain(HEADER_COLUMNS.items(), pairs)
    }


def evaluate_filter(predicate: api.Filter, row: Mapping[str, object]) -> bool | None:
    """Evaluate a pushed filter using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


@dataclass(frozen=True)
class FileSplit:
    """The byte range [`start`, `stop`) of a file."""

    path: str
    start: int
    stop: int


class WarcReader(api.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._root = options["path"].rstrip("/")
        self._columns = _header_columns(options)
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._decode = options.get("decode_payloads", "false").lower() == "true"
        self._push_down = options.get("push_down", "false").lower() == "true"
        self._verify = options.get("verify_digests", "false").lower() == "true"
        self._partition_bytes = int(options.get("partition_bytes", FILE_BYTES))
        self._least_partitions = int(options.get("least_partitions", 1))
        self._schema = to_arrow_schema(schema)
        self._warc_conditions: list[api.Filter] = []
        self._http_conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        """Push down filters on header columns, if enabled, and yield the rest for Spark to evaluate."""
        filters_by_column = {
            (column,): self._warc_conditions
            for column in [*self._columns, "content_length"]
        }
        filters_by_column |= {
            (column,): self._http_conditions for column in _HTTP_COLUMNS
        }
        for predicate in filters:
            base_predicate = (
                predicate.child if isinstance(predicate, api.Not) else predicate
            )
            if (
                self._push_down
                and getattr(base_predicate, "attribute", None) in filters_by_column
            ):
                filters_by_column[base_predicate.attribute].append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[api.InputPartition]:
        """Pack file splits into partitions, largest files first. As in Spark, skip names starting with `_` or `.`."""
        filesystem, root = shared_files.resolve_filesystem(self._root)
        root_info = filesystem.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        )
        files = sorted(
            (
                (info.size, info.path.removeprefix(root))
                for info in entries
                if info.is_file
            ),
            reverse=True,
        )
        files = [
            (size, name)
            for size, name in files
            if "/_" not in name and "/." not in name
        ]
        target_bytes = min(
            self._partition_bytes,
            sum(size for size, _ in files) // self._least_partitions,
        )
        split_bytes = min(self._partition_bytes, max(target_bytes, _MIN_SPLIT_BYTES))
        split_groups, current_bytes = [[]], 0
        for size, name in files:
            n_splits = (
                max(1, -(-size // split_bytes))
                if (self._root + name).endswith(".gz")
                else 1
            )
            for start, stop in pairwise(
                size * i // n_splits for i in range(n_splits + 1)
            ):
                if current_bytes and current_bytes + stop - start > target_bytes:
                    split_groups.append([])
                    current_bytes = 0
                split_groups[-1].append(FileSplit(self._root + name, start, stop))
                current_bytes += stop - start
        return [api.InputPartition(splits) for splits in split_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            n_bytes += len(row.get("payload", b""))
            if len(rows) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, split: FileSplit) -> Iterator[dict]:
        with shared_files.open_file(split.path) as file:
            try:
                records = warc_format.read_records(
                    warc_splits.open_range(file, split.start, split.stop)
                )
                for record_no, record in enumerate(records):
                    if row := self._wanted(record):
                        yield row | {
                            "path": split.path,
                            "split_start": split.start,
                            "record_no": record_no,
                        }
            except Exception as error:
                error.add_note(f"while reading {split}")
                raise

    def _wanted(self, record: warc_format.Record) -> dict | None:
        """Convert a record to a row, or return None if it is filtered out. WARC header filters run before HTTP filters."""
        row = {
            column: record.fields.get(field) for column, field in self._columns.items()
        }
        row |= {"content_length": record.length, "headers": record.fields}
        if not all(
            evaluate_filter(predicate, row) for predicate in self._warc_conditions
        ):
            return None
        http_header = warc_http.HttpHead.of(record)
        row |= {"http_status": http_header.status, "media_type": http_header.media_type}
        if not all(
            evaluate_filter(predicate, row) for predicate in self._http_conditions
        ):
            return None
        encodings = http_header.codings
        if self._payloads:
            row["payload"] = record.block()[http_header.length :]
            self._check_digest(row)
            if self._decode:
                row["payload"], encodings = warc_http.decode(row["payload"], encodings)
        return row | {"codings": ", ".join(encodings) or None}

    def _check_digest(self, row: dict) -> None:
        expected_digest = (row["payload_digest"] or "").lower()
        if (
            self._verify
            and row["record_type"] == "response"
            and expected_digest.startswith("sha1:")
        ):
            if expected_digest != warc_format.payload_digest(row["payload"]).lower():
                raise ValueError(
                    f"the payload of {row['record_id']} does not match its digest"
                )


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Write WARC records from rows with a `payload`, any of `HEADER_COLUMNS` and optional extra `headers`.

    If a row has an `http_status`, HTTP headers with its `media_type` and `codings`, if any, are prepended to the
    payload. Tasks write hidden files. Once all tasks succeed, the commit renames only the files from the task
    attempts that Spark accepted, making them visible.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._folder = options["path"]
        self._level = int(options.get("compression_level", 1))
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = shared_files.resolve_filesystem(self._folder)
        filesystem.create_dir(output_dir)
        records = (
            self._encode(row)
            for batch in iterator
            for start in range(0, len(batch), 256)
            for row in batch[start : start + 256].to_pylist()
        )
        file_names = []
        for first_record in records:
            file_names.append(f"part-{uuid4().hex}.warc{'.gz' if self._level else ''}")
            with filesystem.open_output_stream(
                f"{output_dir}/_{file_names[-1]}", None, shared_files.BUFFER_BYTES
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: Iterable[_WarcCommitMessage]) -> None:
        filesystem, output_dir = shared_files.resolve_filesystem(self._folder)
        filesystem.create_dir(output_dir)
        for file_name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/_{file_name}", f"{output_dir}/{file_name}")

    def _encode(self, row: dict) -> bytes:
        fields = {field: row.get(column) for column, field in HEADER_COLUMNS.items()}
        reserved_names = {"content-length", *map(str.lower, fields)}
        fields |= {
            name: value
            for name, value in row.get("headers") or []
            if name.lower() not in reserved_names
        }
        block = row["payload"] or b""
        if row.get("http_status") is not None:
            block = (
                warc_http.format_head(
                    row["http_status"], row.get("media_type"), row.get("codings")
                )
                + block
            )
        record = warc_format.format_record(fields, block)
        return warc_format.gzip_member(record, self._level) if self._level else record
