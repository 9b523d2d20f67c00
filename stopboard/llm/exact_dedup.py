"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-Oka, 1983).

Hashes are used only to route records. Equality is decided by a full byte comparison in an open-addressing hash table.

1. Each scan task deduplicates its own rows, flushing its hash table whenever it fills. Even a text that makes up a
   third of the corpus yields one record per flush, and its document ids stay in lists of bounded length, outside
   the hash shuffle.
2. A shuffle by hash is the first level of partitioning.
3. A partition that does not fit in the hash table is split recursively into spill files, with a new hash seed at
   each level, until every bucket fits.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import batched, chain
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.llm import corpus, shared_files
from stopboard.storage.files import HadoopFileSystem
from stopboard.storage.scratch import materialize, scratch_space, get_scratch_root

MAX_TABLE_BYTES = 64 * 2**20

_FAN_OUT = 16
_ROWS_PER_BATCH = 4096
# Python memory overhead per table entry (excluding its content) and per member.
_ENTRY_BYTES, _MEMBER_BYTES = 256, 128


@dataclass(slots=True)
class Entry:
    content: bytes
    members: list


class ContentHashTable:
    """An open-addressing hash table with linear probing that merges the members of entries with equal content."""

    def __init__(self) -> None:
        self.entries: list[Entry] = []
        self._slots: list[Entry | None] = [None] * 16
        self._bytes = 0

    def fill(
        self, entries: Iterator[Entry], max_bytes: int, min_contents: int = 1
    ) -> bool:
        """Insert entries until the input is exhausted (returns True) or the table is full (returns False).

        The table is full once it exceeds `max_bytes` and holds at least `min_contents` distinct contents.
        """
        for entry in entries:
            slot = self._find(entry.content)
            self._bytes += _MEMBER_BYTES * len(entry.members)
            if (existing := self._slots[slot]) is not None:
                existing.members += entry.members
            else:
                self._slots[slot] = entry
                self.entries.append(entry)
                self._bytes += _ENTRY_BYTES + len(entry.content)
                if 2 * len(self.entries) > len(self._slots):
                    self._grow()
            if self._bytes > max_bytes and len(self.entries) >= min_contents:
                return False
        return True

    def _find(self, content: bytes) -> int:
        slot = xxhash.xxh3_64_intdigest(content) % len(self._slots)
        while (
            existing := self._slots[slot]
        ) is not None and existing.content != content:
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for entry in self.entries:
            self._slots[self._find(entry.content)] = entry


def find_exact_duplicates(
    docs: DataFrame, max_bytes: int = MAX_TABLE_BYTES
) -> DataFrame:
    """Group documents by identical text and return one row per document with its duplicate group.

    The columns are `doc_id`, `keep_id` (the group's largest id), `group_size`, `kept`, `text_sha256` and `text_hash`.
    Each task holds about `max_bytes` of text in memory at a time, or a single text if that is larger.

    Null and empty texts are treated as equal, and null ids sort lowest. Duplicate rows are all returned and counted,
    and exactly one row per group is marked `kept`. Empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.selectExpr(
        f"{corpus.DOC_ID} AS doc_id", f"CAST({corpus.TEXT} AS BINARY) AS content"
    )
    fs = HadoopFileSystem(spark, scratch_root := get_scratch_root(spark))
    with scratch_space(spark) as checkpoint, fs.temporary_folder(
        fs.absolute(scratch_root)
    ) as spill_folder:
        records = checkpoint(
            rows.mapInArrow(
                lambda batches: _deduplicate_partition(batches, max_bytes),
                "content BINARY, ids ARRAY<BIGINT>",
            )
            .withColumn("ids", F.sort_array("ids", asc=False))
            .withColumns(
                {
                    "record": F.monotonically_increasing_id(),
                    "text_hash": F.xxhash64("content"),
                }
            )
        )
        groups = (
            records.selectExpr(
                "record",
                "text_hash",
                "content",
                "ids[0] AS top_id",
                "size(ids) AS copies",
            )
            .repartition("text_hash")
            .mapInArrow(
                lambda batches: _resolve(batches, max_bytes, spill_folder),
                "record BIGINT, keep_id BIGINT, group_size BIGINT, leads BOOLEAN, text_sha256 STRING",
            )
        )
        return materialize(
            records.drop("content")
            .join(groups, "record")
            .selectExpr("*", "posexplode(ids) AS (place, doc_id)")
            .selectExpr(
                "doc_id",
                "keep_id",
                "group_size",
                "leads AND place = 0 AS kept",
                "text_sha256",
                "text_hash",
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, max_bytes: int = MAX_TABLE_BYTES
) -> DataFrame:
    """Keep the row with the largest `doc_id` in each group from `find_exact_duplicates`, preserving all columns."""
    return corpus.filter_documents(
        docs, find_exact_duplicates(docs, max_bytes).where("kept")
    )


def _deduplicate_partition(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    entries = (
        Entry(content.as_py(), [doc_id])
        for batch in batches
        for doc_id, content in zip(batch["doc_id"].to_pylist(), batch["content"])
    )
    schema = pa.schema({"content": pa.binary(), "ids": pa.list_(pa.int64())})
    exhausted = False
    while not exhausted:
        table = ContentHashTable()
        exhausted = table.fill(entries, max_bytes)
        for chunk in batched(table.entries, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [
                    [entry.content for entry in chunk],
                    [entry.members for entry in chunk],
                ],
                schema,
            )


def _resolve(
    batches: Iterable[pa.RecordBatch], max_bytes: int, spill_folder: str
) -> Iterator[pa.RecordBatch]:
    """Annotate each record in a partition with the details of its duplicate group."""

    def build_group_rows(group: Entry) -> list[tuple]:
        canonical_record, keep_id, _ = max(
            group.members,
            key=lambda member: (member[1] is not None, member[1], member[0]),
        )
        group_size = sum(count for _, _, count in group.members)
        digest = hashlib.sha256(group.content).hexdigest()
        return [
            (record, keep_id, group_size, record == canonical_record, digest)
            for record, _, _ in group.members
        ]

    entries = (
        Entry(content.as_py(), [(record.as_py(), max_id.as_py(), count.as_py())])
        for batch in batches
        for record, _, content, max_id, count in zip(*batch.columns)
    )
    int64 = pa.int64()
    schema = pa.schema(
        dict(
            record=int64,
            keep_id=int64,
            group_size=int64,
            leads=pa.bool_(),
            text_sha256=pa.string(),
        )
    )
    rows = chain.from_iterable(
        map(build_group_rows, merge_duplicates(entries, max_bytes, spill_folder))
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)


def merge_duplicates(
    entries: Iterator[Entry], max_bytes: int, spill_folder: str, depth: int = 1
) -> Iterator[Entry]:
    """Yield one merged entry per distinct content, spilling recursively when the table exceeds `max_bytes`.

    A bucket with a single distinct content is never spilled, since no hash could split it.
    """
    table = ContentHashTable()
    if table.fill(entries, max_bytes, min_contents=2):
        yield from table.entries
        return
    fs, path_prefix = shared_files.resolve_filesystem(f"{spill_folder}/{uuid4().hex}")
    counts = [0] * _FAN_OUT
    with ExitStack() as stack:
        spill_streams = {}
        for entry in chain(table.entries, entries):
            bucket = xxhash.xxh64_intdigest(entry.content, depth) % _FAN_OUT
            if bucket not in spill_streams:
                stream = fs.open_output_stream(
                    f"{path_prefix}-{bucket}.zst", buffer_size=shared_files.BUFFER_BYTES
                )
                spill_streams[bucket] = stack.enter_context(stream)
            pickle.dump((entry.content, entry.members), spill_streams[bucket])
            counts[bucket] += 1
    del table
    for bucket in spill_streams:
        with fs.open_input_stream(
            f"{path_prefix}-{bucket}.zst", buffer_size=shared_files.BUFFER_BYTES
        ) as stream:
            spilled = (Entry(*pickle.load(stream)) for _ in range(counts[bucket]))
            yield from merge_duplicates(spilled, max_bytes, spill_folder, depth + 1)
        fs.delete_file(f"{path_prefix}-{bucket}.zst")
