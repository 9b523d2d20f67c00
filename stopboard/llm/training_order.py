"""Write token IDs to fixed-stride binary shards in training order.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each sequence a *slot*
(its position in training order), and shard n starts at slot n * `sequences_per_shard`. A trainer reads the shards
sequentially and can resume from any slot with a single seek. The output directory contains:

    shard-000000.bin, ...   raw little-endian unsigned token IDs
    documents/              Parquet: each `doc_id` with its `first_token` and `length` in the unpermuted stream
    layout.json             the `ShardLayout`, written last; the output is incomplete without it
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopboard.llm import arrays, shared_files
from stopboard.llm.draws import sort_by_hash, with_unique_hashes
from stopboard.llm.feistel import Permutation
from stopboard.llm.tokens import Vocabulary, tokenize
from stopboard.operators.ordered import with_running_sum
from stopboard.storage.files import HadoopFileSystem
from stopboard.storage.scratch import SMALL_ROW_GROUPS, get_scratch_root

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 4096

_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class ShardLayout:
    """Layout metadata for a shard directory. The partial sequence, if any, is padded with `pad_id`."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    pad_id: int
    key: int

    @classmethod
    def read(cls, shard_dir: str) -> ShardLayout:
        with shared_files.open_file(f"{shard_dir}/layout.json") as stream:
            return cls(**json.loads(stream.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def id_type(self) -> str:
        return f"<u{self.id_bytes}"

    @property
    def slots(self) -> Permutation:
        """The permutation that maps a sequence's index in the token stream to its slot."""
        return Permutation(self.n_sequences, self.key)


def shard_path(shard_dir: str, shard: int) -> str:
    return f"{shard_dir}/shard-{shard:06}.bin"


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shard_dir: str,
    key: int,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
) -> ShardLayout:
    """Tokenize `docs` and write the shards to a new directory, `shard_dir`.

    The same documents and key produce byte-identical shards regardless of partitioning. Documents are ordered by a
    keyed hash of their ID and tokens. Null or empty text produces only the end token. Every row is written, including
    those with null or duplicate IDs; duplicate rows are shuffled like any other document. Empty input produces a
    layout with no shards. Extra columns are ignored.
    """
    spark = docs.sparkSession
    output_fs = HadoopFileSystem(spark, shard_dir)
    if output_fs.names(shard_dir := output_fs.absolute(shard_dir)):
        raise FileExistsError(shard_dir)
    id_bytes = 2 if vocabulary.largest_id() < 2**16 else 4
    scratch_fs = HadoopFileSystem(spark, scratch_root := get_scratch_root(spark))
    with scratch_fs.temporary_folder(scratch_fs.absolute(scratch_root)) as scratch_dir:
        staging_dir = f"{scratch_dir}/ids"
        tokenized_df = tokenize(docs, vocabulary, id_bytes=id_bytes).select(
            "doc_id",
            "length",
            "ids",
            F.xxhash64(F.lit(str(key)), "doc_id", "ids").alias("rank"),
        )
        tokenized_df.write.options(**SMALL_ROW_GROUPS).parquet(
            staging_dir, compression="zstd"
        )
        _compute_token_offsets(
            spark.read.schema(tokenized_df.schema).parquet(staging_dir)
        ).write.parquet(f"{scratch_dir}/places")
        offsets_df = spark.read.parquet(f"{scratch_dir}/places")
        offsets_df.select("doc_id", "first_token", "length").write.parquet(
            f"{shard_dir}/documents"
        )
        (n_tokens,) = offsets_df.selectExpr("coalesce(sum(length), 0)").first()
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            sequences_per_shard,
            id_bytes,
            vocabulary.end_id,
            key,
        )

        # Partition the offsets by staged file and read each file directly, so token IDs are shuffled only once.
        fragments_df = (
            offsets_df.repartition("file")
            .sortWithinPartitions("file", "row")
            .mapInArrow(
                lambda batches: _split_into_fragments(batches, staging_dir, layout),
                "slot BIGINT, place BIGINT, ids BINARY",
            )
        )
        # Slots are dense, so the range partition bounds are known without sampling.
        n_partitions = max(
            1, min(layout.n_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
        )
        partition_id = F.expr(
            f"int(slot DIV {sequences_per_shard} * {n_partitions} DIV {max(layout.n_shards, 1)})"
        )
        write_stats_df = (
            fragments_df.repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("slot", "place")
            .mapInArrow(
                lambda batches: _write_range(batches, shard_dir, layout),
                "n_bytes BIGINT",
            )
        )
        (n_bytes,) = write_stats_df.selectExpr("coalesce(sum(n_bytes), 0)").first()
    if n_bytes != n_tokens * id_bytes:
        raise OSError(f"{shard_dir} got {n_bytes // id_bytes} of {n_tokens} ids")
    output_fs.create_text(f"{shard_dir}/layout.json", json.dumps(asdict(layout)))
    return layout


def read_sequences(
    shard_dir: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the token IDs for each slot in [`start`, `stop`), in training order. Does not require Spark."""
    layout = ShardLayout.read(shard_dir)
    slots = range(layout.n_sequences)[start:stop]
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.sequences_per_shard
    ):
        with shared_files.open_file(shard_path(shard_dir, shard)) as stream:
            for batch in batched(shard_slots, _ROWS_PER_BATCH):
                data = stream.read_at(
                    len(batch) * layout.stride,
                    batch[0] % layout.sequences_per_shard * layout.stride,
                )
                yield from np.frombuffer(data, layout.id_type).reshape(
                    len(batch), layout.sequence_length
                )


def scan_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return one row per sequence: `slot`, `shard`, `byte_offset`, unpermuted `sequence_no`, `ids` and unpadded `length`."""
    layout = ShardLayout.read(
        shard_dir := HadoopFileSystem(spark, shard_dir).absolute(shard_dir)
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in map(
                np.array, batched(batch["id"].to_pylist(), _ROWS_PER_BATCH)
            ):
                ids = pa.array(
                    [
                        ids.tobytes()
                        for ids in read_sequences(shard_dir, slots[0], slots[-1] + 1)
                    ]
                )
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence_no": layout.slots.invert(slots),
                        "ids": ids,
                    }
                )

    slots_df = spark.range(0, layout.n_sequences, 1, max(layout.n_shards, 1))
    return slots_df.mapInArrow(
        read_partition, "slot BIGINT, sequence_no BIGINT, ids BINARY"
    ).selectExpr(
        "slot",
        f"slot DIV {layout.sequences_per_shard} AS shard",
        f"slot % {layout.sequences_per_shard} * {layout.stride} AS byte_offset",
        "sequence_no",
        "ids",
        f"least({layout.n_tokens} - sequence_no * {layout.sequence_length}, {layout.sequence_length}) AS length",
    )


def documents_by_sequence(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return the ordered `doc_ids` that contribute tokens to each `sequence_no`."""
    seq_len = ShardLayout.read(
        HadoopFileSystem(spark, shard_dir).absolute(shard_dir)
    ).sequence_length
    sequence_no = F.expr(
        f"explode(sequence(first_token DIV {seq_len}, (first_token + length - 1) DIV {seq_len}))"
    )
    return (
        spark.read.parquet(f"{shard_dir}/documents")
        .withColumn("sequence_no", sequence_no)
        .groupBy("sequence_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first_token, doc_id))).doc_id AS doc_ids"
            )
        )
    )


def _compute_token_offsets(staged_df: DataFrame) -> DataFrame:
    """Compute the `first_token` offset of each staged (`file`, `row`) using a distributed running sum."""
    lengths_df = with_unique_hashes(staged_df, "rank").drop("ids")
    cumulative_df = with_running_sum(
        lengths_df, sort_by_hash([], "rank"), F.col("length"), "stop"
    )
    return cumulative_df.selectExpr(
        "file", "row", "doc_id", "stop - length AS first_token", "length"
    )


def _split_into_fragments(
    batches: Iterable[pa.RecordBatch], staging_dir: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and compress the fragments for the shuffle.

    `batches` holds the documents' token offsets and must cover whole staged files.
    """
    seq_len = layout.sequence_length
    compressor = zstandard.ZstdCompressor(1)
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["first_token"].to_pylist())
    )
    for file_name, file_rows in groupby(rows, itemgetter(0)):
        with shared_files.open_file(f"{staging_dir}/{file_name}") as stream:
            for batch in pq.ParquetFile(stream).iter_batches(
                _ROWS_PER_BATCH, columns=["ids"], use_threads=False
            ):
                data, offsets = arrays.flatten_bytes(batch["ids"])
                doc_starts = np.fromiter(
                    map(itemgetter(1), file_rows), np.int64, len(batch)
                )
                doc_ends = doc_starts + np.diff(offsets) // layout.id_bytes
                fragment_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
                seq_indices = arrays.concat_ranges(
                    doc_starts // seq_len, fragment_counts
                )
                starts = np.maximum(
                    np.repeat(doc_starts, fragment_counts), seq_indices * seq_len
                )
                sizes = (
                    np.minimum(
                        np.repeat(doc_ends, fragment_counts),
                        (seq_indices + 1) * seq_len,
                    )
                    - starts
                )
                fragments = [
                    compressor.compress(chunk)
                    for chunk in np.split(data, np.cumsum(sizes)[:-1] * layout.id_bytes)
                ]
                yield pa.record_batch(
                    {
                        "slot": layout.slots.apply(seq_indices),
                        "place": starts % seq_len,
                        "ids": fragments,
                    }
                )


def _write_range(
    fragments: Iterable[pa.RecordBatch], shard_dir: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write sorted fragments to shards and yield the unpadded byte count. Idempotent across task retries."""
    decompressor = zstandard.ZstdDecompressor()
    padding = np.full(layout.sequence_length, layout.pad_id, layout.id_type).tobytes()
    rows = (
        row
        for batch in fragments
        for row in zip(batch["slot"].to_pylist(), batch["ids"].to_pylist())
    )
    n_bytes = 0
    for shard, shard_rows in groupby(
        rows, lambda row: row[0] // layout.sequences_per_shard
    ):
        with shared_files.create_file(shard_path(shard_dir, shard)) as stream:
            for _, slot_rows in groupby(shard_rows, itemgetter(0)):
                ids = b"".join(
                    decompressor.decompress(fragment) for _, fragment in slot_rows
                )
                stream.write(ids + padding[len(ids) :])
                n_bytes += len(ids)
    yield pa.record_batch({"n_bytes": [n_bytes]})
