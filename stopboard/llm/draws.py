"""Distribute rows by content hash without skew, even when many of them are duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.operators.ordered import SeriesSpec, with_running_sum

_CHUNK_BITS = 12


def with_unique_hashes(parquet_df: DataFrame, hash_col: str) -> DataFrame:
    """Add `file` and `row` metadata to a Parquet scan and salt duplicate values of `hash_col`.

    Each occurrence after the first is rehashed with its occurrence number, so duplicates spread evenly and the set of
    resulting hashes is independent of partitioning. Occurrences are numbered file by file, never all in one task.
    """
    rows = parquet_df.selectExpr(
        "*", "_metadata.file_name AS file", "_metadata.row_index AS row"
    )
    if parquet_df.groupBy(hash_col).count().where("count > 1").isEmpty():
        return rows
    numbered = with_running_sum(
        rows,
        SeriesSpec([hash_col], ["file", "row"], F.col("file")),
        F.lit(1),
        "_repeat",
    )
    return numbered.withColumn(
        hash_col, F.expr(f"IF(_repeat = 1, {hash_col}, xxhash64({hash_col}, _repeat))")
    ).select(rows.columns)


def sort_by_hash(keys: list[str], hash_col: str) -> SeriesSpec:
    """Return a spec that orders the output of `with_unique_hashes` by hash, in chunks of roughly equal size."""
    return SeriesSpec(
        keys, [hash_col, "file", "row"], F.shiftright(hash_col, 64 - _CHUNK_BITS)
    )
