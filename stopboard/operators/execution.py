"""Helpers for tuning Spark physical plans and job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_CONCURRENT_JOBS = 8
# Rows are about ten times larger in memory than in Parquet.
_TASKS_PER_SPLIT = 8


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from SQL expressions, evaluating each once per row.

    The optimiser inlines a projected expression into every filter that references it, which would parse a document
    several times. It cannot inline across a generator, so the expressions are wrapped in a single-row generator.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def ensure_parallelism(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition a file scan if it has fewer partitions than cores. Larger inputs are returned unchanged.

    If `key` is given, range-partition on it. IDs increase over time, so each task in a date-partitioned write
    produces few files.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return (
        rows.repartitionByRange(parallelism, key)
        if key
        else rows.repartition(parallelism)
    )


def estimate_partition_count(scan_df: DataFrame) -> int:
    """Estimate how many partitions a file scan needs for each to fit in memory, based on its input splits."""
    return _TASKS_PER_SPLIT * scan_df.rdd.getNumPartitions() or 1


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join itself, which is
    not the case for a side already aggregated on the join key. Null-safe keys hash differently from plain keys,
    forcing a shuffle on both sides. Spark can still broadcast a side that runtime statistics show to be small.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results. All jobs finish before any error is raised."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
