"""Intermediate results, materialized to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stopboard.storage.files import HadoopFileSystem

# Each row group is read by one task. JSON compresses so well that a default-sized group takes minutes to parse.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 * 2**20}


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="stopboard-")


def get_scratch_root(spark: SparkSession) -> str:
    """This library's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/stopboard"
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _create_local_temp_dir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def _write_and_read(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.options(**SMALL_ROW_GROUPS).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and return the result as a plain Parquet scan.

    Unlike `checkpoint()`, this allows downstream column pruning and gives the planner accurate size statistics,
    which Spark uses to decide whether to broadcast.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, "result"))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function `(df, partition_by=None)` that works like `materialize`, but whose files are deleted on exit."""
    scratch_root = get_scratch_root(spark)
    with HadoopFileSystem(spark, scratch_root).temporary_folder(
        scratch_root
    ) as temp_dir:
        yield lambda df, partition_by=None: _write_and_read(
            df, f"{temp_dir}/{uuid4().hex}", partition_by
        )
