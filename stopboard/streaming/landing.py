"""Parquet landing zones, with support for replaying stored rows through them for a backfill."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopboard.functions.times import period_index
from stopboard.session import apply_required_settings
from stopboard.storage.files import HadoopFileSystem
from stopboard.storage.scratch import SMALL_ROW_GROUPS

DELIVERY_COLUMN = "delivery"


@dataclass(frozen=True)
class Landing:
    """A directory, scanned recursively, that continuously receives Parquet files with `schema`."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return a stream that reads each file once. A micro-batch takes all new files, up to `max_bytes_per_batch`."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.parquet(self.folder)

    def replay(self, df: DataFrame) -> Iterator[None]:
        """Land `df` in the order of its date or integer `delivery` column, yielding after each delivery.

        All files are written in one pass to a directory hidden from the stream, then moved into the landing zone.
        Each task buffers one small row group per delivery it has a file open for, rather than all of its rows.
        """
        apply_required_settings(df.sparkSession)
        fs = HadoopFileSystem(self.spark, self.folder)
        replay_id = uuid4().hex
        staging_dir = f"{self.folder}/_{replay_id}"
        df.write.options(**SMALL_ROW_GROUPS).partitionBy(DELIVERY_COLUMN).parquet(
            staging_dir
        )
        delivery_dirs = [
            entry
            for entry in fs.names(staging_dir)
            if entry.startswith(DELIVERY_COLUMN)
        ]
        for index, delivery_dir in enumerate(
            sorted(delivery_dirs, key=lambda entry: (len(entry), entry))
        ):
            fs.rename(
                f"{staging_dir}/{delivery_dir}", f"{self.folder}/{replay_id}-{index}"
            )
            yield
        if not delivery_dirs:
            # An empty file still triggers a micro-batch, so the stream creates its tables.
            df.drop(DELIVERY_COLUMN).write.parquet(f"{self.folder}/{replay_id}")
            yield


def in_deliveries(
    df: DataFrame, time_column: str, num_deliveries: int = 3
) -> DataFrame:
    """Add a `delivery` column that splits the range of `time_column` into `num_deliveries` equal-width buckets."""
    epoch_seconds = period_index(time_column, 1)
    min_time, max_time = df.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    return df.withColumn(
        DELIVERY_COLUMN,
        F.width_bucket(
            epoch_seconds,
            F.lit(min_time or 0),
            F.lit((max_time or 0) + 1),
            num_deliveries,
        ),
    )
