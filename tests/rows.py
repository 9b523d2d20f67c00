"""Test helpers for building input DataFrames and inspecting results."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopboard.sources import landed

START = datetime(2025, 3, 3, 8)


def timestamp_at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def frame(spark: SparkSession, columns: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(columns)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_departures_json(*records: object) -> str:
    return json.dumps({"departures": list(records)})


def responses(
    spark: SparkSession, *specs: str | dict | None, load_id: str = "001"
) -> DataFrame:
    """Create a responses DataFrame with request IDs from 0. Each spec is a body or a dict of column overrides."""
    defaults = {"load_id": load_id, "site_id": 9, "status": 200, "fetched_at": START}
    rows = [
        {
            "request_id": request_id,
            **defaults,
            **(spec if isinstance(spec, dict) else {"body": spec}),
        }
        for request_id, spec in enumerate(specs)
    ]
    return frame(spark, landed.TABLE_SCHEMAS["site_responses"], rows)


def create_records_df(spark: SparkSession, *documents: str | dict) -> DataFrame:
    payloads = [
        document if isinstance(document, str) else json.dumps(document)
        for document in documents
    ]
    return frame(
        spark,
        "_row_id STRING, _load_id STRING, record STRING",
        [(str(i), "001", payload) for i, payload in enumerate(payloads)],
    )


def make_observation(minute: float, delay_s: int = 0, **columns: object) -> dict:
    """Build a raw row for departure 1 at site 9, polled at `minute`."""
    timestamps = {
        "_ingested_at": timestamp_at(minute),
        "scheduled": timestamp_at(30),
        "expected": timestamp_at(30) + timedelta(seconds=delay_s),
    }
    return {
        "_load_id": "001",
        "_site_id": 9,
        "departure_id": 1,
        "state": "EXPECTED",
        **timestamps,
        **columns,
    }


def create_raw_df(spark: SparkSession, *observations: dict) -> DataFrame:
    rows = [
        {"_row_id": f"{row['_ingested_at']:%d%H%M%S}-{i}", **row}
        for i, row in enumerate(observations)
    ]
    return frame(spark, landed.TABLE_SCHEMAS["departures_raw"], rows)


def create_file_count_probe_df(
    spark: SparkSession, output_dir: Path, column: str
) -> DataFrame:
    """Create a single-partition DataFrame in which `column` alternates between 0 and 1.

    In the last row, `n_begun` is the number of part files in `output_dir` when that row is generated.
    """

    def generate_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from [
            pa.record_batch({column: [0, 1] * 10_000, "n_begun": [0] * 20_000})
        ] * 2
        deadline = time.monotonic() + 20
        while (
            n_files := len(list(output_dir.rglob("part-*")))
        ) < 2 and time.monotonic() < deadline:
            time.sleep(0.05)
        yield pa.record_batch({column: [0], "n_begun": [n_files]})

    return spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, f"{column} BIGINT, n_begun BIGINT"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Nulls sort first."""
    selected_df = df.selectExpr(*(columns or ["*"]))
    sorted_rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(stored: DataFrame) -> Iterator[None]:
    """Temporarily corrupt a table's Parquet files, leaving only the footers intact, so that reading any row fails."""
    backups = {}
    for file in (Path(urlparse(uri).path) for uri in stored.inputFiles()):
        checksum_file = file.with_name(f".{file.name}.crc")
        backups |= {path: path.read_bytes() for path in (file, checksum_file)}
        footer = backups[file][-8 - int.from_bytes(backups[file][-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(backups[file]), b"\0"))
        checksum_file.unlink()
    try:
        yield
    finally:
        for path, content in backups.items():
            path.write_bytes(content)
