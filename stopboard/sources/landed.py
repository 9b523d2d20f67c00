"""Readers for the feed's landed tables, each a `<name>.parquet` file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopboard.operators.execution import ensure_parallelism
from stopboard.session import apply_required_settings

TABLE_SCHEMAS = {
    "site_requests": "request_id BIGINT, load_id STRING, site_id BIGINT, requested_at TIMESTAMP_NTZ",
    "site_responses": """
        request_id BIGINT, load_id STRING, site_id BIGINT, status INT, body STRING, fetched_at TIMESTAMP_NTZ""",
    "departure_records": "record_id BIGINT, load_id STRING, extracted_at TIMESTAMP_NTZ, payload STRING",
    "departures_raw": """
        _row_id STRING, _load_id STRING, _site_id BIGINT, _ingested_at TIMESTAMP_NTZ, departure_id BIGINT,
        scheduled TIMESTAMP_NTZ, expected TIMESTAMP_NTZ, state STRING, direction_code BIGINT, destination STRING,
        platform BIGINT, platform__as_string STRING, journey__id BIGINT, journey__crowding STRING, line__id BIGINT,
        line__designation STRING, line__transport_mode STRING, note STRING""",
    "departures_raw__notices": """
        _row_id STRING, _parent_id STRING, _list_idx INT, _load_id STRING, level BIGINT, message STRING""",
    "load_ledger": "load_id STRING, dataset STRING, finished_at TIMESTAMP_NTZ",
    "transit_sites": "site_id BIGINT, site_name STRING, area_name STRING, lat DOUBLE, lon DOUBLE",
}


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_required_settings(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path(data_dir, name))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key lists: one row per site requested by a load."""
    return read(spark, data_dir, "site_requests")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the service responses, partitioned for parallel parsing. Rows sharing a `request_id` are duplicates."""
    return ensure_parallelism(read(spark, data_dir, "site_responses"), "request_id")


def read_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted records as text lines in `payload`, partitioned for parallel parsing."""
    return ensure_parallelism(read(spark, data_dir, "departure_records"), "record_id")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history: one row per departure per poll of a site."""
    return read(spark, data_dir, "departures_raw")


def read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history's child table: one row per notice on a sighting."""
    return read(spark, data_dir, "departures_raw__notices")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger of committed loads for the raw history. A load may have multiple entries."""
    return read(spark, data_dir, "load_ledger")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site catalog."""
    return read(spark, data_dir, "transit_sites")
