"""Schemas and validation for departures service records. Required by the models, but not by ingestion."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stopboard.functions import json


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RECORD_SCHEMA = _struct(
    departureId=LongType(),
    scheduled=TimestampNTZType(),
    expected=TimestampNTZType(),
    state=StringType(),
    directionCode=LongType(),
    destination=StringType(),
    platform=LongType(),
    journey=_struct(id=LongType(), crowding=StringType()),
    line=_struct(id=LongType(), designation=StringType(), transportMode=StringType()),
    note=StringType(),
    notices=ArrayType(_struct(level=LongType(), message=StringType())),
)

# A record written by an earlier extraction, including its ingestion metadata.
RECORD_WITH_METADATA_SCHEMA = StructType(
    [*RECORD_SCHEMA, *_struct(_site_id=LongType(), _ingested_at=TimestampNTZType())]
)

ENVELOPE_SCHEMA = _struct(
    departures=ArrayType(_struct(departureId=LongType())),
    stopNotices=RECORD_SCHEMA["notices"].dataType,
    error=StringType(),
)


def departure_fault(record: str) -> str:
    """Return a SQL expression for a parsed departure's validation error: `no_id`, `bad_time`, or null if valid."""
    expected = json.get_field(record, ["expected"])
    has_expected = f"{expected} IS NOT NULL AND NOT is_variant_null({expected})"
    return f"""
        CASE
            WHEN {json.scalar(record, ["departureId"], "long")} IS NULL THEN 'no_id'
            WHEN {json.scalar(record, ["scheduled"], "timestamp_ntz")} IS NULL THEN 'bad_time'
            WHEN {json.scalar(record, ["expected"], "timestamp_ntz")} IS NULL AND {has_expected} THEN 'bad_time'
        END"""
