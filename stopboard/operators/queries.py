"""Standalone queries that run each ingestion step against a directory of landed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopboard.functions import json
from stopboard.operators import census, normalize
from stopboard.operators import responses as steps
from stopboard.operators.columns import cast_columns
from stopboard.operators.execution import skew_safe_join, run_concurrently
from stopboard.operators.parsing import filter_json_objects
from stopboard.sources import landed
from stopboard.sources.departure_feed import ENVELOPE_SCHEMA
from stopboard.storage.scratch import materialize, scratch_space
from stopboard.storage.store import STAGING, Store


def _read_unique_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return landed.responses(spark, sf_dir).dropDuplicates(["request_id"])


def _read_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_json_objects(landed.read_record_lines(spark, sf_dir))


def _json_field_sql(json_sql: str, key: str, data_type: str) -> str:
    return json.scalar(json.parse_valid(json_sql), [key], data_type)


def require_ok(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return responses from loads that pass the strict status check, excluding loads that would make it raise."""
    columns = ["request_id", "load_id", "site_id", "status"]
    statuses = materialize(
        landed.read(spark, sf_dir, "site_responses").select(*columns).distinct()
    )
    valid_df = skew_safe_join(
        statuses,
        statuses.where(~steps.has_success_status()).select("load_id").distinct(),
        ["load_id"],
        "left_anti",
    )
    # Materialize first so the optimiser cannot push the check down below the join.
    return steps.require_ok(materialize(valid_df))


def decode_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each response envelope with an explicit schema and return departure and notice counts and any error."""
    return steps.decode_json(
        _read_unique_responses(spark, sf_dir), ENVELOPE_SCHEMA, strict=False
    ).selectExpr(
        "request_id",
        "document IS NOT NULL AS is_object",
        "array_size(document.departures) AS n_departures",
        "array_size(document.stopNotices) AS n_stop_notices",
        "document.error",
    )


def validate_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each response's validation result: `ok` with a record count, or the error that would fail its load."""
    validated_df = steps.validate_responses(landed.responses(spark, sf_dir))
    return validated_df.select(
        "request_id", "site_id", "verdict", "n_records"
    ).distinct()


def extract_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the record count and first departure id for each valid response."""
    valid_df = steps.validate_responses(landed.responses(spark, sf_dir)).where(
        "verdict = 'ok'"
    )
    first_id_sql = _json_field_sql("get(records, 0)", "departureId", "long")
    extracted_df = steps.extract_records(valid_df)
    return extracted_df.selectExpr(
        "request_id",
        "site_id",
        "size(records) AS n_records",
        f"{first_id_sql} AS first_departure_id",
    ).distinct()


def explode_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode valid responses into one row per record, with its array position and departure id."""
    records = steps.extract_valid_records(_read_unique_responses(spark, sf_dir))
    return records.selectExpr(
        "request_id",
        "site_id",
        "list_pos",
        f"{_json_field_sql('record', 'departureId', 'long')} AS departure_id",
    )


def tag_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's source site id alongside the payload's site id, which it overrides."""
    tagged_df = steps.tag_source(
        steps.extract_valid_records(_read_unique_responses(spark, sf_dir))
    )
    return tagged_df.selectExpr(
        "request_id",
        "list_pos",
        "_site_id",
        f"{_json_field_sql('record', '_site_id', 'long')} AS claimed_site_id",
    )


def stamp_ingested_at(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's ingestion timestamp as an ISO 8601 string."""
    records = steps.add_ingested_at(
        steps.extract_valid_records(_read_unique_responses(spark, sf_dir)), as_text=True
    )
    return records.select("request_id", "list_pos", steps.INGESTED_AT)


def add_record_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records from valid responses as JSON strings with the site id and ingestion timestamp embedded."""
    metadata_cols = ["_site_id", steps.INGESTED_AT]
    records = steps.add_ingested_at(
        steps.tag_source(
            steps.extract_valid_records(_read_unique_responses(spark, sf_dir))
        ),
        as_text=True,
    )
    n_fields_sql = "size(array_distinct(json_object_keys(record))) AS n_fields"
    return steps.embed_fields(records, metadata_cols).selectExpr(
        "request_id", "list_pos", *metadata_cols, n_fields_sql, "record"
    )


def add_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the load id and deterministic row id for each extracted line."""
    return steps.add_lineage(
        landed.read(spark, sf_dir, "departure_records"), ["record_id"]
    ).select("record_id", "_load_id", "_row_id")


def infer_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every path and JSON type in the records of valid responses."""
    return census.infer_schema(
        steps.extract_valid_records(_read_unique_responses(spark, sf_dir))
    )


def infer_record_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every path and JSON type in the extracted records."""
    return census.infer_schema(_read_records(spark, sf_dir))


def find_name_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find paths in the extracted records that map to the same column name."""
    return census.name_collisions(_read_records(spark, sf_dir))


def type_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List string fields in the extracted records that are inferred as timestamps, with their parsed value ranges."""
    return census.infer_timestamp_fields(_read_records(spark, sf_dir))


def flatten_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten records and select the main columns. Records with name collisions go to `staging.records_set_aside`."""
    records = _read_records(spark, sf_dir).select("record_id", "record")
    layout = normalize.infer_layout(
        records,
        normalize.NormalizationRules(
            child_tables=False, type_timestamps=False, widen_longs=False
        ),
    )
    parsed_df = normalize.parse_records(records, layout)
    if layout.collisions:
        Store.fresh(spark).save(
            STAGING, "records_set_aside", normalize.get_colliding_records(parsed_df)
        )
    flat_df = normalize.normalize(parsed_df, layout, "records")["records"]
    output_types = {
        "_site_id": "long",
        "departure_id": "long",
        "scheduled": "string",
        "state": "string",
        "stop_code": "string",
        "line__id": "long",
        "line__transport_mode": "string",
        "journey__id": "long",
        "vehicle__low_floor": "boolean",
        "vehicle__maker__model_name": "string",
        "gate_no_": "long",
        "fare_zone": "string",
        "sp_rl_ge": "string",
    }
    return flat_df.select("record_id", *cast_columns(flat_df, output_types))


def split_type_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize four fields against existing column types, routing conflicting values to `__as_<type>` columns."""
    existing_types = {
        "departure_id": "long",
        "platform": "long",
        "line__designation": "string",
        "vehicle__load_factor": "double",
    }
    paths = [
        ("departureId",),
        ("platform",),
        ("line", "designation"),
        ("vehicle", "loadFactor"),
    ]
    records = _read_records(spark, sf_dir).select("record_id", "record")
    rules = normalize.NormalizationRules(
        child_tables=False, type_timestamps=False, keep_colliding=True
    )
    layout = normalize.infer_layout(records, rules, only=paths)
    flat_df = normalize.normalize(
        normalize.parse_records(records, layout),
        layout,
        "records",
        lambda table: existing_types,
    )["records"]
    output_types = {
        "departure_id": "long",
        "departure_id__as_string": "string",
        "platform": "long",
        "platform__as_string": "string",
        "platform__as_double": "double",
        "platform__as_boolean": "boolean",
        "line__designation": "string",
        "line__designation__as_long": "long",
        "vehicle__load_factor": "double",
    }
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in output_types.items()
        if name not in flat_df.columns
    }
    return flat_df.withColumns(missing_cols).select("record_id", *output_types)


def split_child_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the extracted records with one child table per nested array, and return all array elements."""
    store = Store.fresh(spark)
    lineage_df = steps.add_lineage(_read_records(spark, sf_dir), ["record_id"])
    with scratch_space(spark) as persist:
        # Materialize first to avoid revalidating the lines on every pass over the records.
        records = persist(
            lineage_df.select("record_id", "_row_id", "_load_id", "record")
        )
        layout = normalize.infer_layout(
            records, normalize.NormalizationRules(keep_colliding=True)
        )
        with normalize.cache_parsed_records(records, layout) as parsed_df:
            tables = normalize.normalize(parsed_df, layout, "records")
            tables["elements"] = normalize.list_elements(
                parsed_df, layout, "records", ["record_id"]
            )
            run_concurrently(
                spark,
                (partial(store.save, STAGING, name, df) for name, df in tables.items()),
            )
    return store.read(STAGING, "elements")
