"""Feed health checks based on API responses and extracted records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopboard.functions import json
from stopboard.functions.times import HOUR, MINUTE, interval_seconds
from stopboard.operators.census import infer_schema
from stopboard.operators.execution import skew_safe_join
from stopboard.operators.ordered import SeriesSpec, collapse_runs, asof_join_forward
from stopboard.operators.responses import (
    RECORDS_KEY,
    decode_json,
    has_success_status,
    validate_responses,
)
from stopboard.storage.merge import partition_values
from stopboard.storage.scratch import materialize


def find_failed_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return failed requests with their `cause` and the site's next successful fetch time (null if none yet)."""
    statuses = responses.select(
        "request_id", "status", has_success_status().alias("answered")
    ).distinct()
    cause_sql = "CASE WHEN answered IS NULL THEN 'missing' WHEN status IS NULL THEN 'timeout' ELSE 'http_error' END"
    failed_requests = (
        requests.where("site_id IS NOT NULL")
        .join(statuses, "request_id", "left")
        .where("answered IS NOT TRUE")
        .selectExpr(
            "request_id", "site_id", "requested_at AS time", f"{cause_sql} AS cause"
        )
    )
    successful_fetches = (
        responses.where(has_success_status())
        .selectExpr("site_id", "fetched_at AS time")
        .distinct()
    )
    return asof_join_forward(
        failed_requests, successful_fetches, SeriesSpec.in_time(["site_id"], "time")
    ).selectExpr(
        "request_id",
        "site_id",
        "time AS requested_at",
        "cause",
        "next.time AS recovered_at",
    )


def detect_outages(responses: DataFrame) -> DataFrame:
    """Detect runs of consecutive invalid responses per site by grouping them on the next valid response."""
    key_columns = ["site_id", "fetched_at", "request_id"]
    validated = materialize(
        validate_responses(responses)
        .selectExpr(*key_columns, "status", "verdict = 'ok' AS good")
        .distinct()
    )
    series_spec = SeriesSpec.in_time(["site_id"], "fetched_at", "request_id")
    return (
        asof_join_forward(
            validated.where("NOT good"),
            validated.where("good").select(*key_columns),
            series_spec,
        )
        .groupBy("site_id", "next")
        .agg(
            F.min(F.struct("fetched_at", "request_id")).alias("first"),
            F.count("*").alias("n_responses"),
            F.expr("count_if(status IS NULL) AS n_timeouts"),
        )
        .selectExpr(
            "site_id",
            "first.request_id AS first_request_id",
            "first.fetched_at AS started_at",
            "next.fetched_at AS ended_at",
            "n_responses",
            "n_timeouts",
        )
    )


def detect_frozen_boards(
    responses: DataFrame, min_duration_s: int = 5 * MINUTE
) -> DataFrame:
    """Detect periods of at least `min_duration_s` in which a site kept returning the same non-empty board.

    Response bodies are compared by SHA-256 digest to avoid sorting them. Only one body per qualifying run is parsed.
    """
    successful_responses = responses.where(
        has_success_status() & F.col("body").isNotNull()
    )
    digests = successful_responses.selectExpr(
        "site_id", "fetched_at", "request_id", "unhex(sha2(body, 256)) AS digest"
    ).distinct()
    unchanged_runs = (
        collapse_runs(
            digests,
            SeriesSpec.in_time(
                ["site_id"], "fetched_at", "request_id", chunk_seconds=HOUR
            ),
            "digest",
        )
        .selectExpr(
            "site_id",
            "first.request_id",
            "first.fetched_at AS first_at",
            "last.fetched_at AS last_at",
            "n_rows",
        )
        .where(F.col("last_at") >= F.col("first_at") + interval_seconds(min_duration_s))
    )
    n_departures_sql = f"CAST(array_size({json.get_field('document', [RECORDS_KEY], 'array<struct<>>')}) AS BIGINT)"
    return (
        decode_json(
            skew_safe_join(
                successful_responses.select("request_id", "body"),
                unchanged_runs,
                ["request_id"],
            ),
            strict=False,
        )
        .selectExpr(
            "site_id",
            "request_id AS first_request_id",
            "first_at",
            "last_at",
            "n_rows AS n_responses",
            f"{n_departures_sql} AS n_departures",
        )
        .where("n_departures > 0")
        .distinct()
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Detect JSON paths and types that are `new`, `returned` or `vanished` relative to the previous day with data."""
    dated_records = records.withColumn("day", F.col("extracted_at").cast("date"))
    daily_schemas = materialize(infer_schema(dated_records, ["day"], with_root=True))
    days = sorted(partition_values(daily_schemas, "day"))
    days_array = F.lit(days).cast("array<date>")
    observed_fields = daily_schemas.where(
        "path IS NOT NULL AND json_type <> 'null'"
    ).withColumn("day_no", F.array_position(days_array, F.col("day")))

    # A field has one row per day, and each row can emit both an addition and a removal event.
    field_window = Window.partitionBy("path", "json_type").orderBy("day_no")
    field_history = observed_fields.withColumns(
        {
            "before": F.lag("day_no").over(field_window),
            "after": F.lead("day_no").over(field_window),
            "next_day": F.get(days_array, F.col("day_no").cast("int")),
        }
    )
    addition_sql = "CASE WHEN day_no = 1 THEN NULL WHEN before IS NULL THEN 'new' WHEN before < day_no - 1 THEN 'returned' END"
    removal_sql = "IF(next_day IS NULL OR after <=> day_no + 1, NULL, 'vanished')"
    changes = field_history.selectExpr(
        "*",
        f"stack(2, day, {addition_sql}, next_day, {removal_sql}) AS (extract_date, change_kind)",
    )
    return changes.where("change_kind IS NOT NULL").select(
        "extract_date", "path", "json_type", "change_kind", "n_records"
    )
