"""Departure boards reconstructed from the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopboard.functions.times import MINUTE, format_iso, period_start, interval_seconds
from stopboard.operators.execution import (
    skew_safe_join,
    estimate_partition_count,
    union_all,
)
from stopboard.warehouse.departures import due_time, get_sightings

_BOARD_KEY = ["_load_id", "_site_id", "_ingested_at"]
_EXPORT_COLUMNS = [
    "departure_id",
    "scheduled",
    "expected",
    "state",
    "platform",
    "platform__as_string",
    "line__id",
    "line__designation",
    "line__transport_mode",
]
_JSON_LINES_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    # By default, the reader treats a document over 20 million characters as malformed and returns a row of nulls.
    "maxStringLen": 2**31 - 1,
    "mode": "FAILFAST",
}


def snapshots(
    raw: DataFrame, every_seconds: int = 15 * MINUTE, slots: int = 3
) -> DataFrame:
    """Return each site's next departures at every snapshot time `as_of`, using the latest poll in that interval."""
    # A poll only applies to the first snapshot time at or after it, so no calendar join is needed.
    snapshot_time = period_start(
        "_ingested_at - INTERVAL 1 MICROSECOND", every_seconds
    ) + interval_seconds(every_seconds)
    latest_polls_df = raw.groupBy(
        F.col("_site_id").alias("site_id"), snapshot_time.alias("as_of")
    ).agg(F.max("_ingested_at").alias("seen_at"))
    upcoming_df = (
        skew_safe_join(
            get_sightings(raw, "scheduled", "expected", "destination", "state"),
            latest_polls_df,
            ["site_id", "seen_at"],
        )
        .groupBy("site_id", "as_of", "departure_id")
        .agg(
            F.max(
                F.struct("row_id", due_time().alias("due"), "destination", "state")
            ).alias("row")
        )
        .selectExpr("* EXCEPT (row)", "row.*")
        .where("due >= as_of")
    )
    # Spark applies this rank limit in each task before the shuffle.
    slot = F.row_number().over(
        Window.partitionBy("site_id", "as_of").orderBy("due", "departure_id")
    )
    ranked_df = upcoming_df.select(
        "site_id",
        "as_of",
        slot.alias("slot"),
        "departure_id",
        "due",
        "destination",
        "state",
    )
    return ranked_df.where(F.col("slot") <= slots)


def _join_board_notices(raw: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Add `notices` to the raw rows, range-partitioned by time so that each board stays in one partition.

    Notices are joined to the key columns only, then attached to their departure within the partition, so full rows
    are shuffled only once.
    """
    nested_notices_df = notices_df.groupBy(F.col("_parent_id").alias("_row_id")).agg(
        F.expr(
            "sort_array(collect_list((_list_idx, _row_id, (level, message) AS notice))).notice AS children"
        )
    )
    partition_keys = _BOARD_KEY[::-1]
    row_keys = [*partition_keys, "_row_id"]
    return (
        union_all(
            [
                raw.select(*row_keys, *_EXPORT_COLUMNS),
                raw.select(*row_keys).join(nested_notices_df, "_row_id"),
            ]
        )
        .repartitionByRange(estimate_partition_count(raw), *partition_keys)
        .withColumn(
            "notices",
            F.first("children", ignorenulls=True).over(Window.partitionBy(*row_keys)),
        )
        .where("children IS NULL")
    )


def build_documents(raw: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Return one row per stored poll, with its departures and their notices as a JSON document in `body`.

    Each document is as large as its source response and, like the response, is held in a single row. The JSON is
    several times larger than the source columns, so serialization is deferred until after the last shuffle.
    """
    # The platform can be a number or a string, so it is serialized as a VARIANT.
    departure_struct = F.struct(
        F.col("departure_id").alias("departureId"),
        format_iso("scheduled", zero_fraction=False).alias("scheduled"),
        format_iso("expected", zero_fraction=False).alias("expected"),
        "state",
        F.expr(
            "coalesce(CAST(platform AS VARIANT), CAST(platform__as_string AS VARIANT)) AS platform"
        ),
        F.expr(
            "(line__id AS id, line__designation AS designation, line__transport_mode AS transportMode) AS line"
        ),
        F.expr("coalesce(notices, array()) AS notices"),
    )
    sortable_entry = F.struct(
        F.col("scheduled").isNull(),
        "scheduled",
        "_row_id",
        "departure_id",
        F.to_json(departure_struct, {"ignoreNullFields": "true"}).alias("text"),
    )
    return (
        _join_board_notices(raw, notices_df)
        .groupBy(*_BOARD_KEY)
        .agg(
            F.sort_array(F.collect_list(sortable_entry)).alias("entries"),
            F.sum(F.array_size("notices")).alias("n_notices"),
        )
        .selectExpr(
            *_BOARD_KEY,
            "CAST(size(entries) AS BIGINT) AS n_departures",
            "coalesce(n_notices, 0) AS n_notices",
            "entries[0].departure_id AS first_departure_id",
            """concat('{"departures":[', array_join(entries.text, ','), ']}') AS body""",
        )
    )


def export_documents(
    documents_df: DataFrame, output_path: str, compression: str = "gzip"
) -> DataFrame:
    """Write the output of `build_documents` as JSON Lines, partitioned by ingestion date, and read it back.

    `output_path` must not exist yet. The input is already partitioned by time, so each task writes few files.
    Use `compression="none"` for plain text files.
    """
    output_df = documents_df.withColumn(
        "ingest_date", F.col("_ingested_at").cast("date")
    )
    output_df.write.options(**_JSON_LINES_OPTIONS).partitionBy("ingest_date").json(
        output_path, compression=compression
    )
    return (
        documents_df.sparkSession.read.schema(output_df.schema)
        .options(**_JSON_LINES_OPTIONS)
        .json(output_path)
        .drop("ingest_date")
    )
