"""Aggregation of sightings into departures.

The raw history has one row (a sighting) for each poll that listed a departure. A departure is keyed by site ID and
departure ID. Its final state comes from its latest sighting, since the feed has predictions but no actual times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopboard.functions.times import HOUR, seconds_between
from stopboard.operators.ordered import SeriesSpec, collapse_runs

KEY = ["site_id", "departure_id"]

# Only backfilled rows can lack these columns, since a backfill reads them from the record.
HAS_INGEST_METADATA = "_site_id IS NOT NULL AND _ingested_at IS NOT NULL"

STATES = ("EXPECTED", "ATSTOP", "CANCELLED", "UNTRACKED")
MODES = ("BUS", "METRO", "TRAM", "TRAIN", "SHIP")
CROWDING = ("EMPTY", "LOW", "MEDIUM", "HIGH", "FULL")

# A departure is late if its delay exceeds this many seconds.
LATE_THRESHOLD_S = 60

# Source expressions for sighting attributes that do not map directly to a raw column of the same name.
_RAW_COLUMN_MAPPING = {
    "journey_id": "journey__id",
    "crowding": "journey__crowding",
    "line_id": "line__id",
    "designation": "line__designation",
    "transport_mode": "line__transport_mode",
    "platform": "coalesce(CAST(platform AS STRING), platform__as_string)",
}


def delay_seconds() -> Column:
    """Return the seconds from the scheduled to the expected time, or null if either is null."""
    return seconds_between("scheduled", "expected")


def due_time() -> Column:
    """Return the expected departure time, falling back to the scheduled time."""
    return F.expr("coalesce(expected, scheduled)")


def is_cancelled() -> Column:
    """Return whether the state is exactly CANCELLED, using null-safe equality."""
    return F.expr("state <=> 'CANCELLED'")


def is_late() -> Column:
    return F.expr(f"delay_s > {LATE_THRESHOLD_S}")


def is_timed() -> Column:
    """Return whether a departure counts towards punctuality: it is not cancelled and has a non-null delay."""
    return ~is_cancelled() & F.col("delay_s").isNotNull()


def get_sightings(raw: DataFrame, *attributes: str) -> DataFrame:
    """Select the departure key, `seen_at`, `row_id` and the given attributes from raw rows with a departure ID."""
    return raw.where("departure_id IS NOT NULL").selectExpr(
        "_site_id AS site_id",
        "departure_id",
        "_ingested_at AS seen_at",
        "_row_id AS row_id",
        *(f"{_RAW_COLUMN_MAPPING.get(name, name)} AS {name}" for name in attributes),
    )


def sighting_order_struct(*attributes: str) -> Column:
    """Wrap the attributes in a sortable struct whose `min` and `max` give the earliest and latest sighting."""
    return F.struct("seen_at", "row_id", *attributes)


def get_latest_sightings(
    raw: DataFrame, *attributes: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per departure with the `attributes` of its latest sighting, including nulls.

    The result also has `first_seen`, `last_seen`, `n_sightings`, the aggregates in `also`, and `delay_s` if both
    `scheduled` and `expected` are requested. Only the requested attributes are read, and rows are partially
    aggregated before the shuffle.
    """
    latest_df = (
        get_sightings(raw, *attributes)
        # Sort-based aggregation is faster with the more selective grouping key first.
        .groupBy("departure_id", "site_id")
        .agg(
            F.max(sighting_order_struct(*attributes)).alias("last"),
            F.min("seen_at").alias("first_seen"),
            F.count("*").alias("n_sightings"),
            *also,
        )
        .selectExpr(
            "* EXCEPT (last)",
            "last.seen_at AS last_seen",
            *(f"last.{name}" for name in attributes),
        )
    )
    return (
        latest_df.withColumn("delay_s", delay_seconds())
        if {"scheduled", "expected"} <= set(attributes)
        else latest_df
    )


def facts(raw: DataFrame) -> DataFrame:
    """Build the fact table used by the marts: one row per departure, with its final state and delay."""
    attributes = (
        "journey_id",
        "line_id",
        "direction_code",
        "transport_mode",
        "scheduled",
        "expected",
        "state",
        "platform",
        "crowding",
    )
    return get_latest_sightings(raw, *attributes).select(
        *KEY, *attributes, "delay_s", "first_seen", "last_seen", "n_sightings"
    )


def reconciled(raw: DataFrame) -> DataFrame:
    """Return the latest sighting per departure with a non-null site ID. Ties are broken by content, not by row ID."""
    attributes = ("expected", "scheduled", "state", "transport_mode")
    return (
        get_sightings(raw.where("_site_id IS NOT NULL"), *attributes)
        .groupBy(*KEY)
        .agg(
            F.max(F.struct("seen_at", *attributes)).alias("last"),
            F.count("*").alias("n_sightings"),
        )
        .select(*KEY, "last.*", "n_sightings")
        .withColumn("delay_s", delay_seconds())
    )


def versions(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each departure's prediction, state and platform, with validity intervals."""
    tracked_columns = ("expected", "state", "platform")
    polls_df = (
        get_sightings(raw, *tracked_columns)
        .groupBy(*KEY, "seen_at")
        .agg(F.max(F.struct("row_id", *tracked_columns)).alias("shown"))
        .select(*KEY, "seen_at", "shown.*")
    )
    return collapse_runs(
        polls_df,
        SeriesSpec.in_time(KEY, "seen_at", chunk_seconds=HOUR),
        *tracked_columns,
    ).selectExpr(
        *KEY,
        "CAST(run_no AS INT) AS version_no",
        *tracked_columns,
        "first.seen_at AS valid_from",
        "next.seen_at AS valid_to",
        "n_rows AS n_polls",
    )
