"""Service notices, which the feed repeats for every affected departure and poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopboard.functions.text import normalize_nfc, normalize_whitespace
from stopboard.functions.times import MINUTE, period_index
from stopboard.operators.execution import skew_safe_join
from stopboard.operators.ordered import sessionize
from stopboard.storage.scratch import materialize

EPISODE_GAP_S = 30 * MINUTE

# Notices at or above this level apply to a line rather than to a site's facilities.
LINE_LEVEL = 3


def normalize_message() -> Column:
    """Normalize the Unicode form, case and whitespace of the `message` column."""
    return normalize_whitespace(F.lower(normalize_nfc(F.col("message"))))


def with_notice_level(raw: DataFrame, notices: DataFrame) -> DataFrame:
    """Add `notice_level` to each raw row: the highest severity among its notices, or null if there is none."""
    levels = notices.groupBy(F.col("_parent_id").alias("_row_id")).agg(
        F.max("level").alias("notice_level")
    )
    return raw.join(levels, "_row_id", "left")


def episodes(
    notices: DataFrame, raw: DataFrame, gap_seconds: int = EPISODE_GAP_S
) -> DataFrame:
    """Sessionize notices by line and message, returning one row per episode with affected site and departure counts."""
    notice_key = ["line_id", "message"]
    parents = raw.where("line__id IS NOT NULL").selectExpr(
        "_row_id AS _parent_id",
        "line__id AS line_id",
        "_site_id AS site_id",
        "departure_id",
        "_ingested_at AS seen_at",
    )
    time_range_aggs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    # Aggregate duplicates before normalizing the text. Materialize the join result because it is read twice.
    mentions = materialize(
        notices.where("message IS NOT NULL")
        .join(parents, "_parent_id")
        .groupBy(
            *notice_key,
            period_index("seen_at", gap_seconds).alias("period"),
            "site_id",
            "departure_id",
        )
        .agg(
            F.min("seen_at").alias("started_at"),
            F.max("seen_at").alias("ended_at"),
            F.max("level").alias("level"),
        )
        .withColumn("message", normalize_message())
    ).where("message <> ''")
    sessions = sessionize(
        mentions.groupBy(*notice_key, "period").agg(*time_range_aggs),
        notice_key,
        "started_at",
        "ended_at",
        gap_seconds,
    )
    return (
        skew_safe_join(
            mentions,
            sessions.select(*notice_key, "period", "session_start"),
            [*notice_key, "period"],
        )
        .groupBy(*notice_key, "session_start")
        .agg(
            *time_range_aggs,
            F.max("level").alias("max_level"),
            F.count_distinct("site_id").alias("n_sites"),
            F.count_distinct("site_id", "departure_id").alias("n_departures"),
        )
        .drop("session_start")
    )
