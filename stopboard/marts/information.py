"""Passenger information quality metrics for predictions, warnings and notices, computed from the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.functions.times import MINUTE, interval_seconds, seconds_between
from stopboard.operators.execution import skew_safe_join
from stopboard.operators.ordered import SeriesSpec, with_previous
from stopboard.operators.percentiles import exact_percentiles
from stopboard.warehouse.departures import (
    KEY,
    due_time,
    is_cancelled,
    is_late,
    is_timed,
    get_latest_sightings,
    get_sightings,
)
from stopboard.warehouse.notices import with_notice_level


def prediction_accuracy(raw: DataFrame) -> DataFrame:
    """Compute the error of earlier predictions against the final one, by mode and five-minute lead time bucket."""
    final_predictions = (
        get_latest_sightings(raw, "transport_mode", "expected", "state")
        .where(
            F.col("expected").isNotNull()
            & ~is_cancelled()
            & (F.col("first_seen") < F.col("last_seen"))
        )
        .selectExpr(*KEY, "transport_mode", "last_seen", "expected AS final")
    )
    earlier_predictions = skew_safe_join(
        get_sightings(raw, "expected").where("expected IS NOT NULL"),
        final_predictions,
        KEY,
    ).where("seen_at < last_seen")
    return (
        earlier_predictions.withColumns(
            {
                "error_s": seconds_between("final", "expected"),
                "lead_s": seconds_between("seen_at", "expected"),
            }
        )
        .groupBy(
            "transport_mode",
            F.expr(
                "CAST(least(30, greatest(0, lead_s DIV 300 * 5)) AS INT) AS lead_min"
            ),
        )
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg("error_s").alias("bias_s"),
            F.avg(F.abs("error_s")).alias("mae_s"),
            F.count_if(F.abs("error_s") <= 60).alias("n_within_60"),
        )
    )


def cancellation_warning(raw: DataFrame, short_s: int = 5 * MINUTE) -> DataFrame:
    """Summarize announced and withdrawn cancellations per line, with the warning given before the scheduled time."""
    first_announced = F.min(F.when(is_cancelled(), F.col("seen_at"))).alias(
        "announced_at"
    )
    cancellations = (
        get_latest_sightings(
            raw, "line_id", "scheduled", "state", also=[first_announced]
        )
        .where("announced_at IS NOT NULL")
        .withColumn(
            "warning_s",
            F.when(is_cancelled(), seconds_between("announced_at", "scheduled")),
        )
    )
    counts = cancellations.groupBy("line_id").agg(
        F.count("*").alias("n_announced"),
        F.count_if(~is_cancelled()).alias("n_withdrawn"),
        F.count_if(F.col("warning_s") < short_s).alias("n_short_warning"),
    )
    medians = exact_percentiles(
        cancellations.where("warning_s IS NOT NULL"),
        ["line_id"],
        {"median_warning_s": ("warning_s", 50)},
    )
    return skew_safe_join(counts, medians.drop("n"), ["line_id"], "left")


def platform_changes(raw: DataFrame, short_s: int = 5 * MINUTE) -> DataFrame:
    """Count platform changes, affected departures and short-notice changes per site."""
    platform_sightings = get_sightings(raw, "platform", "scheduled", "expected").where(
        "platform IS NOT NULL"
    )
    platform_history = platform_sightings.select(
        *KEY, "seen_at", "row_id", "platform", due_time().alias("due")
    )
    return (
        with_previous(
            platform_history, SeriesSpec.in_time(KEY, "seen_at", "row_id"), "platform"
        )
        .where("previous.platform <> platform")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_changes"),
            F.count_distinct("departure_id").alias("n_departures"),
            F.count_if(seconds_between("seen_at", "due") < short_s).alias(
                "n_short_notice"
            ),
        )
    )


def vanished_departures(raw: DataFrame, margin_s: int = 2 * MINUTE) -> DataFrame:
    """Find non-cancelled departures missing from the next poll listing their line, over `margin_s` before due time."""
    polls = raw.where("line__id IS NOT NULL").selectExpr(
        "_site_id AS site_id", "line__id AS line_id", "_ingested_at AS missing_at"
    )
    next_polls = with_previous(
        polls.distinct(),
        SeriesSpec.in_time(["site_id", "line_id"], "missing_at"),
        "missing_at",
    ).selectExpr("site_id", "line_id", "previous.missing_at AS last_seen", "missing_at")
    pending_departures = (
        get_latest_sightings(raw, "line_id", "scheduled", "expected", "state")
        .withColumn("due", due_time())
        .where(
            ~is_cancelled()
            & (F.col("due") > F.col("last_seen") + interval_seconds(margin_s))
        )
    )
    return (
        pending_departures.join(next_polls, ["site_id", "line_id", "last_seen"])
        .where(F.col("due") > F.col("missing_at") + interval_seconds(margin_s))
        .select(*KEY, "line_id", "last_seen", "due", "missing_at")
    )


def notice_impact(raw: DataFrame, notices: DataFrame) -> DataFrame:
    """Aggregate cancellations and delays by mode and the highest notice level in each departure's history."""
    # Project the raw rows to their key columns to keep the join with the notices narrow.
    max_levels = (
        with_notice_level(
            raw.selectExpr("_row_id", "_site_id AS site_id", "departure_id"), notices
        )
        .where("notice_level IS NOT NULL")
        .groupBy(*KEY)
        .agg(F.max("notice_level").alias("max_level"))
    )
    departures = get_latest_sightings(
        raw, "transport_mode", "scheduled", "expected", "state"
    ).join(max_levels, KEY, "left")
    return aggregate_outcomes(departures, "transport_mode", "max_level")


def aggregate_outcomes(departures: DataFrame, *group_keys: str) -> DataFrame:
    """Compute total, cancelled, timed and late departure counts and the mean delay for each group."""
    return departures.groupBy(*group_keys).agg(
        F.count("*").alias("n_departures"),
        F.count_if(is_cancelled()).alias("n_cancelled"),
        F.count_if(is_timed()).alias("n_timed"),
        F.count_if(is_timed() & is_late()).alias("n_late"),
        F.avg(F.when(is_timed(), F.col("delay_s"))).alias("mean_delay_s"),
    )
