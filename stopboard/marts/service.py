"""Service metrics for the impact of delays on riders and the fleet. The input is one row per departure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.functions.times import HOUR, MINUTE, interval_seconds, seconds_between
from stopboard.operators.execution import skew_safe_join
from stopboard.operators.ordered import (
    SeriesSpec,
    asof_join_forward,
    with_previous,
    with_running_sum,
)
from stopboard.storage.scratch import materialize
from stopboard.warehouse.departures import CROWDING, MODES, due_time, is_cancelled


def headway_regularity(departures: DataFrame, longest_gap_s: int = HOUR) -> DataFrame:
    """Compute bunching and the scheduled and actual mean wait times, assuming riders arrive at random.

    Headways longer than `longest_gap_s` are treated as polling gaps and excluded.
    """
    stop_keys = ["site_id", "line_id", "direction_code"]
    # Explode each departure into two time series: scheduled (0) and, unless it is cancelled, actual (1).
    departure_times = (
        departures.dropna(subset=["line_id", "direction_code", "scheduled"])
        .select(
            *stop_keys,
            F.posexplode(
                F.array("scheduled", F.when(~is_cancelled(), due_time()))
            ).alias("is_real", "time"),
        )
        .where("time IS NOT NULL")
    )
    # Pre-aggregate by headway to limit each stop's window partition to one row per second up to `longest_gap_s`.
    headway_counts = (
        with_previous(
            departure_times, SeriesSpec.in_time([*stop_keys, "is_real"], "time"), "time"
        )
        .withColumn("gap_s", seconds_between("previous.time", "time"))
        .where(F.col("gap_s") <= longest_gap_s)
        .groupBy(*stop_keys, "gap_s")
        .agg(
            F.expr("count_if(is_real = 0) AS n_planned"),
            F.expr("count_if(is_real = 1) AS n_real"),
        )
    )
    stop_window_sql = f"OVER (PARTITION BY {', '.join(stop_keys)})"
    is_bunched_sql = f"2 * gap_s * sum(n_planned) {stop_window_sql} < sum(n_planned * gap_s) {stop_window_sql}"
    return (
        headway_counts.withColumn("bunched", F.expr(is_bunched_sql))
        .groupBy(*stop_keys)
        .agg(
            F.expr("sum(n_real) AS n_gaps"),
            F.expr("sum(IF(bunched, n_real, 0)) AS n_bunched"),
            *(
                F.expr(
                    f"try_divide(sum(n_{kind} * gap_s * gap_s), 2 * sum(n_{kind} * gap_s)) AS {kind}_wait_s"
                )
                for kind in ("planned", "real")
            ),
        )
        .where("n_gaps > 0")
    )


def missed_connections(
    departures: DataFrame, change_s: int = 2 * MINUTE, longest_wait_s: int = 15 * MINUTE
) -> DataFrame:
    """Count planned and missed transfers between modes at each site.

    The planned connection is the other mode's first departure that allows at least `change_s` to transfer. An
    as-of join finds it without generating every pair of departures, even at the hub.
    """
    valid_departures = departures.where(
        F.col("scheduled").isNotNull() & F.col("transport_mode").isin(*MODES)
    )
    stop_events = materialize(
        valid_departures.select(
            "site_id",
            "transport_mode",
            "scheduled",
            "departure_id",
            due_time().alias("due"),
            is_cancelled().alias("cancelled"),
        )
    )
    candidates = stop_events.withColumnRenamed("transport_mode", "to_mode")
    site_modes = stop_events.groupBy("site_id").agg(
        F.collect_set("transport_mode").alias("modes")
    )
    feeders = (
        skew_safe_join(
            stop_events.where("NOT cancelled"), site_modes, ["site_id"], "left"
        )
        .withColumn("to_mode", F.explode_outer("modes"))
        .where("transport_mode <> to_mode")
        .select(
            "site_id",
            F.col("transport_mode").alias("from_mode"),
            "to_mode",
            (F.col("scheduled") + interval_seconds(change_s)).alias("scheduled"),
            (F.col("due") + interval_seconds(change_s)).alias("ready_at"),
        )
    )
    return (
        asof_join_forward(
            feeders,
            candidates,
            SeriesSpec.in_time(["site_id", "to_mode"], "scheduled"),
            inclusive=True,
        )
        .where(
            F.col("next.scheduled")
            <= F.col("scheduled") + interval_seconds(longest_wait_s - change_s)
        )
        .groupBy("site_id", "from_mode", "to_mode")
        .agg(
            F.count("*").alias("n_connections"),
            F.expr("count_if(next.cancelled OR next.due < ready_at) AS n_missed"),
        )
    )


def crowding_by_hour(departures: DataFrame) -> DataFrame:
    """Compute the share of departures reported as crowded and their extra delay per line, direction and hour of day."""
    is_crowded_sql = "crowding IN ('HIGH', 'FULL')"
    return (
        departures.where(~is_cancelled() & F.col("crowding").isin(*CROWDING))
        .dropna(subset=["line_id", "direction_code", "scheduled"])
        .groupBy("line_id", "direction_code", F.hour("scheduled").alias("hour_no"))
        .agg(
            F.count("*").alias("n_reported"),
            F.expr(f"count_if({is_crowded_sql}) / count(*) AS crowded_share"),
            F.expr(
                f"avg(delay_s) FILTER (WHERE {is_crowded_sql}) - avg(delay_s) FILTER (WHERE NOT {is_crowded_sql}) AS extra_delay_s"
            ),
        )
    )


def peak_vehicles(departures: DataFrame) -> DataFrame:
    """Compute peak concurrent journeys per mode and day, using a running sum over start and end events."""
    journeys = (
        departures.where(~is_cancelled())
        .select("journey_id", "transport_mode", due_time().alias("due"))
        .dropna()
        .groupBy("journey_id")
        .agg(
            F.min("transport_mode").alias("transport_mode"),
            F.min("due").alias("starts"),
            F.max("due").alias("ends"),
        )
    )
    deltas = (
        journeys.selectExpr(
            "transport_mode",
            "stack(2, starts, 1, ends + INTERVAL 1 MICROSECOND, -1) AS (time, change)",
        )
        .groupBy("transport_mode", "time")
        .agg(
            F.sum("change").alias("change"), F.expr("count_if(change = 1) AS n_starts")
        )
    )
    return (
        with_running_sum(
            deltas,
            SeriesSpec.in_time(["transport_mode"], "time", chunk_seconds=HOUR),
            F.col("change"),
            "running",
        )
        .where("n_starts > 0")
        .groupBy("transport_mode", F.expr("CAST(time AS DATE) AS service_date"))
        .agg(
            F.sum("n_starts").alias("n_journeys"),
            F.max("running").alias("peak"),
            F.expr("min(struct(-running, time)).time AS peak_at"),
        )
    )
