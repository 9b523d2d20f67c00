"""Punctuality metrics by site, area, line and hour. The input is one row per departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopboard.functions.times import HOUR, period_start
from stopboard.operators.execution import skew_safe_join
from stopboard.operators.percentiles import exact_percentiles
from stopboard.warehouse.departures import is_cancelled, is_late, is_timed

_SERVICE_DATE = "CAST(scheduled AS DATE) AS service_date"


def by_site(departures: DataFrame) -> DataFrame:
    """Aggregate departures, cancellations and delays per site and transport mode."""
    return departures.groupBy("site_id", "transport_mode").agg(
        F.count("*").alias("n_departures"),
        F.count_if(is_cancelled()).alias("n_cancelled"),
        F.count_if(is_late()).alias("n_late"),
        F.coalesce(F.sum("delay_s"), F.lit(0)).alias("total_delay_s"),
    )


def coverage_by_site(departures: DataFrame) -> DataFrame:
    """Count total, cancelled and late departures and their underlying sightings per site and transport mode."""
    return departures.groupBy("site_id", "transport_mode").agg(
        F.count("*").alias("n_departures"),
        F.sum("n_sightings").alias("n_sightings"),
        F.count_if(is_cancelled()).alias("n_cancelled"),
        F.count_if(is_late()).alias("n_late"),
    )


def cube(departures: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate punctuality by area, mode and date with all subtotals.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions: area = 4, mode = 2, date = 1.
    """
    dimensions = ["area_name", "transport_mode", "service_date"]
    count_exprs = {
        "n_departures": F.count("*"),
        "n_cancelled": F.count_if(is_cancelled()),
        "n_timed": F.count_if(is_timed()),
        "n_late": F.count_if(is_timed() & is_late()),
    }
    # Pre-aggregate by journey because the cube expands each row into eight grouping sets.
    journey_counts = (
        departures.join(sites.select("site_id", "area_name"), "site_id", "left")
        .groupBy("area_name", "transport_mode", F.expr(_SERVICE_DATE), "journey_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    totals = journey_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in count_exprs),
        F.count_distinct("journey_id").alias("n_journeys"),
    )
    return totals.selectExpr(
        "rolled_up",
        *dimensions,
        *count_exprs,
        "1 - try_divide(n_late, n_timed) AS on_time_share",
        "n_journeys",
    )


def line_trend(departures: DataFrame) -> DataFrame:
    """Compute each line's daily late share, rolling seven-day late share and week-over-week change."""
    daily_stats = (
        departures.where(is_timed() & F.col("line_id").isNotNull())
        .groupBy("line_id", F.expr(_SERVICE_DATE))
        .agg(F.count("*").alias("n_timed"), F.count_if(is_late()).alias("n_late"))
        .withColumn("late_share", F.expr("n_late / n_timed"))
    )
    # After aggregation, each line's window partition has only one row per date.
    date_window = Window.partitionBy("line_id").orderBy(F.unix_date("service_date"))
    rolling_window = date_window.rangeBetween(-6, 0)
    return daily_stats.withColumns(
        {
            "late_share_7d": F.sum("n_late").over(rolling_window)
            / F.sum("n_timed").over(rolling_window),
            "week_change": F.col("late_share")
            - F.max("late_share").over(date_window.rangeBetween(-7, -7)),
        }
    ).drop("n_late")


def percentiles_by_hour(departures: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per mode, weekday (Monday is 1) and hour of the scheduled time."""
    delays = departures.where(is_timed()).selectExpr(
        "transport_mode",
        "weekday(scheduled) + 1 AS weekday_no",
        "hour(scheduled) AS hour_no",
        "delay_s",
    )
    percentile_specs = {f"p{p}_s": ("delay_s", p) for p in (50, 90, 99)}
    return exact_percentiles(
        delays, ["transport_mode", "weekday_no", "hour_no"], percentile_specs
    ).withColumnRenamed("n", "n_timed")


def worst_sites(
    departures: DataFrame, sites: DataFrame, places: int = 10, min_departures: int = 10
) -> DataFrame:
    """Return the top `places` sites per day, ranked by share of late or cancelled departures."""
    daily_stats = (
        departures.where("scheduled IS NOT NULL")
        .groupBy(F.expr(_SERVICE_DATE), "site_id")
        .agg(
            F.count("*").alias("n_departures"),
            F.count_if(is_cancelled() | is_late()).alias("n_disrupted"),
        )
        .where(F.col("n_departures") >= min_departures)
        .withColumn("disrupted_share", F.expr("n_disrupted / n_departures"))
    )
    # Spark applies this rank limit in each task before the shuffle.
    rank_window = Window.partitionBy("service_date").orderBy(
        F.desc("disrupted_share"), F.desc("n_departures"), "site_id"
    )
    ranked_sites = daily_stats.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= places)
    return ranked_sites.join(sites, "site_id", "left").select(
        "service_date",
        "place",
        "site_id",
        "site_name",
        "n_departures",
        "n_disrupted",
        "disrupted_share",
    )


def anomalies(
    departures: DataFrame,
    min_departures: int = 5,
    min_excess_s: int = 60,
    spreads: int = 3,
) -> DataFrame:
    """Detect hours with an anomalously high median delay for a line.

    The hourly median must exceed the line's overall median by more than both `min_excess_s` and `spreads` times
    the median absolute deviation (MAD).
    """
    delay_counts = (
        departures.where(is_timed() & F.col("line_id").isNotNull())
        .groupBy(
            "line_id", period_start("scheduled", HOUR).alias("hour_start"), "delay_s"
        )
        .agg(F.count("*").alias("weight"))
    )
    hourly_medians = exact_percentiles(
        delay_counts, ["line_id", "hour_start"], {"median_s": ("delay_s", 50)}, "weight"
    )
    line_medians = exact_percentiles(
        delay_counts, ["line_id"], {"usual_s": ("delay_s", 50)}, "weight"
    ).drop("n")
    deviations = skew_safe_join(delay_counts, line_medians, ["line_id"]).withColumn(
        "deviation_s", F.expr("abs(delay_s - usual_s)")
    )
    baselines = exact_percentiles(
        deviations, ["line_id", "usual_s"], {"spread_s": ("deviation_s", 50)}, "weight"
    ).drop("n")
    return (
        hourly_medians.where(F.col("n") >= min_departures)
        .join(baselines, "line_id")
        .where(f"median_s - usual_s > greatest({min_excess_s}, {spreads} * spread_s)")
        .selectExpr(
            "line_id", "hour_start", "n AS n_timed", "median_s", "usual_s", "spread_s"
        )
    )
