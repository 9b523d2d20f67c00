"""Infer the regular timetable from polls that each cover only part of it.

1. The distinct stop sequences observed on a route (a line in one direction) are merged into patterns. A sequence
   that conflicts with a pattern, or shares no stop with it, starts a new one, so branches stay separate and every
   journey is assigned a pattern.
2. Matching to a pattern gives each journey a start time, even if it was observed at only one stop. A pattern's
   running times are the most frequent values across its journeys.
3. Start times are pooled across dates of the same day type. A gap that is a multiple of the most frequent headway
   is filled with inferred trips, unless polls on several dates covered it and found none. Trips shortly after
   midnight belong to the previous service date, so the overnight break is not treated as a gap. No trips are
   inferred before the first or after the last observed trip.
4. A line runs on the days of the week on which it was observed, and not on those on which its stops were polled
   during its service hours without showing it. A day with no poll coverage defaults to the service of its day type.

The tables follow GTFS, with times in seconds since midnight at the start of the service date. Unlike in GTFS, stops
and running times are stored once per pattern rather than per trip.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopboard.functions.times import DAY, HOUR, period_index
from stopboard.operators.execution import skew_safe_join
from stopboard.storage.scratch import materialize
from stopboard.warehouse.departures import get_latest_sightings, get_sightings
from stopboard.warehouse.patterns import assemble

_ROUTE_KEY = ["line_id", "direction_code"]
_PATTERN_KEY = [*_ROUTE_KEY, "pattern_no"]
_SERVICE_KEY = [*_PATTERN_KEY, "day_type"]

# Hub polls may omit lines. A site is reliable for a line if it shows it in at least this fraction of its polled hours.
_RELIABILITY_THRESHOLD = 0.8

# Maps each day of the week to its day type, in order from Monday.
DAY_TYPES = {
    "monday": "weekday",
    "tuesday": "weekday",
    "wednesday": "weekday",
    "thursday": "weekday",
    "friday": "weekday",
    "saturday": "saturday",
    "sunday": "sunday",
}


def _get_most_frequent_value(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the most frequent value of `column` per key, breaking ties by the smallest value."""
    value_counts = df.groupBy(*keys, column).agg(F.count("*").alias("n"))
    return value_counts.groupBy(*keys).agg(
        F.expr(f"min(struct(-n, {column})).{column} AS {column}")
    )


def reconstruct(
    raw: DataFrame, sites: DataFrame, service_day_start_s: int = 3 * HOUR
) -> dict[str, DataFrame]:
    """Build the related tables `lines`, `stops`, `route_stops`, `calendar`, `trips` and pattern-matched `journeys`."""
    calls = materialize(
        get_latest_sightings(raw, "journey_id", *_ROUTE_KEY, "scheduled")
        .dropna()
        .groupBy(*_ROUTE_KEY, "journey_id", "site_id")
        .agg(F.min(period_index("scheduled", 1)).alias("second"))
    )
    matched_journeys = materialize(_match_journeys_to_patterns(calls))
    stop_times = matched_journeys.selectExpr("*", "inline(stops)").withColumn(
        "offset_s", F.expr("lead_s + after_s")
    )
    offsets = materialize(
        _get_most_frequent_value(stop_times, [*_PATTERN_KEY, "site_id"], "offset_s")
    )
    # From here on, times are relative to the pattern's first stop.
    first_stops = offsets.groupBy(*_PATTERN_KEY).agg(F.min("offset_s").alias("first_s"))
    starts = skew_safe_join(matched_journeys, first_stops, _PATTERN_KEY).withColumn(
        "second", F.expr("seen_from - lead_s + first_s")
    )
    journeys = materialize(
        _with_service_date(starts, service_day_start_s).select(
            *_PATTERN_KEY, "journey_id", "date", "day_type", "start_s"
        )
    )
    trips = materialize(_build_trips(journeys.drop("journey_id").distinct()))
    route_stops = skew_safe_join(offsets, first_stops, _PATTERN_KEY).select(
        *_PATTERN_KEY,
        F.row_number()
        .over(Window.partitionBy(*_PATTERN_KEY).orderBy("offset_s", "site_id"))
        .alias("stop_sequence"),
        "site_id",
        F.expr("offset_s - first_s AS after_start_s"),
    )
    return {
        "lines": offsets.select("line_id")
        .distinct()
        .join(_get_line_names(raw), "line_id", "left"),
        "stops": offsets.select("site_id").distinct().join(sites, "site_id", "left"),
        "route_stops": route_stops,
        "calendar": _build_calendar(
            journeys, _get_covered_dates(raw, service_day_start_s)
        ),
        "trips": trips.drop("day_type"),
        "journeys": journeys.drop("day_type"),
    }


def _get_line_names(raw: DataFrame) -> DataFrame:
    sightings = get_sightings(raw, "line_id", "designation", "transport_mode").dropna(
        subset=["designation", "transport_mode"]
    )
    line_names = sightings.withColumn("name", F.struct("designation", "transport_mode"))
    return _get_most_frequent_value(line_names, ["line_id"], "name").select(
        "line_id", "name.*"
    )


def _with_service_date(df: DataFrame, service_day_start_s: int) -> DataFrame:
    """Derive the service `date`, `day_type` and `start_s` (seconds since that date's midnight) from `second`."""
    day_index_expr = f"(second - {service_day_start_s}) DIV {DAY}"
    df_with_date = df.selectExpr(
        "*",
        f"date_add(DATE '0001-01-01', CAST({day_index_expr} AS INT)) AS date",
        f"second - {DAY} * ({day_index_expr}) AS start_s",
    )
    return df_with_date.withColumn(
        "day_type", F.lit(list(DAY_TYPES.values()))[F.weekday("date")]
    )


def _match_journeys_to_patterns(calls: DataFrame) -> DataFrame:
    """Return each journey's `stops`, `pattern_no` and `lead_s`, the offset of its first observed stop in the pattern.

    Journeys are first reduced to shapes: distinct site sequences, each with its most frequent running times. The input
    size of a route's task therefore depends on its stops, not on its journey count or the variation in its times.
    """
    shape_key = [*_ROUTE_KEY, "sites"]

    def assign_patterns(shapes: pa.Table) -> pa.Table:
        stops = [
            {stop["site_id"]: stop["after_s"] for stop in shape}
            for shape in shapes["stops"].to_pylist()
        ]
        pattern_numbers, lead_offsets = zip(
            *assemble(stops, shapes["count"].to_pylist())
        )
        return (
            shapes.select(shape_key)
            .append_column("pattern_no", [pattern_numbers])
            .append_column("lead_s", [lead_offsets])
        )

    journeys = materialize(
        calls.groupBy(*_ROUTE_KEY, "journey_id")
        .agg(
            F.min("second").alias("seen_from"),
            F.expr("sort_array(collect_list((second, site_id))) AS stops"),
        )
        .withColumn(
            "stops",
            F.expr(
                "transform(stops, stop -> (stop.site_id, stop.second - seen_from AS after_s))"
            ),
        )
        .withColumn("sites", F.col("stops.site_id"))
    )
    timing_counts = journeys.groupBy(*shape_key, "stops").agg(F.count("*").alias("n"))
    shapes = timing_counts.groupBy(*shape_key).agg(
        F.expr("min(struct(-n, stops)).stops AS stops"), F.sum("n").alias("count")
    )
    output_schema = f"{shapes.select(shape_key).schema.toNullable().toDDL()}, pattern_no BIGINT, lead_s BIGINT"
    return skew_safe_join(
        journeys,
        shapes.groupBy(*_ROUTE_KEY).applyInArrow(assign_patterns, output_schema),
        shape_key,
    ).drop("sites")


def _build_trips(starts: DataFrame) -> DataFrame:
    """Build observed and inferred trips from the distinct start times of each pattern and date."""
    # Partitions of both windows are bounded by the number of distinct seconds in a day.
    date_window = Window.partitionBy(*_PATTERN_KEY, "date").orderBy("start_s")
    starts_with_headway = starts.withColumn(
        "headway_s", F.lead("start_s").over(date_window) - F.col("start_s")
    )
    headways = _get_most_frequent_value(
        starts_with_headway.where(F.col("headway_s") <= HOUR), _SERVICE_KEY, "headway_s"
    )
    observed_trips = starts_with_headway.groupBy(*_SERVICE_KEY, "start_s").agg(
        F.count("*").alias("n_dates_seen"),
        F.expr(f"count_if(headway_s <= {HOUR}) AS n_dates_followed"),
    )
    gap_s = F.lead("start_s").over(
        Window.partitionBy(*_SERVICE_KEY).orderBy("start_s")
    ) - F.col("start_s")
    fill_condition = "hole_s % headway_s = 0 AND n_dates_followed < 2"
    return (
        skew_safe_join(
            observed_trips.withColumn("hole_s", gap_s), headways, _SERVICE_KEY, "left"
        )
        .selectExpr(
            "*",
            f"explode(IF({fill_condition}, sequence(0L, hole_s - headway_s, headway_s), array(0L))) AS later_s",
        )
        .selectExpr(
            "concat_ws('-', line_id, direction_code, pattern_no, day_type, start_s + later_s) AS trip_id",
            "concat_ws('-', line_id, day_type) AS service_id",
            *_SERVICE_KEY,
            "start_s + later_s AS start_s",
            "headway_s",
            "IF(later_s = 0, n_dates_seen, 0) AS n_dates_seen",
        )
    )


def _get_covered_dates(raw: DataFrame, service_day_start_s: int) -> DataFrame:
    """Return the dates on which each line's reliable sites were polled in its service hours, whether or not it ran."""
    polls = raw.select(
        F.col("_site_id").alias("site_id"),
        "line__id",
        period_index("_ingested_at", 1).alias("second"),
    )
    observed_hours = materialize(
        _with_service_date(polls, service_day_start_s)
        .selectExpr(
            "line__id AS line_id",
            "site_id",
            "day_type",
            "date",
            f"start_s DIV {HOUR} AS hour",
        )
        .distinct()
    )
    polled_hours = observed_hours.drop("line_id").distinct()
    line_site_key = ["line_id", "site_id"]
    reliable_sites = (
        skew_safe_join(
            observed_hours.select(*line_site_key, "date").distinct(),
            polled_hours,
            ["site_id", "date"],
        )
        .join(
            observed_hours.withColumn("hit", F.lit(1)), observed_hours.columns, "left"
        )
        .groupBy(*line_site_key)
        .agg(F.expr("count(hit) / count(*) AS share"))
        .where(F.col("share") >= _RELIABILITY_THRESHOLD)
    )
    service_hours = (
        observed_hours.drop("date").distinct().join(reliable_sites, line_site_key)
    )
    return skew_safe_join(
        service_hours, polled_hours, ["site_id", "day_type", "hour"]
    ).select("line_id", "day_type", "date")


def _build_calendar(journeys: DataFrame, covered_dates: DataFrame) -> DataFrame:
    line_dates = journeys.selectExpr(*covered_dates.columns, "true AS ran").union(
        covered_dates.withColumn("ran", F.lit(False))
    )
    day_flags = (
        F.expr(
            f"coalesce(max(IF(weekday(date) = {day_index}, ran, NULL)), day_type = '{day_type}') AS {day}"
        )
        for day_index, (day, day_type) in enumerate(DAY_TYPES.items())
    )
    service_id = F.concat_ws("-", "line_id", "day_type").alias("service_id")
    date_range_aggs = F.expr("min(IF(ran, date, NULL)) AS start_date"), F.expr(
        "max(IF(ran, date, NULL)) AS end_date"
    )
    return (
        line_dates.groupBy(service_id, "day_type")
        .agg(*date_range_aggs, *day_flags)
        .where("start_date IS NOT NULL")
    )


def summarize_timetable(tables: dict[str, DataFrame]) -> DataFrame:
    """Summarize service days, stops, trips, headway and start time range per line, direction, pattern and day type."""
    service_days = F.concat_ws(
        ",", *(F.when(F.col(day), day[:3]) for day in DAY_TYPES)
    ).alias("days")
    stops_by_pattern = tables["route_stops"].groupBy(*_PATTERN_KEY)
    pattern_lengths = stops_by_pattern.agg(
        F.count("*").alias("n_stops"), F.max("after_start_s").alias("run_s")
    )
    return (
        tables["trips"]
        .groupBy("service_id", *_PATTERN_KEY)
        .agg(
            F.count("*").alias("n_trips"),
            F.expr("count_if(n_dates_seen = 0) AS n_inferred"),
            F.max("headway_s").alias("headway_s"),
            F.min("start_s").alias("first_start_s"),
            F.max("start_s").alias("last_start_s"),
        )
        .join(
            tables["calendar"].select("service_id", "day_type", service_days),
            "service_id",
        )
        .join(pattern_lengths, _PATTERN_KEY)
        .join(tables["lines"], "line_id")
        .drop("service_id")
    )
