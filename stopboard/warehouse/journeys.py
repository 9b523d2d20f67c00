"""Vehicle journeys, reconstructed from the departure boards of the sites they call at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.functions.times import seconds_between
from stopboard.operators.execution import skew_safe_join
from stopboard.operators.ordered import SeriesSpec, with_previous
from stopboard.operators.percentiles import exact_percentiles
from stopboard.warehouse.departures import is_cancelled

CALL_ORDER = ("scheduled", "site_id", "departure_id")


def get_calls(departures: DataFrame) -> DataFrame:
    """Return the departures that have both a journey ID and a scheduled time."""
    return departures.where("journey_id IS NOT NULL AND scheduled IS NOT NULL")


def build_legs(departures: DataFrame, *columns: str) -> DataFrame:
    """Pair each call except a journey's first with the preceding call as `previous`. Both include `columns`."""
    call_columns = (*CALL_ORDER, *columns)
    journey_spec = SeriesSpec.in_time(["journey_id"], *CALL_ORDER)
    return with_previous(
        get_calls(departures).select("journey_id", *call_columns),
        journey_spec,
        *call_columns,
    ).where("previous IS NOT NULL")


def journey_facts(departures: DataFrame) -> DataFrame:
    """Return one row per journey with its first and last observed calls, delays and cancellation count."""
    call = F.struct(*CALL_ORDER, "delay_s")
    calls_by_journey = get_calls(departures).groupBy("journey_id")
    return calls_by_journey.agg(
        F.min("line_id").alias("line_id"),
        F.count("*").alias("n_calls"),
        F.count_if(is_cancelled()).alias("n_cancelled"),
        F.min(call).alias("first"),
        F.max(call).alias("last"),
        F.max("delay_s").alias("max_delay_s"),
    ).selectExpr(
        "journey_id",
        "line_id",
        "n_calls",
        "n_cancelled",
        "first.site_id AS first_site_id",
        "first.scheduled AS starts_at",
        "first.delay_s AS first_delay_s",
        "last.site_id AS last_site_id",
        "last.scheduled AS ends_at",
        "last.delay_s AS last_delay_s",
        "max_delay_s",
    )


def segment_run_times(departures: DataFrame) -> DataFrame:
    """Compute percentiles of planned and predicted running times and of delay gained between consecutive sites."""
    predictions = departures.withColumn(
        "leaves", F.when(~is_cancelled(), F.col("expected"))
    )
    segments = (
        build_legs(predictions, "leaves")
        .where(
            "previous.site_id <> site_id AND previous.leaves IS NOT NULL AND leaves IS NOT NULL"
        )
        .select(
            F.col("previous.site_id").alias("from_site_id"),
            F.col("site_id").alias("to_site_id"),
            seconds_between("previous.scheduled", "scheduled").alias("planned_s"),
            seconds_between("previous.leaves", "leaves").alias("run_s"),
        )
        .withColumn("gain_s", F.expr("run_s - planned_s"))
    )
    percentile_specs = {
        "median_planned_s": ("planned_s", 50),
        "median_run_s": ("run_s", 50),
        "p90_run_s": ("run_s", 90),
        "median_gain_s": ("gain_s", 50),
    }
    return exact_percentiles(
        segments, ["from_site_id", "to_site_id"], percentile_specs
    ).withColumnRenamed("n", "n_hops")


def route_patterns(departures: DataFrame, min_stops: int = 3) -> DataFrame:
    """Return each line's stop sequences, flagging the most frequent one per direction with `is_main`."""
    route_key = ["line_id", "direction_code"]
    # Each journey's calls are collected into one row because its pattern is a single output value listing them all.
    journeys = (
        get_calls(departures)
        .groupBy("journey_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*CALL_ORDER, *route_key))).alias(
                "calls"
            )
        )
        .selectExpr(
            *(f"calls[0].{name} AS {name}" for name in route_key),
            "concat_ws('>', CAST(calls.site_id AS ARRAY<STRING>)) AS pattern",
            "size(calls) AS n_stops",
        )
    )
    patterns = (
        journeys.where(
            f"line_id IS NOT NULL AND direction_code IS NOT NULL AND n_stops >= {min_stops}"
        )
        .groupBy(*route_key, "pattern", "n_stops")
        .agg(F.count("*").alias("n_journeys"))
    )
    main_patterns = patterns.groupBy(*route_key).agg(
        F.expr("min(struct(-n_journeys, -n_stops, pattern)).pattern AS main_pattern")
    )
    return skew_safe_join(patterns, main_patterns, route_key).selectExpr(
        "* EXCEPT (main_pattern)", "pattern = main_pattern AS is_main"
    )
