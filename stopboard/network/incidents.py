"""Detection of delays that propagate along a journey and to following vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.functions.times import MINUTE, interval_seconds
from stopboard.operators.components import connected_components
from stopboard.operators.execution import union_all
from stopboard.operators.ordered import SeriesSpec, with_previous
from stopboard.warehouse.journeys import CALL_ORDER, build_legs


def delay_chains(
    departures: DataFrame,
    delayed_after_s: int = 3 * MINUTE,
    follows_within_s: int = 30 * MINUTE,
) -> DataFrame:
    """Group delayed departures that are consecutive within a journey, or for the same site, line and direction.

    Each chain is identified by its first departure. `departures` is scanned multiple times.
    """
    # Only delayed departures become nodes, but the rest are needed to determine which departures are consecutive.
    with_node_ids = departures.where("scheduled IS NOT NULL").withColumn(
        "node",
        F.expr(
            f"IF(delay_s > {delayed_after_s}, concat(site_id, '/', departure_id), NULL)"
        ),
    )
    stop_keys = ["site_id", "line_id", "direction_code"]
    stop_pairs = with_previous(
        with_node_ids.dropna(subset=stop_keys).select(
            *stop_keys, "scheduled", "departure_id", "node"
        ),
        SeriesSpec.in_time(stop_keys, "scheduled", "departure_id"),
        "scheduled",
        "node",
    ).where(
        F.col("scheduled")
        <= F.col("previous.scheduled") + interval_seconds(follows_within_s)
    )
    edges = union_all(
        pairs.selectExpr("previous.node AS src", "node AS dst")
        for pairs in (build_legs(with_node_ids, "node"), stop_pairs)
    )
    return (
        with_node_ids.join(connected_components(edges), "node")
        .groupBy("component")
        .agg(
            F.min(F.struct(*CALL_ORDER)).alias("first"),
            F.max("scheduled").alias("ends_at"),
            F.count("*").alias("n_departures"),
            F.count_distinct("journey_id").alias("n_journeys"),
            F.sum("delay_s").alias("total_delay_s"),
        )
        .selectExpr(
            "first.site_id",
            "first.departure_id",
            "first.scheduled AS starts_at",
            "* EXCEPT (component, first)",
        )
    )
