"""Reachability from the hub (the busiest site). The input has one row per departure and is scanned multiple times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.functions.times import HOUR, period_start, interval_seconds
from stopboard.network.structure import (
    get_busiest_site,
    get_served_sites,
    build_site_edges,
)
from stopboard.operators.propagation import shortest_paths
from stopboard.storage.scratch import materialize
from stopboard.warehouse.departures import due_time, is_cancelled
from stopboard.warehouse.journeys import build_legs


def riding_times(departures: DataFrame) -> DataFrame:
    """Compute the shortest scheduled ride time from the hub to each site, breaking ties by hop count (`n_links`)."""
    sites = get_served_sites(departures)
    source_node = sites.where(F.col("node") == get_busiest_site(departures)).selectExpr(
        "node", "(0L AS ride_s, 0 AS n_links) AS label"
    )
    next_label = F.expr(
        "(label.ride_s + ride_s AS ride_s, label.n_links + 1 AS n_links)"
    )
    reachable = shortest_paths(
        source_node, build_site_edges(departures).drop("weight"), next_label
    )
    return sites.join(reachable, "node", "left").selectExpr(
        "node AS site_id", "label.*"
    )


def earliest_arrivals(departures: DataFrame, budget_s: int = HOUR) -> DataFrame:
    """Compute the earliest arrival at each site reachable from the hub within `budget_s`.

    A separate search starts at the top of each hour and accounts for delays and cancellations.
    """
    hub = get_busiest_site(departures)
    # Limit fan-out: a hop is only relevant to searches that start at most `budget_s` before it departs.
    departure_hour = period_start("previous.due", HOUR)
    start_times = F.array(
        *(
            departure_hour - interval_seconds(offset_s)
            for offset_s in range(0, budget_s + 1, HOUR)
        )
    )
    hops = materialize(
        build_legs(
            departures.withColumn("due", F.when(~is_cancelled(), due_time())), "due"
        )
        .where("due >= previous.due")
        .select(
            F.explode(start_times).alias("start_at"),
            F.expr("previous.site_id AS src"),
            F.expr("site_id AS dst"),
            F.expr("previous.due AS leaves_at"),
            F.expr("due AS arrives_at"),
        )
        .where(F.col("arrives_at") <= F.col("start_at") + interval_seconds(budget_s))
    )
    # Key nodes by (start_at, site_id) so each start time is searched independently.
    edges = hops.withColumns(
        {
            name: F.struct("start_at", F.col(name).alias("site_id"))
            for name in ("src", "dst")
        }
    )
    source_nodes = (
        edges.where(F.col("src.site_id") == hub)
        .selectExpr("src AS node", "start_at AS label")
        .distinct()
    )
    reachable = shortest_paths(
        source_nodes,
        edges.drop("start_at"),
        F.expr("IF(leaves_at >= label, arrives_at, NULL)"),
    )
    return reachable.selectExpr("node.*", "label AS arrives_at").where(
        F.col("site_id") != hub
    )
