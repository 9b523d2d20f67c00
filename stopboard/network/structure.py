"""Network topology. Unless stated otherwise, the input has one row per departure and is scanned multiple times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopboard.functions.times import seconds_between
from stopboard.operators.components import assign_components
from stopboard.operators.execution import skew_safe_join
from stopboard.operators.propagation import pagerank
from stopboard.operators.proximity import build_proximity_edges
from stopboard.storage.scratch import materialize
from stopboard.warehouse.journeys import build_legs


def get_served_sites(departures: DataFrame) -> DataFrame:
    """Return the distinct IDs of sites with at least one departure, as `node`."""
    return departures.selectExpr("site_id AS node").distinct()


def get_busiest_site(departures: DataFrame) -> Column:
    """Return the ID of the site with the most departures as a literal column, or null if the input is empty."""
    busiest = (
        departures.groupBy("site_id")
        .count()
        .orderBy(F.desc("count"), "site_id")
        .first()
    )
    return F.lit(busiest and busiest.site_id).cast("long")


def build_site_edges(departures: DataFrame) -> DataFrame:
    """Build directed edges (`src`, `dst`) between consecutive sites.

    `weight` is the journey count and `ride_s` is the minimum scheduled ride time.
    """
    return materialize(
        build_legs(departures)
        .where("previous.site_id <> site_id")
        .groupBy(F.expr("previous.site_id AS src"), F.expr("site_id AS dst"))
        .agg(
            F.count("*").alias("weight"),
            F.min(seconds_between("previous.scheduled", "scheduled")).alias("ride_s"),
        )
    )


def _add_component_stats(nodes: DataFrame, id_col: str, size_col: str) -> DataFrame:
    """Add the minimum node ID and the size of each node's `component`."""
    component_stats = nodes.groupBy("component").agg(
        F.min("node").alias(id_col), F.count("*").alias(size_col)
    )
    return skew_safe_join(nodes, component_stats, ["component"])


def components(departures: DataFrame) -> DataFrame:
    """Compute each site's connected component, with and without the hub (the busiest site).

    The algorithm runs only on the graph without the hub. The full graph's components are then derived by merging
    those adjacent to the hub.
    """
    hub = get_busiest_site(departures)
    edges = build_site_edges(departures)
    is_hub_edge = (F.col("src") == hub) | (F.col("dst") == hub)
    split_components = materialize(
        assign_components(get_served_sites(departures), edges.where(~is_hub_edge))
    )
    hub_edge_nodes = (
        edges.where(is_hub_edge)
        .selectExpr("explode(array(src, dst)) AS node")
        .distinct()
    )
    hub_components = (
        split_components.join(hub_edge_nodes, "node")
        .select("component", hub.alias("hub"))
        .distinct()
    )
    merged_components = skew_safe_join(
        split_components, hub_components, ["component"], "left"
    ).selectExpr("node", "coalesce(hub, component) AS component")

    with_hub = _add_component_stats(merged_components, "component_id", "component_size")
    without_hub = _add_component_stats(
        split_components.where(F.col("node") != hub),
        "closed_component_id",
        "closed_component_size",
    )
    return (
        with_hub.join(without_hub, "node", "left")
        .withColumnRenamed("node", "site_id")
        .drop("component")
    )


def importance(departures: DataFrame) -> DataFrame:
    """Compute each site's PageRank `score`, in-degree and out-degree, all weighted by journey count."""
    edges = build_site_edges(departures)
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, arriving, leaving)"
        )
        .groupBy("node")
        .agg(F.sum("arriving").alias("in_weight"), F.sum("leaving").alias("out_weight"))
    )
    scores = pagerank(get_served_sites(departures), edges)
    return (
        scores.join(weighted_degrees, "node", "left")
        .fillna(0)
        .withColumnRenamed("node", "site_id")
    )


def find_interchanges(
    sites: DataFrame, raw: DataFrame, max_walk_m: float = 300
) -> DataFrame:
    """Cluster sites transitively connected by walks of up to `max_walk_m`, and count distinct lines per cluster."""
    walk_edges = build_proximity_edges(
        sites.selectExpr("site_id AS id", "lat", "lon"), max_walk_m
    )
    clusters = assign_components(sites.selectExpr("site_id AS node"), walk_edges)
    line_counts = (
        raw.selectExpr("_site_id AS node", "line__id")
        .distinct()
        .join(clusters, "node")
        .groupBy("component")
        .agg(F.count_distinct("line__id").alias("n_lines"))
    )
    interchanges = skew_safe_join(
        _add_component_stats(clusters, "interchange_id", "n_sites"),
        line_counts,
        ["component"],
        "left",
    )
    return interchanges.selectExpr(
        "node AS site_id",
        "interchange_id",
        "n_sites",
        "coalesce(n_lines, 0) AS n_lines",
    )
