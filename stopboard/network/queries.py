"""Entry points that run the network analyses on a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopboard.network import incidents, reach, structure
from stopboard.sources import landed
from stopboard.storage.scratch import materialize
from stopboard.warehouse.departures import get_latest_sightings


def _load_departures(spark: SparkSession, sf_dir: str, *extra_cols: str) -> DataFrame:
    departures = get_latest_sightings(
        landed.read_raw(spark, sf_dir), "journey_id", "scheduled", *extra_cols
    )
    return materialize(departures.drop("first_seen", "last_seen", "n_sightings"))


def network_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the network's connected components, with and without its busiest site."""
    return structure.components(_load_departures(spark, sf_dir))


def site_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each site's PageRank, with edges weighted by journey count."""
    return structure.importance(_load_departures(spark, sf_dir))


def interchange_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster sites within walking distance of each other into interchanges."""
    return structure.find_interchanges(
        landed.sites(spark, sf_dir), landed.read_raw(spark, sf_dir)
    )


def travel_times_from_hub(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shortest scheduled ride time from the busiest site to every other site."""
    return reach.riding_times(_load_departures(spark, sf_dir))


def earliest_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the earliest actual arrival at each site reachable from the busiest site within each hour."""
    return reach.earliest_arrivals(_load_departures(spark, sf_dir, "expected", "state"))


def knock_on_delay_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incidents in which a significant delay propagated along journeys and to following vehicles."""
    return incidents.delay_chains(
        _load_departures(spark, sf_dir, "expected", "line_id", "direction_code")
    )
