"""Queries that build the marts directly from a directory of landed tables, reading only the required raw columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopboard.marts import information, punctuality, service, summaries
from stopboard.sources import landed
from stopboard.storage.store import MART, WAREHOUSE, Store
from stopboard.warehouse.departures import get_latest_sightings


def _read_latest_departures(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> DataFrame:
    return get_latest_sightings(
        landed.read_raw(spark, sf_dir), "scheduled", "expected", "state", *extra_columns
    )


def punctuality_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save the punctuality cube by area, mode and date, with all subtotals."""
    cube = punctuality.cube(
        _read_latest_departures(spark, sf_dir, "transport_mode", "journey_id"),
        landed.sites(spark, sf_dir),
    )
    return Store.fresh(spark).save(MART, "punctuality_cube", cube)


def line_punctuality_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each line's daily late share, rolling seven-day late share and week-over-week change."""
    return punctuality.line_trend(_read_latest_departures(spark, sf_dir, "line_id"))


def delay_percentiles_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact delay percentiles per mode, weekday and hour."""
    return punctuality.percentiles_by_hour(
        _read_latest_departures(spark, sf_dir, "transport_mode")
    )


def worst_sites_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most disrupted sites for each day."""
    return punctuality.worst_sites(
        _read_latest_departures(spark, sf_dir), landed.sites(spark, sf_dir)
    )


def delay_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect hours in which a line's median delay is well above its baseline."""
    return punctuality.anomalies(_read_latest_departures(spark, sf_dir, "line_id"))


def headway_regularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute bunching and wait times per site, line and direction."""
    return service.headway_regularity(
        _read_latest_departures(spark, sf_dir, "line_id", "direction_code")
    )


def missed_connections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count planned and missed transfers between modes at each site."""
    return service.missed_connections(
        _read_latest_departures(spark, sf_dir, "transport_mode")
    )


def crowding_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of crowded departures and their extra delay per line, direction and hour."""
    return service.crowding_by_hour(
        _read_latest_departures(spark, sf_dir, "line_id", "direction_code", "crowding")
    )


def peak_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent journeys per mode and day."""
    return service.peak_vehicles(
        _read_latest_departures(spark, sf_dir, "transport_mode", "journey_id")
    )


def prediction_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the error of earlier predictions by mode and lead time."""
    return information.prediction_accuracy(landed.read_raw(spark, sf_dir))


def cancellation_warning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cancellation warning times and withdrawal counts per line."""
    return information.cancellation_warning(landed.read_raw(spark, sf_dir))


def platform_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total and short-notice platform changes per site."""
    return information.platform_changes(landed.read_raw(spark, sf_dir))


def vanished_departures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find departures that disappeared from the board before they were due."""
    return information.vanished_departures(landed.read_raw(spark, sf_dir))


def notice_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate delays and cancellations by mode and each departure's highest notice level."""
    return information.notice_impact(
        landed.read_raw(spark, sf_dir), landed.read_notices(spark, sf_dir)
    )


def approx_distinct_journeys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save HyperLogLog sketches per mode and day, and estimate distinct journeys and sites from them."""
    sketches = Store.fresh(spark).save(
        WAREHOUSE,
        "daily_sketches",
        summaries.daily_sketches(landed.read_raw(spark, sf_dir)),
    )
    return summaries.estimate_distinct_counts(sketches)


def approx_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of the delays reported at each site."""
    return summaries.estimate_delay_quantiles(landed.read_raw(spark, sf_dir))


def frequent_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which messages account for at least 1% of all notices."""
    return summaries.find_frequent_notices(landed.read_notices(spark, sf_dir))


def journey_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw rows for a deterministic 10% sample of journeys."""
    return summaries.sample_journeys(landed.read_raw(spark, sf_dir)).select(
        "_row_id", "journey__id", "_site_id", "_ingested_at"
    )
