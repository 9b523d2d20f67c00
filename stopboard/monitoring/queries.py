"""Entry points that run the monitoring checks on a directory of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopboard.monitoring import feed, history
from stopboard.operators.parsing import filter_json_objects
from stopboard.sources import landed
from stopboard.storage.store import STAGING, Store


def failed_request_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests with no usable response, and the time each site was next fetched."""
    return feed.find_failed_requests(
        landed.read_requests(spark, sf_dir),
        landed.read(spark, sf_dir, "site_responses"),
    )


def feed_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intervals during which a site's departure board was unavailable."""
    return feed.detect_outages(landed.responses(spark, sf_dir))


def frozen_boards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intervals during which a site kept serving the same non-empty departure board."""
    return feed.detect_frozen_boards(landed.read(spark, sf_dir, "site_responses"))


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fields and types added to or removed from the extracted records each day."""
    return feed.detect_schema_drift(
        filter_json_objects(landed.read_record_lines(spark, sf_dir))
    )


def raw_quality_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the data quality tests, write failing rows to `staging.quality_failures` and return counts per test."""
    raw = landed.read_raw(spark, sf_dir)
    notices = landed.read_notices(spark, sf_dir)
    failures = history.quality_failures(
        raw, notices, landed.ledger(spark, sf_dir), landed.sites(spark, sf_dir)
    )
    return history.summarize_quality_tests(
        Store.fresh(spark).save(STAGING, "quality_failures", failures), raw, notices
    )


def raw_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each raw column."""
    return history.profile_columns(
        spark.read.parquet(landed.path(sf_dir, "departures_raw"))
    )


def site_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report data freshness and the longest polling gap for each site."""
    return history.site_freshness(
        landed.read_raw(spark, sf_dir), landed.sites(spark, sf_dir)
    )


def load_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily percentiles of the lag between a load's last poll and its completion."""
    return history.load_lateness(
        landed.read_raw(spark, sf_dir), landed.ledger(spark, sf_dir)
    )
