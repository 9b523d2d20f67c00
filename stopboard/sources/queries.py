"""Jobs that process the key lists in a directory of landed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stopboard.sources import landed, service
from stopboard.storage.store import STAGING, Store

log = logging.getLogger(__name__)

# Placeholder until a real service is configured. The reserved `.invalid` domain never resolves.
EXAMPLE_BASE_URL = "https://transit.invalid/v1"


def build_requests(
    spark: SparkSession, sf_dir: str, base_url: str = EXAMPLE_BASE_URL
) -> DataFrame:
    """Build one URL per requested site. Requests without a site are written to `staging.refused_requests`."""
    requests_df = landed.read_requests(spark, sf_dir)
    rejected_table = Store.fresh(spark).table(STAGING, "refused_requests")
    rejected_table.replace(service.refused_requests(requests_df))
    if n_rejected := rejected_table.read().count():
        log.warning("%d requests have no site; see %s", n_rejected, rejected_table.name)
    return service.build_requests(requests_df, base_url).select(
        "request_id", "load_id", "site_id", "list_pos", "url"
    )
