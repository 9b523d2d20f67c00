"""Maintenance jobs that run on stored copies of the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopboard.sources import landed
from stopboard.storage import maintenance
from stopboard.storage.store import INGEST_DATE, STAGING, Store, with_ingest_date


def purge_unfinished_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge unfinished loads from the raw and notices tables; return deleted and retained row counts per load."""
    store = Store.fresh(spark)
    tables = {
        name: store.table(STAGING, name)
        for name in ("departures_raw", "departures_raw__notices")
    }
    raw_table, notices_table = tables.values()
    raw_table.append(with_ingest_date(landed.read_raw(spark, sf_dir)), INGEST_DATE)
    notices_table.append(landed.read_notices(spark, sf_dir))
    return maintenance.purge_uncommitted(tables, landed.ledger(spark, sf_dir))
