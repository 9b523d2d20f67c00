"""Queries that build the warehouse models directly from a directory of landed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopboard.operators.execution import run_concurrently
from stopboard.sources import landed
from stopboard.storage.scratch import new_scratch_path, scratch_space
from stopboard.storage.store import MART, WAREHOUSE, Store
from stopboard.warehouse import (
    boards,
    departures,
    dimensions,
    incremental,
    journeys,
    notices,
    timetable,
)
from stopboard.warehouse.departures import get_latest_sightings


def departure_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save one fact row per departure, with its final state and delay."""
    facts = departures.facts(landed.read_raw(spark, sf_dir))
    return (
        Store.fresh(spark)
        .save(WAREHOUSE, "departure_facts", facts)
        .drop("direction_code", "crowding")
    )


def merge_departure_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill facts from the raw history, then upsert the fetched departures twice to demonstrate idempotency."""
    table = incremental.fact_table(Store.fresh(spark))
    incremental.initialize_facts(table, landed.read_raw(spark, sf_dir))
    with scratch_space(spark) as materialize:
        updates = materialize(
            incremental.extract_latest_facts(landed.responses(spark, sf_dir))
        )
        incremental.merge_facts(table, updates)
        incremental.merge_facts(table, updates)
    return table.read().drop("merge_no", "seen_date")


def refresh_late_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a daily mart from loads finished before the last ingest date, then refresh it with the remaining loads."""
    store = Store.fresh(spark)
    raw = landed.read_raw(spark, sf_dir)
    ledger = landed.ledger(spark, sf_dir)
    mart = store.table(MART, "daily_lines")
    processed_loads = store.table(WAREHOUSE, "daily_lines_loads")
    last_ingest_date = raw.agg(F.max("_ingested_at").cast("date")).first()[0]
    incremental.refresh_daily_lines(
        mart,
        processed_loads,
        raw,
        ledger.where(F.col("finished_at").cast("date") < last_ingest_date),
    )
    incremental.refresh_daily_lines(mart, processed_loads, raw, ledger)
    return mart.read().select(
        "ingest_date", "line_id", "n_rows", "n_departures", "build_no"
    )


def departure_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the change history of each departure's prediction, state and platform."""
    return departures.versions(landed.read_raw(spark, sf_dir))


def line_dimension_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the SCD Type 2 history of each line's public name and transport mode."""
    return Store.fresh(spark).save(
        WAREHOUSE,
        "line_history",
        dimensions.line_history(landed.read_raw(spark, sf_dir)),
    )


def site_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save every listed or polled site with its normalized name, line count and transport modes."""
    sites = dimensions.site_dimension(
        landed.sites(spark, sf_dir), landed.read_raw(spark, sf_dir)
    )
    return Store.fresh(spark).save(WAREHOUSE, "site_dimension", sites)


def journey_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per vehicle journey, with the delay at its first and last calls."""
    return journeys.journey_facts(
        get_latest_sightings(
            landed.read_raw(spark, sf_dir),
            "journey_id",
            "line_id",
            "scheduled",
            "expected",
            "state",
        )
    )


def segment_run_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running times and delay gained between consecutive stops."""
    return journeys.segment_run_times(
        get_latest_sightings(
            landed.read_raw(spark, sf_dir),
            "journey_id",
            "scheduled",
            "expected",
            "state",
        )
    )


def route_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stop sequences of each line and direction, with the main pattern flagged."""
    return journeys.route_patterns(
        get_latest_sightings(
            landed.read_raw(spark, sf_dir),
            "journey_id",
            "line_id",
            "direction_code",
            "scheduled",
        )
    )


def notice_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time intervals during which each notice was active on each line."""
    return notices.episodes(
        landed.read_notices(spark, sf_dir), landed.read_raw(spark, sf_dir)
    )


def boards_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return snapshots of the next three departures on each site's board at 15-minute intervals."""
    return boards.snapshots(landed.read_raw(spark, sf_dir))


def export_board_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every stored poll as a nested JSON document, and return the exported lines."""
    documents = boards.build_documents(
        landed.read_raw(spark, sf_dir), landed.read_notices(spark, sf_dir)
    )
    return boards.export_documents(documents, new_scratch_path(spark, "boards"))


def reconstruct_timetable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the inferred timetable as `warehouse.timetable_*`, and summarize it by stop pattern and day type."""
    store = Store.fresh(spark)
    tables = timetable.reconstruct(
        landed.read_raw(spark, sf_dir), landed.sites(spark, sf_dir)
    )
    run_concurrently(
        spark,
        (
            partial(store.save, WAREHOUSE, f"timetable_{name}", df)
            for name, df in tables.items()
        ),
    )
    return timetable.summarize_timetable(
        {name: store.read(WAREHOUSE, f"timetable_{name}") for name in tables}
    )
