"""Backfills of the live tables: the landed tables are replayed, unchanged, through each stream into a fresh store.

The stream is stopped after each delivery and resumed from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopboard.functions.times import HOUR, period_start
from stopboard.operators.execution import skew_safe_join, ensure_parallelism, union_all
from stopboard.sources import landed
from stopboard.sources.departure_feed import RECORD_SCHEMA
from stopboard.storage.store import MART, STAGING, WAREHOUSE, Store
from stopboard.streaming import departures, ingest, requests, runner, windows
from stopboard.streaming.landing import DELIVERY_COLUMN, Landing, in_deliveries

_SIGHTING_COLUMNS = (
    "_row_id",
    "_site_id",
    "departure_id",
    "scheduled",
    "expected",
    "state",
)


def _replay(
    track: Callable[..., StreamingQuery | list[StreamingQuery]], *inputs: DataFrame
) -> Store:
    """Run `track(store, *streams)` once per delivery of `inputs`, then once more to ensure all input is consumed."""
    store = Store.fresh(inputs[0].sparkSession)
    landing_zones = [
        Landing(
            store.spark,
            f"{store.root}/landing/{index}",
            df.drop(DELIVERY_COLUMN).schema,
        )
        for index, df in enumerate(inputs)
    ]

    def process_available() -> None:
        runner.await_termination(track(store, *map(Landing.stream, landing_zones)))

    for _ in zip_longest(*map(Landing.replay, landing_zones, inputs)):
        process_available()
    process_available()
    return store


def _read_raw_deliveries(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return in_deliveries(
        landed.read_raw(spark, sf_dir).select("_ingested_at", *columns), "_ingested_at"
    )


def ingest_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the departures from all landed responses, appended exactly once by streaming ingestion."""
    responses_df = ensure_parallelism(
        in_deliveries(landed.read(spark, sf_dir, "site_responses"), "fetched_at", 2)
    )
    store = _replay(
        partial(ingest.ingest_responses, schema=RECORD_SCHEMA), responses_df
    )
    return store.read(STAGING, ingest.TABLE).selectExpr(
        "request_id",
        "list_pos",
        "_site_id",
        "_ingested_at",
        "departure_id",
        "scheduled",
        "expected",
        "state",
        "line__id",
        "coalesce(array_size(notices), 0L) AS n_notices",
    )


def stream_latest_departures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest state of each departure."""
    store = _replay(
        departures.track_latest, _read_raw_deliveries(spark, sf_dir, *_SIGHTING_COLUMNS)
    )
    return store.read(WAREHOUSE, departures.LATEST_TABLE).selectExpr(
        "site_id",
        "departure_id",
        "scheduled",
        "expected",
        "state",
        "seen_at AS last_seen",
        "n_sightings",
    )


def stream_distinct_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated predictions for each departure."""
    store = _replay(
        departures.track_observations,
        _read_raw_deliveries(spark, sf_dir, *_SIGHTING_COLUMNS),
    )
    return store.read(WAREHOUSE, departures.OBSERVATIONS_TABLE).drop(
        "scheduled_second", "service_date"
    )


def stream_delay_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert per departure predicted to be over five minutes late, with the time the alert cleared."""
    track = partial(departures.track_alerts, sites=landed.sites(spark, sf_dir))
    return departures.read_current_alerts(
        _replay(track, _read_raw_deliveries(spark, sf_dir, *_SIGHTING_COLUMNS))
    )


def stream_delay_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return delay metrics per transport mode over 15-minute sliding windows."""
    store = _replay(
        windows.track_delay_windows,
        _read_raw_deliveries(
            spark, sf_dir, "line__transport_mode", "scheduled", "expected", "state"
        ),
    )
    return store.read(MART, windows.DELAY_WINDOWS_TABLE).select(
        "window_start",
        "transport_mode",
        "n_rows",
        "n_cancelled",
        "n_late",
        "mean_delay_s",
    )


def stream_closed_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return published hourly counts and late-arriving row counts. Each load is delivered on the date it finished."""
    ledger_by_load = landed.ledger(spark, sf_dir).groupBy(
        F.col("load_id").alias("_load_id")
    )
    raw = skew_safe_join(
        landed.read_raw(spark, sf_dir),
        ledger_by_load.agg(F.min("finished_at").cast("date").alias(DELIVERY_COLUMN)),
        ["_load_id"],
    )
    store = _replay(windows.track_closed_hours, raw)
    windows.close_remaining_hours(store)
    late_df = store.read(WAREHOUSE, windows.LATE_ROWS_TABLE).select(
        period_start("_ingested_at", HOUR).alias("hour_start"),
        F.expr("line__transport_mode AS transport_mode"),
    )
    return (
        union_all([store.read(MART, windows.CLOSED_HOURS_TABLE), late_df])
        .groupBy("hour_start", "transport_mode")
        .agg(
            F.expr("coalesce(sum(n_rows), 0) AS n_counted"),
            F.expr("count_if(n_rows IS NULL) AS n_late"),
        )
    )


def stream_polling_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the polling sessions for each site."""
    store = _replay(
        windows.track_polling_sessions, _read_raw_deliveries(spark, sf_dir, "_site_id")
    )
    return store.read(WAREHOUSE, windows.SESSIONS_TABLE).drop("end_date")


def stream_unanswered_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each request was answered within a minute, and its response latency."""
    responses_df = landed.read(spark, sf_dir, "site_responses").select(
        "request_id", "status", "fetched_at"
    )
    requests_df = in_deliveries(landed.read_requests(spark, sf_dir), "requested_at")
    store = _replay(
        requests.track_requests, requests_df, in_deliveries(responses_df, "fetched_at")
    )
    requests.finalize_pending_requests(store)
    return store.read(WAREHOUSE, requests.OUTCOMES_TABLE).drop(
        "last_event_at", "request_date"
    )
