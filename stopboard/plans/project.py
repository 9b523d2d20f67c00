"""Feed configuration for the departures project, and the models built on its raw history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from stopboard.learning import causes
from stopboard.marts import information, punctuality, service, summaries
from stopboard.monitoring import history
from stopboard.network import incidents, reach, structure
from stopboard.operators.columns import declared_paths
from stopboard.plans.ingest import Feed
from stopboard.plans.layers import Model
from stopboard.sources import landed
from stopboard.sources.departure_feed import RECORD_SCHEMA
from stopboard.storage.store import (
    INGEST_DATE,
    MART,
    STAGING,
    WAREHOUSE,
    Store,
    with_ingest_date,
)
from stopboard.warehouse import boards, departures, dimensions, journeys, notices

# The models depend on these columns, so they are created with these types regardless of what the first load contains.
_DEPARTURE_TYPES = {
    "departure_id": "long",
    "scheduled": "timestamp_ntz",
    "expected": "timestamp_ntz",
    "state": "string",
    "direction_code": "long",
    "destination": "string",
    "platform": "long",
    "platform__as_string": "string",
    "journey__id": "long",
    "journey__crowding": "string",
    "line__id": "long",
    "line__designation": "string",
    "line__transport_mode": "string",
}
_NOTICE_TYPES = {"level": "long", "message": "string"}

FEED = Feed(
    column_types={"": _DEPARTURE_TYPES, "__notices": _NOTICE_TYPES},
    pinned=frozenset(declared_paths(RECORD_SCHEMA)),
)
SITES_TABLE = "transit_sites"

_STG_DEPARTURES = (STAGING, "stg_departures")
_STG_SIGHTINGS = (STAGING, "stg_sightings")
_STG_NOTICES = (STAGING, "stg_notices")
_STG_SITES = (STAGING, SITES_TABLE)
_FACTS = (WAREHOUSE, "departure_facts")
_RECONCILED = (WAREHOUSE, "reconciled_departures")


def feed_for_table(table: str) -> Feed:
    """Return a copy of the departures feed with `table` as its raw table."""
    return replace(FEED, table=table)


def notices_table_name(feed: Feed = FEED) -> str:
    return f"{feed.table}__notices"


def committed_view(name: str, feed: Feed, table: str, columns: str = "*") -> Model:
    """Define a staging view that filters one of the feed's tables to rows from committed loads."""
    committed_loads_sql = (
        f"SELECT load_id FROM {{staging}}.{feed.ledger} WHERE finished_at IS NOT NULL"
    )
    return Model(
        name,
        STAGING,
        f"SELECT {columns} FROM {{staging}}.{table} WHERE _load_id IN ({committed_loads_sql})",
    )


def staged_departures(feed: Feed = FEED) -> Model:
    return committed_view(
        _STG_DEPARTURES[1],
        feed,
        feed.table,
        "*, CAST(expected - scheduled AS BIGINT) AS delay_s",
    )


def _model(
    layer: str, name: str, transform: Callable[..., DataFrame], *inputs: tuple[str, str]
) -> Model:
    return Model(
        name, layer, lambda store: transform(*(store.read(*table) for table in inputs))
    )


def core_models(feed: Feed = FEED) -> list[Model]:
    """Return the models from the feed's raw table through to the site punctuality mart.

    Backfilled rows without a site or an ingestion timestamp are excluded from sightings.
    """
    return [
        staged_departures(feed),
        Model(
            _STG_SIGHTINGS[1],
            STAGING,
            f"SELECT * FROM {{staging}}.{_STG_DEPARTURES[1]} WHERE {departures.HAS_INGEST_METADATA}",
        ),
        _model(*_FACTS, departures.facts, _STG_SIGHTINGS),
        _model(MART, "site_punctuality", punctuality.by_site, _FACTS),
    ]


# For a raw table populated by multiple feeds, where row IDs cannot be used to order sightings.
RECONCILED_MODELS = (
    _model(*_RECONCILED, departures.reconciled, _STG_DEPARTURES),
    _model(MART, "site_coverage", punctuality.coverage_by_site, _RECONCILED),
)

_REPORT_MODELS = (
    _model(WAREHOUSE, "departure_versions", departures.versions, _STG_SIGHTINGS),
    _model(WAREHOUSE, "line_history", dimensions.line_history, _STG_SIGHTINGS),
    _model(WAREHOUSE, "board_snapshots", boards.snapshots, _STG_SIGHTINGS),
    _model(WAREHOUSE, "daily_sketches", summaries.daily_sketches, _STG_SIGHTINGS),
    _model(WAREHOUSE, "journey_facts", journeys.journey_facts, _FACTS),
    _model(WAREHOUSE, "route_patterns", journeys.route_patterns, _FACTS),
    _model(MART, "site_lines", summaries.site_lines, _STG_SIGHTINGS),
    _model(MART, "segment_run_times", journeys.segment_run_times, _FACTS),
    _model(MART, "line_punctuality_trend", punctuality.line_trend, _FACTS),
    _model(MART, "delay_percentiles_by_hour", punctuality.percentiles_by_hour, _FACTS),
    _model(MART, "delay_anomalies", punctuality.anomalies, _FACTS),
    _model(MART, "headway_regularity", service.headway_regularity, _FACTS),
    _model(MART, "missed_connections", service.missed_connections, _FACTS),
    _model(MART, "crowding_by_hour", service.crowding_by_hour, _FACTS),
    _model(MART, "peak_vehicles", service.peak_vehicles, _FACTS),
    _model(
        MART, "prediction_accuracy", information.prediction_accuracy, _STG_SIGHTINGS
    ),
    _model(
        MART, "cancellation_warning", information.cancellation_warning, _STG_SIGHTINGS
    ),
    _model(
        MART, "vanished_departures", information.vanished_departures, _STG_SIGHTINGS
    ),
    _model(MART, "platform_changes", information.platform_changes, _STG_SIGHTINGS),
    *RECONCILED_MODELS,
)
_MODELS_WITH_NOTICES = (
    _model(
        WAREHOUSE, "notice_episodes", notices.episodes, _STG_NOTICES, _STG_SIGHTINGS
    ),
    _model(
        MART, "notice_impact", information.notice_impact, _STG_SIGHTINGS, _STG_NOTICES
    ),
    _model(MART, "notice_causes", causes.delays_by_cause, _STG_NOTICES, _STG_SIGHTINGS),
)
_MODELS_WITH_SITES = (
    _model(
        WAREHOUSE,
        "site_dimension",
        dimensions.site_dimension,
        _STG_SITES,
        _STG_SIGHTINGS,
    ),
    _model(MART, "site_freshness", history.site_freshness, _STG_SIGHTINGS, _STG_SITES),
    _model(MART, "punctuality_cube", punctuality.cube, _FACTS, _STG_SITES),
    _model(MART, "worst_sites_daily", punctuality.worst_sites, _FACTS, _STG_SITES),
)

# These models run iterative graph algorithms and are usually rebuilt less often.
NETWORK_MODELS = (
    _model(MART, "network_components", structure.components, _FACTS),
    _model(MART, "site_importance", structure.importance, _FACTS),
    _model(MART, "travel_times_from_hub", reach.riding_times, _FACTS),
    _model(MART, "earliest_arrivals", reach.earliest_arrivals, _FACTS),
    _model(MART, "knock_on_delay_chains", incidents.delay_chains, _FACTS),
)


def import_history(store: Store, data_dir: str, feed: Feed = FEED) -> None:
    """Append the landed raw history, notices and ledger from `data_dir` to the store, writing the ledger last.

    Existing rows are skipped, so the import is safe to rerun after an interruption.
    """
    raw_df = with_ingest_date(landed.read_raw(store.spark, data_dir))
    dates_df = raw_df.selectExpr("_row_id AS _parent_id", INGEST_DATE)
    notices_df = (
        landed.read_notices(store.spark, data_dir)
        .join(dates_df, "_parent_id", "left")
        .hint("rebalance", INGEST_DATE)
    )
    for name, df, join_key, partition_by in (
        (feed.table, raw_df, "_row_id", INGEST_DATE),
        (notices_table_name(feed), notices_df, "_row_id", INGEST_DATE),
        (feed.ledger, landed.ledger(store.spark, data_dir), "load_id", None),
    ):
        table = store.table(STAGING, name)
        table.append(
            df.join(table.read(), join_key, "left_anti") if table.exists() else df,
            partition_by,
        )


def report_models(store: Store, feed: Feed = FEED) -> list[Model]:
    """Return the models downstream of `core_models`, skipping any that depend on a missing notices or sites table."""
    notices_table = notices_table_name(feed)
    optional_models = {
        notices_table: [
            committed_view(_STG_NOTICES[1], feed, notices_table),
            *_MODELS_WITH_NOTICES,
        ],
        SITES_TABLE: _MODELS_WITH_SITES,
    }
    available_groups = (
        models
        for table, models in optional_models.items()
        if store.table(STAGING, table).exists()
    )
    lateness_model = _model(
        MART,
        "load_lateness",
        history.load_lateness,
        _STG_SIGHTINGS,
        (STAGING, feed.ledger),
    )
    return [
        *_REPORT_MODELS,
        lateness_model,
        *(model for models in available_groups for model in models),
    ]
