"""Check that every job expressible in SQL returns the same columns and rows as DuckDB on typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stopboard.marts import duckdb_sql as marts_sql
from stopboard.marts import queries as marts
from stopboard.monitoring import duckdb_sql as monitoring_sql
from stopboard.monitoring import queries as monitoring
from stopboard.network import duckdb_sql as network_sql
from stopboard.network import queries as network
from stopboard.operators import duckdb_sql as operators_sql
from stopboard.operators import queries as operators
from stopboard.plans import duckdb_sql as plans_sql
from stopboard.plans import queries as plans
from stopboard.sources import duckdb_sql as sources_sql
from stopboard.sources import queries as sources
from stopboard.storage import duckdb_sql as storage_sql
from stopboard.storage import queries as storage
from stopboard.streaming import duckdb_sql as streaming_sql
from stopboard.streaming import queries as streaming
from stopboard.warehouse import duckdb_sql as warehouse_sql
from stopboard.warehouse import queries as warehouse
from tests.comparison import assert_matches_sql

EQUIVALENT_SQL = {
    sources.build_requests: sources_sql.REQUEST_URLS,
    operators.require_ok: operators_sql.PASSING_RESPONSES,
    operators.decode_json: operators_sql.DECODED_ENVELOPES,
    operators.validate_responses: operators_sql.RESPONSE_VALIDATION_RESULTS,
    operators.extract_records: operators_sql.RECORD_ARRAYS,
    operators.explode_records: operators_sql.EXPLODED_RECORDS,
    operators.tag_source: operators_sql.SOURCE_TAGS,
    operators.stamp_ingested_at: operators_sql.INGESTION_TIMESTAMPS,
    operators.add_lineage: operators_sql.LINE_LINEAGE,
    operators.infer_schema: operators_sql.FETCHED_RECORD_PROFILE,
    operators.infer_record_schema: operators_sql.EXTRACTED_RECORD_PROFILE,
    operators.find_name_collisions: operators_sql.NAME_COLLISIONS,
    operators.type_timestamps: operators_sql.TIME_FIELDS,
    operators.flatten_records: operators_sql.FLAT_RECORDS,
    operators.split_type_conflicts: operators_sql.SPLIT_BY_STORED_TYPE,
    operators.split_child_tables: operators_sql.ARRAY_ELEMENTS,
    plans.ingest: plans_sql.KEY_LIST_OUTCOMES,
    plans.ingest_departures: plans_sql.INGESTED_DEPARTURES,
    plans.append_table: plans_sql.ADOPTED_ROWS,
    plans.append_to_history: plans_sql.HISTORY_AFTER_TWO_INGESTIONS,
    plans.load_report: plans_sql.LOAD_REPORT,
    plans.ingest_with_quarantine: plans_sql.QUARANTINE_OUTCOMES,
    plans.normalize_records: plans_sql.NORMALIZED_COLUMNS,
    plans.evolve_schema: plans_sql.EVOLVED_COLUMNS,
    plans.materialize_view: plans_sql.COMMITTED_ROWS_BY_SITE,
    plans.materialize_table: plans_sql.LINE_STATES,
    plans.build_layers: plans_sql.STORED_SITE_PUNCTUALITY,
    plans.reopen_stores: plans_sql.REOPENED_STORES,
    plans.ingest_to_mart: plans_sql.FETCHED_SITE_PUNCTUALITY,
    storage.purge_unfinished_loads: storage_sql.PURGE_REPORT,
    monitoring.failed_request_recovery: monitoring_sql.FAILED_REQUESTS,
    monitoring.feed_outages: monitoring_sql.FEED_OUTAGES,
    monitoring.frozen_boards: monitoring_sql.FROZEN_BOARDS,
    monitoring.schema_drift_report: monitoring_sql.SCHEMA_DRIFT,
    monitoring.raw_quality_tests: monitoring_sql.QUALITY_TESTS,
    monitoring.raw_column_profile: monitoring_sql.COLUMN_PROFILE,
    monitoring.load_lateness: monitoring_sql.LOAD_LATENESS,
    monitoring.site_freshness: monitoring_sql.SITE_FRESHNESS,
    warehouse.departure_facts: warehouse_sql.DEPARTURE_FACTS,
    warehouse.merge_departure_facts: warehouse_sql.MERGED_FACTS,
    warehouse.refresh_late_days: warehouse_sql.REFRESHED_DAILY_LINES,
    warehouse.departure_versions: warehouse_sql.DEPARTURE_VERSIONS,
    warehouse.line_dimension_history: warehouse_sql.LINE_HISTORY,
    warehouse.site_dimension: warehouse_sql.SITE_DIMENSION,
    warehouse.journey_facts: warehouse_sql.JOURNEY_FACTS,
    warehouse.segment_run_times: warehouse_sql.SEGMENT_RUN_TIMES,
    warehouse.route_patterns: warehouse_sql.ROUTE_PATTERNS,
    warehouse.notice_episodes: warehouse_sql.NOTICE_EPISODES,
    warehouse.boards_as_of: warehouse_sql.BOARD_SNAPSHOTS,
    marts.punctuality_cube: marts_sql.PUNCTUALITY_CUBE,
    marts.line_punctuality_trend: marts_sql.LINE_TREND,
    marts.delay_percentiles_by_hour: marts_sql.DELAY_PERCENTILES,
    marts.worst_sites_daily: marts_sql.WORST_SITES,
    marts.delay_anomalies: marts_sql.DELAY_ANOMALIES,
    marts.headway_regularity: marts_sql.HEADWAY_REGULARITY,
    marts.missed_connections: marts_sql.MISSED_CONNECTIONS,
    marts.crowding_by_hour: marts_sql.CROWDING_BY_HOUR,
    marts.peak_vehicles: marts_sql.PEAK_VEHICLES,
    marts.prediction_accuracy: marts_sql.PREDICTION_ACCURACY,
    marts.cancellation_warning: marts_sql.CANCELLATION_WARNING,
    marts.platform_changes: marts_sql.PLATFORM_CHANGES,
    marts.vanished_departures: marts_sql.VANISHED_DEPARTURES,
    marts.notice_impact: marts_sql.NOTICE_IMPACT,
    streaming.ingest_stream: streaming_sql.STREAMED_DEPARTURES,
    streaming.stream_latest_departures: streaming_sql.LATEST_DEPARTURES,
    streaming.stream_distinct_observations: streaming_sql.DISTINCT_OBSERVATIONS,
    streaming.stream_delay_alerts: streaming_sql.DELAY_ALERTS,
    streaming.stream_delay_windows: streaming_sql.DELAY_WINDOWS,
    streaming.stream_closed_hours: streaming_sql.CLOSED_HOURS,
    streaming.stream_polling_sessions: streaming_sql.POLLING_SESSIONS,
    streaming.stream_unanswered_requests: streaming_sql.REQUEST_OUTCOMES,
    network.network_components: network_sql.NETWORK_COMPONENTS,
    network.interchange_clusters: network_sql.INTERCHANGES,
    network.travel_times_from_hub: network_sql.RIDING_TIMES,
    network.earliest_arrivals: network_sql.EARLIEST_ARRIVALS,
    network.knock_on_delay_chains: network_sql.DELAY_CHAINS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir):
    """Run the selected comparisons concurrently, since a single job leaves most cores idle on tables this small."""
    data_dirs = {"usual": small_dir, "odd": odd_dir}

    def compare(job, tables):
        return assert_matches_sql(
            job(spark, data_dirs[tables]), EQUIVALENT_SQL[job], data_dirs[tables]
        )

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "odd"])
@pytest.mark.parametrize("job", EQUIVALENT_SQL, ids=lambda job: job.__name__)
def test_job_matches_duckdb(comparisons, job, tables):
    n_rows = comparisons[job, tables].result()
    assert (
        n_rows or tables == "usual"
    ), "the odd tables should give every job something to find"
