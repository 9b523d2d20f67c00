"""DuckDB batch queries that define the expected final state of the streaming tables in tests."""

from stopboard.operators.duckdb_sql import FETCHED
from stopboard.warehouse.duckdb_sql import DEPARTURE_FACTS, DEPARTURES

STREAMED_DEPARTURES = f"""
    WITH {FETCHED}
    SELECT request_id, list_pos, site_id AS _site_id, fetched_at AS _ingested_at,
           departure_id, scheduled, expected, state, line__id, n_notices
    FROM fetched JOIN (SELECT request_id FROM site_responses) USING (request_id)"""

LATEST_DEPARTURES = f"SELECT site_id, departure_id, scheduled, expected, state, last_seen, n_sightings FROM ({DEPARTURE_FACTS})"

DISTINCT_OBSERVATIONS = """
    SELECT DISTINCT _site_id AS site_id, departure_id, scheduled, expected, state
    FROM departures_raw WHERE departure_id IS NOT NULL"""

DELAY_ALERTS = f"""
    WITH {DEPARTURES},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY site_id, departure_id ORDER BY seen_at, row_id) AS place
        FROM sightings WHERE departure_id IS NOT NULL
    ),
    raised AS (
        SELECT * FROM numbered WHERE delay_s > 300 QUALIFY place = min(place) OVER (PARTITION BY site_id, departure_id)
    )
    SELECT site_id, departure_id, site_name, seen_at AS raised_at, delay_s,
           (SELECT min(n.seen_at) FROM numbered n
            WHERE n.site_id = r.site_id AND n.departure_id = r.departure_id AND n.place > r.place
                AND n.delay_s <= 300) AS cleared_at
    FROM raised r LEFT JOIN transit_sites USING (site_id)"""

DELAY_WINDOWS = f"""
    WITH {DEPARTURES},
    windowed AS (
        SELECT *, time_bucket(INTERVAL 5 MINUTES, seen_at) - to_minutes(unnest([0, 5, 10])) AS window_start
        FROM sightings
    )
    SELECT window_start, transport_mode, count(*) AS n_rows, count(*) FILTER (cancelled) AS n_cancelled,
           count(*) FILTER (delay_s > 60) AS n_late, avg(delay_s) AS mean_delay_s
    FROM windowed GROUP BY ALL"""

CLOSED_HOURS = """
    WITH arrivals AS (SELECT load_id, min(finished_at)::DATE AS arrived FROM load_ledger GROUP BY load_id),
    streamed AS (
        SELECT *, date_trunc('hour', _ingested_at) AS hour_start FROM departures_raw JOIN arrivals ON _load_id = load_id
    ),
    batches AS (
        SELECT arrived,
               max(max(_ingested_at)) OVER (
                   ORDER BY arrived ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) AS newest_before
        FROM streamed GROUP BY arrived
    ),
    judged AS (
        SELECT *, coalesce(hour_start + INTERVAL 3 HOURS <= newest_before, false) AS late
        FROM streamed JOIN batches USING (arrived)
    )
    SELECT hour_start, line__transport_mode AS transport_mode, count(*) FILTER (NOT late) AS n_counted,
           count(*) FILTER (late) AS n_late
    FROM judged GROUP BY ALL"""

POLLING_SESSIONS = """
    WITH marked AS (
        SELECT _site_id AS site_id, _ingested_at AS poll,
               poll > lag(poll) OVER (PARTITION BY site_id ORDER BY poll) + INTERVAL 15 MINUTES AS opens
        FROM departures_raw
    ),
    numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY poll) AS session_no FROM marked)
    SELECT site_id, min(poll) AS first_poll, max(poll) AS last_poll, count(*) AS n_rows
    FROM numbered GROUP BY site_id, session_no"""

REQUEST_OUTCOMES = """
    SELECT r.request_id, site_id, requested_at, status IS NOT NULL AS answered, status,
           (epoch_us(fetched_at) - epoch_us(requested_at)) // 1000 AS wait_ms
    FROM site_requests r
    LEFT JOIN (SELECT DISTINCT request_id, status, fetched_at FROM site_responses WHERE status IS NOT NULL) a
      ON a.request_id = r.request_id AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 60 SECONDS"""
