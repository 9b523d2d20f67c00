"""What the checks return, stated independently in DuckDB SQL. Tests compare the two."""

from stopboard.operators.duckdb_sql import NODES, RESPONSES
from stopboard.warehouse.duckdb_sql import percentile_sql, seconds_between_sql

FAILED_REQUESTS = """
    WITH answered AS (SELECT * FROM site_responses WHERE status NOT BETWEEN 400 AND 599)
    SELECT request_id, site_id, requested_at,
           CASE WHEN request_id NOT IN (SELECT request_id FROM site_responses) THEN 'missing'
                WHEN request_id IN (SELECT request_id FROM site_responses WHERE status IS NULL) THEN 'timeout'
                ELSE 'http_error' END AS cause,
           (SELECT min(fetched_at) FROM answered a WHERE a.site_id = r.site_id
               AND fetched_at > requested_at) AS recovered_at
    FROM site_requests r WHERE site_id IS NOT NULL AND request_id NOT IN (SELECT request_id FROM answered)"""

FEED_OUTAGES = f"""
    WITH {RESPONSES},
    numbered AS (
        SELECT *, count(*) FILTER (verdict = 'ok') OVER in_time AS n_good, lead(fetched_at) OVER in_time AS next_at
        FROM judged WINDOW in_time AS (PARTITION BY site_id ORDER BY fetched_at, request_id)
    )
    SELECT site_id, first(request_id ORDER BY fetched_at, request_id) AS first_request_id,
           min(fetched_at) AS started_at,
           last(next_at ORDER BY fetched_at, request_id) AS ended_at, count(*) AS n_responses,
           count(*) FILTER (status IS NULL) AS n_timeouts
    FROM numbered WHERE verdict <> 'ok' GROUP BY site_id, n_good"""

FROZEN_BOARDS = f"""
    WITH {RESPONSES},
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY fetched_at, request_id)
                  - row_number() OVER (PARTITION BY site_id, body ORDER BY fetched_at, request_id) AS island
        FROM judged WHERE status NOT BETWEEN 400 AND 599 AND body IS NOT NULL
    )
    SELECT site_id, first(request_id ORDER BY fetched_at, request_id) AS first_request_id, min(fetched_at) AS first_at,
           max(fetched_at) AS last_at, count(*) AS n_responses, max(len(items)) AS n_departures
    FROM islands
    GROUP BY site_id, body, island HAVING n_departures > 0 AND last_at >= first_at + INTERVAL 300 SECONDS"""

SCHEMA_DRIFT = f"""
    WITH {NODES},
    seen AS (
        SELECT extract_date AS seen_on, path, json_type, count(DISTINCT record_id) AS n_records
        FROM nodes WHERE json_type <> 'null' GROUP BY ALL
    ),
    steps AS (
        SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS day_before
        FROM (SELECT DISTINCT extract_date FROM objects) QUALIFY day_before IS NOT NULL
    ),
    debuts AS (SELECT path, json_type, min(seen_on) AS first_seen FROM seen GROUP BY ALL)
    SELECT extract_date, path, json_type,
           CASE WHEN max(seen_on) < extract_date THEN 'vanished' WHEN first_seen = extract_date THEN 'new'
                ELSE 'returned' END AS change_kind,
           max(n_records) AS n_records
    FROM steps JOIN seen ON seen_on IN (extract_date, day_before) JOIN debuts USING (path, json_type)
    GROUP BY extract_date, path, json_type, first_seen HAVING count(*) = 1"""

QUALITY_TESTS = """
    WITH flags AS (
        SELECT departure_id IS NULL AS id_missing,
               scheduled IS NULL AS scheduled_missing,
               state NOT IN ('EXPECTED', 'ATSTOP', 'CANCELLED', 'UNTRACKED') AS state_unknown,
               line__transport_mode NOT IN ('BUS', 'METRO', 'TRAM', 'TRAIN', 'SHIP') AS mode_unknown,
               abs(epoch_us(expected) - epoch_us(scheduled)) > 21600000000 AS delay_implausible,
               count(departure_id) OVER (
                   PARTITION BY _load_id, _site_id, _ingested_at, departure_id
               ) > 1 AS sighting_repeated,
               _site_id NOT IN (SELECT site_id FROM transit_sites) AS site_unlisted,
               _load_id NOT IN (SELECT load_id FROM load_ledger) AS load_unfinished
        FROM departures_raw
    )
    SELECT test_name, (SELECT count(*) FROM flags) AS n_checked, n_failed
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM flags) ON COLUMNS(*) INTO NAME test_name VALUE n_failed)
    UNION ALL
    SELECT 'parent_missing', count(*), count(*) FILTER (_parent_id NOT IN (SELECT _row_id FROM departures_raw))
    FROM departures_raw__notices"""

COLUMN_PROFILE = """
    WITH timed AS (
        SELECT * REPLACE (
            strftime(_ingested_at, '%Y-%m-%dT%H:%M:%S.%f') AS _ingested_at,
            strftime(scheduled, '%Y-%m-%dT%H:%M:%S.%f') AS scheduled,
            strftime(expected, '%Y-%m-%dT%H:%M:%S.%f') AS expected)
        FROM departures_raw
    ),
    counted AS (
        SELECT column_name, text, count(*) AS n
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM timed) ON COLUMNS(*) INTO NAME column_name VALUE text)
        GROUP BY ALL
    )
    SELECT column_name, ((SELECT count(*) FROM timed) - coalesce(sum(n), 0))::BIGINT AS n_nulls,
           count(text) AS n_distinct,
           first(text ORDER BY n DESC, text) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT column_name FROM (DESCRIBE departures_raw)) LEFT JOIN counted USING (column_name)
    GROUP BY column_name"""

SITE_FRESHNESS = f"""
    WITH polls AS (
        SELECT *, lag(poll) OVER (PARTITION BY site_id ORDER BY poll) AS poll_before, max(poll) OVER () AS newest
        FROM (SELECT DISTINCT _site_id AS site_id, _ingested_at AS poll FROM departures_raw)
    )
    SELECT site_id, bool_or(s.site_id IS NOT NULL) AS listed, count(poll) AS n_polls, max(poll) AS last_poll,
           min({seconds_between_sql("poll", "newest")}) AS age_s, max({seconds_between_sql("poll_before", "poll")}) AS longest_gap_s,
           CASE WHEN n_polls = 0 THEN 'never' WHEN age_s > 21600 THEN 'stale' ELSE 'fresh' END AS freshness
    FROM transit_sites s FULL JOIN polls USING (site_id) GROUP BY 1"""

LOAD_LATENESS = f"""
    WITH lags AS (
        SELECT max(_ingested_at)::DATE AS ingest_date, {seconds_between_sql("max(_ingested_at)", "min(finished_at)")} AS lag_s
        FROM departures_raw JOIN load_ledger ON _load_id = load_id GROUP BY load_id
    )
    SELECT ingest_date, count(*) AS n_loads, {percentile_sql("lag_s", 50)} AS median_lag_s,
           {percentile_sql("lag_s", 99)} AS p99_lag_s, max(lag_s) AS max_lag_s
    FROM lags GROUP BY ingest_date"""
