"""Independent DuckDB reference queries that tests compare against the output of the ingestion and build jobs."""

from stopboard.operators.duckdb_sql import FETCHED, FLAT_VALUES, NODES, typed_value_sql
from stopboard.warehouse.duckdb_sql import DEPARTURES, seconds_between_sql

# Adds the `accepted` CTE: fetched records from loads with no invalid responses.
ACCEPTED = f"""{FETCHED},
    accepted AS (SELECT * FROM fetched WHERE load_id NOT IN (SELECT load_id FROM judged WHERE verdict <> 'ok'))"""

_REQUESTED_CTES = f"""{FETCHED},
    asked AS (
        SELECT r.*, if(r.site_id IS NULL, 'null_key', coalesce(verdict, 'no_answer')) AS verdict,
               len(items) AS n_records
        FROM site_requests r LEFT JOIN judged USING (request_id)
    )"""

_PUNCTUALITY_COLUMNS = """
    site_id, transport_mode, count(*) AS n_departures, count(*) FILTER (state = 'CANCELLED') AS n_cancelled,
    count(*) FILTER (delay_s > 60) AS n_late, coalesce(sum(delay_s), 0)::BIGINT AS total_delay_s"""

_IS_SCALAR = "json_type NOT IN ('null', 'object', 'array')"

KEY_LIST_OUTCOMES = f"""
    WITH {_REQUESTED_CTES}
    SELECT load_id, if(bool_and(verdict = 'ok'), 'loaded', 'failed') AS outcome,
           arg_min(verdict, request_id) FILTER (verdict <> 'ok') AS cause,
           min(request_id) FILTER (verdict <> 'ok') AS first_bad_request,
           if(outcome = 'loaded', sum(n_records), 0)::BIGINT AS n_rows
    FROM asked GROUP BY load_id"""

INGESTED_DEPARTURES = f"""
    WITH {_REQUESTED_CTES}
    SELECT printf('8%015X-8%015X-%s', request_id, list_pos, a.load_id) AS _row_id, a.load_id AS _load_id,
           a.site_id AS _site_id, fetched_at AS _ingested_at,
           departure_id, scheduled, expected, state, line__id, line__transport_mode, n_notices
    FROM asked a JOIN fetched USING (request_id)
    WHERE a.load_id NOT IN (SELECT load_id FROM asked WHERE verdict <> 'ok')"""

HISTORY_AFTER_TWO_INGESTIONS = f"""
    WITH {ACCEPTED},
    history AS (
        SELECT _site_id AS site_id, _ingested_at::DATE AS ingest_date, platform__as_string, 0 AS ingestion
        FROM departures_raw
        UNION ALL
        SELECT site_id, fetched_at::DATE, {typed_value_sql("record", "$.platform", "string")}, unnest([1, 2]) FROM accepted
    )
    SELECT site_id, ingest_date, count(*) FILTER (ingestion = 0) AS n_old, count(*) FILTER (ingestion = 1) AS n_first,
           count(*) FILTER (ingestion = 2) AS n_second, count(*) AS n_row_ids,
           count(platform__as_string) AS n_text_platform
    FROM history GROUP BY ALL"""

LOAD_REPORT = f"""
    WITH {ACCEPTED},
    loads AS (
        SELECT load_id, if(bool_and(verdict = 'ok'), 'loaded', 'failed') AS outcome, count(*) AS n_responses,
               count(DISTINCT site_id) AS n_sites, count(*) FILTER (verdict <> 'ok') AS n_bad,
               min(request_id) FILTER (verdict <> 'ok') AS first_bad_request
        FROM judged GROUP BY load_id
    ),
    counted AS (
        SELECT load_id, count(*) AS n_departures, sum(n_notices)::BIGINT AS n_notices FROM accepted GROUP BY load_id
    )
    SELECT loads.*, coalesce(n_departures, 0) AS n_departure_rows, coalesce(n_notices, 0) AS n_notice_rows
    FROM loads LEFT JOIN counted USING (load_id)"""

QUARANTINE_OUTCOMES = f"""
    WITH {FETCHED},
    sorted_out AS (
        SELECT site_id, request_id, 'bad_response' AS outcome FROM judged WHERE verdict NOT IN ('ok', 'bad_element')
        UNION ALL
        SELECT site_id, request_id, CASE
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN {typed_value_sql("record", "$.departureId", "long")} IS NULL THEN 'no_id'
            WHEN {typed_value_sql("record", "$.scheduled", "timestamp")} IS NULL THEN 'bad_time'
            WHEN {typed_value_sql("record", "$.expected", "timestamp")} IS NULL AND json_type(record, '$.expected') <> 'NULL'
                THEN 'bad_time'
            ELSE 'loaded'
        END
        FROM elements WHERE verdict IN ('ok', 'bad_element')
    )
    SELECT site_id, outcome, count(*) AS n_items, count(DISTINCT request_id) AS n_responses
    FROM sorted_out GROUP BY ALL"""

NORMALIZED_COLUMNS = f"""
    WITH {NODES},
    colliding AS (
        SELECT record_id FROM nodes WHERE json_type <> 'object'
        GROUP BY record_id, table_name, column_name HAVING count(DISTINCT replace(path, '[]/value', '[]')) > 1
    ),
    cells AS (
        SELECT table_name, column_name, text_kind,
               if(json_type = 'long' AND bool_or(json_type = 'double') OVER (PARTITION BY table_name, column_name),
                  'double', json_type) AS value_type
        FROM nodes WHERE {_IS_SCALAR} AND record_id NOT IN (FROM colliding)
    ),
    counted AS (
        SELECT table_name, column_name, value_type, count(*) AS n_values,
               if(value_type = 'string' AND count(DISTINCT text_kind) = 1, min(text_kind), value_type) AS data_type
        FROM cells GROUP BY 1, 2, 3
    )
    SELECT table_name,
           if(row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_values DESC, value_type) = 1,
              column_name, column_name || '__as_' || value_type) AS column_name,
           data_type, n_values
    FROM counted"""

EVOLVED_COLUMNS = f"""
    WITH {FLAT_VALUES},
    loaded AS (
        SELECT record_id FROM objects
        EXCEPT SELECT record_id FROM flat_values WHERE {_IS_SCALAR} GROUP BY record_id, column_name HAVING count(*) > 1
    ),
    cells AS (
        SELECT column_name, extract_date, json_type,
               if(json_type = 'long' AND extract_date = min(extract_date) OVER (PARTITION BY column_name)
                  AND bool_or(json_type = 'double') OVER (PARTITION BY column_name, extract_date), 'double',
                  json_type) AS value_type
        FROM flat_values JOIN loaded USING (record_id) WHERE {_IS_SCALAR}
    ),
    mains AS (
        SELECT column_name, value_type AS main_type FROM cells GROUP BY column_name, extract_date, value_type
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY extract_date, count(*) DESC, value_type) = 1
    ),
    placed AS (
        SELECT *, value_type = main_type OR (value_type = 'long' AND main_type = 'double') AS fits
        FROM cells JOIN mains USING (column_name)
    )
    SELECT if(fits, column_name, column_name || '__as_' || value_type) AS column_name,
           if(fits, main_type, value_type) AS data_type,
           min(extract_date) AS added_on, count(*) AS n_values, (SELECT count(*) FROM loaded) - count(*) AS n_nulls
    FROM placed GROUP BY 1, 2"""

ADOPTED_ROWS = """
    SELECT 'departures_raw' AS table_name, _ingested_at::DATE AS ingest_date, count(*) AS n_rows
    FROM departures_raw GROUP BY ALL
    UNION ALL
    SELECT 'departures_raw__notices', _ingested_at::DATE, count(*)
    FROM departures_raw__notices LEFT JOIN departures_raw parent ON _parent_id = parent._row_id GROUP BY ALL"""

COMMITTED_ROWS_BY_SITE = f"""
    WITH {DEPARTURES}
    SELECT site_id, count(*) AS n_rows, max(delay_s) AS max_delay_s
    FROM sightings WHERE load_id IN (SELECT load_id FROM load_ledger) GROUP BY site_id"""

LINE_STATES = "SELECT line__id AS line_id, state, count(*) AS n_sightings FROM departures_raw GROUP BY ALL"

STORED_SITE_PUNCTUALITY = f"""
    WITH {DEPARTURES},
    finished AS (
        SELECT * FROM sightings WHERE departure_id IS NOT NULL AND load_id IN (SELECT load_id FROM load_ledger)
        QUALIFY row_number() OVER (PARTITION BY site_id, departure_id ORDER BY seen_at DESC, row_id DESC) = 1
    )
    SELECT {_PUNCTUALITY_COLUMNS} FROM finished GROUP BY 1, 2"""

FETCHED_SITE_PUNCTUALITY = f"""
    WITH {ACCEPTED},
    newest AS (
        SELECT site_id, line__transport_mode AS transport_mode, state, {seconds_between_sql("scheduled", "expected")} AS delay_s
        FROM accepted WHERE departure_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY site_id, departure_id ORDER BY fetched_at DESC, request_id DESC, list_pos DESC
        ) = 1
    )
    SELECT {_PUNCTUALITY_COLUMNS} FROM newest GROUP BY 1, 2"""

REOPENED_STORES = """
    WITH marked AS (
        SELECT _site_id AS site_id, _ingested_at, _load_id IN (SELECT load_id FROM load_ledger) AS finished,
               if(_ingested_at < max(_ingested_at) OVER () - INTERVAL 72 HOURS, 'main', 'trial') AS built_in
        FROM departures_raw
    )
    SELECT store_name, site_id, count(*) AS n_raw, count(*) FILTER (finished) AS n_staged,
           max(_ingested_at) FILTER (finished) AS last_staged,
           count(*) FILTER (finished AND built_in = store_name) AS n_mart
    FROM (SELECT *, unnest(list_distinct(['main', built_in])) AS store_name FROM marked) GROUP BY ALL"""
