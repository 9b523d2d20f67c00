"""What the warehouse models hold, stated independently in DuckDB SQL. Tests compare the two."""

from stopboard.operators.duckdb_sql import FETCHED


def seconds_between_sql(start: str, end: str) -> str:
    """SQL for the whole seconds from `start` to `end`, truncated towards zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def percentile_sql(value: str, p: int) -> str:
    """SQL for the aggregate that picks the non-null value at rank `ceil(p * n / 100)`."""
    return (
        f"list({value} ORDER BY {value} NULLS LAST)[({p} * count({value}) + 99) // 100]"
    )


def _normalize_whitespace_sql(text: str) -> str:
    return rf"trim(regexp_replace({text}, '[ \t\n\r\f\v]+', ' ', 'g'), ' ')"


# Defines `sightings`, the raw rows under plain names, and `departures`, the last sighting of each departure.
DEPARTURES = f"""
    sightings AS (
        SELECT _row_id AS row_id, _load_id AS load_id, _site_id AS site_id, departure_id, _ingested_at AS seen_at,
               journey__id AS journey_id, line__id AS line_id, direction_code, line__transport_mode AS transport_mode,
               scheduled, expected, state, destination, coalesce(platform::VARCHAR, platform__as_string) AS platform,
               {seconds_between_sql("scheduled", "expected")} AS delay_s, coalesce(expected, scheduled) AS due,
               state IS NOT DISTINCT FROM 'CANCELLED' AS cancelled, journey__crowding AS crowding
        FROM departures_raw
    ),
    departures AS (
        SELECT * FROM sightings WHERE departure_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY site_id, departure_id ORDER BY seen_at DESC, row_id DESC) = 1
    )"""

# Adds `calls`: the departures of each journey, numbered, with the next one beside each.
CALLS = f"""{DEPARTURES},
    calls AS (
        SELECT *, row_number() OVER in_journey AS call_no, lead(departures) OVER in_journey AS next_call
        FROM departures WHERE journey_id IS NOT NULL AND scheduled IS NOT NULL
        WINDOW in_journey AS (PARTITION BY journey_id ORDER BY scheduled, site_id, departure_id)
    )"""

DEPARTURE_FACTS = f"""
    WITH {DEPARTURES},
    seen AS (
        SELECT site_id, departure_id, min(seen_at) AS first_seen, count(*) AS n_sightings FROM sightings GROUP BY ALL
    )
    SELECT site_id, departure_id, journey_id, line_id, transport_mode, scheduled, expected, state, platform, delay_s,
           first_seen, seen_at AS last_seen, n_sightings
    FROM departures JOIN seen USING (site_id, departure_id)"""

MERGED_FACTS = f"""
    WITH {DEPARTURES}, {FETCHED},
    incoming AS (
        SELECT * FROM fetched WHERE departure_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY site_id, departure_id ORDER BY fetched_at DESC, request_id DESC, list_pos DESC
        ) = 1
    )
    SELECT site_id, departure_id, unnest(if(origin = 'kept', stored, news)), origin
    FROM (
        SELECT site_id, departure_id,
               {{scheduled: d.scheduled, expected: d.expected, state: d.state, seen_at: seen_at}} AS stored,
               {{scheduled: i.scheduled, expected: i.expected, state: i.state, seen_at: fetched_at}} AS news,
               CASE WHEN seen_at IS NULL THEN 'inserted' WHEN fetched_at > seen_at THEN 'updated'
                    ELSE 'kept' END AS origin
        FROM departures d FULL JOIN incoming i USING (site_id, departure_id)
    )"""

REFRESHED_DAILY_LINES = """
    WITH arrivals AS (
        SELECT load_id, min(finished_at)::DATE >= (SELECT max(_ingested_at)::DATE FROM departures_raw) AS is_new
        FROM load_ledger GROUP BY load_id
    ),
    dated AS (
        SELECT *, _ingested_at::DATE AS ingest_date,
               if(bool_or(is_new) OVER (PARTITION BY _ingested_at::DATE), 2, 1) AS build_no
        FROM departures_raw JOIN arrivals ON _load_id = load_id
    )
    SELECT ingest_date, line__id AS line_id, count(*) AS n_rows,
           count(DISTINCT (_site_id, departure_id)) FILTER (departure_id IS NOT NULL) AS n_departures, build_no
    FROM dated GROUP BY ALL"""

DEPARTURE_VERSIONS = f"""
    WITH {DEPARTURES},
    polls AS (
        SELECT * FROM sightings WHERE departure_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY site_id, departure_id, seen_at ORDER BY row_id DESC) = 1
    ),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY site_id, departure_id ORDER BY seen_at)
                  - row_number() OVER (
                      PARTITION BY site_id, departure_id, expected, state, platform ORDER BY seen_at
                  ) AS island
        FROM polls
    ),
    runs AS (
        SELECT site_id, departure_id, expected, state, platform, island, min(seen_at) AS valid_from, count(*) AS n_polls
        FROM islands GROUP BY ALL
    )
    SELECT site_id, departure_id, (row_number() OVER in_time)::INT AS version_no, expected, state, platform,
           valid_from, lead(valid_from) OVER in_time AS valid_to, n_polls
    FROM runs WINDOW in_time AS (PARTITION BY site_id, departure_id ORDER BY valid_from)"""

LINE_HISTORY = """
    WITH daily AS (
        SELECT line__id AS line_id, _ingested_at::DATE AS valid_from, line__designation AS designation,
               line__transport_mode AS transport_mode
        FROM departures_raw
        WHERE line__id IS NOT NULL AND line__designation IS NOT NULL AND line__transport_mode IS NOT NULL
        GROUP BY 1, 2, 3, 4
        QUALIFY row_number() OVER (
            PARTITION BY line_id, valid_from ORDER BY count(*) DESC, designation, transport_mode
        ) = 1
    ),
    changes AS (
        SELECT * FROM daily
        QUALIFY lag([designation, transport_mode]) OVER (PARTITION BY line_id ORDER BY valid_from)
                IS DISTINCT FROM [designation, transport_mode]
    )
    SELECT line_id, (row_number() OVER in_time)::INT AS version_no, designation, transport_mode,
           valid_from, lead(valid_from) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY line_id ORDER BY valid_from)"""

SITE_DIMENSION = f"""
    WITH served AS (
        SELECT _site_id AS site_id, count(DISTINCT line__id) AS n_lines, min(_ingested_at) AS first_seen,
               list_sort(list_distinct(list(nullif(upper(trim(line__transport_mode, ' ')), '')))) AS modes
        FROM departures_raw GROUP BY ALL
    )
    SELECT site_id, nullif({_normalize_whitespace_sql("nfc_normalize(site_name)")}, '') AS site_name, area_name,
           coalesce(n_lines, 0) AS n_lines, coalesce(array_to_string(modes, ','), '') AS modes, first_seen
    FROM transit_sites FULL JOIN served USING (site_id)"""

JOURNEY_FACTS = f"""
    WITH {CALLS}
    SELECT journey_id, min(line_id) AS line_id, count(*) AS n_calls, count(*) FILTER (cancelled) AS n_cancelled,
           first(site_id ORDER BY call_no) AS first_site_id, min(scheduled) AS starts_at,
           first(delay_s ORDER BY call_no) AS first_delay_s,
           last(site_id ORDER BY call_no) AS last_site_id, max(scheduled) AS ends_at,
           last(delay_s ORDER BY call_no) AS last_delay_s, max(delay_s) AS max_delay_s
    FROM calls GROUP BY journey_id"""

SEGMENT_RUN_TIMES = f"""
    WITH {CALLS},
    hops AS (
        SELECT site_id AS from_site_id, next_call.site_id AS to_site_id,
               {seconds_between_sql("scheduled", "next_call.scheduled")} AS planned,
               {seconds_between_sql("expected", "next_call.expected")} AS run
        FROM calls WHERE NOT cancelled AND NOT next_call.cancelled
    )
    SELECT from_site_id, to_site_id, count(*) AS n_hops, {percentile_sql("planned", 50)} AS median_planned_s,
           {percentile_sql("run", 50)} AS median_run_s, {percentile_sql("run", 90)} AS p90_run_s,
           {percentile_sql("run - planned", 50)} AS median_gain_s
    FROM hops WHERE from_site_id <> to_site_id AND run IS NOT NULL GROUP BY 1, 2"""

ROUTE_PATTERNS = f"""
    WITH {CALLS},
    journeys AS (
        SELECT first(line_id ORDER BY call_no) AS line_id, first(direction_code ORDER BY call_no) AS direction_code,
               string_agg(site_id, '>' ORDER BY call_no) AS pattern, count(*)::INT AS n_stops
        FROM calls GROUP BY journey_id
    )
    SELECT *, count(*) AS n_journeys,
           row_number() OVER (
               PARTITION BY line_id, direction_code ORDER BY count(*) DESC, n_stops DESC, pattern
           ) = 1 AS is_main
    FROM journeys WHERE line_id IS NOT NULL AND direction_code IS NOT NULL AND n_stops >= 3 GROUP BY 1, 2, 3, 4"""

NOTICE_EPISODES = f"""
    WITH {DEPARTURES},
    mentions AS (
        SELECT line_id, {_normalize_whitespace_sql("lower(nfc_normalize(n.message))")} AS message, level, site_id, departure_id, seen_at
        FROM departures_raw__notices n JOIN sightings ON _parent_id = row_id
    ),
    marked AS (
        SELECT *, seen_at > lag(seen_at) OVER (
                   PARTITION BY line_id, message ORDER BY seen_at
               ) + INTERVAL 1800 SECONDS AS opens
        FROM mentions WHERE line_id IS NOT NULL AND message <> ''
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY line_id, message ORDER BY seen_at) AS episode FROM marked
    )
    SELECT line_id, message, min(seen_at) AS started_at, max(seen_at) AS ended_at, max(level) AS max_level,
           count(DISTINCT site_id) AS n_sites,
           count(DISTINCT (site_id, departure_id)) FILTER (departure_id IS NOT NULL) AS n_departures
    FROM numbered GROUP BY line_id, message, episode"""

BOARD_SNAPSHOTS = f"""
    WITH {DEPARTURES},
    ticks AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, seen_at) + unnest([INTERVAL 0 MINUTES, INTERVAL 15 MINUTES]) AS as_of
        FROM sightings
    ),
    boards AS (
        SELECT * FROM ticks WHERE seen_at <= as_of AND seen_at > as_of - INTERVAL 15 MINUTES
        QUALIFY seen_at = max(seen_at) OVER (PARTITION BY site_id, as_of)
    ),
    shown AS (
        SELECT * FROM boards WHERE departure_id IS NOT NULL
        QUALIFY row_id = max(row_id) OVER (PARTITION BY site_id, as_of, departure_id)
    )
    SELECT site_id, as_of, (row_number() OVER (PARTITION BY site_id, as_of ORDER BY due, departure_id))::INT AS slot,
           departure_id, due, destination, state
    FROM shown WHERE due >= as_of QUALIFY slot <= 3"""
