"""What the marts hold, stated independently in DuckDB SQL. Tests compare the two."""

from stopboard.warehouse.duckdb_sql import (
    DEPARTURES,
    percentile_sql,
    seconds_between_sql,
)

_HAS_DELAY_MEASUREMENT = "NOT cancelled AND delay_s IS NOT NULL"
_OUTCOME_AGGREGATES = f"""
    count(*) AS n_departures, count(*) FILTER (cancelled) AS n_cancelled, count(*) FILTER ({_HAS_DELAY_MEASUREMENT}) AS n_timed,
    count(*) FILTER ({_HAS_DELAY_MEASUREMENT} AND delay_s > 60) AS n_late"""

PUNCTUALITY_CUBE = f"""
    WITH {DEPARTURES},
    placed AS (SELECT *, scheduled::DATE AS service_date FROM departures LEFT JOIN transit_sites USING (site_id))
    SELECT grouping(area_name, transport_mode, service_date)::INT AS rolled_up, area_name, transport_mode, service_date,
           {_OUTCOME_AGGREGATES}, 1 - n_late / nullif(n_timed, 0) AS on_time_share, count(DISTINCT journey_id) AS n_journeys
    FROM placed GROUP BY CUBE (area_name, transport_mode, service_date) HAVING count(*) > 0"""

LINE_TREND = f"""
    WITH {DEPARTURES},
    daily AS (
        SELECT line_id, scheduled::DATE AS service_date, count(*) AS n_timed, count(*) FILTER (delay_s > 60) AS n_late
        FROM departures WHERE {_HAS_DELAY_MEASUREMENT} AND line_id IS NOT NULL GROUP BY ALL
    )
    SELECT d.line_id, d.service_date, d.n_timed, d.n_late / d.n_timed AS late_share,
           sum(w.n_late) / sum(w.n_timed) AS late_share_7d,
           d.n_late / d.n_timed - any_value(b.n_late / b.n_timed) AS week_change
    FROM daily d
    JOIN daily w ON w.line_id = d.line_id AND w.service_date BETWEEN d.service_date - 6 AND d.service_date
    LEFT JOIN daily b ON b.line_id = d.line_id AND b.service_date = d.service_date - 7
    GROUP BY d.line_id, d.service_date, d.n_timed, d.n_late"""

DELAY_PERCENTILES = f"""
    WITH {DEPARTURES}
    SELECT transport_mode, isodow(scheduled)::INT AS weekday_no, hour(scheduled)::INT AS hour_no, count(*) AS n_timed,
           {percentile_sql("delay_s", 50)} AS p50_s, {percentile_sql("delay_s", 90)} AS p90_s,
           {percentile_sql("delay_s", 99)} AS p99_s
    FROM departures WHERE {_HAS_DELAY_MEASUREMENT} GROUP BY 1, 2, 3"""

WORST_SITES = f"""
    WITH {DEPARTURES},
    daily AS (
        SELECT scheduled::DATE AS service_date, site_id, count(*) AS n_departures,
               count(*) FILTER (cancelled OR delay_s > 60) AS n_disrupted, n_disrupted / n_departures AS disrupted_share
        FROM departures WHERE scheduled IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10
    )
    SELECT service_date,
           (row_number() OVER (
               PARTITION BY service_date ORDER BY disrupted_share DESC, n_departures DESC, site_id
           ))::INT AS place,
           site_id, site_name, n_departures, n_disrupted, disrupted_share
    FROM daily LEFT JOIN transit_sites USING (site_id) QUALIFY place <= 10"""

DELAY_ANOMALIES = f"""
    WITH {DEPARTURES},
    timed AS (SELECT * FROM departures WHERE {_HAS_DELAY_MEASUREMENT} AND line_id IS NOT NULL),
    usual AS (SELECT line_id, {percentile_sql("delay_s", 50)} AS usual_s FROM timed GROUP BY 1),
    spread AS (
        SELECT line_id, usual_s, {percentile_sql("abs(delay_s - usual_s)", 50)} AS spread_s
        FROM timed JOIN usual USING (line_id) GROUP BY 1, 2
    ),
    hourly AS (
        SELECT line_id, date_trunc('hour', scheduled) AS hour_start, count(*) AS n_timed,
               {percentile_sql("delay_s", 50)} AS median_s
        FROM timed GROUP BY 1, 2
    )
    SELECT * FROM hourly JOIN spread USING (line_id)
    WHERE n_timed >= 5 AND median_s - usual_s > 60 AND median_s - usual_s > 3 * spread_s"""

HEADWAY_REGULARITY = f"""
    WITH {DEPARTURES},
    routed AS (
        SELECT * FROM departures WHERE line_id IS NOT NULL AND direction_code IS NOT NULL AND scheduled IS NOT NULL
    ),
    planned_gaps AS (
        SELECT *, {seconds_between_sql("lag(scheduled) OVER in_turn", "scheduled")} AS gap
        FROM routed WINDOW in_turn AS (PARTITION BY site_id, line_id, direction_code ORDER BY scheduled)
    ),
    real_gaps AS (
        SELECT *, {seconds_between_sql("lag(due) OVER (PARTITION BY site_id, line_id, direction_code ORDER BY due)", "due")} AS gap
        FROM routed WHERE NOT cancelled
    ),
    planned AS (
        SELECT site_id, line_id, direction_code, avg(gap) AS mean_gap,
               sum(gap * gap) / nullif(2 * sum(gap), 0) AS planned_wait_s
        FROM planned_gaps WHERE gap <= 3600 GROUP BY ALL
    )
    SELECT site_id, line_id, direction_code, count(*) AS n_gaps, count(*) FILTER (gap < mean_gap / 2) AS n_bunched,
           planned_wait_s, sum(gap * gap) / nullif(2 * sum(gap), 0) AS real_wait_s
    FROM real_gaps LEFT JOIN planned USING (site_id, line_id, direction_code) WHERE gap <= 3600 GROUP BY ALL"""

MISSED_CONNECTIONS = f"""
    WITH {DEPARTURES},
    usable AS (
        SELECT * FROM departures
        WHERE scheduled IS NOT NULL AND transport_mode IN ('BUS', 'METRO', 'TRAM', 'TRAIN', 'SHIP')
    ),
    changes AS (
        SELECT f.site_id, f.transport_mode AS from_mode, c.transport_mode AS to_mode,
               c.cancelled OR c.due < f.due + INTERVAL 120 SECONDS AS missed
        FROM usable f JOIN usable c
          ON c.site_id = f.site_id AND c.transport_mode <> f.transport_mode
         AND c.scheduled BETWEEN f.scheduled + INTERVAL 120 SECONDS AND f.scheduled + INTERVAL 900 SECONDS
        WHERE NOT f.cancelled
        QUALIFY row_number() OVER (
            PARTITION BY f.site_id, f.departure_id, c.transport_mode ORDER BY c.scheduled, c.departure_id
        ) = 1
    )
    SELECT site_id, from_mode, to_mode, count(*) AS n_connections, count(*) FILTER (missed) AS n_missed
    FROM changes GROUP BY ALL"""

CROWDING_BY_HOUR = f"""
    WITH {DEPARTURES},
    reported AS (
        SELECT *, crowding IN ('HIGH', 'FULL') AS crowded FROM departures
        WHERE crowding IN ('EMPTY', 'LOW', 'MEDIUM', 'HIGH', 'FULL') AND NOT cancelled
          AND line_id IS NOT NULL AND direction_code IS NOT NULL AND scheduled IS NOT NULL
    )
    SELECT line_id, direction_code, hour(scheduled)::INT AS hour_no, count(*) AS n_reported,
           avg(crowded::INT) AS crowded_share,
           avg(delay_s) FILTER (crowded) - avg(delay_s) FILTER (NOT crowded) AS extra_delay_s
    FROM reported GROUP BY 1, 2, 3"""

PEAK_VEHICLES = f"""
    WITH {DEPARTURES},
    journeys AS (
        SELECT journey_id, min(transport_mode) AS transport_mode, min(due) AS starts, max(due) AS ends
        FROM departures d
        WHERE journey_id IS NOT NULL AND d.transport_mode IS NOT NULL AND due IS NOT NULL AND NOT cancelled
        GROUP BY journey_id
    ),
    counted AS (
        SELECT a.journey_id, a.transport_mode, a.starts, count(*) AS running
        FROM journeys a JOIN journeys b ON a.transport_mode = b.transport_mode AND a.starts BETWEEN b.starts AND b.ends
        GROUP BY ALL
    )
    SELECT transport_mode, starts::DATE AS service_date, count(*) AS n_journeys, max(running) AS peak,
           first(starts ORDER BY running DESC, starts) AS peak_at
    FROM counted GROUP BY 1, 2"""

PREDICTION_ACCURACY = f"""
    WITH {DEPARTURES},
    forecasts AS (
        SELECT d.transport_mode, {seconds_between_sql("d.expected", "s.expected")} AS error_s,
               least(30, greatest(0, 5 * floor((epoch_us(s.expected) - epoch_us(s.seen_at)) / 300e6)))::INT AS lead_min
        FROM departures d JOIN sightings s USING (site_id, departure_id)
        WHERE d.expected IS NOT NULL AND NOT d.cancelled AND s.seen_at < d.seen_at AND s.expected IS NOT NULL
    )
    SELECT transport_mode, lead_min, count(*) AS n_forecasts, avg(error_s) AS bias_s, avg(abs(error_s)) AS mae_s,
           count(*) FILTER (abs(error_s) <= 60) AS n_within_60
    FROM forecasts GROUP BY ALL"""

CANCELLATION_WARNING = f"""
    WITH {DEPARTURES},
    announced AS (
        SELECT site_id, departure_id, min(seen_at) AS announced_at FROM sightings WHERE cancelled GROUP BY ALL
    ),
    warned AS (
        SELECT line_id, cancelled, CASE WHEN cancelled THEN {seconds_between_sql("announced_at", "scheduled")} END AS warning_s
        FROM departures JOIN announced USING (site_id, departure_id)
    )
    SELECT line_id, count(*) AS n_announced, count(*) FILTER (NOT cancelled) AS n_withdrawn,
           count(*) FILTER (warning_s < 300) AS n_short_warning, {percentile_sql("warning_s", 50)} AS median_warning_s
    FROM warned GROUP BY line_id"""

PLATFORM_CHANGES = f"""
    WITH {DEPARTURES},
    moves AS (
        SELECT * FROM sightings WHERE departure_id IS NOT NULL AND platform IS NOT NULL
        QUALIFY platform <> lag(platform) OVER (PARTITION BY site_id, departure_id ORDER BY seen_at, row_id)
    )
    SELECT site_id, count(*) AS n_changes, count(DISTINCT departure_id) AS n_departures,
           count(*) FILTER ({seconds_between_sql("seen_at", "due")} < 300) AS n_short_notice
    FROM moves GROUP BY site_id"""

VANISHED_DEPARTURES = f"""
    WITH {DEPARTURES}
    SELECT d.site_id, d.departure_id, d.line_id, d.seen_at AS last_seen, d.due, min(s.seen_at) AS missing_at
    FROM departures d JOIN sightings s ON s.site_id = d.site_id AND s.line_id = d.line_id AND s.seen_at > d.seen_at
    WHERE NOT d.cancelled GROUP BY 1, 2, 3, 4, 5 HAVING d.due > missing_at + INTERVAL 120 SECONDS"""

NOTICE_IMPACT = f"""
    WITH {DEPARTURES},
    levels AS (
        SELECT site_id, departure_id, max(level) AS max_level
        FROM sightings JOIN departures_raw__notices ON _parent_id = row_id GROUP BY ALL
    )
    SELECT transport_mode, max_level, {_OUTCOME_AGGREGATES}, avg(delay_s) FILTER ({_HAS_DELAY_MEASUREMENT}) AS mean_delay_s
    FROM departures LEFT JOIN levels USING (site_id, departure_id) GROUP BY 1, 2"""
