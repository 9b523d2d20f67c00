"""What the network analyses return, stated independently in DuckDB SQL. Tests compare the two."""

from stopboard.warehouse.duckdb_sql import CALLS, seconds_between_sql

_NETWORK_CTES = f"""RECURSIVE {CALLS},
    hub AS (SELECT site_id FROM departures GROUP BY site_id ORDER BY count(*) DESC, site_id LIMIT 1),
    served AS (SELECT DISTINCT site_id AS node FROM departures),
    links AS (
        SELECT site_id AS src, next_call.site_id AS dst, min({seconds_between_sql("scheduled", "next_call.scheduled")}) AS ride_s
        FROM calls WHERE site_id <> next_call.site_id GROUP BY ALL
    )"""


def _components_cte(name: str, nodes: str, edges: str) -> str:
    """Defines `name`: each of `nodes` with the smallest node that `edges` lead to, and the size of that group."""
    return f"""
    {name}_edges AS MATERIALIZED (SELECT src, dst FROM {edges} UNION SELECT dst, src FROM {edges}),
    {name}_labels(node, smallest) USING KEY (node) AS (
        SELECT node, node FROM {nodes}
        UNION ALL
        SELECT dst, min(changed.smallest)
        FROM {name}_labels changed JOIN {name}_edges ON src = changed.node
        JOIN recurring.{name}_labels known ON known.node = dst
        WHERE changed.smallest < known.smallest GROUP BY dst
    ),
    {name} AS (SELECT *, count(*) OVER (PARTITION BY smallest) AS size FROM {name}_labels)"""


NETWORK_COMPONENTS = f"""
    WITH {_NETWORK_CTES},
    other_sites AS (FROM served WHERE node NOT IN (FROM hub)),
    other_links AS (FROM links WHERE src NOT IN (FROM hub) AND dst NOT IN (FROM hub)),
    {_components_cte("with_hub", "served", "links")},
    {_components_cte("without_hub", "other_sites", "other_links")}
    SELECT node AS site_id, a.smallest AS component_id, a.size AS component_size,
           b.smallest AS closed_component_id, b.size AS closed_component_size
    FROM with_hub a LEFT JOIN without_hub b USING (node)"""

RIDING_TIMES = f"""
    WITH {_NETWORK_CTES},
    reached(node, best) USING KEY (node) AS (
        SELECT site_id, [0, 0]::BIGINT[] FROM hub
        UNION ALL
        SELECT dst, min([changed.best[1] + ride_s, changed.best[2] + 1]) AS offer
        FROM reached changed JOIN links ON src = changed.node LEFT JOIN recurring.reached known ON known.node = dst
        GROUP BY dst, known.best HAVING known.best IS NULL OR offer < known.best
    )
    SELECT node AS site_id, best[1] AS ride_s, best[2]::INT AS n_links FROM served LEFT JOIN reached USING (node)"""

EARLIEST_ARRIVALS = f"""
    WITH {_NETWORK_CTES},
    hops AS MATERIALIZED (
        SELECT site_id AS src, due AS leaves, next_call.site_id AS dst, next_call.due AS arrives
        FROM calls WHERE NOT cancelled AND NOT next_call.cancelled AND next_call.due >= due
    ),
    starts AS (
        SELECT DISTINCT src, date_trunc('hour', leaves) - unnest([INTERVAL 0 HOURS, INTERVAL 1 HOUR]) AS start_at
        FROM hops WHERE src IN (FROM hub)
    ),
    visits AS (
        SELECT start_at, src AS site_id, start_at AS arrives_at FROM starts
        UNION
        SELECT start_at, dst, arrives FROM visits JOIN hops ON src = site_id
        WHERE leaves >= arrives_at AND arrives <= start_at + INTERVAL 1 HOUR
    )
    SELECT start_at, site_id, min(arrives_at) AS arrives_at FROM visits WHERE site_id NOT IN (FROM hub) GROUP BY 1, 2"""

DELAY_CHAINS = f"""
    WITH RECURSIVE {CALLS},
    followed AS (
        SELECT *, lead(departures) OVER (
                   PARTITION BY site_id, line_id, direction_code ORDER BY scheduled, departure_id
               ) AS behind
        FROM departures WHERE scheduled IS NOT NULL AND line_id IS NOT NULL AND direction_code IS NOT NULL
    ),
    knock_ons AS (
        SELECT row_id AS src, next_call.row_id AS dst FROM calls WHERE delay_s > 180 AND next_call.delay_s > 180
        UNION
        SELECT row_id, behind.row_id FROM followed
        WHERE delay_s > 180 AND behind.delay_s > 180 AND behind.scheduled <= scheduled + INTERVAL 1800 SECONDS
    ),
    delayed AS (SELECT *, row_id AS node FROM departures WHERE delay_s > 180),
    {_components_cte("chains", "delayed", "knock_ons")}
    SELECT first(site_id ORDER BY scheduled, site_id, departure_id) AS site_id,
           first(departure_id ORDER BY scheduled, site_id, departure_id) AS departure_id,
           min(scheduled) AS starts_at, max(scheduled) AS ends_at, count(*) AS n_departures,
           count(DISTINCT journey_id) AS n_journeys, sum(delay_s)::BIGINT AS total_delay_s
    FROM delayed JOIN chains USING (node) WHERE size > 1 GROUP BY smallest"""

INTERCHANGES = f"""
    WITH RECURSIVE listed AS (SELECT site_id AS node FROM transit_sites),
    placed AS (
        SELECT site_id, radians(lat) AS phi, radians(lon) AS lam FROM transit_sites
        WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    ),
    walks AS (
        SELECT a.site_id AS src, b.site_id AS dst
        FROM placed a JOIN placed b ON b.phi BETWEEN a.phi - 0.0001 AND a.phi + 0.0001
        WHERE 2 * 6371000 * asin(least(1, sqrt(
            sin((a.phi - b.phi) / 2) ** 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2))) <= 300
    ),
    {_components_cte("clusters", "listed", "walks")},
    served AS (
        SELECT smallest, count(DISTINCT line__id) AS n_lines
        FROM clusters LEFT JOIN departures_raw ON _site_id = node GROUP BY 1
    )
    SELECT node AS site_id, smallest AS interchange_id, size AS n_sites, n_lines
    FROM clusters JOIN served USING (smallest)"""
