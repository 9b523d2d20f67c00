"""Independent DuckDB reference queries that tests compare with the output of the source jobs."""

REQUEST_URLS = """
    SELECT request_id, load_id, site_id,
           (row_number() OVER (PARTITION BY load_id ORDER BY request_id) - 1)::INT AS list_pos,
           'https://transit.invalid/v1/sites/' || site_id || '/departures' AS url
    FROM site_requests WHERE site_id IS NOT NULL"""
