"""Independent DuckDB reference queries that tests compare with the output of the maintenance jobs."""

PURGE_REPORT = """
    WITH parents AS (
        SELECT _row_id, _load_id, _load_id IN (SELECT load_id FROM load_ledger) AS kept FROM departures_raw
    ),
    marked AS (
        SELECT 'departures_raw' AS table_name, _load_id, kept FROM parents
        UNION ALL
        SELECT 'departures_raw__notices', _load_id,
               _load_id IN (SELECT load_id FROM load_ledger) AND _parent_id IN (SELECT _row_id FROM parents WHERE kept)
        FROM departures_raw__notices
    )
    SELECT table_name, _load_id AS load_id, count(*) FILTER (NOT kept) AS n_deleted, count(*) FILTER (kept) AS n_kept
    FROM marked GROUP BY ALL"""
