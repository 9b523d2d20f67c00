"""What the ingestion steps return, stated independently in DuckDB SQL. Tests compare the two."""

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def _json_type_sql(value: str) -> str:
    return rf"""CASE
        WHEN json_type({value}) = 'VARCHAR' THEN 'string'
        WHEN json_type({value}) IN ('NULL', 'OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(json_type({value}))
        WHEN NOT regexp_full_match({value}::VARCHAR, '-?\d+') THEN 'double'
        WHEN TRY_CAST({value}::VARCHAR AS BIGINT) IS NOT NULL THEN 'long'
        WHEN {value} IS NOT NULL THEN 'decimal'
    END"""


def typed_value_sql(document: str, path: str, kind: str) -> str:
    """SQL for the value at `path` if it is of `kind`, and else null."""
    value = f"json_extract({document}, '{path}')"
    text = f"json_extract_string({document}, '{path}')"
    if kind == "timestamp":
        return f"CASE WHEN regexp_full_match({text}, '{_DATETIME_PATTERN}') THEN TRY_CAST({text} AS TIMESTAMP) END"
    sql_type = {"long": "BIGINT", "string": "VARCHAR"}.get(kind, kind)
    return f"CASE WHEN {_json_type_sql(value)} = '{kind}' THEN TRY_CAST({text} AS {sql_type}) END"


# Defines `judged`, with one row per request, and `elements`, with one per array element of any response.
RESPONSES = """
    decoded AS (
        SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
        FROM (SELECT DISTINCT * FROM site_responses)
    ),
    opened AS (SELECT *, json_extract(document, '$.departures[*]') AS items FROM decoded),
    judged AS (
        SELECT *, CASE
            WHEN status IS NULL THEN 'no_answer'
            WHEN status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(document, '$.departures') IS NULL THEN 'ok'
            WHEN json_extract(document, '$.departures')::VARCHAR IN ('{}', '""') THEN 'ok'
            WHEN json_type(document, '$.departures') <> 'ARRAY' THEN 'not_array'
            WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) < len(items) THEN 'bad_element'
            ELSE 'ok'
        END AS verdict
        FROM opened
    ),
    elements AS (
        SELECT request_id, load_id, site_id, fetched_at, verdict,
               (generate_subscripts(items, 1) - 1)::INT AS list_pos, unnest(items) AS record
        FROM judged
    )"""

# Adds `fetched`: the records of valid responses with their main fields.
FETCHED = f"""{RESPONSES},
    fetched AS (
        SELECT *,
               {typed_value_sql("record", "$.departureId", "long")} AS departure_id,
               {typed_value_sql("record", "$.scheduled", "timestamp")} AS scheduled,
               {typed_value_sql("record", "$.expected", "timestamp")} AS expected,
               {typed_value_sql("record", "$.state", "string")} AS state,
               {typed_value_sql("record", "$.line.id", "long")} AS line__id,
               {typed_value_sql("record", "$.line.transportMode", "string")} AS line__transport_mode,
               coalesce(json_array_length(record, '$.notices'), 0)::BIGINT AS n_notices
        FROM elements WHERE verdict = 'ok'
    )"""

OBJECTS = """
    objects AS MATERIALIZED (
        SELECT record_id, extracted_at::DATE AS extract_date, payload::JSON AS record FROM departure_records
        WHERE CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT'
    )"""

_SNAKE_CASE_KEY = r"lower(regexp_replace(regexp_replace(child.key, '([a-z0-9])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9_]', '_', 'g'))"

# From `objects`, defines `nodes`: every value, with the table, row and column that it belongs to.
_JSON_WALK_CTE = f"""
    walk AS (
        SELECT record_id, extract_date, record AS value, '' AS path, 'records' AS table_name,
               []::VARCHAR[] AS keys, []::VARCHAR[] AS places, '' AS address, '' AS row_address, '' AS parent_address
        FROM objects
        UNION ALL
        SELECT record_id, extract_date, coalesce(child.value, 'null'::JSON),
               above.path || '/' || if(in_array, '[]', child.key),
               if(in_array, table_name || '__' || if(keys = [], 'value', array_to_string(keys, '__')), table_name),
               if(in_array, [], list_append(keys, {_SNAKE_CASE_KEY})),
               if(in_array, list_append(places, child.key), places),
               address || to_json(child.key),
               if(in_array, address || to_json(child.key), row_address),
               if(in_array, row_address, parent_address)
        FROM (SELECT *, json_type(value) = 'ARRAY' AS in_array FROM walk
            WHERE json_type(value) IN ('OBJECT', 'ARRAY')) above,
             json_each(above.value) child
    ),
    nodes AS MATERIALIZED (
        SELECT *, {_json_type_sql("value")} AS json_type, json_extract_string(value, '$') AS text,
               if(keys = [], 'value', array_to_string(keys, '__')) AS column_name,
               CASE
                   WHEN TRY_CAST(text[:19] AS TIMESTAMP) IS NULL THEN 'string'
                   WHEN regexp_full_match(text, '{_DATETIME_PATTERN}') THEN 'timestamp_ntz'
                   WHEN regexp_full_match(text, '{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}') THEN 'timestamp'
                   ELSE 'string'
               END AS text_kind
        FROM walk WHERE path <> ''
    )"""
NODES = f"RECURSIVE {OBJECTS}, {_JSON_WALK_CTE}"

# Adds `flat_values`: the values outside arrays, and whether another path of their record gives the same name.
FLAT_VALUES = f"""{NODES},
    flat_values AS (
        SELECT *, count(*) OVER (PARTITION BY record_id, column_name) > 1 AS clashes
        FROM nodes WHERE places = [] AND json_type <> 'object'
    )"""

_SCHEMA_PROFILE_SQL = "SELECT path, json_type, count(*) AS n_values, count(DISTINCT record_id) AS n_records FROM nodes GROUP BY ALL"

PASSING_RESPONSES = """
    SELECT DISTINCT request_id, load_id, site_id, status FROM site_responses
    WHERE load_id NOT IN (SELECT load_id FROM site_responses WHERE status IS NULL OR status BETWEEN 400 AND 599)"""

DECODED_ENVELOPES = f"""
    WITH {RESPONSES}
    SELECT request_id, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(document, '$.departures') = 'ARRAY' THEN len(items)::INT END AS n_departures,
           CASE WHEN json_type(document, '$.stopNotices') = 'ARRAY'
                THEN json_array_length(document, '$.stopNotices')::INT END AS n_stop_notices,
           {typed_value_sql("document", "$.error", "string")} AS error
    FROM judged"""

RESPONSE_VALIDATION_RESULTS = f"""
    WITH {RESPONSES}
    SELECT request_id, site_id, verdict, CASE WHEN verdict = 'ok' THEN len(items) END AS n_records FROM judged"""

RECORD_ARRAYS = f"""
    WITH {RESPONSES}
    SELECT request_id, site_id, len(items)::INT AS n_records,
           {typed_value_sql("items[1]", "$.departureId", "long")} AS first_departure_id
    FROM judged WHERE verdict = 'ok'"""

EXPLODED_RECORDS = (
    f"WITH {FETCHED} SELECT request_id, site_id, list_pos, departure_id FROM fetched"
)

SOURCE_TAGS = f"""
    WITH {FETCHED}
    SELECT request_id, list_pos, site_id AS _site_id, {typed_value_sql("record", "$._site_id", "long")} AS claimed_site_id
    FROM fetched"""

INGESTION_TIMESTAMPS = f"""
    WITH {FETCHED}
    SELECT request_id, list_pos, replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS _ingested_at
    FROM fetched"""

LINE_LINEAGE = """
    SELECT record_id, load_id AS _load_id, printf('8%015X-%s', record_id, load_id) AS _row_id FROM departure_records"""

FETCHED_RECORD_PROFILE = f"""
    WITH RECURSIVE {RESPONSES},
    objects AS (
        SELECT request_id || ':' || list_pos AS record_id, fetched_at::DATE AS extract_date, record
        FROM elements WHERE verdict = 'ok'
    ),
    {_JSON_WALK_CTE} {_SCHEMA_PROFILE_SQL}"""

EXTRACTED_RECORD_PROFILE = f"WITH {NODES} {_SCHEMA_PROFILE_SQL}"

NAME_COLLISIONS = f"""
    WITH {FLAT_VALUES}
    SELECT column_name, path, count(*) AS n_records, count(*) FILTER (clashes) AS n_clashing,
           min(record_id) AS first_record_id
    FROM flat_values GROUP BY column_name, path
    QUALIFY count(*) OVER (PARTITION BY column_name) > 1"""

TIME_FIELDS = f"""
    WITH {NODES},
    fields AS (
        SELECT path, count(*) AS n_strings,
               count(*) FILTER (text_kind = 'timestamp_ntz') AS n_plain,
               count(*) FILTER (text_kind = 'timestamp') AS n_zoned,
               CASE n_strings WHEN n_plain THEN 'timestamp_ntz' WHEN n_zoned THEN 'timestamp'
                    ELSE 'string' END AS stored_type,
               list(CASE text_kind WHEN 'timestamp_ntz' THEN text::TIMESTAMP
                                   WHEN 'timestamp' THEN make_timestamp(epoch_us(text::TIMESTAMPTZ)) END) AS times
        FROM nodes WHERE json_type = 'string' GROUP BY path
    )
    SELECT * EXCLUDE (times),
           CASE WHEN stored_type <> 'string' THEN list_min(times) END AS min_time,
           CASE WHEN stored_type <> 'string' THEN list_max(times) END AS max_time
    FROM fields"""


def _flat_column_sql(column: str, kind: str, sql_type: str) -> str:
    return f"(max(text) FILTER (column_name = '{column}' AND json_type = '{kind}'))::{sql_type} AS {column}"


FLAT_RECORDS = f"""
    WITH {FLAT_VALUES}
    SELECT record_id,
           {_flat_column_sql("_site_id", "long", "BIGINT")},
           {_flat_column_sql("departure_id", "long", "BIGINT")},
           {_flat_column_sql("scheduled", "string", "VARCHAR")},
           {_flat_column_sql("state", "string", "VARCHAR")},
           {_flat_column_sql("stop_code", "string", "VARCHAR")},
           {_flat_column_sql("line__id", "long", "BIGINT")},
           {_flat_column_sql("line__transport_mode", "string", "VARCHAR")},
           {_flat_column_sql("journey__id", "long", "BIGINT")},
           {_flat_column_sql("vehicle__low_floor", "boolean", "BOOLEAN")},
           {_flat_column_sql("vehicle__maker__model_name", "string", "VARCHAR")},
           {_flat_column_sql("gate_no_", "long", "BIGINT")},
           {_flat_column_sql("fare_zone", "string", "VARCHAR")},
           {_flat_column_sql("sp_rl_ge", "string", "VARCHAR")}
    FROM objects LEFT JOIN flat_values USING (record_id)
    GROUP BY record_id HAVING count(*) FILTER (clashes) = 0"""

SPLIT_BY_STORED_TYPE = f"""
    WITH {OBJECTS}
    SELECT record_id,
           {typed_value_sql("record", "$.departureId", "long")} AS departure_id,
           {typed_value_sql("record", "$.departureId", "string")} AS departure_id__as_string,
           {typed_value_sql("record", "$.platform", "long")} AS platform,
           {typed_value_sql("record", "$.platform", "string")} AS platform__as_string,
           {typed_value_sql("record", "$.platform", "double")} AS platform__as_double,
           {typed_value_sql("record", "$.platform", "boolean")} AS platform__as_boolean,
           {typed_value_sql("record", "$.line.designation", "string")} AS line__designation,
           {typed_value_sql("record", "$.line.designation", "long")} AS line__designation__as_long,
           coalesce({typed_value_sql("record", "$.vehicle.loadFactor", "double")},
                    {typed_value_sql("record", "$.vehicle.loadFactor", "long")}) AS vehicle__load_factor
    FROM objects"""

ARRAY_ELEMENTS = f"""
    WITH {NODES},
    items AS (SELECT * FROM nodes WHERE keys = []),
    families AS (SELECT record_id, parent_address AS row_address, count(*) AS n_children FROM items GROUP BY ALL)
    SELECT record_id, table_name, array_to_string(places, '/') AS index_path, coalesce(n_children, 0) AS n_children,
           CASE WHEN json_type = 'string' THEN text END AS text_value,
           CASE WHEN json_type = 'long' THEN text::BIGINT END AS long_value
    FROM items LEFT JOIN families USING (record_id, row_address)"""
