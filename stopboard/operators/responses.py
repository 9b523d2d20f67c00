"""Transform HTTP responses into records with ingestion metadata.

A response row has `request_id`, `status`, `body` and `fetched_at`, plus the request key. Its body is an envelope:
a JSON object with the records in an array under one key. A record row holds one record as a JSON string in
`record`. All operators run in the JVM without a shuffle and support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopboard.functions import json
from stopboard.functions.quoting import identifier, literal
from stopboard.functions.times import format_iso
from stopboard.operators.execution import evaluate_once
from stopboard.operators.parsing import with_parsed_json

RECORDS_KEY = "departures"
INGESTED_AT = "_ingested_at"

_STATUS_ERROR_SQL = "CASE WHEN status IS NULL THEN 'no_answer' WHEN status BETWEEN 400 AND 599 THEN 'http_error' END"


def has_success_status() -> Column:
    """Return a predicate that is true when the status is non-null and not an HTTP error."""
    return F.expr(f"{_STATUS_ERROR_SQL} IS NULL")


def _raise_on_error(responses: DataFrame, error_sql: str) -> DataFrame:
    """Fail the job if `error_sql` is non-null for any row. Uses a filter so the check survives column pruning."""
    message_sql = f"concat('request ', request_id, ' failed: ', {error_sql})"
    return responses.where(
        f"IF(({error_sql}) IS NULL, true, raise_error({message_sql}))"
    )


def require_ok(responses: DataFrame) -> DataFrame:
    """Return responses unchanged, failing the job with the request id on any timeout or HTTP error status."""
    return _raise_on_error(responses, _STATUS_ERROR_SQL)


def decode_json(
    responses: DataFrame, schema: StructType | None = None, *, strict: bool = True
) -> DataFrame:
    """Add the decoded body as `document`: a variant, or a struct if `schema` is given.

    A body that is not exactly one JSON value fails the job, or yields null with `strict=False`.
    """
    decoded_df = with_parsed_json(responses, "body", "document")
    if strict:
        decoded_df = _raise_on_error(
            decoded_df, "IF(document IS NULL, 'malformed', NULL)"
        )
    return (
        decoded_df
        if schema is None
        else decoded_df.withColumn(
            "document", F.expr(json.conform_to_type("document", (), schema))
        )
    )


def validate_responses(
    responses: DataFrame, records_key: str = RECORDS_KEY, *, strict: bool = False
) -> DataFrame:
    """Add the validation result as `verdict`, plus `n_records` if `ok`. With `strict`, any other result fails the job.

    The error codes, in order of precedence, are `no_answer`, `http_error`, `malformed`, `not_object`, `not_array`
    and `bad_element`. A missing key, `{}` and `""` are all treated as an empty record array.
    """
    parsed_df = evaluate_once(responses, document=json.parse_structure("body"))
    # Casting elements to empty structs avoids copying data and yields null for non-object elements.
    decoded_df = evaluate_once(
        parsed_df, objects=json.get_field("document", [records_key], "array<struct<>>")
    )
    verdict_sql = f"""
        coalesce({_STATUS_ERROR_SQL}, CASE
            WHEN document IS NULL THEN 'malformed'
            WHEN NOT {json.is_object("document")} THEN 'not_object'
            WHEN objects IS NOT NULL THEN IF(exists(objects, item -> item IS NULL), 'bad_element', 'ok')
            WHEN to_json({json.get_field("document", [records_key])}) NOT IN ('{{}}', '""') THEN 'not_array'
            ELSE 'ok'
        END)"""
    validated_df = (
        evaluate_once(decoded_df, verdict=verdict_sql)
        .withColumn(
            "n_records",
            F.expr("IF(verdict = 'ok', coalesce(array_size(objects), 0L), NULL)"),
        )
        .drop("document", "objects")
    )
    return (
        _raise_on_error(validated_df, "nullif(verdict, 'ok')")
        if strict
        else validated_df
    )


def _record_array_sql(records_key: str) -> str:
    quoted_key = identifier(records_key)
    schema = literal(f"{quoted_key} ARRAY<STRING>")
    return json.preserve_number_literals(
        "body",
        lambda body: f"coalesce(from_json({body}, {schema}).{quoted_key}, array())",
    )


def extract_records(responses: DataFrame, records_key: str = RECORDS_KEY) -> DataFrame:
    """Replace the body of valid responses with `records`, an array of JSON strings. Other envelope keys are dropped."""
    return evaluate_once(responses, records=_record_array_sql(records_key)).drop("body")


def parse_responses(
    responses: DataFrame, records_key: str = RECORDS_KEY, *, split_mixed: bool = False
) -> DataFrame:
    """Replace each body with `verdict` and `records`. An invalid response keeps its raw body as a single record.

    With `split_mixed`, arrays containing non-object elements are also split into records.
    """
    elements_sql = json.preserve_number_literals(
        "body",
        lambda body: f"transform({json.get_array_elements(json.parse_valid(body), [records_key])}, item -> to_json(item))",
    )
    mixed_branch_sql = f"WHEN 'bad_element' THEN {elements_sql}" if split_mixed else ""
    records_sql = f"CASE verdict WHEN 'ok' THEN {_record_array_sql(records_key)} {mixed_branch_sql} ELSE array(body) END"
    return evaluate_once(
        validate_responses(responses, records_key), records=records_sql
    ).drop("body", "n_records")


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode `records` into `record` and its position `list_pos`. Responses without records produce no rows."""
    return responses.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (list_pos, record)"
    )


def extract_valid_records(
    responses: DataFrame, records_key: str = RECORDS_KEY
) -> DataFrame:
    """Return one row per record from the responses that pass validation."""
    valid_df = (
        validate_responses(responses, records_key)
        .where("verdict = 'ok'")
        .drop("verdict", "n_records")
    )
    return explode_records(extract_records(valid_df, records_key))


def validate_records(
    parsed_responses: DataFrame, build_error_sql: Callable[[str], str]
) -> DataFrame:
    """Explode the output of `parse_responses` with `split_mixed` and add a rejection `reason` (null if valid).

    The reason is `bad_response` (with the body as `record`), `not_object`, or the result of the SQL expression
    that `build_error_sql` returns for a parsed record.
    """
    reason_sql = f"""
        CASE
            WHEN verdict NOT IN ('ok', 'bad_element') THEN 'bad_response'
            WHEN NOT {json.is_object("parsed")} THEN 'not_object'
            ELSE {build_error_sql("parsed")}
        END"""
    parsed_records = with_parsed_json(
        explode_records(parsed_responses), "record", checked=True
    )
    return parsed_records.withColumn("reason", F.expr(reason_sql)).drop("parsed")


def tag_source(records: DataFrame, key_col: str = "site_id") -> DataFrame:
    """Copy the request key to a metadata column of the same name, prefixed with an underscore."""
    return records.withColumn(f"_{key_col}", F.col(key_col))


def add_ingested_at(
    records: DataFrame, timestamp_col: str = "fetched_at", *, as_text: bool = False
) -> DataFrame:
    """Add `_ingested_at`, using fetch time rather than processing time so that replays produce identical rows."""
    return records.withColumn(
        INGESTED_AT,
        (
            format_iso(timestamp_col, zero_fraction=False)
            if as_text
            else F.col(timestamp_col)
        ),
    )


def add_lineage(
    records: DataFrame, position_cols: Sequence[str] = ("request_id", "list_pos")
) -> DataFrame:
    """Add `_load_id` and a `_row_id` derived from it and the integer `position_cols` locating the record in the load.

    Duplicate records get distinct ids, and ids are stable across task retries. They also sort by position, so when
    two observations share an ingestion timestamp, the later one in the response sorts later in the history.
    """
    sort_keys = (
        f"lpad(hex(CAST({name} AS BIGINT) ^ shiftleft(1L, 63)), 16, '0')"
        for name in position_cols
    )
    return records.withColumns(
        {
            "_load_id": F.col("load_id"),
            "_row_id": F.expr(f"concat_ws('-', {', '.join(sort_keys)}, load_id)"),
        }
    )


def embed_fields(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Embed `columns` in the `record` JSON string, overwriting fields whose names match exactly."""
    names_sql = f"array({', '.join(map(literal, columns))})"

    def drop_fields_sql(record_sql: str) -> str:
        fields_sql = f"CAST({json.parse_valid(record_sql)} AS MAP<STRING, VARIANT>)"
        return f"array(to_json(map_filter({fields_sql}, (key, item) -> NOT array_contains({names_sql}, key))))"

    filtered_record_sql = (
        f"{json.preserve_number_literals('record', drop_fields_sql)}[0]"
    )
    payload_sql = f"IF(arrays_overlap(json_object_keys(record), {names_sql}), {filtered_record_sql}, record)"
    payload_members_sql = (
        f"regexp_replace({payload_sql}, {literal(r'\A\s*\{\s*|\}\s*\z')}, '')"
    )
    new_members_sql = (
        f"substring(to_json(struct({', '.join(map(identifier, columns))})), 2)"
    )
    return (
        evaluate_once(records, _members=payload_members_sql)
        .withColumn(
            "record",
            F.expr(
                f"concat('{{', _members, IF(_members = '', '', ','), {new_members_sql})"
            ),
        )
        .drop("_members")
    )
