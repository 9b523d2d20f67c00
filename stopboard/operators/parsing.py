"""Parse JSON string columns once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stopboard.functions import json
from stopboard.operators.execution import evaluate_once


def with_parsed_json(
    df: DataFrame,
    json_column: str,
    output_column: str = "parsed",
    *,
    checked: bool = False,
) -> DataFrame:
    """Parse `json_column` into a variant column, which is null unless the input is a single valid JSON value.

    Set `checked` if the input is already known to be valid.
    """
    return evaluate_once(
        df,
        **{
            output_column: (
                json.parse_valid(json_column) if checked else json.parse(json_column)
            )
        },
    )


def parse_error_sql(parsed_column: str) -> str:
    """Return SQL for a line's parse error: `malformed`, `not_object`, or null for a valid record."""
    return f"CASE WHEN {parsed_column} IS NULL THEN 'malformed' WHEN NOT {json.is_object(parsed_column)} THEN 'not_object' END"


def with_parse_error(df: DataFrame, json_column: str = "payload") -> DataFrame:
    """Rename `json_column` to `record` and add its parse error (see `parse_error_sql`) as `reason`."""
    parsed_df = evaluate_once(df, parsed=json.parse_structure(json_column))
    return parsed_df.selectExpr(
        f"* EXCEPT ({json_column}, parsed)",
        f"{json_column} AS record",
        f"{parse_error_sql('parsed')} AS reason",
    )


def filter_json_objects(df: DataFrame, json_column: str = "payload") -> DataFrame:
    """Keep rows where `json_column` is a JSON object, and rename that column to `record`."""
    return with_parse_error(df, json_column).where("reason IS NULL").drop("reason")
