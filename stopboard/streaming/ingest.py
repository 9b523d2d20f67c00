"""Streaming ingestion of landed responses. It is stateless, so Spark's file sink provides exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stopboard.functions.quoting import identifier
from stopboard.operators import responses as steps
from stopboard.operators.columns import declared_columns
from stopboard.operators.parsing import with_parsed_json
from stopboard.storage.store import INGEST_DATE, STAGING, Store, with_ingest_date
from stopboard.streaming import runner

TABLE = "departures_live"

_METADATA_COLUMNS = (
    "request_id",
    "list_pos",
    "_load_id",
    "_site_id",
    steps.INGESTED_AT,
    INGEST_DATE,
)


def quarantine_table_name(table: str = TABLE) -> str:
    return f"{table}_quarantine"


def ingest_responses(
    store: Store,
    responses: DataFrame,
    schema: StructType,
    table: str = TABLE,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append the records of a response stream to a staging table, flattened by `schema` with arrays left nested.

    Each landed row is processed exactly once, even across restarts. Invalid responses do not fail the stream: a
    second query writes them to the quarantine table with their validation verdict.
    """
    tagged_df = with_ingest_date(steps.add_ingested_at(steps.tag_source(responses)))
    records_df = with_parsed_json(
        steps.extract_valid_records(tagged_df), "record", checked=True
    ).withColumnRenamed("load_id", "_load_id")
    columns = declared_columns("parsed", schema)
    payload_exprs = (
        f"{sql} AS {identifier(name)}"
        for name, sql in columns.items()
        if name not in _METADATA_COLUMNS
    )
    invalid_df = steps.validate_responses(tagged_df).where("verdict <> 'ok'")
    outputs = {
        table: records_df.selectExpr(*_METADATA_COLUMNS, *payload_exprs),
        quarantine_table_name(table): invalid_df.select(
            *responses.columns, "verdict", INGEST_DATE
        ),
    }
    return [
        runner.start_appending(store, STAGING, name, df, INGEST_DATE, every)
        for name, df in outputs.items()
    ]
