"""Stream-stream join of requests and responses, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopboard.functions.times import MINUTE, milliseconds_between, interval_seconds
from stopboard.operators.execution import union_all
from stopboard.storage.merge import MergeOnReadTable, in_range_of
from stopboard.storage.scratch import scratch_space
from stopboard.storage.store import WAREHOUSE, Store
from stopboard.streaming import runner

OUTCOMES_TABLE = "request_outcomes"
UNMATCHED_TABLE = "unpaired_requests"
OVERDUE_TABLE = "overdue_requests"

RESPONSE_TIMEOUT_S = MINUTE

_PENDING_SQL = f"SELECT DISTINCT * FROM {{log}} ANTI JOIN {{warehouse}}.{OUTCOMES_TABLE} USING (request_id)"

# Timeouts are measured against the maximum event time the stream has seen.
_OVERDUE_SQL = f"""
    WITH times AS (
        SELECT coalesce(request.requested_at, response.fetched_at) AS time FROM {{warehouse}}.{UNMATCHED_TABLE}
        UNION ALL SELECT last_event_at FROM {{warehouse}}.{OUTCOMES_TABLE}
    )
    SELECT request_id, request.* FROM {{warehouse}}.{UNMATCHED_TABLE}
    WHERE request.requested_at + INTERVAL {RESPONSE_TIMEOUT_S} SECONDS < (SELECT max(time) FROM times)"""


def union_requests_and_responses(
    requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Union both inputs so that each row has either a `request` or a `response` struct."""
    return union_all(
        [
            requests.selectExpr("request_id", "(site_id, requested_at) AS request"),
            responses.selectExpr("request_id", "(status, fetched_at) AS response"),
        ]
    )


def track_requests(
    store: Store, requests: DataFrame, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a request's outcome to `warehouse.request_outcomes` once both the request and its response have arrived.

    Until then, `warehouse.overdue_requests` lists the requests that have timed out. That view is provisional,
    since a response fetched within the timeout may still land late.
    """
    return runner.start(
        store,
        OUTCOMES_TABLE,
        union_requests_and_responses(requests, responses),
        partial(pair_up, store),
        every,
    )


def _unmatched_table(store: Store) -> MergeOnReadTable:
    return MergeOnReadTable(
        store, WAREHOUSE, UNMATCHED_TABLE, _PENDING_SQL, "event_date", "request_id"
    )


def pair_up(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Match requests with responses for a micro-batch, adding only unmatched events to the state.

    Outcomes are written with even step numbers; odd ones are reserved for `finalize_pending_requests`.
    """
    state_table = _unmatched_table(store)
    outcomes_table = store.table(WAREHOUSE, OUTCOMES_TABLE)
    if not runner.is_applied(state_table.log, batch_id):
        events_df = batch.withColumn("is_stored", F.lit(False))
        in_key_range = in_range_of(batch, "request_id")
        if state_table.log.exists():
            pending_df = (
                state_table.log.read()
                .where(in_key_range)
                .join(batch, "request_id", "left_semi")
            )
            events_df = union_all(
                [events_df, pending_df.withColumn("is_stored", F.lit(True))]
            )
            events_df = events_df.join(
                outcomes_table.read().where(in_key_range), "request_id", "left_anti"
            )
        is_matched = F.expr("request IS NOT NULL AND response IS NOT NULL")
        event_date_expr = "CAST(coalesce(request.requested_at, response.fetched_at) AS DATE) AS event_date"
        with scratch_space(store.spark) as materialize:
            aggregations = (
                F.max(name).alias(name) for name in ("request", "response", "is_stored")
            )
            merged_df = materialize(events_df.groupBy("request_id").agg(*aggregations))
            runner.append_once(
                outcomes_table,
                _build_outcomes(merged_df.where(is_matched)),
                "request_date",
                2 * batch_id,
            )
            new_unmatched_df = merged_df.where(
                ~is_matched & ~F.col("is_stored")
            ).selectExpr(*batch.columns, event_date_expr)
            state_table.upsert(new_unmatched_df, {"step": batch_id})
    if not store.table(WAREHOUSE, OVERDUE_TABLE).exists():
        store.save_view(WAREHOUSE, OVERDUE_TABLE, _OVERDUE_SQL)


def finalize_pending_requests(store: Store) -> None:
    """Record requests that are still pending at the end of the input as unanswered."""
    state_table = _unmatched_table(store)
    outcomes_table = store.table(WAREHOUSE, OUTCOMES_TABLE)
    pending_df = state_table.read().where("request IS NOT NULL")
    runner.append_once(
        outcomes_table,
        _build_outcomes(pending_df),
        "request_date",
        2 * runner.get_last_step(state_table.log) + 1,
    )


def _build_outcomes(pairs_df: DataFrame) -> DataFrame:
    requested_at = F.col("request.requested_at")
    within_timeout = F.col("response.fetched_at").between(
        requested_at, requested_at + interval_seconds(RESPONSE_TIMEOUT_S)
    )
    matched_df = pairs_df.withColumn(
        "response",
        F.when(
            within_timeout & F.col("response.status").isNotNull(), F.col("response")
        ),
    )
    return matched_df.select(
        "request_id",
        "request.*",
        F.col("response").isNotNull().alias("answered"),
        "response.status",
        milliseconds_between("request.requested_at", "response.fetched_at").alias(
            "wait_ms"
        ),
        F.greatest(requested_at, "response.fetched_at").alias("last_event_at"),
        requested_at.cast("date").alias("request_date"),
    )
