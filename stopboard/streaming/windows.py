"""Time-windowed aggregations over a stream of raw rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopboard.functions.times import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    interval_seconds,
    period_start_from_index,
)
from stopboard.operators.execution import run_concurrently
from stopboard.operators.ordered import sessionize
from stopboard.storage.merge import MergeOnReadTable, in_partitions, partition_values
from stopboard.storage.scratch import scratch_space
from stopboard.storage.store import (
    INGEST_DATE,
    MART,
    WAREHOUSE,
    Store,
    with_ingest_date,
)
from stopboard.storage.table import Table
from stopboard.streaming import runner
from stopboard.warehouse.departures import delay_seconds, is_cancelled, is_late

DELAY_WINDOWS_TABLE = "delay_windows"
CLOSED_HOURS_TABLE = "closed_hours"
OPEN_HOURS_TABLE = "open_hours"
LATE_ROWS_TABLE = "late_rows"
SESSIONS_TABLE = "polling_sessions"

WINDOW_S = 15 * MINUTE
SLIDE_S = 5 * MINUTE
HOURS_KEPT_OPEN = 2
SESSION_GAP_S = 15 * MINUTE

_WINDOW_TOTALS_SQL = """
    SELECT window_start, transport_mode, sum(n_rows) AS n_rows, sum(n_cancelled) AS n_cancelled, sum(n_late) AS n_late,
           sum(n_delays) AS n_delays, sum(total_delay_s) AS total_delay_s,
           try_divide(sum(total_delay_s), sum(n_delays)) AS mean_delay_s, window_date
    FROM {log} GROUP BY window_date, window_start, transport_mode"""


def track_delay_windows(
    store: Store, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `mart.delay_windows`: row counts, cancellations and delays per mode in 15-minute sliding windows."""
    delays_df = raw.select(
        "_ingested_at",
        F.expr("line__transport_mode AS transport_mode"),
        "state",
        delay_seconds().alias("delay_s"),
    )
    return runner.start(
        store,
        DELAY_WINDOWS_TABLE,
        delays_df,
        partial(merge_delay_windows, store),
        every,
    )


def merge_delay_windows(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the sliding window totals.

    Rows are pre-aggregated per slide interval, so only the partial aggregates are exploded into three windows.
    """
    table = MergeOnReadTable(
        store,
        MART,
        DELAY_WINDOWS_TABLE,
        _WINDOW_TOTALS_SQL,
        "window_date",
        "window_start",
    )
    if runner.is_applied(table.log, batch_id):
        return
    aggregations = {
        "n_rows": F.count("*"),
        "n_cancelled": F.count_if(is_cancelled()),
        "n_late": F.count_if(is_late()),
        "n_delays": F.count("delay_s"),
        "total_delay_s": F.sum("delay_s"),
    }
    window_starts = F.array(
        *(
            F.col("slide") - interval_seconds(offset_s)
            for offset_s in range(0, WINDOW_S, SLIDE_S)
        )
    )
    windows_df = (
        batch.groupBy(
            period_start("_ingested_at", SLIDE_S).alias("slide"), "transport_mode"
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("window_start", F.explode(window_starts))
        .withColumn("window_date", F.col("window_start").cast("date"))
    )
    table.upsert(
        batch.sparkSession.sql(_WINDOW_TOTALS_SQL, log=windows_df), {"step": batch_id}
    )


def track_closed_hours(
    store: Store, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Publish hourly row counts per mode to `mart.closed_hours`.

    Each hour is published once, when event time is two hours past its end. Late-arriving rows for a closed hour go
    to `warehouse.late_rows`. Only open hours are kept as state.
    """
    return runner.start(
        store, CLOSED_HOURS_TABLE, raw, partial(close_hours, store), every
    )


def close_hours(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Add a micro-batch to the hourly counts, advance the watermark and publish the hours that have closed.

    The state is replaced last, so a batch that fails partway through is retried from the same state.
    """
    state_table = store.table(WAREHOUSE, OPEN_HOURS_TABLE)
    if runner.is_applied(state_table, batch_id):
        return
    first_open_hour = state_table.progress().get("first_open", 0)
    is_late_arriving = F.col("_ingested_at") < period_start_from_index(
        first_open_hour, HOUR
    )
    late_df = with_ingest_date(batch.where(is_late_arriving))
    partial_counts_df = batch.where(~is_late_arriving).select(
        period_start("_ingested_at", HOUR).alias("hour_start"),
        F.col("line__transport_mode").alias("transport_mode"),
        F.lit(1).cast("long").alias("n_rows"),
    )
    if state_table.exists():
        partial_counts_df = partial_counts_df.unionByName(state_table.read())
    totals_df = partial_counts_df.groupBy("hour_start", "transport_mode").agg(
        F.sum("n_rows").alias("n_rows")
    )
    with scratch_space(store.spark) as materialize:
        counts_df, (latest_hour,), _ = run_concurrently(
            store.spark,
            [
                partial(materialize, totals_df),
                batch.agg(F.max(period_index("_ingested_at", HOUR))).first,
                partial(
                    runner.append_once,
                    store.table(WAREHOUSE, LATE_ROWS_TABLE),
                    late_df,
                    INGEST_DATE,
                    batch_id,
                ),
            ],
        )
        first_open_hour = max(first_open_hour, (latest_hour or 0) - HOURS_KEPT_OPEN)
        _publish_closed_hours(store, counts_df, first_open_hour)
        _save_open_hours(state_table, counts_df, first_open_hour, batch_id)


def close_remaining_hours(store: Store) -> None:
    """Publish the hours that are still open at the end of the input."""
    state_table = store.table(WAREHOUSE, OPEN_HOURS_TABLE)
    if (
        last_open_hour := state_table.read()
        .agg(F.max(period_index("hour_start", HOUR)))
        .first()[0]
    ):
        _publish_closed_hours(store, state_table.read(), last_open_hour + 1)
        _save_open_hours(
            state_table,
            state_table.read(),
            last_open_hour + 1,
            runner.get_last_step(state_table),
        )


def _publish_closed_hours(
    store: Store, counts_df: DataFrame, first_open_hour: int
) -> None:
    closed_df = counts_df.where(period_index("hour_start", HOUR) < first_open_hour)
    output_df = closed_df.withColumn("hour_date", F.col("hour_start").cast("date"))
    runner.append_once(
        store.table(MART, CLOSED_HOURS_TABLE), output_df, "hour_date", first_open_hour
    )


def _save_open_hours(
    state_table: Table, counts_df: DataFrame, first_open_hour: int, batch_id: int
) -> None:
    open_df = counts_df.where(period_index("hour_start", HOUR) >= first_open_hour)
    state_table.replace(
        open_df, progress={"step": batch_id, "first_open": first_open_hour}
    )


def track_polling_sessions(
    store: Store, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `warehouse.polling_sessions`: each site's polls, sessionized by inactivity gap."""
    polls_df = raw.selectExpr("_site_id AS site_id", "_ingested_at AS poll")
    return runner.start(
        store, SESSIONS_TABLE, polls_df, partial(merge_sessions, store), every
    )


def merge_sessions(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of polls into the stored sessions.

    Sessions are partitioned by end date. A partition is rewritten if the batch could affect one of its sessions.
    """
    table = store.table(WAREHOUSE, SESSIONS_TABLE)
    if runner.is_applied(table, batch_id):
        return
    intervals_df = (
        batch.groupBy("site_id", period_index("poll", SESSION_GAP_S).alias("period"))
        .agg(
            F.min("poll").alias("first_poll"),
            F.max("poll").alias("last_poll"),
            F.count("*").alias("n_rows"),
        )
        .drop("period")
    )
    affected_partitions = []
    if table.exists():
        gap = interval_seconds(SESSION_GAP_S)
        min_date, max_date = batch.agg(
            (F.min("poll") - gap).cast("date"), (F.max("poll") + gap).cast("date")
        ).first()
        overlapping_df = table.read().where(
            (F.col("end_date") >= min_date)
            & (F.col("first_poll").cast("date") <= max_date)
        )
        affected_partitions = partition_values(overlapping_df, "end_date")
        intervals_df = intervals_df.unionByName(
            table.read()
            .where(in_partitions("end_date", affected_partitions))
            .drop("end_date")
        )
    sessions_df = (
        sessionize(intervals_df, ["site_id"], "first_poll", "last_poll", SESSION_GAP_S)
        .groupBy("site_id", F.col("session_start").alias("first_poll"))
        .agg(F.max("last_poll").alias("last_poll"), F.sum("n_rows").alias("n_rows"))
        .withColumn("end_date", F.col("last_poll").cast("date"))
    )
    table.replace_partitions(
        sessions_df.hint("rebalance", "end_date"),
        "end_date",
        affected_partitions,
        progress={"step": batch_id},
    )
