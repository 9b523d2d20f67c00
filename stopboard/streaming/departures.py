"""Departure-level streaming tables built from raw rows. Results do not depend on arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopboard.functions.times import MINUTE, period_index
from stopboard.operators.execution import skew_safe_join, union_all
from stopboard.storage.merge import (
    MergeOnReadTable,
    in_partitions,
    in_range_of,
    partition_values,
)
from stopboard.storage.scratch import scratch_space
from stopboard.storage.store import MART, WAREHOUSE, Store
from stopboard.streaming import runner
from stopboard.warehouse.departures import KEY, delay_seconds, get_sightings

LATEST_TABLE = "latest_departures"
OBSERVATIONS_TABLE = "distinct_observations"
ALERTS_TABLE = "delay_alerts"
RECOVERIES_TABLE = "alert_recoveries"

ALERT_THRESHOLD_S = 5 * MINUTE

_TRACKED_COLUMNS = ("scheduled", "expected", "state")

_RESOLVE_LATEST_SQL = """
    SELECT site_id, departure_id, last.*, n_sightings, CAST(last.seen_at AS DATE) AS seen_date
    FROM (SELECT site_id, departure_id, max((seen_at, row_id, scheduled, expected, state)) AS last,
                 sum(n_sightings) AS n_sightings
          FROM {log} GROUP BY departure_id, site_id)"""

# A sighting that clears an alert still clears it if the alert is backdated, so both timestamps can only decrease.
_RESOLVE_ALERTS_SQL = """
    SELECT site_id, departure_id, min(raised) AS raised, min(cleared_at) AS cleared_at, min(site_name) AS site_name,
           min(raised_date) AS raised_date
    FROM {log} GROUP BY departure_id, site_id"""


def track_latest(
    store: Store, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `warehouse.latest_departures` with the latest sighting of each departure."""
    return runner.start(
        store,
        LATEST_TABLE,
        get_sightings(raw, *_TRACKED_COLUMNS),
        partial(merge_latest, store),
        every,
    )


def merge_latest(store: Store, batch: DataFrame, batch_id: int) -> None:
    table = MergeOnReadTable(
        store, WAREHOUSE, LATEST_TABLE, _RESOLVE_LATEST_SQL, "seen_date", "departure_id"
    )
    if not runner.is_applied(table.log, batch_id):
        latest_df = batch.sparkSession.sql(
            _RESOLVE_LATEST_SQL, log=batch.withColumn("n_sightings", F.lit(1))
        )
        table.upsert(latest_df, {"step": batch_id})


def track_observations(
    store: Store, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream deduplicated departure predictions into `warehouse.distinct_observations`."""
    observations_df = get_sightings(raw, *_TRACKED_COLUMNS).select(
        *KEY, *_TRACKED_COLUMNS
    )
    return runner.start(
        store,
        OBSERVATIONS_TABLE,
        observations_df,
        lambda batch, _: append_new_observations(store, batch),
        every,
    )


def append_new_observations(store: Store, batch: DataFrame) -> None:
    """Append new observations idempotently, scanning only the batch's scheduled time range for duplicates."""
    table = store.table(WAREHOUSE, OBSERVATIONS_TABLE)
    scheduled_second = period_index("scheduled", 1).alias("scheduled_second")
    incoming_df = batch.select(
        scheduled_second, "*", F.col("scheduled").cast("date").alias("service_date")
    )
    new_df = incoming_df.distinct()
    if table.exists():
        existing_df = table.read().where(
            in_partitions("service_date", partition_values(incoming_df, "service_date"))
        )
        in_batch_range = (
            in_range_of(incoming_df, "scheduled_second")
            | F.col("scheduled_second").isNull()
        )
        new_df = skew_safe_join(
            new_df, existing_df.where(in_batch_range), batch.columns, "left_anti"
        )
    sorted_df = new_df.hint("rebalance", "service_date").sortWithinPartitions(
        "service_date", "scheduled_second"
    )
    table.append(sorted_df, "service_date")


def track_alerts(
    store: Store, raw: DataFrame, sites: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `mart.delay_alerts`: when each departure's predicted delay first exceeded the threshold and first recovered."""
    delays_df = get_sightings(raw, "scheduled", "expected").select(
        *KEY, "seen_at", "row_id", delay_seconds().alias("delay_s")
    )
    return runner.start(
        store,
        ALERTS_TABLE,
        delays_df.where("delay_s IS NOT NULL"),
        partial(merge_alerts, store, sites),
        every,
    )


def merge_alerts(
    store: Store, sites: DataFrame, batch: DataFrame, batch_id: int
) -> None:
    """Upsert the alerts that a micro-batch raises, backdates or clears.

    A late-arriving row can backdate an alert, which a sighting from an earlier batch may then clear. Candidate
    recoveries are therefore stored in event-time order. They are scanned only from the earliest alert that the batch
    raises or backdates, since other alerts can only be cleared by the batch's own rows. A batch without late data
    therefore skips the files of all earlier batches.
    """
    alerts_table = MergeOnReadTable(
        store, MART, ALERTS_TABLE, _RESOLVE_ALERTS_SQL, "raised_date", "departure_id"
    )
    if runner.is_applied(alerts_table.log, batch_id):
        return
    recoveries_table = store.table(WAREHOUSE, RECOVERIES_TABLE)
    exceeds_threshold = F.col("delay_s") > ALERT_THRESHOLD_S
    time_cols = period_index("seen_at", 1).alias("seen_second"), F.col("seen_at").cast(
        "date"
    ).alias("seen_date")
    recoveries_df = batch.where(~exceeds_threshold).select(
        *time_cols, *KEY, "seen_at", "row_id"
    )
    runner.append_once(
        recoveries_table,
        recoveries_df.sortWithinPartitions("seen_date", "seen_second"),
        "seen_date",
        batch_id,
    )

    candidate_dfs = [
        batch.where(exceeds_threshold).selectExpr(
            *KEY, "(seen_at, row_id, delay_s) AS raised", "true AS is_new"
        )
    ]
    if alerts_table.log.exists():
        existing_df = alerts_table.log.read().where(in_range_of(batch, "departure_id"))
        candidate_dfs.append(
            existing_df.join(batch, KEY, "left_semi").selectExpr(
                *KEY, "raised", "false AS is_new"
            )
        )
    with scratch_space(store.spark) as materialize_temp:
        earliest_df = (
            union_all(candidate_dfs)
            .groupBy(*KEY)
            .agg(F.expr("min((raised, is_new)) AS first"))
        )
        raised_df = materialize_temp(
            earliest_df.selectExpr(
                *KEY, "first.*", "CAST(first.raised.seen_at AS DATE) AS raised_date"
            )
        )
        new_or_backdated_df = raised_df.where("is_new")
        min_date, min_second = new_or_backdated_df.agg(
            F.min("raised_date"), F.min(period_index("raised.seen_at", 1))
        ).first()
        if min_date:
            history_df = recoveries_table.read().where(
                (F.col("seen_date") >= min_date) & (F.col("seen_second") >= min_second)
            )
            recoveries_df = recoveries_df.unionByName(history_df)
        cleared_at_sql = "min(IF((seen_at, row_id) > (raised.seen_at, raised.row_id), seen_at, NULL)) AS cleared_at"
        cleared_df = (
            recoveries_df.join(raised_df, KEY).groupBy(*KEY).agg(F.expr(cleared_at_sql))
        )
        changes_df = (
            raised_df.join(cleared_df, KEY, "left")
            .where("is_new OR cleared_at IS NOT NULL")
            .drop("is_new")
        )
        alerts_table.upsert(
            changes_df.join(sites.select("site_id", "site_name"), "site_id", "left"),
            {"step": batch_id},
        )


def read_current_alerts(store: Store) -> DataFrame:
    """Read the alerts table with the `raised` struct flattened for downstream consumers."""
    return store.read(MART, ALERTS_TABLE).selectExpr(
        *KEY, "site_name", "raised.seen_at AS raised_at", "raised.delay_s", "cleared_at"
    )
