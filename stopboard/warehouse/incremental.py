"""Incremental table updates that avoid a full rebuild from the raw history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.functions import json
from stopboard.operators.parsing import with_parsed_json
from stopboard.operators.responses import extract_valid_records
from stopboard.storage.merge import (
    MergeOnReadTable,
    in_partitions,
    in_range_of,
    partition_values,
)
from stopboard.storage.scratch import scratch_space
from stopboard.storage.store import INGEST_DATE, WAREHOUSE, Store, with_ingest_date
from stopboard.storage.table import Table
from stopboard.warehouse.departures import KEY, get_latest_sightings

_TRACKED_COLUMNS = ("scheduled", "expected", "state")
_SEEN_DATE_COLUMN = "seen_date"

# Ties on `seen_at` resolve to the earliest merge. A row is marked as updated if an earlier merge contained its key.
_RESOLVE_LATEST_SQL = """
    SELECT site_id, departure_id, newest.scheduled, newest.expected, newest.state, newest.seen_at,
           IF(newest.merge_no = first_merge_no, newest.origin, 'updated') AS origin, newest.merge_no, newest.seen_date
    FROM (SELECT site_id, departure_id, min(merge_no) AS first_merge_no,
                 max((seen_at, -merge_no, merge_no, scheduled, expected, state, origin, seen_date)) AS newest
          FROM {log} GROUP BY departure_id, site_id)"""


def fact_table(store: Store, name: str = "current_departures") -> MergeOnReadTable:
    """Return the merge-on-read table used by `initialize_facts` and `merge_facts`, with one row per departure."""
    return MergeOnReadTable(
        store, WAREHOUSE, name, _RESOLVE_LATEST_SQL, _SEEN_DATE_COLUMN, "departure_id"
    )


def _to_change_records(facts: DataFrame, origin: str, merge_no: int) -> DataFrame:
    metadata_exprs = (
        f"'{origin}' AS origin",
        f"{merge_no}L AS merge_no",
        f"CAST(seen_at AS DATE) AS {_SEEN_DATE_COLUMN}",
    )
    return facts.selectExpr(*KEY, *_TRACKED_COLUMNS, "seen_at", *metadata_exprs)


def initialize_facts(table: MergeOnReadTable, raw: DataFrame) -> None:
    """Backfill the target table of `merge_facts` from the raw history."""
    table.upsert(
        _to_change_records(
            get_latest_sightings(raw, *_TRACKED_COLUMNS).withColumn(
                "seen_at", F.col("last_seen")
            ),
            "kept",
            0,
        )
    )


def extract_latest_facts(responses: DataFrame) -> DataFrame:
    """Return the latest sighting of each departure in the valid `responses`."""
    sightings = with_parsed_json(
        extract_valid_records(responses), "record", checked=True
    ).selectExpr(
        "site_id",
        "request_id",
        "list_pos",
        "fetched_at AS seen_at",
        f"{json.scalar('parsed', ['departureId'], 'long')} AS departure_id",
        f"{json.scalar('parsed', ['scheduled'], 'timestamp_ntz')} AS scheduled",
        f"{json.scalar('parsed', ['expected'], 'timestamp_ntz')} AS expected",
        f"{json.scalar('parsed', ['state'], 'string')} AS state",
    )
    latest_sighting = F.max(
        F.struct("seen_at", "request_id", "list_pos", *_TRACKED_COLUMNS)
    ).alias("last")
    facts = (
        sightings.where("departure_id IS NOT NULL").groupBy(*KEY).agg(latest_sighting)
    )
    return facts.select(
        *KEY, *(f"last.{name}" for name in (*_TRACKED_COLUMNS, "seen_at"))
    )


def merge_facts(table: MergeOnReadTable, updates: DataFrame) -> None:
    """Idempotently upsert departures, updating only if `seen_at` is strictly later. `origin` records the change type.

    No existing rows are read: sightings are appended to the change log with this merge's number, and the table's
    view deduplicates them on read. A retry of the last merge is detected by its checksum and appends nothing.
    """
    checksum_expr = (
        f"string(sum(CAST(xxhash64({', '.join(KEY)}, seen_at) AS DECIMAL(38))))"
    )
    (checksum,), progress = (
        updates.selectExpr(checksum_expr).first(),
        table.log.progress(),
    )
    if checksum not in (None, progress.get("checksum")):
        merge_no = progress.get("merge_no", 0) + 1
        table.upsert(
            _to_change_records(updates, "inserted", merge_no),
            {"merge_no": merge_no, "checksum": checksum},
        )
    else:
        # The first attempt may have failed after writing its rows but before updating the catalog.
        table.log.restore()


def refresh_daily_lines(
    mart: Table, processed_loads: Table, raw: DataFrame, finished_loads: DataFrame
) -> list[date]:
    """Incrementally refresh the mart of row and departure counts per day and line, and return the rebuilt dates.

    `finished_loads` holds the ledger entries of finished loads, and `processed_loads` tracks those already counted.
    Only date partitions with rows from new loads are rebuilt; each is tagged with this build's number. Loads are
    marked as processed last, so a retry after a failure rebuilds the same partitions.
    """
    # Use the partition column, if there is one, to enable partition pruning.
    raw_with_date = with_ingest_date(raw).withColumnRenamed(INGEST_DATE, "ingest_date")
    date_range_exprs = [
        name if name in finished_loads.columns else f"DATE(NULL) AS {name}"
        for name in ("first_date", "last_date")
    ]
    with scratch_space(mart.spark) as materialize:
        loads = materialize(
            finished_loads.selectExpr(
                "load_id AS _load_id", *date_range_exprs
            ).distinct()
        )
        new_loads = (
            materialize(loads.join(processed_loads.read(), "_load_id", "left_anti"))
            if processed_loads.exists()
            else loads
        )
        if new_loads.isEmpty() and mart.exists():
            return []
        affected_dates = _get_affected_dates(raw_with_date, new_loads)
        if affected_dates or not mart.exists():
            build_no = mart.progress().get("build_no", 0) + 1
            daily_counts = (
                raw_with_date.where(in_partitions("ingest_date", affected_dates))
                .join(loads, "_load_id", "left_semi")
                .groupBy("ingest_date", F.col("line__id").alias("line_id"))
                .agg(
                    F.count("*").alias("n_rows"),
                    F.count_distinct("_site_id", "departure_id").alias("n_departures"),
                )
                .withColumn("build_no", F.lit(build_no))
            )
            mart.replace_partitions(
                daily_counts.hint("rebalance", "ingest_date"),
                "ingest_date",
                progress={"build_no": build_no},
            )
        processed_loads.append(new_loads.select("_load_id"))
    return sorted(affected_dates)


def _get_affected_dates(raw_with_date: DataFrame, loads: DataFrame) -> list[date]:
    """Return the ingest dates of `loads`, pruning files by load ID range and, if the ledger has it, by date range."""
    *date_range, all_dates_known = loads.selectExpr(
        "min(first_date)", "max(last_date)", "count(first_date) = count(*)"
    ).first()
    candidates = (
        raw_with_date.where(in_range_of(loads, "_load_id"))
        .select("_load_id", "ingest_date")
        .distinct()
    )
    if all_dates_known:
        candidates = candidates.where(F.col("ingest_date").between(*date_range))
    return partition_values(candidates.join(loads, "_load_id"), "ingest_date")
