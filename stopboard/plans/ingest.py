"""Ingest data from key lists, landed responses, streams or record files into one append-only raw history.

A load writes several tables, and Parquet has no multi-table transactions. Each load is therefore committed to a
ledger after all other writes, and readers see only committed loads. Row ids are stable across retries, so rerunning
an interrupted ingestion is idempotent: it skips loads already in the ledger and rows already written. A single call
can process any number of loads with the same small number of Spark jobs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopboard.functions import json
from stopboard.operators import responses as steps
from stopboard.operators.execution import skew_safe_join, union_all
from stopboard.operators.normalize import NormalizationRules, infer_layout
from stopboard.operators.parsing import parse_error_sql, with_parsed_json
from stopboard.plans.loading import append_records
from stopboard.sources import record_files
from stopboard.sources.service import Source
from stopboard.storage.scratch import scratch_space
from stopboard.storage.store import INGEST_DATE, STAGING, Store, with_ingest_date
from stopboard.streaming import runner

log = logging.getLogger(__name__)

# Maximum number of excluded response ids to broadcast. Above this, the anti join uses a single shuffle.
_MOST_IDS_BROADCAST = 1_000_000


@dataclass(frozen=True)
class Feed:
    """Configuration for a source feed and its target tables.

    `column_types` declares the types of columns that models rely on, by table suffix (empty for the root table); all
    other fields are inferred. A `pinned` path never shares its column or table with another path that normalizes to
    the same name. Values at `open_paths` are stored without flattening.

    By default, one invalid response fails its entire load. With `record_fault`, loads never fail, and invalid responses
    and records are quarantined instead. It takes SQL for a parsed record and returns SQL for its error code or null.
    """

    table: str = "departures_raw"
    layer: str = STAGING
    key: str = "site_id"
    records_key: str = steps.RECORDS_KEY
    column_types: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    record_fault: Callable[[str], str] | None = None
    pinned: Collection[json.Path] = ()
    open_paths: Collection[json.Path] = ()

    @property
    def rules(self) -> NormalizationRules:
        """Normalization rules that retain every record and keep a fractional value from widening ids to double."""
        path_options = {"pinned": self.pinned, "open_paths": self.open_paths}
        return NormalizationRules(
            widen_longs=False, keep_colliding=True, keep_shadowed=False, **path_options
        )

    @property
    def ledger(self) -> str:
        return f"{self.table}_ledger"

    @property
    def quarantine(self) -> str:
        return f"{self.table}_quarantine"


def ingest(
    store: Store, requests: DataFrame, source: Source, feed: Feed = Feed()
) -> DataFrame:
    """Run the loads in `requests` against `source` and return the load report.

    Null keys and requests without a response count as invalid responses.
    """
    request_keys = requests.select("request_id", "load_id", feed.key)
    fetched_df = source(requests).select("request_id", "status", "body", "fetched_at")
    # Unlike an outer join, this lets Spark broadcast a small key list and avoid shuffling the response bodies.
    responses = union_all(
        [
            fetched_df.join(request_keys, "request_id"),
            request_keys.join(fetched_df, "request_id", "left_anti"),
        ]
    )
    return ingest_responses(store, responses, feed)


def ingest_responses(
    store: Store, responses: DataFrame, feed: Feed = Feed()
) -> DataFrame:
    """Ingest loads not yet in the ledger and return their new entries. `responses` must contain complete loads.

    Each entry has the load's `outcome` (`loaded` or `failed`), the `cause` and request id of its first invalid
    response, and `row_counts` by table. Retrying a failed load requires a new load id.
    """
    ledger = store.table(feed.layer, feed.ledger)
    with scratch_space(store.spark) as persist:
        if ledger.exists():
            incoming_load_ids = responses.select("load_id").distinct()
            existing_load_ids = persist(
                ledger.read()
                .select("load_id")
                .join(incoming_load_ids, "load_id", "left_semi")
            )
            if not existing_load_ids.isEmpty():
                responses = responses.join(existing_load_ids, "load_id", "left_anti")
        # This is the only scan of the response bodies. Load outcomes are derived from the validation results alone.
        parsed_df = persist(
            _parse_feed_responses(
                responses, feed, split_mixed=feed.record_fault is not None
            )
        )
        batch = _IngestionBatch(
            store,
            feed,
            persist(_summarize_loads(parsed_df, feed, may_fail=not feed.record_fault)),
        )
        excluded_ids = persist(_get_excluded_responses(parsed_df, batch.loads))
        if excluded_ids.count() <= _MOST_IDS_BROADCAST:
            accepted_df = parsed_df.join(
                F.broadcast(excluded_ids), "response_no", "left_anti"
            )
        else:
            accepted_df = persist(
                parsed_df.join(excluded_ids, "response_no", "left_anti")
            )
        if feed.record_fault:
            return batch.finish(
                persist(
                    _add_metadata(
                        steps.validate_records(accepted_df, feed.record_fault), feed
                    )
                )
            )
        return batch.finish(_add_metadata(steps.explode_records(accepted_df), feed))


def ingest_stream(
    store: Store, responses: DataFrame, feed: Feed = Feed(), every: str | None = None
) -> StreamingQuery:
    """Ingest each micro-batch of a response file stream as one load, exactly once across restarts.

    Rows are not deduplicated. Invalid responses are quarantined with their error code and do not stop the stream.
    """
    indexed_df = responses.selectExpr(
        "*", "xxhash64(_metadata.file_path) AS file_no", "_metadata.row_index AS row_no"
    )
    return runner.start(
        store, feed.ledger, indexed_df, partial(_ingest_micro_batch, store, feed), every
    )


def ingest_files(store: Store, input_dir: str, feed: Feed = Feed()) -> DataFrame:
    """Ingest each JSON Lines file in `input_dir` that is not yet in the ledger as one load; return the new entries.

    Records already carry metadata from extraction. Lines that are not JSON objects are quarantined. After an
    interruption, the same files are reloaded under new ids, and uncommitted rows stay invisible until purged.
    """
    ledger = store.table(feed.layer, feed.ledger)
    metadata_types = {f"_{feed.key}": "long", steps.INGESTED_AT: "timestamp_ntz"}
    load_id = F.concat(F.lit(f"file-{uuid4().hex[:8]}-"), F.md5("file_name"))
    with scratch_space(store.spark) as persist:
        new_files = persist(record_files.list_new_files(ledger, "file_name", input_dir))
        lines = with_parsed_json(
            record_files.read_lines(new_files, input_dir), "line"
        ).withColumns(
            {
                **{
                    name: F.expr(json.scalar("parsed", [name], data_type))
                    for name, data_type in metadata_types.items()
                },
                "reason": F.expr(parse_error_sql("parsed")),
                "load_id": load_id,
                "line_no": F.monotonically_increasing_id(),
            }
        )
        lineage_df = with_ingest_date(steps.add_lineage(lines, ["line_no"]))
        records = persist(
            lineage_df.selectExpr(
                "_row_id",
                "_load_id",
                *metadata_types,
                INGEST_DATE,
                "line AS record",
                "reason",
            )
        )
        load_stats = records.groupBy(F.col("_load_id").alias("load_id")).agg(
            F.count("reason").alias("n_bad"), *_date_range(INGEST_DATE)
        )
        loads = new_files.select(
            load_id.alias("load_id"), "file_name", F.lit("loaded").alias("outcome")
        )
        return _IngestionBatch(
            store, feed, persist(loads.join(load_stats, "load_id", "left"))
        ).finish(records)


def rows_loaded(table: str) -> Column:
    """Return a load report expression for the number of rows each load wrote to `table`."""
    return F.coalesce(F.try_element_at("row_counts", F.lit(table)), F.lit(0))


def with_new_load_ids(responses: DataFrame) -> DataFrame:
    """Assign new load ids so that loads can be reingested or retried after a failure."""
    return responses.withColumn(
        "load_id", F.concat("load_id", F.lit(f"-{uuid4().hex[:8]}"))
    )


def read_committed_rows(
    store: Store, feed: Feed = Feed(), table: str | None = None
) -> DataFrame:
    """Read the rows of committed loads from the feed's raw table or its child `table`."""
    committed_ids = (
        store.read(feed.layer, feed.ledger)
        .where("finished_at IS NOT NULL")
        .selectExpr("load_id AS _load_id")
    )
    return store.read(feed.layer, table or feed.table).join(
        committed_ids, "_load_id", "left_semi"
    )


def _ingest_micro_batch(
    store: Store, feed: Feed, responses: DataFrame, batch_id: int
) -> None:
    ledger = store.table(feed.layer, feed.ledger)
    load_id = F.lit(f"stream-{batch_id:012}")
    if (
        ledger.exists()
        and not ledger.read().where(F.col("load_id") == load_id).isEmpty()
    ):
        return
    with scratch_space(store.spark) as persist:
        parsed_df = persist(
            _parse_feed_responses(responses.withColumn("load_id", load_id), feed)
        )
        records = steps.explode_records(parsed_df).withColumn(
            "reason", F.nullif("verdict", F.lit("ok"))
        )
        batch = _IngestionBatch(
            store, feed, persist(_summarize_loads(parsed_df, feed, may_fail=False))
        )
        batch.finish(_add_metadata(records, feed, "file_no", "row_no"))


def _parse_feed_responses(
    responses: DataFrame, feed: Feed, *, split_mixed: bool = False
) -> DataFrame:
    parsed_df = steps.parse_responses(
        responses, feed.records_key, split_mixed=split_mixed
    )
    return parsed_df.withColumn("response_no", F.monotonically_increasing_id())


def _date_range(date: str) -> tuple[Column, Column]:
    return F.min(date).alias("first_date"), F.max(date).alias("last_date")


def _summarize_loads(parsed_df: DataFrame, feed: Feed, *, may_fail: bool) -> DataFrame:
    """Aggregate responses into one row per load, including its `outcome`."""
    validation_results = (
        parsed_df.withColumn(
            "verdict",
            F.when(F.col(feed.key).isNull(), "null_key").otherwise(F.col("verdict")),
        )
        .groupBy(
            "load_id",
            "request_id",
            feed.key,
            "verdict",
            F.col("fetched_at").cast("date").alias("date"),
        )
        .agg(F.expr("count(*) - 1 AS n_copies"))
    )
    bad_request_id = F.when(F.col("verdict") != "ok", F.col("request_id"))
    loads = validation_results.groupBy("load_id").agg(
        F.count("*").alias("n_responses"),
        F.sum("n_copies").alias("n_copies"),
        F.count_distinct(feed.key).alias("n_sites"),
        F.count(bad_request_id).alias("n_bad"),
        F.min(bad_request_id).alias("first_bad_request"),
        F.min_by("verdict", bad_request_id).alias("cause"),
        *_date_range("date"),
    )
    return loads.withColumn(
        "outcome",
        F.expr("IF(n_bad = 0, 'loaded', 'failed')" if may_fail else "'loaded'"),
    )


def _get_excluded_responses(parsed_df: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the `response_no` of every response in a failed load and of every duplicate after the first occurrence."""
    keys = parsed_df.select("response_no", "load_id", "request_id")
    duplicate_keys = (
        keys.groupBy("load_id", "request_id")
        .agg(F.min("response_no").alias("first_no"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates_df = skew_safe_join(
        keys, duplicate_keys, ["load_id", "request_id"]
    ).where("response_no > first_no")
    failed_df = keys.join(loads.where("outcome = 'failed'"), "load_id", "left_semi")
    return union_all(df.select("response_no") for df in (duplicates_df, failed_df))


def _add_metadata(records: DataFrame, feed: Feed, *copy: str) -> DataFrame:
    """Select `record` with ingestion metadata and `reason`, if present. The `copy` columns distinguish duplicates."""
    tagged_df = steps.add_ingested_at(steps.tag_source(records, feed.key))
    lineage_df = with_ingest_date(
        steps.add_lineage(tagged_df, ["request_id", "list_pos", *copy])
    )
    metadata_cols = (
        "_row_id",
        "_load_id",
        "request_id AS _request_id",
        f"_{feed.key}",
        steps.INGESTED_AT,
        INGEST_DATE,
    )
    return lineage_df.selectExpr(
        *metadata_cols,
        "record",
        *(["list_pos", "reason"] if "reason" in records.columns else []),
    )


class _IngestionBatch:
    """Writes and commits the validated `loads` of a single ingestion run."""

    def __init__(self, store: Store, feed: Feed, loads: DataFrame) -> None:
        self.store = store
        self.feed = feed
        self.loads = loads
        self.ingestion_id = uuid4().hex
        range_exprs = (
            "(min(first_date), max(last_date))",
            "(min(load_id), max(load_id))",
        )
        batch_stats = loads.selectExpr(
            "count(*)", "count_if(outcome = 'failed')", *range_exprs
        )
        self.n_loads, self.n_failed, self._dates, self._load_ids = batch_stats.first()
        self._accepted = loads.where("outcome = 'loaded'")

    def finish(self, records: DataFrame) -> DataFrame:
        """Write the records, quarantining those with a `reason`, then append and return the ledger entries."""
        ledger = self.store.table(self.feed.layer, self.feed.ledger)
        # The first ingestion creates the tables and ledger columns even if there are no loads.
        if (
            self.n_loads
            or not ledger.exists()
            or not set(self.loads.columns) <= set(ledger.read().columns)
        ):
            ledger.append(self._report(self._append(records)))
        if self.n_failed:
            log.warning(
                "%d of %d loads failed; see %s",
                self.n_failed,
                self.n_loads,
                ledger.name,
            )
        return ledger.read().where(F.col("ingestion_id") == self.ingestion_id)

    def _append(self, records: DataFrame) -> list[str]:
        """Append records that have not been written yet and return the target table names."""
        feed, tables = self.feed, []
        if "reason" in records.columns:
            rejected_df = records.where("reason IS NOT NULL").withColumnRenamed(
                "record", "content"
            )
            self._append_missing(feed.quarantine, rejected_df)
            tables.append(feed.quarantine)
            records = records.where("reason IS NULL").drop("list_pos", "reason")
        layout = infer_layout(records, feed.rules)
        options = {
            "layer": feed.layer,
            "declared": feed.column_types,
            "append": self._append_missing,
        }
        return tables + append_records(
            self.store, records, feed.table, layout, **options
        )

    def _report(self, tables: Sequence[str]) -> DataFrame:
        """Build the ledger entries, with row counts read back from the target tables."""
        stored_df = union_all(
            self._stored(name).selectExpr("_load_id AS load_id", f"'{name}' AS name")
            for name in tables
        )
        map_entries_sql = ", ".join(
            f"'{name}', count_if(name = '{name}')" for name in tables
        )
        row_counts = stored_df.groupBy("load_id").agg(
            F.expr(f"map({map_entries_sql}) AS row_counts")
        )
        now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
            "timestamp_ntz"
        )
        return self.loads.join(row_counts, "load_id", "left").withColumns(
            {
                "dataset": F.lit(self.feed.layer),
                "ingestion_id": F.lit(self.ingestion_id),
                "finished_at": F.when(F.col("outcome") == "loaded", now),
            }
        )

    def _stored(self, table: str) -> DataFrame:
        """Read `table`, pruned to the partitions and files that may contain rows from this batch's loads."""
        date = F.col(INGEST_DATE)
        in_load_range = F.col("_load_id").between(*self._load_ids)
        return self.store.read(self.feed.layer, table).where(
            in_load_range & (date.between(*self._dates) | date.isNull())
        )

    def _append_missing(self, table_name: str, df: DataFrame) -> None:
        table = self.store.table(self.feed.layer, table_name)
        if table.exists():
            stored_df = self._stored(table_name)
            load_ids = self._accepted.selectExpr("load_id AS _load_id")
            resumed_load_ids = (
                stored_df.select("_load_id").distinct().join(load_ids, "_load_id")
            )
            if not resumed_load_ids.isEmpty():
                df = df.join(stored_df.select("_row_id"), "_row_id", "left_anti")
        table.append(df, INGEST_DATE)
