"""Ingestion and layer build jobs. Each reads a directory of landed tables and writes to a fresh store."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopboard.operators.columns import cast_columns
from stopboard.operators.execution import (
    run_concurrently,
    estimate_partition_count,
    union_all,
)
from stopboard.operators.normalize import NormalizationRules
from stopboard.operators.parsing import filter_json_objects
from stopboard.plans import ingest as ingestion
from stopboard.plans import layers, loading, project
from stopboard.sources import landed
from stopboard.sources.departure_feed import departure_fault
from stopboard.sources.service import replay_source
from stopboard.storage.scratch import SMALL_ROW_GROUPS
from stopboard.storage.store import INGEST_DATE, MART, STAGING, Store, with_ingest_date
from stopboard.streaming import runner
from stopboard.streaming.landing import Landing

_RAW_TABLE = project.FEED.table
_INFERRED_FEED = replace(project.FEED, column_types={})


def _register_landed_table(
    store: Store, sf_dir: str, landed_name: str, table_name: str
) -> None:
    store.link(
        STAGING,
        table_name,
        landed.path(sf_dir, landed_name),
        landed.TABLE_SCHEMAS[landed_name],
    )


def _ingest_key_lists(store: Store, sf_dir: str) -> DataFrame:
    source = replay_source(landed.responses(store.spark, sf_dir))
    return ingestion.ingest(
        store, landed.read_requests(store.spark, sf_dir), source, _INFERRED_FEED
    )


def ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every key list by replaying recorded responses, and report each load's outcome and any failure cause."""
    report_df = _ingest_key_lists(Store.fresh(spark), sf_dir)
    return report_df.select(
        "load_id",
        "outcome",
        "cause",
        "first_bad_request",
        ingestion.rows_loaded(_RAW_TABLE).alias("n_rows"),
    )


def ingest_departures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay every key list with schema inference, and return the raw departures with their notice counts."""
    store = Store.fresh(spark)
    _ingest_key_lists(store, sf_dir)
    raw_df = store.read(STAGING, _RAW_TABLE)
    notices_table = store.table(STAGING, project.notices_table_name())
    output_types = {
        "departure_id": "long",
        "scheduled": "timestamp_ntz",
        "expected": "timestamp_ntz",
        "state": "string",
        "line__id": "long",
        "line__transport_mode": "string",
    }
    departures_df = raw_df.select(
        "_row_id",
        "_load_id",
        "_site_id",
        "_ingested_at",
        *cast_columns(raw_df, output_types),
    )
    if not notices_table.exists():
        return departures_df.withColumn("n_notices", F.lit(0).cast("long"))
    counts_df = (
        notices_table.read()
        .groupBy(F.col("_parent_id").alias("_row_id"))
        .agg(F.count("*").alias("n_notices"))
    )
    return departures_df.join(counts_df, "_row_id", "left").fillna({"n_notices": 0})


def append_to_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the responses twice on top of the existing history, and count each run's rows per site and date."""
    store = Store.fresh(spark)
    store.save(
        STAGING,
        _RAW_TABLE,
        with_ingest_date(landed.read_raw(spark, sf_dir)),
        INGEST_DATE,
    )
    responses_df = landed.responses(spark, sf_dir)
    reports = [
        ingestion.ingest_responses(
            store, ingestion.with_new_load_ids(responses_df), _INFERRED_FEED
        )
        for _ in range(2)
    ]
    loads_df = union_all(
        df.selectExpr("load_id AS _load_id", f"{run_number} AS ingestion")
        for run_number, df in enumerate(reports, 1)
    )
    history_df = store.read(STAGING, _RAW_TABLE)
    return (
        history_df.join(loads_df, "_load_id", "left")
        # Row IDs are unique, so partial aggregation before the shuffle would only waste task memory.
        .repartition(estimate_partition_count(history_df), "_site_id", INGEST_DATE)
        .groupBy(
            F.col("_site_id").alias("site_id"), F.col(INGEST_DATE).alias("ingest_date")
        )
        .agg(
            F.expr("count_if(ingestion IS NULL) AS n_old"),
            F.expr("count_if(ingestion = 1) AS n_first"),
            F.expr("count_if(ingestion = 2) AS n_second"),
            F.count_distinct("_row_id").alias("n_row_ids"),
            F.count("platform__as_string").alias("n_text_platform"),
        )
    )


def load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the responses and return each load's outcome and counts from the ledger."""
    return ingestion.ingest_responses(
        Store.fresh(spark), landed.responses(spark, sf_dir), _INFERRED_FEED
    ).select(
        "load_id",
        "outcome",
        "n_responses",
        "n_sites",
        "n_bad",
        "first_bad_request",
        ingestion.rows_loaded(_RAW_TABLE).alias("n_departure_rows"),
        ingestion.rows_loaded(project.notices_table_name()).alias("n_notice_rows"),
    )


def ingest_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest valid departures, quarantine the rest, and count the rows in both tables by site and outcome."""
    store = Store.fresh(spark)
    feed = replace(_INFERRED_FEED, record_fault=departure_fault)
    ingestion.ingest_responses(store, landed.responses(spark, sf_dir), feed)
    outcomes_df = union_all(
        store.read(STAGING, table).selectExpr(
            "_site_id AS site_id", f"{outcome_expr} AS outcome", "_request_id"
        )
        for table, outcome_expr in (
            (feed.table, "'loaded'"),
            (feed.quarantine, "reason"),
        )
    )
    return outcomes_df.groupBy("site_id", "outcome").agg(
        F.count("*").alias("n_items"),
        F.count_distinct("_request_id").alias("n_responses"),
    )


def normalize_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize the extracted records into relational tables and describe the resulting columns."""
    store = Store.fresh(spark)
    tables = loading.load_lines(
        store, landed.read_record_lines(spark, sf_dir), "records"
    )
    lineage_by_table = dict.fromkeys(tables, loading.LINEAGE_COLUMNS) | {
        "records": loading.ROOT_LINEAGE
    }
    return union_all(
        loading.describe_columns(store.read(STAGING, name), lineage_columns).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, lineage_columns in lineage_by_table.items()
    ).select("table_name", "column_name", "data_type", "n_values")


def evolve_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the extracted records to one table in daily batches, and list its columns with the date each was added."""
    store = Store.fresh(spark)
    records_df = filter_json_objects(
        landed.read_record_lines(spark, sf_dir)
    ).selectExpr("record", f"CAST(extracted_at AS DATE) AS {INGEST_DATE}")
    rules = NormalizationRules(
        child_tables=False, type_timestamps=False, only_scalars_collide=True
    )
    added_on = loading.backfill_by_date(store, records_df, "records", rules)
    added_dates = pa.table(
        {
            "stored_name": list(added_on),
            "added_on": pa.array(added_on.values(), pa.date32()),
        }
    )
    stats_df = loading.describe_columns(store.read(STAGING, "records"), [INGEST_DATE])
    return stats_df.join(spark.createDataFrame(added_dates), "stored_name").select(
        "column_name", "data_type", "added_on", "n_values", "n_nulls"
    )


def append_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import an existing raw history with its notices and ledger, and count the stored rows per table and date."""
    store = Store.fresh(spark)
    project.import_history(store, sf_dir)
    combined_df = union_all(
        table.read().selectExpr(
            f"'{name}' AS table_name", f"{INGEST_DATE} AS ingest_date"
        )
        for name, table in store.family(STAGING, _RAW_TABLE).items()
    )
    return combined_df.groupBy("table_name", "ingest_date").agg(
        F.count("*").alias("n_rows")
    )


def materialize_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the staging view over an empty ledger, then populate the ledger and aggregate the view by site."""
    store = Store.fresh(spark)
    committed_loads_df = landed.ledger(spark, sf_dir)
    _register_landed_table(store, sf_dir, "departures_raw", _RAW_TABLE)
    ledger = store.table(STAGING, project.FEED.ledger)
    ledger.append(committed_loads_df.where("false"))
    layers.materialize_view(store, project.staged_departures())
    ledger.append(committed_loads_df)
    by_site = store.read(STAGING, project.staged_departures().name).groupBy(
        F.col("_site_id").alias("site_id")
    )
    return by_site.agg(
        F.count("*").alias("n_rows"), F.max("delay_s").alias("max_delay_s")
    )


def materialize_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a SQL model of sighting counts per line, then overwrite it with a revision that also groups by state."""
    store = Store.fresh(spark)
    _register_landed_table(store, sf_dir, "departures_raw", _RAW_TABLE)
    for group_keys in ("line__id AS line_id", "line__id AS line_id, state"):
        query = f"SELECT {group_keys}, count(*) AS n_sightings FROM {{staging}}.{_RAW_TABLE} GROUP BY ALL"
        layers.materialize_table(store, layers.Model("line_states", MART, query))
    return store.read(MART, "line_states")


def build_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build staging, warehouse and mart over the raw history, and return punctuality per site and transport mode."""
    store = Store.fresh(spark)
    _register_landed_table(store, sf_dir, "departures_raw", _RAW_TABLE)
    _register_landed_table(store, sf_dir, "load_ledger", project.FEED.ledger)
    return layers.build_layers(store, project.core_models())["site_punctuality"]


def ingest_to_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the responses into an empty store, build the layers, and return the punctuality mart."""
    store = Store.fresh(spark)
    ingestion.ingest_responses(store, landed.responses(spark, sf_dir), project.FEED)
    return layers.build_layers(store, project.core_models())["site_punctuality"]


def reopen_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the history into a main and a trial store, reopen both from disk, and append the trial rows to main.

    The trial store holds the last 72 hours. Returns counts per store and site: the raw table and staging view include
    the promoted rows, while the mart is not rebuilt.
    """
    raw_df = with_ingest_date(landed.read_raw(spark, sf_dir))
    ledger_df = landed.ledger(spark, sf_dir)
    is_old = (
        F.col("_ingested_at")
        < raw_df.selectExpr("max(_ingested_at) - INTERVAL 72 HOURS").scalar()
    )
    view = project.staged_departures()
    mart = layers.Model(
        "site_rows",
        MART,
        f"SELECT _site_id, count(*) AS n FROM {{staging}}.{view.name} GROUP BY ALL",
    )

    def build_and_unregister(df: DataFrame) -> tuple[str, str]:
        store = Store.fresh(spark)
        store.table(STAGING, _RAW_TABLE).append(df, INGEST_DATE)
        store.table(STAGING, project.FEED.ledger).append(ledger_df)
        layers.build_layers(store, [view, mart])
        store.forget()
        return store.root, store.prefix

    locations = run_concurrently(
        spark,
        (
            partial(build_and_unregister, raw_df.where(cond))
            for cond in (is_old, ~is_old)
        ),
    )
    main_store, trial_store = (Store(spark, *location) for location in locations)
    main_store.table(STAGING, _RAW_TABLE).append(trial_store.read(STAGING, _RAW_TABLE))
    combined_df = union_all(
        store.read(layer, name).selectExpr(
            f"'{store_name}' AS store_name", "_site_id AS site_id", value_expr
        )
        for store_name, store in (("main", main_store), ("trial", trial_store))
        for layer, name, value_expr in (
            (STAGING, _RAW_TABLE, "true AS is_raw"),
            (STAGING, view.name, "_ingested_at AS staged_at"),
            (MART, mart.name, "n"),
        )
    )
    return combined_df.groupBy("store_name", "site_id").agg(
        F.count("is_raw").alias("n_raw"),
        F.count("staged_at").alias("n_staged"),
        F.max("staged_at").alias("last_staged"),
        F.expr("coalesce(sum(n), 0) AS n_mart"),
    )


def build_mart_from_all_sources(
    responses_df: DataFrame, records_dir: str, table: str
) -> DataFrame:
    """Load one raw `table` through batch, streaming and backfill ingestion, rerun the last two, and build the mart."""
    store = Store.fresh(responses_df.sparkSession)
    feed = project.feed_for_table(table)
    landing_zone = Landing(store.spark, f"{store.root}/landing", responses_df.schema)
    responses_df.write.options(**SMALL_ROW_GROUPS).parquet(landing_zone.folder)
    ingestion.ingest_responses(store, responses_df, feed)
    for _ in range(2):
        runner.await_termination(
            ingestion.ingest_stream(store, landing_zone.stream(), feed)
        )
        ingestion.ingest_files(store, records_dir, feed)
    return layers.build_layers(
        store, [project.staged_departures(feed), *project.RECONCILED_MODELS]
    )["site_coverage"]
