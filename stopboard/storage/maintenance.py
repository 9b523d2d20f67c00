"""Maintenance jobs for raw tables: compaction and cleanup of interrupted loads.

Both jobs write new files before repointing the table, so they can safely be interrupted and rerun at any
point. Do not run them concurrently with ingestion.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.functions.names import SEPARATOR
from stopboard.functions.quoting import identifier
from stopboard.operators.execution import union_all
from stopboard.storage.merge import in_partitions, partition_values
from stopboard.storage.scratch import materialize
from stopboard.storage.store import INGEST_DATE, with_ingest_date
from stopboard.storage.table import Table

ROWS_PER_FILE = 5_000_000


def files_per_date(rows: DataFrame, day: str = INGEST_DATE) -> DataFrame:
    """Return `n_rows` and `n_files` of a stored table for each value of the date column `day`."""
    per_file_df = rows.groupBy(day, F.input_file_name()).agg(
        F.count("*").alias("n_rows")
    )
    return per_file_df.groupBy(day).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files")
    )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact date partitions that have too many files. An unpartitioned raw table is partitioned by ingest date."""
    is_partitioned = table.partition_column() is not None
    date_col = table.partition_column() or INGEST_DATE
    source_df = table.read() if is_partitioned else with_ingest_date(table.read())
    file_counts, row_counts = {}, {}
    for value, n_rows, n_files in files_per_date(source_df, date_col).collect():
        target_files = math.ceil(n_rows / rows_per_file)
        if n_files > target_files or not is_partitioned:
            file_counts[value], row_counts[value] = target_files, n_rows

    def validate_row_counts(written_df: DataFrame) -> None:
        if dict(written_df.groupBy(date_col).count().collect()) != row_counts:
            raise RuntimeError(
                f"{table.name} changed while it was being compacted, and keeps its old files"
            )

    compacted_df = _repartition_by_date(
        source_df.where(in_partitions(date_col, file_counts)), date_col, file_counts
    )
    if not is_partitioned:
        table.replace(compacted_df, date_col, check=validate_row_counts)
    elif file_counts:
        table.replace_partitions(compacted_df, date_col, check=validate_row_counts)


def _repartition_by_date(
    rows: DataFrame, day: str, file_counts: Mapping[date | None, int]
) -> DataFrame:
    """Repartition to one task per output file of each date, so a large date is never written by a single task."""
    offsets = accumulate(file_counts.values(), initial=0)
    entries = ", ".join(
        f"'{value or ''}', array({offset}, {n})"
        for (value, n), offset in zip(file_counts.items(), offsets)
    )
    range_sql = f"CAST(map({entries}) AS MAP<STRING, ARRAY<INT>>)[coalesce(CAST({day} AS STRING), '')]"
    hash_key, sort_col = (
        ("_row_id", "_load_id") if "_row_id" in rows.columns else ("*", rows.columns[0])
    )
    partition_id = F.expr(f"{range_sql}[0] + pmod(hash({hash_key}), {range_sql}[1])")
    repartitioned_df = (
        rows.withColumn("_task", partition_id)
        .repartitionById(sum(file_counts.values()) or 1, "_task")
        .drop("_task")
    )
    return repartitioned_df.sortWithinPartitions(day, sort_col)


def purge_uncommitted(tables: Mapping[str, Table], ledger_df: DataFrame) -> DataFrame:
    """Delete uncommitted rows and orphaned child rows; return deleted and retained counts per table and load.

    `tables` maps names to a root table and its child tables. Rows to delete are identified from key columns only.
    There are usually few, so retained rows are rewritten without a shuffle, and only in affected partitions.
    """
    committed_df = ledger_df.where("finished_at IS NOT NULL").selectExpr(
        "load_id AS _load_id"
    )
    reports = []
    # A child table's name is prefixed with its parent's, so sorting puts parents first.
    for name, table in sorted(tables.items()):
        ancestor_dfs = [
            other.read()
            for other_name, other in tables.items()
            if name.startswith(other_name + SEPARATOR)
        ]
        join_keys = ["_load_id", "_parent_id"] if ancestor_dfs else ["_load_id"]
        counts_df = materialize(
            table.read()
            .groupBy(*join_keys, *filter(None, [table.partition_column()]))
            .count()
        )
        deletes_df = counts_df.join(committed_df, "_load_id", "left_anti")
        if ancestor_dfs:
            parent_ids_df = union_all(
                df.selectExpr("_row_id AS _parent_id") for df in ancestor_dfs
            )
            orphans_df = counts_df.join(committed_df, "_load_id", "left_semi").join(
                parent_ids_df, "_parent_id", "left_anti"
            )
            deletes_df = deletes_df.unionByName(orphans_df)
        deletes_df = materialize(deletes_df)
        _delete_rows(table, deletes_df, join_keys)
        reports.append(
            deletes_df.selectExpr(
                f"'{name}' AS table_name", "_load_id", "count AS deleted", "0L AS kept"
            )
        )
        reports.append(
            table.read().selectExpr(
                f"'{name}' AS table_name", "_load_id", "0L AS deleted", "1L AS kept"
            )
        )
    by_load = union_all(reports).groupBy(
        "table_name", F.col("_load_id").alias("load_id")
    )
    return by_load.agg(
        F.sum("deleted").alias("n_deleted"), F.sum("kept").alias("n_kept")
    )


def _delete_rows(table: Table, deletes_df: DataFrame, join_keys: list[str]) -> None:
    retained_df = (
        table.read()
        .join(deletes_df.select(*join_keys), join_keys, "left_anti")
        .select(*map(identifier, table.read().columns))
    )
    if partition_by := table.partition_column():
        if affected_partitions := partition_values(deletes_df, partition_by):
            table.replace_partitions(
                retained_df.where(in_partitions(partition_by, affected_partitions)),
                partition_by,
                affected_partitions,
            )
    elif not deletes_df.isEmpty():
        table.replace(retained_df)
