"""Merge-on-read upserts whose cost scales with the change set, and helpers for date-partitioned tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopboard.storage.store import LAYERS, Store

_CHANGE_LOG_SUFFIX = "_merge_log"


def partition_values(df: DataFrame, partition_by: str) -> list[Any]:
    """Collect the distinct values of a partition column. They are dates, so cardinality is low."""
    return [value for (value,) in df.select(partition_by).distinct().collect()]


def in_partitions(partition_by: str, values: Collection[Any]) -> Column:
    """Build a partition-pruning predicate for `values`, which may include null."""
    predicate = F.col(partition_by).isin(
        [value for value in values if value is not None]
    )
    return predicate | F.col(partition_by).isNull() if None in values else predicate


def in_range_of(df: DataFrame, column: str) -> Column:
    """Build a min/max predicate from `column` in `df`. If IDs increase over time, Parquet can skip older files."""
    return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())


class MergeOnReadTable:
    """A merge-on-read table: changes are appended to a change log and resolved by the view `name`.

    `resolve_sql` reduces `{log}` to its current rows, keeping the same columns. The log is partitioned by the
    date column `partition_by`, and its files are sorted by `sort_by`. Use `compact_merge_logs` to compact it.
    """

    def __init__(
        self,
        store: Store,
        layer: str,
        name: str,
        resolve_sql: str,
        partition_by: str,
        sort_by: str,
    ) -> None:
        self.log = store.table(layer, name + _CHANGE_LOG_SUFFIX)
        self._store = store
        self._layer = layer
        self._name = name
        self._resolve = resolve_sql.replace(
            "{log}", f"{{{layer}}}.{name}{_CHANGE_LOG_SUFFIX}"
        )
        self._partition_by = partition_by
        self._sort_by = sort_by

    def read(self) -> DataFrame:
        return self._store.read(self._layer, self._name)

    def upsert(
        self, changes_df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Append `changes_df` and record `progress` atomically, without reading or rewriting existing rows."""
        if not self._store.table(self._layer, self._name).exists():
            # Create the view before writing any rows, so an interruption cannot leave data without a view.
            self.log.append(changes_df.limit(0), self._partition_by)
            self._store.save_view(self._layer, self._name, self._resolve)
        sorted_df = changes_df.hint(
            "rebalance", self._partition_by
        ).sortWithinPartitions(self._partition_by, self._sort_by)
        self.log.append_with_progress(sorted_df, self._partition_by, progress or {})


def compact_merge_logs(store: Store) -> None:
    """Compact each `MergeOnReadTable` log to its resolved rows. Transparent to readers; no writer may be running."""
    for layer in LAYERS:
        for name in store.table_names(layer):
            view = store.table(layer, name)
            change_log = store.table(layer, name + _CHANGE_LOG_SUFFIX)
            if view.definition() and (partition_by := change_log.partition_column()):
                change_log.replace(
                    view.read().hint("rebalance", partition_by), partition_by
                )
