"""Append JSON records to a root table and its child tables, with schema evolution."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import nullcontext
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.functions import names
from stopboard.functions.quoting import identifier, literal
from stopboard.operators import normalize
from stopboard.operators.columns import column_types
from stopboard.operators.execution import (
    run_concurrently,
    ensure_parallelism,
    union_all,
)
from stopboard.operators.parsing import with_parse_error
from stopboard.operators.responses import add_lineage
from stopboard.storage.merge import partition_values
from stopboard.storage.scratch import scratch_space
from stopboard.storage.store import INGEST_DATE, STAGING, Store

# Lineage columns that `load_lines` adds to the root table and to child tables, respectively.
ROOT_LINEAGE = ("_row_id", "_load_id")
LINEAGE_COLUMNS = (*ROOT_LINEAGE, "_parent_id", "_list_idx")

# A scan buffers a batch of values for every column it reads, so wide tables are profiled in multiple scans.
_COLUMNS_PER_SCAN = 400


def rejected_table_name(table: str) -> str:
    """Return the name of the reject table, which holds records that cannot be stored in `table` without data loss."""
    return f"{table}_set_aside"


def append_records(
    store: Store,
    records: DataFrame,
    table: str,
    layout: normalize.BatchLayout,
    *,
    layer: str = STAGING,
    declared: Mapping[str, Mapping[str, str]] | None = None,
    append: Callable[[str, DataFrame], None] | None = None,
) -> list[str]:
    """Normalize `records` against the existing or `declared` types, append them, and return the written table names.

    `records` holds the JSON text in `record`; its other columns pass through unchanged. It is read more than once.
    `declared` maps table suffixes to column types, and `append` optionally replaces the default per-table writer.
    """

    def get_column_types(name: str) -> dict[str, str]:
        target = store.table(layer, name)
        existing_types = column_types(target.read().schema) if target.exists() else {}
        return {**(declared or {}).get(name.removeprefix(table), {}), **existing_types}

    def append_to_table(name: str, df: DataFrame) -> None:
        store.table(layer, name).append(df)

    inherited_columns = [
        name for name in ("_load_id", INGEST_DATE) if name in records.columns
    ]
    n_tables = 1 + len(set(layout.arrays.values())) + bool(layout.collisions)
    # Parsing twice is cheaper than caching, so only cache when writing more than two tables.
    if n_tables > 2:
        parse_context = normalize.cache_parsed_records(records, layout)
    else:
        parse_context = nullcontext(normalize.parse_records(records, layout))
    with parse_context as parsed_df:
        tables = normalize.normalize(
            parsed_df, layout, table, get_column_types, inherited_columns
        )
        if layout.collisions:
            tables[rejected_table_name(table)] = normalize.get_colliding_records(
                parsed_df
            )
        run_concurrently(
            store.spark,
            (
                partial(append or append_to_table, name, df)
                for name, df in tables.items()
            ),
        )
    return list(tables)


def load_lines(
    store: Store,
    lines_df: DataFrame,
    table: str,
    rules: normalize.NormalizationRules = normalize.NormalizationRules(),
) -> list[str]:
    """Load extracted lines (`record_id`, `load_id`, `payload`) into staging and return the root and child table names.

    Lines that are not JSON objects, and records with column name collisions, go to the reject table with a reason.
    """
    with scratch_space(store.spark) as materialize:
        checked_df = materialize(
            with_parse_error(
                add_lineage(lines_df, ["record_id"]).select(
                    "_row_id", "_load_id", "payload"
                )
            )
        )
        invalid_df = checked_df.where("reason IS NOT NULL")
        if not invalid_df.isEmpty():
            store.table(STAGING, rejected_table_name(table)).append(invalid_df)
        valid_df = checked_df.where("reason IS NULL").drop("reason")
        written_tables = append_records(
            store, valid_df, table, normalize.infer_layout(valid_df, rules)
        )
    return [name for name in written_tables if name != rejected_table_name(table)]


def backfill_by_date(
    store: Store, records: DataFrame, table: str, rules: normalize.NormalizationRules
) -> dict[str, date]:
    """Backfill staging with one append per ingestion date, in chronological order, simulating daily loads.

    Returns the date on which each column of the root table was added.
    """
    added_on: dict[str, date] = {}
    with scratch_space(store.spark) as materialize:
        partitioned_df = materialize(records, INGEST_DATE)
        days = sorted(partition_values(partitioned_df, INGEST_DATE)) or [None]
        batches = [partitioned_df.where(F.col(INGEST_DATE) == day) for day in days]
        layouts = run_concurrently(
            store.spark,
            (partial(normalize.infer_layout, batch, rules) for batch in batches),
        )
        for day, batch, layout in zip(days, batches, layouts, strict=True):
            append_records(store, ensure_parallelism(batch), table, layout)
            added_on = dict.fromkeys(store.read(STAGING, table).columns, day) | added_on
    return added_on


def describe_columns(df: DataFrame, metadata_columns: Collection[str]) -> DataFrame:
    """Return one row per payload column, with `column_name`, `stored_name`, `data_type`, `n_values` and `n_nulls`.

    The two names differ when a field was renamed to avoid colliding with one of the `metadata_columns`. A decimal
    column's count includes the values in its companion digits column.
    """
    types = {
        name: data_type
        for name, data_type in column_types(df.schema).items()
        if name not in metadata_columns
    }
    count_exprs = {name: f"count({identifier(name)})" for name in types}
    for name, data_type in types.items():
        if (
            data_type == "decimal"
            and types.get(digits_col := names.type_conflict_column(name, "digits"))
            == "string"
        ):
            count_exprs[name] += f" + {count_exprs.pop(digits_col)}"

    def build_stats_expr(name: str) -> str:
        metadata_col = next(
            (
                col
                for col in metadata_columns
                if name.startswith(names.shadowed_column(col))
            ),
            None,
        )
        display_name = (
            metadata_col + name.removeprefix(names.shadowed_column(metadata_col))
            if metadata_col
            else name
        )
        return f"({literal(display_name)}, {literal(name)}, '{types[name]}', {count_exprs[name]})"

    stats_type = "ARRAY<STRUCT<column_name: STRING, stored_name: STRING, data_type: STRING, n_values: BIGINT>>"
    scans = (
        df.selectExpr(
            f"CAST(array({', '.join(map(build_stats_expr, cols))}) AS {stats_type}) AS found",
            "count(*) AS n_rows",
        )
        for cols in list(batched(count_exprs, _COLUMNS_PER_SCAN)) or [()]
    )
    stats_df = union_all(scans).selectExpr("inline(found)", "n_rows")
    return stats_df.selectExpr("* EXCEPT (n_rows)", "n_rows - n_values AS n_nulls")
