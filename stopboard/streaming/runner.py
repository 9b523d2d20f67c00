"""Helpers for running streaming queries so that each micro-batch is applied exactly once.

A query resumes from its checkpoint. It terminates once the available input is consumed, unless `every` sets a
trigger interval such as "1 minute". Checkpoints are saved inside the store, because batch IDs are only meaningful
together with the store's tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stopboard.storage.store import Store
from stopboard.storage.table import Table


def _build_writer(
    store: Store, name: str, stream: DataFrame, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{store.root}/checkpoints/{name}"
    ).trigger(**trigger)


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handle` with each micro-batch and its batch ID."""
    return _build_writer(store, name, stream, every).foreachBatch(handle).start()


def start_appending(
    store: Store,
    layer: str,
    name: str,
    stream: DataFrame,
    partition_by: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream to a dedicated table. A session that has read it needs `REFRESH TABLE` to see later batches."""
    output_path = f"{store.root}/streamed/{name}"
    query = _build_writer(store, name, stream, every).start(
        output_path, "parquet", partitionBy=partition_by
    )
    store.link(layer, name, output_path, stream.schema.toNullable().toDDL())
    return query


def await_termination(
    query_or_queries: StreamingQuery | Iterable[StreamingQuery],
) -> None:
    """Wait for one or more queries to terminate. If one fails, the others are stopped."""
    queries = (
        [query_or_queries]
        if isinstance(query_or_queries, StreamingQuery)
        else list(query_or_queries)
    )
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def get_last_step(table: Table) -> int:
    """Return the last step committed to `table`, or -1 if there is none."""
    return table.progress().get("step", -1)


def is_applied(table: Table, step: int) -> bool:
    """Return whether `step` is already committed to `table`. Spark can replay the last batch after a restart."""
    if get_last_step(table) < step:
        return False
    # The query may have stopped between committing the step and updating the catalog.
    table.restore()
    return True


def append_once(table: Table, rows: DataFrame, day: str, step: int) -> None:
    """Atomically append `rows`, partitioned by the `day` column. Steps must increase; a repeated step is skipped."""
    if not is_applied(table, step):
        table.append_with_progress(rows, day, {"step": step})
