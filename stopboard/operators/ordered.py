"""Order-dependent operators for skewed keys that may be too large for a single task.

A window partitioned by site sends all rows for a busy site to one task. These operators split each key's rows into
ordered chunks, process the chunks in parallel, and combine only one or two rows per chunk to reconcile the
boundaries. With time-based chunks, the number of boundary rows is limited by the time range, regardless of how many
rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopboard.functions.times import MINUTE, period_index, interval_seconds
from stopboard.operators.execution import union_all

CHUNK_SECONDS = 10 * MINUTE

# Internal columns: the row's chunk ID, and a copy that is null for the first and last row of each chunk.
_CHUNK_COLUMN = "_chunk"
_CHUNK_INTERIOR_COLUMN = "_inner_of_chunk"


@dataclass(frozen=True)
class SeriesSpec:
    """Partition keys, sort order and chunking for a series. `chunk` must be non-null and non-decreasing in `order`."""

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column

    @classmethod
    def in_time(
        cls,
        keys: Sequence[str],
        time_column: str,
        *tiebreakers: str,
        chunk_seconds: int = CHUNK_SECONDS,
    ) -> SeriesSpec:
        """Create a spec ordered by the non-null `time_column`, then by `tiebreakers`."""
        return cls(
            keys, (time_column, *tiebreakers), period_index(time_column, chunk_seconds)
        )

    @property
    def chunk_keys(self) -> list[str]:
        return [*self.keys, _CHUNK_COLUMN]

    def within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.chunk_keys).orderBy(*self.order)

    def along_edges(self, position_column: str) -> WindowSpec:
        """Return a window with one partition for each key's boundary rows and one for each chunk's interior rows."""
        return Window.partitionBy(*self.keys, _CHUNK_INTERIOR_COLUMN).orderBy(
            _CHUNK_COLUMN, position_column
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _mark_chunk_boundaries(df: DataFrame, is_boundary: str) -> DataFrame:
    return df.withColumn(
        _CHUNK_INTERIOR_COLUMN, F.expr(f"IF({is_boundary}, NULL, {_CHUNK_COLUMN})")
    )


def with_previous(df: DataFrame, series: SeriesSpec, *columns: str) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `columns`, or null for the first row of each key."""
    previous_row = F.lag(F.struct(*columns))
    chunk_window = series.within_chunk()
    lagged_df = df.withColumn(_CHUNK_COLUMN, series.chunk).withColumns(
        {
            "previous": previous_row.over(chunk_window),
            "_is_last": F.lead(F.lit(False), default=True).over(chunk_window),
        }
    )
    return (
        _mark_chunk_boundaries(lagged_df, "previous IS NULL OR _is_last")
        .withColumn(
            "previous",
            F.coalesce("previous", previous_row.over(series.along_edges("_is_last"))),
        )
        .drop(_CHUNK_COLUMN, _CHUNK_INTERIOR_COLUMN, "_is_last")
    )


def with_running_sum(
    df: DataFrame, series: SeriesSpec, value: Column, output_column: str
) -> DataFrame:
    """Add the running sum of `value` per key, including the current row and its ties. Keys must be non-null."""
    chunked_df = df.withColumn(_CHUNK_COLUMN, series.chunk)
    totals_df = chunked_df.groupBy(*series.chunk_keys).agg(F.sum(value).alias("_total"))
    preceding_total = F.sum("_total").over(
        _preceding_frame(Window.partitionBy(*series.keys).orderBy(_CHUNK_COLUMN))
    )
    offsets_df = totals_df.select(
        *series.chunk_keys, F.coalesce(preceding_total, F.lit(0)).alias("_carried")
    )
    running_sum = F.col("_carried") + F.sum(value).over(series.within_chunk())
    return (
        chunked_df.join(offsets_df, series.chunk_keys, "left")
        .withColumn(output_column, running_sum)
        .drop(_CHUNK_COLUMN, "_carried")
    )


def asof_join_forward(
    probes_df: DataFrame,
    events_df: DataFrame,
    series: SeriesSpec,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Join each probe row to the first later event with the same key, added as `next` (null if there is none).

    Both sides must have the series' key and order columns, without nulls. `next` is a struct of the event's non-key
    columns, and ties are broken by taking the smallest struct. If `inclusive` is true, events with the same order
    values as the probe also match.
    """
    value_columns = [
        name for name in events_df.columns if name not in (*series.keys, *series.order)
    ]
    chunked_probes_df = probes_df.withColumn(_CHUNK_COLUMN, series.chunk)
    chunked_events_df = events_df.select(
        *series.keys,
        *series.order,
        series.chunk.alias(_CHUNK_COLUMN),
        F.struct(*series.order, *value_columns).alias("_event"),
    )

    def match_next_event(
        left_df: DataFrame,
        right_df: DataFrame,
        descending_window: WindowSpec,
        output_column: str,
    ) -> DataFrame:
        next_event = F.last("_event", ignorenulls=True).over(
            _preceding_frame(descending_window)
        )
        return (
            union_all([left_df, right_df])
            .withColumn(output_column, next_event)
            .where("_event IS NULL")
            .drop("_event")
        )

    tiebreaker = (
        F.desc_nulls_last("_event") if inclusive else F.desc_nulls_first("_event")
    )
    chunk_window = Window.partitionBy(*series.chunk_keys).orderBy(
        *map(F.desc, series.order), tiebreaker
    )
    key_window = Window.partitionBy(*series.keys).orderBy(
        F.desc(_CHUNK_COLUMN), F.desc_nulls_first("_event")
    )
    first_events_df = chunked_events_df.groupBy(*series.chunk_keys).agg(
        F.min("_event").alias("_event")
    )
    cross_chunk_df = match_next_event(
        chunked_probes_df.select(*series.chunk_keys).distinct(),
        first_events_df,
        key_window,
        "_beyond",
    )
    return (
        match_next_event(chunked_probes_df, chunked_events_df, chunk_window, "_inside")
        .join(cross_chunk_df, series.chunk_keys, "left")
        .select(*probes_df.columns, F.coalesce("_inside", "_beyond").alias("next"))
    )


def collapse_runs(df: DataFrame, series: SeriesSpec, *columns: str) -> DataFrame:
    """Collapse each run of consecutive rows with equal `columns` into one row (gaps and islands).

    The result has the keys, the `columns`, a 1-based `run_no` and `n_rows`. `first`, `last` and `next` are structs of
    the order columns for the run's first row, its last row and the first row of the next run. Comparisons are
    null-safe, and the sort order must have no ties.
    """
    partial_runs_df = _mark_chunk_boundaries(
        _collapse_runs_per_chunk(df, series, F.struct(*columns)),
        "piece_no = 1 OR next IS NULL",
    )
    boundary_window = series.along_edges("piece_no")
    cumulative_window = boundary_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_df = partial_runs_df.withColumns(
        {
            "opens": (F.col("piece_no") > 1)
            | ~F.col("value").eqNullSafe(F.lag("value").over(boundary_window)),
            "closes": F.col("next").isNotNull()
            | ~F.col("value").eqNullSafe(F.lead("value").over(boundary_window)),
            "following": F.coalesce("next", F.lead("first").over(boundary_window)),
            "rows_so_far": F.sum("n_rows").over(cumulative_window),
            "pieces_before": F.sum(F.expr("IF(next IS NULL, piece_no, 0)")).over(
                _preceding_frame(boundary_window)
            ),
        }
    )
    # Emit each run from its last partial run. A chunk's run-number offset is computed on its first partial run.
    run_start = F.last(
        F.expr("IF(opens, (first, rows_so_far - n_rows AS rows_before), NULL)"),
        ignorenulls=True,
    )
    run_offset = F.coalesce("pieces_before", F.lit(0)) - F.count_if(
        ~F.col("opens")
    ).over(cumulative_window)
    return (
        flagged_df.withColumns(
            {
                "opening": run_start.over(cumulative_window),
                "offset": F.when(F.col("piece_no") == 1, run_offset),
            }
        )
        .withColumn(
            "offset", F.max("offset").over(Window.partitionBy(*series.chunk_keys))
        )
        .where("closes")
        .selectExpr(
            *series.keys,
            "value.*",
            "offset + piece_no AS run_no",
            "opening.first",
            "last",
            "following AS next",
            "rows_so_far - opening.rows_before AS n_rows",
        )
    )


def _collapse_runs_per_chunk(
    df: DataFrame, series: SeriesSpec, value: Column
) -> DataFrame:
    """Collapse runs within each chunk, numbering them by `piece_no`. `next` is null for a chunk's last run."""
    chunk_window = series.within_chunk()
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunked_df = df.withColumns(
        {_CHUNK_COLUMN: series.chunk, "value": value, "first": F.struct(*series.order)}
    )
    flagged_df = chunked_df.withColumns(
        {
            "starts": ~F.col("value").eqNullSafe(F.lag("value").over(chunk_window)),
            "row_no": F.row_number().over(chunk_window),
            "before": F.lag("first").over(chunk_window),
            "chunk_rows": F.count("*").over(full_chunk_window),
            "chunk_end": F.last("first").over(full_chunk_window),
        }
    )
    return flagged_df.where("starts").select(
        *series.chunk_keys,
        "value",
        "first",
        F.row_number().over(chunk_window).alias("piece_no"),
        F.coalesce(F.lead("before").over(chunk_window), "chunk_end").alias("last"),
        F.lead("first").over(chunk_window).alias("next"),
        (
            F.coalesce(F.lead("row_no").over(chunk_window), F.col("chunk_rows") + 1)
            - F.col("row_no")
        ).alias("n_rows"),
    )


def sessionize(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    gap_seconds: int,
) -> DataFrame:
    """Add `session_start` to time intervals. A gap longer than `gap_seconds` starts a new session.

    Pre-aggregate events into intervals by key and `period_index(time, gap_seconds)`. Events in the same period always
    belong to the same session, and this limits each key to one interval per period.
    """
    time_window = Window.partitionBy(*keys).orderBy(start_column, end_column)
    is_same_session = F.col(start_column) <= F.max(end_column).over(
        _preceding_frame(time_window)
    ) + interval_seconds(gap_seconds)
    flagged_df = intervals_df.withColumn(
        "session_start", F.when(is_same_session, None).otherwise(F.col(start_column))
    )
    return flagged_df.withColumn(
        "session_start", F.max("session_start").over(time_window)
    )
