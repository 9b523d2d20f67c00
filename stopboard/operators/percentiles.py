"""Exact percentiles of integer columns for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, tuple[str, int]],
    weight: str = "1",
) -> DataFrame:
    """Compute the row count `n` and nearest-rank percentiles for each key.

    Each `name: (column, p)` entry in `percentiles` yields the value at rank `ceil(p * n / 100)`. The columns must be
    non-null integers. For pre-aggregated input, set `weight` to the column holding the counts.

    Rows are counted per distinct value before the shuffle, so a group's size is bounded by its value cardinality.
    Spark's built-in exact percentiles hold that entire histogram in a single aggregation buffer.
    """
    measures = list(dict.fromkeys(column for column, _ in percentiles.values()))
    unpivot_expr = f"posexplode(array({', '.join(measures)})) AS (_measure, _value)"
    histogram_df = (
        df.selectExpr(*keys, f"{weight} AS _weight", unpivot_expr)
        .groupBy(*keys, "_measure", "_value")
        .agg(F.sum("_weight").alias("_weight"))
        .repartition(*keys)
    )
    measure_window = Window.partitionBy(*keys, "_measure")
    ranked_df = histogram_df.withColumns(
        {
            "_rank": F.sum("_weight").over(measure_window.orderBy("_value")),
            "_total": F.sum("_weight").over(measure_window),
        }
    )

    def build_percentile_expr(column: str, p: int) -> Column:
        rank_condition = (
            f"_measure = {measures.index(column)} AND _rank * 100 >= _total * {p}"
        )
        return F.expr(f"min(_value) FILTER (WHERE {rank_condition})")

    percentile_exprs = (
        build_percentile_expr(column, p).alias(name)
        for name, (column, p) in percentiles.items()
    )
    return ranked_df.groupBy(*keys).agg(F.max("_total").alias("n"), *percentile_exprs)
