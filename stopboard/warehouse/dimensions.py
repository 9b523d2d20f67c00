"""The line and site dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopboard.functions.text import normalize_nfc, normalize_whitespace


def line_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each line's designation and transport mode.

    Each day uses its most frequent combination, so outlier rows do not create a new version.
    """
    daily_df = (
        raw.selectExpr(
            "line__id AS line_id",
            "CAST(_ingested_at AS DATE) AS valid_from",
            "line__designation AS designation",
            "line__transport_mode AS transport_mode",
        )
        .dropna()
        .groupBy("line_id", "valid_from", "designation", "transport_mode")
        .agg(F.count("*").alias("n_rows"))
        .groupBy("line_id", "valid_from")
        .agg(
            F.expr(
                "min_by((designation, transport_mode), (-n_rows, designation, transport_mode)) AS value"
            )
        )
    )
    # At this point there is one row per line and date.
    line_window = Window.partitionBy("line_id").orderBy("valid_from")
    changes_df = daily_df.withColumn("before", F.lag("value").over(line_window)).where(
        "NOT value <=> before"
    )
    return changes_df.select(
        "line_id",
        F.row_number().over(line_window).alias("version_no"),
        "value.*",
        "valid_from",
        F.lead("valid_from").over(line_window).alias("valid_to"),
    )


def site_dimension(catalogue: DataFrame, raw: DataFrame) -> DataFrame:
    """Return every catalogued or polled site with its normalized name, line count and observed transport modes."""
    site_stats_df = (
        raw.groupBy(
            F.col("_site_id").alias("site_id"), "line__id", "line__transport_mode"
        )
        .agg(F.min("_ingested_at").alias("first_seen"))
        .groupBy("site_id")
        .agg(
            F.count_distinct("line__id").alias("n_lines"),
            F.expr(
                "array_join(sort_array(collect_set(nullif(upper(trim(line__transport_mode)), ''))), ',') AS modes"
            ),
            F.min("first_seen").alias("first_seen"),
        )
    )
    normalized_name = F.nullif(
        normalize_whitespace(normalize_nfc(F.col("site_name"))), F.lit("")
    )
    sites_df = catalogue.select(
        "site_id", normalized_name.alias("site_name"), "area_name"
    )
    return sites_df.join(site_stats_df, "site_id", "full").fillna(
        {"n_lines": 0, "modes": ""}
    )
