"""Counts, estimates and samples over the full raw history, computed in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.warehouse.departures import delay_seconds

# 2**14 HyperLogLog registers take at most 16 KB, for a standard error of 0.8%.
_SKETCH_BITS = 14


def site_lines(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct departure count and latest ingestion time per site and line."""
    return raw.groupBy(
        F.expr("_site_id AS site_id"), F.expr("line__id AS line_id")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("departure_id").alias("n_departures"),
        F.max("_ingested_at").alias("last_seen"),
    )


def daily_sketches(raw: DataFrame) -> DataFrame:
    """Compute row counts and mergeable HyperLogLog sketches of journeys and sites per mode and ingestion date."""
    ingest_date = F.col("_ingested_at").cast("date").alias("ingest_date")
    return raw.groupBy(
        F.col("line__transport_mode").alias("transport_mode"), ingest_date
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("journey__id", _SKETCH_BITS).alias("journeys"),
        F.hll_sketch_agg("_site_id", _SKETCH_BITS).alias("sites"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct journeys and sites per mode and date from `daily_sketches`. A null date marks a mode total."""
    group_keys = ["transport_mode", "ingest_date"]
    return sketches.groupingSets([group_keys, ["transport_mode"]], *group_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("journeys")).alias("n_journeys"),
        F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("n_sites"),
    )


def estimate_delay_quantiles(raw: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of the delays reported at each site, with a relative rank error of at most `rank_error`."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "delay_s", [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        raw.select(F.col("_site_id").alias("site_id"), delay_seconds().alias("delay_s"))
        .where("delay_s IS NOT NULL")
        .groupBy("site_id")
        .agg(F.count("*").alias("n_rows"), estimates.alias("estimates"))
        .selectExpr(
            "site_id",
            "n_rows",
            *(f"estimates[{index}] AS p{p}_s" for index, p in enumerate(percentiles)),
        )
    )


def find_frequent_notices(notices: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return every message whose share of all notices is at least `min_support`, and none below half of that.

    A frequent-items sketch with `40 / min_support` counters has an error below `min_support / 10`, so a threshold
    of `0.75 * min_support` separates the two groups.
    """
    top_k_sql = (
        f"approx_top_k(message, {int(2 / min_support)}, {int(40 / min_support)})"
    )
    return (
        notices.where("message IS NOT NULL")
        .selectExpr(f"{top_k_sql} AS top", "count(*) AS n_total")
        .selectExpr("inline(top) AS (message, n_estimate)", "n_total")
        .where(F.col("n_estimate") >= F.col("n_total") * (0.75 * min_support))
    )


def sample_journeys(raw: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all raw rows for a `fraction` of journeys, sampled deterministically by a hash of journey ID and seed."""
    normalized_hash = F.xxhash64(F.lit(seed), "journey__id") / 2.0**64 + 0.5
    return raw.where(F.col("journey__id").isNotNull() & (normalized_hash < fraction))
