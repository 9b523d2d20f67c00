"""Cluster sites by volume and punctuality so that each site can be compared with its peers."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.operators.execution import cached, run_concurrently
from stopboard.warehouse.departures import is_late

FEATURES = {
    "late_share": "late_share",
    "early_share": "early_share",
    "log_volume": "ln(n_timed)",
}

_SITES_PER_TASK = 50_000
_SEEDS = (1, 2, 3)


def build_site_profiles(departures: DataFrame, min_departures: int = 10) -> DataFrame:
    """Compute each site's count of departures with a known delay, and the shares that are late and early.

    Sites with fewer than `min_departures` such departures are excluded.
    """
    by_site = departures.where("delay_s IS NOT NULL").groupBy("site_id")
    return by_site.agg(
        F.count("*").alias("n_timed"),
        (F.count_if(is_late()) / F.count("*")).alias("late_share"),
        F.expr("count_if(delay_s < 0) / count(*) AS early_share"),
    ).where(F.col("n_timed") >= min_departures)


def fit_centroids(profiles: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Fit k-means on standardised features and return `centre`, `mean` and `deviation` per cluster and feature.

    Keeps the lowest-cost model of several seeded runs. Rows are sorted first so that the result is reproducible.
    """
    stats_exprs = (
        f"(avg({expr}) AS mean, IF(min({expr}) = max({expr}), 0, stddev_pop({expr})) AS deviation)"
        for expr in FEATURES.values()
    )
    n_sites, *feature_stats = profiles.selectExpr("count(*)", *stats_exprs).first()
    centroids = []
    if n_sites:
        scaled_exprs = (
            _standardise(expr, *stats)
            for expr, stats in zip(FEATURES.values(), feature_stats, strict=True)
        )
        points = (
            profiles.repartition(math.ceil(n_sites / _SITES_PER_TASK), "site_id")
            .sortWithinPartitions("site_id")
            .select(
                array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})")).alias(
                    "features"
                )
            )
        )
        with cached(points):
            estimators = (
                KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.005)
                for seed in _SEEDS
            )
            models = run_concurrently(
                profiles.sparkSession,
                (partial(kmeans.fit, points) for kmeans in estimators),
            )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    rows = [
        (cluster_no, feature, coordinate, *stats)
        for cluster_no, centroid in enumerate(centroids)
        for feature, coordinate, stats in zip(
            FEATURES, centroid, feature_stats, strict=True
        )
    ]
    schema = (
        "cluster_no INT, feature STRING, centre DOUBLE, mean DOUBLE, deviation DOUBLE"
    )
    return profiles.sparkSession.createDataFrame(rows, schema)


def _standardise(expr: str, mean: float, stddev: float) -> str:
    return f"({expr} - {mean}D) / {stddev}D" if stddev else "0D"


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the nearest centroid's `cluster_no`. Collects `centroids`, the small output of `fit_centroids`."""
    squared_diffs: dict[int, list[str]] = defaultdict(list)
    for row in sorted(centroids.collect()):
        scaled_expr = _standardise(FEATURES[row.feature], row.mean, row.deviation)
        squared_diffs[row.cluster_no].append(f"pow({scaled_expr} - {row.centre}D, 2)")
    candidates = ", ".join(
        f"({' + '.join(terms)} AS distance, {cluster_no} AS number)"
        for cluster_no, terms in squared_diffs.items()
    )
    nearest_expr = (
        f"array_min(array({candidates})).number" if candidates else "CAST(NULL AS INT)"
    )
    return profiles.withColumn("cluster_no", F.expr(nearest_expr))
