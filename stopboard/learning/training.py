"""Train each model and save it to a store, writing its predictions and quality metrics to the mart."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from stopboard.learning import outlook, peers
from stopboard.storage.scratch import scratch_space
from stopboard.storage.store import MART, WAREHOUSE, Store

log = logging.getLogger(__name__)


def _new_model_path(store: Store, name: str) -> str:
    """Return a timestamped path for this training run so that earlier models are not overwritten."""
    return f"{store.root}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"


def _report(store: Store, name: str, metrics: DataFrame) -> None:
    log.info(
        "%s: %s", name, store.save(MART, f"{name}_quality", metrics).first().asDict()
    )


def train_delay_forecast(store: Store, split: outlook.TrainTestSplit) -> DataFrame:
    """Write forecasts to `mart.delay_forecast`, and the model and feed RMSE to `mart.delay_forecast_quality`."""
    name = "delay_forecast"
    forecasts = store.save(
        MART, name, outlook.forecast_delays(split, _new_model_path(store, name))
    )
    _report(store, name, outlook.evaluate_delay_forecasts(forecasts))
    return forecasts


def train_cancellation_risk(store: Store, split: outlook.TrainTestSplit) -> DataFrame:
    """Write risk scores to `mart.cancellation_risk`, and evaluation metrics to `mart.cancellation_risk_quality`."""
    name = "cancellation_risk"
    risk_scores = store.save(
        MART, name, outlook.score_cancellations(split, _new_model_path(store, name))
    )
    _report(store, name, outlook.evaluate_cancellation_risk(risk_scores))
    return risk_scores


def train_site_clusters(store: Store, departures: DataFrame) -> DataFrame:
    """Write assignments to `mart.site_clusters`, and centroids and scaling to `warehouse.site_cluster_centres`."""
    with scratch_space(store.spark) as checkpoint:
        profiles = checkpoint(peers.build_site_profiles(departures))
        centroids = store.save(
            WAREHOUSE, "site_cluster_centres", peers.fit_centroids(profiles)
        )
        return store.save(
            MART, "site_clusters", peers.assign_clusters(profiles, centroids)
        )
