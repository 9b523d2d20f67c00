"""Training and scoring on a folder of landed tables. Models and quality reports are written to a fresh store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopboard.learning import causes, outlook, training
from stopboard.sources import landed
from stopboard.storage.store import Store
from stopboard.warehouse.departures import get_latest_sightings


def _load_train_test_split(spark: SparkSession, sf_dir: str) -> outlook.TrainTestSplit:
    return outlook.build_train_test_split(
        landed.read_raw(spark, sf_dir), landed.read_notices(spark, sf_dir)
    )


def delay_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each recent departure's final delay from its first sighting, using a model trained on earlier days."""
    return training.train_delay_forecast(
        Store.fresh(spark), _load_train_test_split(spark, sf_dir)
    )


def cancellation_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each recent departure's cancellation risk from its first sighting."""
    return training.train_cancellation_risk(
        Store.fresh(spark), _load_train_test_split(spark, sf_dir)
    )


def site_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group sites into five clusters by volume and punctuality."""
    return training.train_site_clusters(
        Store.fresh(spark),
        get_latest_sightings(landed.read_raw(spark, sf_dir), "scheduled", "expected"),
    )


def notice_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate delays and cancellations by the cause described in the notices."""
    return causes.delays_by_cause(
        landed.read_notices(spark, sf_dir), landed.read_raw(spark, sf_dir)
    )
