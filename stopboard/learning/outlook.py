"""Predict a departure's final delay and cancellation risk from its first sighting.

Both models are linear in hand-engineered features, so training takes a few aggregations over the full history. All
features come from the first sighting and its notices, which prevents leakage from later events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopboard.functions.times import HOUR, MINUTE, seconds_between
from stopboard.storage.scratch import materialize
from stopboard.warehouse.departures import (
    CROWDING,
    KEY,
    MODES,
    delay_seconds,
    sighting_order_struct,
    is_cancelled,
    get_sightings,
)
from stopboard.warehouse.notices import LINE_LEVEL, with_notice_level

_RUSH_HOURS = (7, 8, 16, 17, 18)
# Knots of the piecewise linear fit, in minutes of delay: small delays tend to grow, while large ones tend to shrink.
_DELAY_KNOTS = (-1, 0, 1, 3, 6, 12)
# The feed's prediction acts as a prior worth this many examples, so its influence decreases as the history grows.
_PRIOR_EXAMPLES = 2000

# Cancellations are rare and come in bursts, so their model has few features.
_RISK_TERMS = (
    "lead",
    "crowding_grade",
    "disruption_grade",
    "log1p(greatest(0, minutes_late))",
)


@dataclass(frozen=True)
class TrainTestSplit:
    """Departures last seen before the cutoff (`training`) and those first seen at or after it (`recent`)."""

    training: DataFrame
    recent: DataFrame

    def where(self, condition: str) -> TrainTestSplit:
        return TrainTestSplit(
            self.training.where(condition), self.recent.where(condition)
        )


def build_train_test_split(
    raw: DataFrame, notices: DataFrame, test_days: int = 3
) -> TrainTestSplit:
    """Pair each departure's first sighting with its outcome and split the examples by date.

    Only departures seen at two or more distinct times are included.
    """
    feature_cols = ("scheduled", "transport_mode", "crowding")
    cutoff = raw.agg(
        F.date_sub(F.max("_ingested_at").cast("date"), test_days).cast("timestamp_ntz")
    )
    departures = (
        get_sightings(raw, *feature_cols, "expected", "state")
        .withColumns({"delay_s": delay_seconds(), "cancelled": is_cancelled()})
        .groupBy(*KEY)
        .agg(
            F.min(sighting_order_struct("delay_s", "cancelled", *feature_cols)).alias(
                "first"
            ),
            F.max(sighting_order_struct("delay_s", "cancelled")).alias("last"),
        )
        .where("first.seen_at < last.seen_at")
        .withColumn("cutoff", cutoff.scalar())
        .selectExpr(
            *KEY,
            "first.row_id AS _row_id",
            *(f"first.{name}" for name in ("seen_at", *feature_cols)),
            "first.delay_s AS first_delay_s",
            "first.cancelled AS first_cancelled",
            "last.delay_s AS final_delay_s",
            "last.cancelled",
            "last.seen_at < cutoff AS is_past",
            "first.seen_at >= cutoff AS is_recent",
        )
    )
    examples = materialize(with_notice_level(departures, notices).drop("_row_id"))
    return TrainTestSplit(examples.where("is_past"), examples.where("is_recent"))


def _with_features(examples: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Add a `features` vector from SQL expressions over the base features below, which are bounded and never null."""
    lead_minutes = F.floor(seconds_between("seen_at", "scheduled") / MINUTE)
    base_features = examples.withColumns(
        {
            "lead": F.least(F.lit(30), F.greatest(F.lit(0), lead_minutes)) / 30,
            "minutes_late": F.expr("least(20, coalesce(first_delay_s DIV 15 / 4, 0))"),
            "crowding_grade": F.expr(
                f"coalesce(nullif(array_position(array{CROWDING}, crowding), 0), 3)"
            ),
            "disruption_grade": F.expr(
                f"least(7, greatest({LINE_LEVEL - 1}, notice_level)) - {LINE_LEVEL - 1}"
            ),
        }
    )
    return base_features.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )


def _delay_feature_exprs() -> list[str]:
    """Return SQL expressions for the main effects and their interactions with lead time."""
    conditions = [
        *(f"upper(trim(transport_mode)) = '{mode}'" for mode in MODES),
        f"hour(seen_at) IN {_RUSH_HOURS} AND weekday(seen_at) < 5",
        "weekday(seen_at) >= 5",
    ]
    terms = [
        "crowding_grade",
        "disruption_grade",
        *(f"IF({condition}, 1, 0)" for condition in conditions),
        *(
            f"(least({high}, greatest({low}, minutes_late)) - ({low}))"
            for low, high in pairwise(_DELAY_KNOTS)
        ),
    ]
    return ["lead", *terms, *(f"{term} * lead" for term in terms)]


def forecast_delays(split: TrainTestSplit, model_path: str) -> DataFrame:
    """Fit and save a model of the change in delay, and return the test set with `predicted_s`.

    Delays beyond an hour are excluded as feed errors. Falls back to the feed's prediction if there is no training data.
    """
    valid_split = split.where(
        f"abs(first_delay_s) <= {HOUR} AND abs(final_delay_s) <= {HOUR}"
    )
    delay_change = F.expr("final_delay_s - first_delay_s")
    n_examples, stddev = valid_split.training.agg(
        F.count("*"), F.stddev_pop(delay_change)
    ).first()
    if n_examples:
        data_weight = n_examples / (n_examples + _PRIOR_EXAMPLES)
        training = _with_features(
            valid_split.training, _delay_feature_exprs()
        ).withColumn("label", delay_change * data_weight)
        # Spark divides the regularisation penalty by the label's standard deviation.
        LinearRegression(solver="normal", regParam=stddev * (1 - data_weight)).fit(
            training
        ).save(model_path)
        scored = LinearRegressionModel.load(model_path).transform(
            _with_features(valid_split.recent, _delay_feature_exprs())
        )
    else:
        scored = valid_split.recent.withColumn("prediction", F.lit(0.0))
    return scored.selectExpr(
        *KEY,
        "first_delay_s",
        "final_delay_s",
        "first_delay_s + prediction AS predicted_s",
    )


def evaluate_delay_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and, as a baseline, of the feed's first prediction."""
    return forecasts.selectExpr(
        "count(*) AS n_departures",
        "sqrt(avg(pow(predicted_s - final_delay_s, 2))) AS model_rmse_s",
        "sqrt(avg(pow(first_delay_s - final_delay_s, 2))) AS feed_rmse_s",
    )


def score_cancellations(split: TrainTestSplit, model_path: str) -> DataFrame:
    """Fit and save a cancellation model, and return the test set with `risk`.

    Departures that were already cancelled at their first sighting are excluded.
    """
    active_split = split.where("NOT first_cancelled")
    base_rate = (
        active_split.training.selectExpr("avg(IF(cancelled, 1, 0))").first()[0] or 0.0
    )
    if base_rate in (0.0, 1.0):
        scored = active_split.recent.withColumn("risk", F.lit(base_rate))
    else:
        # Aggregate identical examples into weighted rows so the cost per iteration does not grow with the history.
        labelled = _with_features(active_split.training, _RISK_TERMS).withColumn(
            "label", F.col("cancelled").cast("double")
        )
        estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5)
        estimator.fit(materialize(labelled.groupBy("features", "label").count())).save(
            model_path
        )
        scored = LogisticRegressionModel.load(model_path).transform(
            _with_features(active_split.recent, _RISK_TERMS)
        )
        scored = scored.withColumn("risk", vector_to_array("probability")[1])
    return scored.select(*KEY, "cancelled", "risk")


def evaluate_cancellation_risk(risk_scores: DataFrame) -> DataFrame:
    """Compute the ROC AUC, the mean predicted risk and the observed cancellation rate."""
    # Bucket scores to five decimals so the ROC curve has at most 100,001 points regardless of the row count.
    buckets = risk_scores.groupBy(F.expr("floor(risk * 100000) AS step")).agg(
        F.count_if("cancelled").cast("double").alias("hits"),
        F.count_if(~F.col("cancelled")).cast("double").alias("misses"),
        F.sum("risk").alias("risk"),
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy(F.isnull("step")).orderBy("step"))
        - F.col("misses") / 2
    )
    return buckets.withColumn("misses_below", negatives_below).selectExpr(
        "CAST(coalesce(sum(hits + misses), 0) AS BIGINT) AS n_departures",
        "try_divide(sum(hits * misses_below), sum(hits) * sum(misses)) AS auc",
        "sum(risk) / sum(hits + misses) AS mean_risk",
        "sum(hits) / sum(hits + misses) AS cancelled_share",
    )
