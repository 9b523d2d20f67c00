from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopboard.learning import causes, outlook, peers, queries
from stopboard.sources import landed
from stopboard.warehouse.duckdb_sql import DEPARTURES
from tests.comparison import assert_matches_sql
from tests.rows import frame, create_raw_df, make_observation, values

RECENT_PAIRS_SQL = f"""
    WITH {DEPARTURES},
    pairs AS (
        SELECT site_id, departure_id, first(s ORDER BY seen_at, row_id) AS a, last(s ORDER BY seen_at, row_id) AS z
        FROM sightings s WHERE departure_id IS NOT NULL GROUP BY ALL
    ),
    recent AS (
        FROM pairs WHERE a.seen_at < z.seen_at AND a.seen_at >= (SELECT max(seen_at)::DATE - 3 FROM sightings)
    )"""
RECENT_DELAYS_SQL = f"""{RECENT_PAIRS_SQL}
    SELECT site_id, departure_id, a.delay_s AS first_delay_s, z.delay_s AS final_delay_s
    FROM recent WHERE abs(a.delay_s) <= 3600 AND abs(z.delay_s) <= 3600"""
RECENT_OUTCOMES_SQL = f"{RECENT_PAIRS_SQL} SELECT site_id, departure_id, z.cancelled FROM recent WHERE NOT a.cancelled"


def test_delay_forecast_beats_feed_baseline_on_holdout(spark, large_dir):
    metrics = outlook.evaluate_delay_forecasts(
        queries.delay_forecast(spark, large_dir)
    ).first()
    assert metrics.n_departures > 10_000
    assert metrics.model_rmse_s < 0.9 * metrics.feed_rmse_s


def test_delay_forecast_is_not_much_worse_than_baseline_with_short_history(
    spark, small_dir
):
    metrics = outlook.evaluate_delay_forecasts(
        queries.delay_forecast(spark, small_dir)
    ).first()
    assert metrics.model_rmse_s < 1.05 * metrics.feed_rmse_s


def test_cancellation_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, large_dir
):
    risks = queries.cancellation_risk(spark, large_dir)
    metrics = outlook.evaluate_cancellation_risk(risks).first()
    positives, negatives = (
        np.array(values(risks.where(F.col("cancelled") == flag), "risk"))
        for flag in (True, False)
    )
    assert metrics.auc == pytest.approx(
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2, abs=1e-3
    )
    assert metrics.auc > 0.7
    assert 0.5 < metrics.mean_risk / metrics.cancelled_share < 2


def test_every_recent_pair_gets_a_finite_score(spark, odd_dir):
    forecasts = queries.delay_forecast(spark, odd_dir)
    risks = queries.cancellation_risk(spark, odd_dir)
    assert assert_matches_sql(forecasts.drop("predicted_s"), RECENT_DELAYS_SQL, odd_dir)
    assert assert_matches_sql(risks.drop("risk"), RECENT_OUTCOMES_SQL, odd_dir)
    assert np.isfinite(values(forecasts, "predicted_s")).all()
    assert all(0 <= risk <= 1 for risk in values(risks, "risk"))


def test_later_observations_do_not_leak_into_predictions(spark, store):
    week_minutes = 7 * 24 * 60
    train_rows = [
        make_observation(minute, minute * n, departure_id=n)
        for n in range(20)
        for minute in (0, 5)
    ]
    initial_rows = [
        make_observation(week_minutes, 30, departure_id=n) for n in (100, 101)
    ]
    final_rows = [
        make_observation(week_minutes + 5, 0, departure_id=100),
        make_observation(
            week_minutes + 5,
            900,
            departure_id=101,
            _row_id="later",
            journey__crowding="FULL",
        ),
    ]
    notices = frame(
        spark,
        landed.TABLE_SCHEMAS["departures_raw__notices"],
        [{"_parent_id": "later", "level": 6}],
    )
    forecasts = outlook.forecast_delays(
        outlook.build_train_test_split(
            create_raw_df(spark, *train_rows, *initial_rows, *final_rows), notices
        ),
        f"{store.root}/model",
    )
    first, second = values(forecasts, "predicted_s")
    assert first == second != 30


def test_models_fall_back_to_feed_without_training_data(spark, store):
    pairs = outlook.build_train_test_split(
        create_raw_df(spark, make_observation(0, 30), make_observation(5, 90)),
        frame(spark, landed.TABLE_SCHEMAS["departures_raw__notices"], []),
    )
    assert values(outlook.forecast_delays(pairs, f"{store.root}/a"), "predicted_s") == [
        30
    ]
    assert values(outlook.score_cancellations(pairs, f"{store.root}/b"), "risk") == [0]


def test_site_clusters_are_compact_and_deterministic(spark, medium_dir):
    clustered_df = queries.site_clusters(spark, medium_dir)
    matrix = np.array(
        values(
            clustered_df,
            "site_id",
            "cluster_no",
            "late_share",
            "early_share",
            "ln(n_timed)",
        )
    )
    labels = matrix[:, 1].astype(int)
    points = (matrix[:, 2:] - matrix[:, 2:].mean(axis=0)) / matrix[:, 2:].std(axis=0)
    distances = (
        (
            points[:, None]
            - np.array([points[labels == label].mean(axis=0) for label in range(5)])
        )
        ** 2
    ).sum(axis=2)
    assert distances[np.arange(len(points)), labels].sum() <= (points**2).sum() / 2
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95

    shuffled_df = clustered_df.drop("cluster_no").repartition(5)
    assert values(
        peers.assign_clusters(shuffled_df, peers.fit_centroids(shuffled_df))
    ) == values(clustered_df)


def test_identical_sites_form_one_cluster(spark):
    profiles = frame(
        spark,
        "site_id BIGINT, n_timed BIGINT, late_share DOUBLE, early_share DOUBLE",
        [(n, 10, 0.1, 0.0) for n in range(3)],
    )
    assert values(
        peers.assign_clusters(profiles, peers.fit_centroids(profiles)), "cluster_no"
    ) == [0, 0, 0]


def test_labels_causes_across_phrasings_and_languages(spark):
    # Synthetic notices as (line, level, message, expected cause).
    cases = [
        (1, 3, "Line 1 is delayed because of a SIGNAL  fault.", "signal fault"),
        (2, 4, "Förseningar på grund av signalfel", "signal fault"),
        (1, 6, "Störning på linje 1", "signal fault"),
        (3, 6, "Störning på linje 3", causes.UNEXPLAINED),
        (1, 1, "Mind the gap", causes.UNEXPLAINED),
        (4, 3, "Irregular service, see the notice", causes.UNEXPLAINED),
        (5, 5, "Strömavbrott", "power cut"),
        (6, 5, "Long waits caused by a royal parade near Torget.", "royal parade"),
        (7, None, "Cancelled due to the royal parade", "royal parade"),
    ]
    raw_df = create_raw_df(
        spark,
        *(
            make_observation(
                0, 100 * n, _row_id=str(n), departure_id=n, line__id=case[0]
            )
            for n, case in enumerate(cases)
        ),
    )
    rows = [
        {"_parent_id": str(n), "level": level, "message": message}
        for n, (_, level, message, _) in enumerate(cases)
    ]
    notices = frame(
        spark,
        landed.TABLE_SCHEMAS["departures_raw__notices"],
        [*rows, *rows, {"_parent_id": "0"}, {"_parent_id": "gone", "message": "snow"}],
    )
    assert values(
        causes.label_notices(notices, raw_df, causes.KEYWORDS),
        "departure_id",
        "cause",
        "inferred",
    ) == [(n, case[3], n == 2) for n, case in enumerate(cases)]
    assert ("signal fault", 3, 3, 100.0) in values(
        causes.delays_by_cause(notices, raw_df, causes.KEYWORDS),
        "cause",
        "n_messages",
        "n_departures",
        "mean_delay_s",
    )


def test_clusters_phrasings_by_cause_across_languages_without_keywords(spark):
    # Synthetic phrasings keyed by ground-truth cause. Each incident has an English, a Swedish and a generic notice.
    phrasings = {
        "moose": (
            "Delays because of a moose on the track",
            "Cancelled due to moose on the tracks",
            "Älg i spåret",
        ),
        "parade": (
            "Waits caused by a royal parade",
            "Detour after the royal parade",
            "Sena på grund av kortege",
        ),
        "flood": (
            "Closed because of a flooded tunnel",
            "Flooded tunnel",
            "Översvämning",
        ),
    }
    labelled = [
        (incident, cause, f"{text} vid Plats{incident}.")
        for incident, (cause, english_index) in enumerate(
            product(phrasings, (0, 0, 0, 1))
        )
        for text in (
            phrasings[cause][english_index],
            phrasings[cause][2],
            f"Störning på linje {incident}",
        )
    ]
    observations = (
        make_observation(
            500 * incident, _row_id=str(n), departure_id=n, line__id=incident % 2
        )
        for n, (incident, *_) in enumerate(labelled)
    )
    rows = [
        {"_parent_id": str(n), "level": 4, "message": message}
        for n, (*_, message) in enumerate(labelled)
    ]
    notices = frame(spark, landed.TABLE_SCHEMAS["departures_raw__notices"], rows)
    predicted = dict(
        values(
            causes.label_notices(notices, create_raw_df(spark, *observations)),
            "departure_id",
            "cause",
        )
    )
    predicted_pairs = {
        (a, b) for a, b in combinations(predicted, 2) if predicted[a] == predicted[b]
    }
    true_pairs = {
        (a, b)
        for a, b in combinations(predicted, 2)
        if labelled[a][1] == labelled[b][1]
    }
    assert len(predicted_pairs & true_pairs) >= 0.95 * max(
        len(predicted_pairs), len(true_pairs)
    ) and len(predicted) == len(labelled)


def get_causes_by_message(spark, notices):
    """Map each message to its assigned cause, given (day, message) pairs for a single transit line."""
    observations = (
        make_observation(1440 * day, _row_id=str(n), departure_id=n, line__id=1)
        for n, (day, _) in enumerate(notices)
    )
    rows = [
        {"_parent_id": str(n), "level": 4, "message": message}
        for n, (_, message) in enumerate(notices)
    ]
    labelled_df = causes.label_notices(
        frame(spark, landed.TABLE_SCHEMAS["departures_raw__notices"], rows),
        create_raw_df(spark, *observations),
    )
    return {
        notices[n][1]: cause
        for n, cause in values(labelled_df, "departure_id", "cause")
    }


def test_links_translations_by_cooccurrence_despite_more_frequent_notices(spark):
    # Synthetic notices and their active days. The two moose notices co-occur on three of five days,
    # which just meets the threshold.
    active_days = {
        "Slow due to leaves": range(20),
        "Full due to a concert": range(20),
        "Detour due to paving": range(20),
        "Late because of a moose": (0, 1, 2, 3),
        "Sena på grund av älg": (1, 2, 3, 4),
        "Held because of smoke": (2, 3, 5, 6),
    }
    predicted = get_causes_by_message(
        spark,
        [(day, message) for message in active_days for day in active_days[message]],
    )
    assert predicted["Late because of a moose"] == predicted["Sena på grund av älg"]
    assert len(set(predicted.values())) == 3


def test_notices_with_long_common_prefix_get_distinct_causes(spark):
    # Each synthetic notice is on a separate day, so only text similarity can link them.
    prefix = "We are sorry to say that your trip may be late today"
    reasons = (
        "fallen branches blocking both northbound tunnel portals completely",
        "swimming reindeer herds crossing the ferry channel unexpectedly",
    )
    messages = [
        message
        for reason in reasons
        for message in (f"{prefix}: {reason}", f"Late due to {reason}")
    ]
    predicted = get_causes_by_message(spark, list(enumerate(messages)))
    assert tuple(predicted[f"{prefix}: {reason}"] for reason in reasons) == reasons


def test_links_rare_phrases_by_trigram_similarity_despite_frequent_near_matches(spark):
    # Synthetic causes with a common prefix. The two rare phrases share exactly half of their trigrams;
    # all other pairs share slightly less.
    rare = [f"Late due to abcdefghi{suffix}" for suffix in ("jklm", "nopq")]
    frequent = [
        f"Late due to abcdefghi{letter}j{letter}k{letter}" for letter in "rstuvwxyz"
    ]
    predicted = get_causes_by_message(spark, list(enumerate(rare + 2 * frequent)))
    assert predicted[rare[0]] == predicted[rare[1]] and len(
        set(predicted.values())
    ) == 1 + len(frequent)


def test_most_departures_with_notices_are_assigned_a_cause(spark, medium_dir):
    departure_counts = dict(
        values(queries.notice_causes(spark, medium_dir), "cause", "n_departures")
    )
    assert departure_counts.get(causes.UNEXPLAINED, 0) < 0.1 * sum(
        departure_counts.values()
    )
    assert (
        max(departure_counts.values()) < 0.3 * sum(departure_counts.values())
        and len(departure_counts) < 30
    )
