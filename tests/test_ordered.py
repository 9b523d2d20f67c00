"""Compare chunked operators with plain Python, using small chunks so that most cases hit a chunk boundary."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stopboard.operators import ordered
from stopboard.operators.execution import skew_safe_join
from stopboard.operators.percentiles import exact_percentiles
from tests.comparison import assert_same_rows
from tests.rows import timestamp_at, frame, get_physical_plan, values

_rng = random.Random(1)
# Sorted (key, place, amount) tuples. The data is skewed: key 0 has most rows and key 2 has only one.
ROWS = [
    (key, position, _rng.choice([1, 1, 1, 1, -2, None]))
    for key, count in ((0, 200), (1, 15), (2, 1))
    for position in sorted(_rng.sample(range(-150, 150), count))
]


@pytest.fixture
def rows(spark):
    return frame(spark, "key INT, place INT, amount INT", ROWS)


@pytest.fixture(params=[1, 7, 1000], ids=lambda width: f"chunks of {width}")
def series(request, spark):
    return ordered.SeriesSpec(
        ["key"], ["place"], F.floor(F.col("place") / request.param)
    )


def test_with_previous_returns_preceding_row_per_key(rows, series):
    expected = [
        (*row[:2], prev_row[1:] if prev_row and prev_row[0] == row[0] else None)
        for prev_row, row in zip([None, *ROWS], ROWS)
    ]
    assert_same_rows(
        (
            (key, position, previous and tuple(previous))
            for key, position, _, previous in ordered.with_previous(
                rows, series, "place", "amount"
            ).collect()
        ),
        expected,
    )


def test_running_sum_includes_ties(rows, series):
    summed_df = ordered.with_running_sum(
        rows.union(rows), series, F.coalesce("amount", F.lit(0)), "total"
    )
    expected = [
        (
            key,
            position,
            2 * sum(a or 0 for k, p, a in ROWS if k == key and p <= position),
        )
        for key, position, _ in ROWS
    ]
    assert values(summed_df, "key", "place", "total") == sorted(expected * 2)


@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_forward_matches_next_event(rows, series, inclusive):
    joined_df = ordered.asof_join_forward(
        rows.drop("amount"), rows.where("amount = -2"), series, inclusive=inclusive
    )
    expected = [
        (
            key,
            position,
            min(
                (
                    p
                    for k, p, a in ROWS
                    if (k, a) == (key, -2) and p + inclusive > position
                ),
                default=None,
            ),
        )
        for key, position, _ in ROWS
    ]
    assert values(joined_df, "key", "place", "next.place") == expected


def test_collapse_runs_groups_consecutive_equal_values(rows, series):
    expected = []
    for key, key_rows in groupby(ROWS, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        for run_no, (run, next_run) in enumerate(zip(runs, [*runs[1:], None]), 1):
            expected.append(
                (
                    key,
                    run_no,
                    run[0][2],
                    run[0][1],
                    run[-1][1],
                    next_run and next_run[0][1],
                    len(run),
                )
            )
    runs = ordered.collapse_runs(rows, series, "amount")
    assert (
        values(
            runs,
            "key",
            "run_no",
            "amount",
            "first.place",
            "last.place",
            "next.place",
            "n_rows",
        )
        == expected
    )


def test_sessionize_merges_overlapping_spans_and_gaps_equal_to_threshold(spark):
    spans_df = frame(
        spark,
        "key INT, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        [
            (0, timestamp_at(start), timestamp_at(end))
            for start, end in ((0, 50), (5, 6), (51, 52), (53.01, 54))
        ],
    )
    assert values(
        ordered.sessionize(spans_df, ["key"], "a", "b", 60), "session_start"
    ) == [timestamp_at(0)] * 3 + [timestamp_at(53.01)]


def test_exact_percentiles_use_nearest_rank(rows):
    percentiles_df = exact_percentiles(
        rows.withColumn("square", F.expr("place * place")),
        ["key"],
        {"p1": ("place", 1), "p90": ("square", 90)},
    )
    expected = []
    for key, key_rows in groupby(ROWS, lambda row: row[0]):
        positions = [row[1] for row in key_rows]
        n = len(positions)
        expected.append(
            (
                key,
                n,
                positions[math.ceil(n / 100) - 1],
                sorted(p * p for p in positions)[math.ceil(90 * n / 100) - 1],
            )
        )
    assert values(percentiles_df) == expected


def test_skew_safe_join_splits_hot_key_when_broadcast_is_disabled(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, NULL, id % 999) AS key", "id"
    )
    joined_df = skew_safe_join(
        facts_df, facts_df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
    ).where("id = top")
    assert len(joined_df.collect()) == 1000
    sums_df = (
        skew_safe_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    sums_df.collect()
    assert "skew=true" in get_physical_plan(sums_df)
