"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right
from math import sqrt

from stopboard.marts import queries, summaries
from stopboard.sources import landed
from stopboard.warehouse.duckdb_sql import DEPARTURES
from tests.comparison import connect
from tests.rows import values

DISTINCT_COUNTS_SQL = f"""
    WITH {DEPARTURES}
    SELECT transport_mode, seen_at::DATE AS date, count(*), count(DISTINCT journey_id), count(DISTINCT site_id)
    FROM sightings GROUP BY transport_mode, ROLLUP (date)"""
SORTED_DELAYS_SQL = f"""
    WITH {DEPARTURES}
    SELECT site_id, list(delay_s ORDER BY delay_s) FROM sightings WHERE delay_s IS NOT NULL GROUP BY site_id"""


def test_daily_and_total_distinct_counts_are_within_tolerance(
    spark, large_dir, odd_dir
):
    for data_dir in (large_dir, odd_dir):
        with connect(data_dir) as conn:
            exact_rows = conn.sql(DISTINCT_COUNTS_SQL).fetchall()
        estimates = {
            row[:2]: row[2:]
            for row in queries.approx_distinct_journeys(spark, data_dir).collect()
        }
        assert len(estimates) == len(exact_rows)
        for mode, date, n_rows, *counts in exact_rows:
            assert estimates[mode, date][0] == n_rows
            assert all(
                abs(estimate - count) <= max(2, 0.05 * count)
                for estimate, count in zip(estimates[mode, date][1:], counts)
            )


def test_approx_quantiles_are_within_rank_error_bounds(spark, large_dir, odd_dir):
    for data_dir in (large_dir, odd_dir):
        with connect(data_dir) as conn:
            delays_by_site = dict(conn.sql(SORTED_DELAYS_SQL).fetchall())
        for site_id, n, *estimates in queries.approx_delay_quantiles(
            spark, data_dir
        ).collect():
            delays = delays_by_site.pop(site_id)
            assert n == len(delays) and estimates == sorted(estimates)
            for p, estimate in zip((50, 90, 99), estimates):
                min_rank = bisect_left(delays, estimate) + 1
                max_rank = bisect_right(delays, estimate)
                assert (
                    min_rank <= max_rank
                    and min_rank - n / 200 - 1 <= p * n / 100 <= max_rank + n / 200 + 1
                )
        assert not delays_by_site


def test_finds_frequent_messages_when_cardinality_exceeds_sketch_capacity(spark):
    message_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom' WHEN id < 200000 THEN string(id) END"
    notices_df = spark.range(0, 200_050, numPartitions=7).selectExpr(
        f"{message_expr} AS message"
    )
    [(message, n_estimate, n_total)] = values(
        summaries.find_frequent_notices(notices_df)
    )
    assert (message, n_total) == ("often", notices_df.dropna().count())
    assert abs(n_estimate - 2001) <= n_total / 200


def test_messages_are_grouped_by_exact_match(spark, odd_dir):
    exact_counts_df = (
        landed.read_notices(spark, odd_dir)
        .dropna(subset="message")
        .groupBy("message")
        .count()
    )
    assert values(
        queries.frequent_notices(spark, odd_dir), "message", "n_estimate"
    ) == values(exact_counts_df)


def test_sample_contains_complete_journeys_and_is_independent_of_other_rows(
    spark, medium_dir
):
    raw_df = landed.read_raw(spark, medium_dir)
    rows = values(raw_df, "_row_id", "journey__id", "_site_id", "_ingested_at")
    sample = values(queries.journey_sample(spark, medium_dir))
    sampled_ids = {row[1] for row in sample}
    assert None not in sampled_ids and sample == [
        row for row in rows if row[1] in sampled_ids
    ]
    for day in {None, *(row[3].date() for row in rows)}:
        journey_ids = {row[1] for row in rows if day in (None, row[3].date())} - {None}
        assert (
            abs(len(journey_ids & sampled_ids) - len(journey_ids) / 10)
            <= 1.5 * sqrt(len(journey_ids)) + 2
        )
    hub_sample_df = summaries.sample_journeys(
        raw_df.where("_site_id = 1001").repartition(3)
    )
    assert values(hub_sample_df, "_row_id") == [
        row[0] for row in sample if row[2] == 1001
    ]
