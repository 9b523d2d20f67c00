"""Test the physical plan properties that jobs need to scale to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from stopboard.marts import queries as marts
from stopboard.monitoring import queries as monitoring
from stopboard.operators import ordered
from stopboard.warehouse import queries as warehouse
from tests.rows import get_physical_plan, values

KEYS = {"_row_id", "_site_id", "_ingested_at", "departure_id"}


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {column.partition("#")[0] for scan in scans for column in scan.split(",")}


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            marts.line_punctuality_trend,
            KEYS | {"scheduled", "expected", "state", "line__id"},
        ),
        (marts.approx_delay_quantiles, {"_site_id", "scheduled", "expected"}),
        (
            warehouse.route_patterns,
            KEYS | {"scheduled", "journey__id", "line__id", "direction_code"},
        ),
        (
            monitoring.failed_request_recovery,
            {"request_id", "site_id", "requested_at", "status", "fetched_at"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, job, columns):
    assert get_scanned_columns(job(spark, small_dir)) == columns


@pytest.mark.parametrize("job", [marts.worst_sites_daily, warehouse.boards_as_of])
def test_rank_limits_apply_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, small_dir))
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (marts.journey_sample, 0),
        (warehouse.journey_facts, 2),
        (warehouse.departure_versions, 4),
    ],
)
def test_history_is_scanned_once_with_expected_shuffle_count(
    spark, small_dir, job, shuffles
):
    plan = get_physical_plan(job(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, series: ordered.with_previous(df, series, "id"),
        lambda df, series: ordered.with_running_sum(df, series, F.col("id"), "total"),
        lambda df, series: ordered.asof_join_forward(df, df, series),
        lambda df, series: ordered.collapse_runs(df, series, "id"),
    ],
    ids=["previous", "running sum", "next event", "runs"],
)
def test_single_hot_key_is_distributed_across_partitions(spark, configure, operator):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(20_000).selectExpr("id DIV 20000 AS key", "id")
    result_df = operator(
        skewed_df, ordered.SeriesSpec(["key"], ["id"], F.expr("id DIV 100"))
    )
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max(F.hash(*result_df.columns))
    )
    assert max(values(partition_counts_df, "n")) < 20_000 / 4
