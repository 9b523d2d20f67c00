"""Data quality checks, column profiling and freshness metrics for the raw history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from stopboard.functions.quoting import identifier, literal
from stopboard.functions.times import HOUR, format_iso, period_index, seconds_between
from stopboard.operators.execution import skew_safe_join, union_all
from stopboard.operators.percentiles import exact_percentiles
from stopboard.warehouse.departures import MODES, STATES

# Row-level tests, mapping each test name to a SQL predicate that matches failing rows.
ROW_TESTS = {
    "id_missing": "departure_id IS NULL",
    "scheduled_missing": "scheduled IS NULL",
    "state_unknown": f"state NOT IN {STATES}",
    "mode_unknown": f"line__transport_mode NOT IN {MODES}",
    "delay_implausible": "abs(expected - scheduled) > INTERVAL 6 HOURS",
}
_JOIN_BASED_TESTS = ("sighting_repeated", "site_unlisted", "load_unfinished")
_NOTICE_TESTS = ("parent_missing",)


def quality_failures(
    raw: DataFrame,
    notices: DataFrame,
    ledger: DataFrame,
    sites: DataFrame,
    row_tests: Mapping[str, str] = ROW_TESTS,
) -> DataFrame:
    """Return one row per test failure, with the `test_name` and the failing `_row_id`."""
    row_test_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in row_tests.items()
    )
    sighting_keys = ["_load_id", "_site_id", "_ingested_at", "departure_id"]
    rows_with_id = raw.where("departure_id IS NOT NULL")
    finished_loads = ledger.where("finished_at IS NOT NULL").selectExpr(
        "load_id AS _load_id"
    )
    failure_dfs = (
        skew_safe_join(
            rows_with_id,
            rows_with_id.groupBy(*sighting_keys).count().where("count > 1"),
            sighting_keys,
            "left_semi",
        ),
        raw.join(sites.selectExpr("site_id AS _site_id"), "_site_id", "left_anti"),
        raw.join(finished_loads, "_load_id", "left_anti"),
        notices.join(
            raw.selectExpr("_row_id AS _parent_id"), "_parent_id", "left_anti"
        ),
    )
    return union_all(
        [
            raw.selectExpr(
                f"explode(array({row_test_exprs})) AS test_name", "_row_id"
            ).where("test_name IS NOT NULL"),
            *(
                df.select(F.lit(name).alias("test_name"), "_row_id")
                for name, df in zip(
                    _JOIN_BASED_TESTS + _NOTICE_TESTS, failure_dfs, strict=True
                )
            ),
        ]
    )


def summarize_quality_tests(
    failures: DataFrame,
    raw: DataFrame,
    notices: DataFrame,
    row_tests: Mapping[str, str] = ROW_TESTS,
) -> DataFrame:
    """Count the checked and failed rows for each test, including tests with no failures."""
    checked_counts = union_all(
        df.agg(F.count("*").alias("n_checked")).select(
            F.explode(F.lit(list(tests))).alias("test_name"), "n_checked"
        )
        for df, tests in (
            (raw, (*row_tests, *_JOIN_BASED_TESTS)),
            (notices, _NOTICE_TESTS),
        )
    )
    failed_counts = failures.groupBy("test_name").agg(F.count("*").alias("n_failed"))
    return checked_counts.join(failed_counts, "test_name", "left").fillna(
        {"n_failed": 0}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and mode of each column of a flat table in a single scan."""
    # Unpivot into one value column per data type, so only the distinct values need to be cast to string.
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_cols = [f"slot_{index}" for index in range(len(data_types))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    identifier(field.name) if field.dataType == dtype else "NULL"
                    for dtype in data_types
                ),
            ]
        )
        for index, field in enumerate(df.schema)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (place, {', '.join(value_cols)})"
        )
        .groupBy("place", *value_cols)
        .agg(F.count("*").alias("n"))
    )
    string_exprs = (
        (
            format_iso(value_col)
            if isinstance(dtype, TimestampNTZType)
            else F.col(value_col).cast("string")
        )
        for value_col, dtype in zip(value_cols, data_types, strict=True)
    )
    profile = (
        value_counts.select("place", "n", F.coalesce(*string_exprs).alias("text"))
        .groupBy("place")
        .agg(
            F.expr("sum(n) FILTER (WHERE text IS NULL) AS n_nulls"),
            F.expr("count(text) AS n_distinct"),
            F.expr(
                "min(struct(-n, text)) FILTER (WHERE text IS NOT NULL).text AS top_value"
            ),
            F.expr("max(n) FILTER (WHERE text IS NOT NULL) AS top_count"),
        )
    )
    column_names = df.sparkSession.range(1).select(
        F.posexplode(F.lit(df.columns)).alias("place", "column_name")
    )
    return column_names.join(profile, "place", "left").drop("place").fillna(0)


def site_freshness(
    raw: DataFrame, sites: DataFrame, stale_after_s: int = 6 * HOUR
) -> DataFrame:
    """Return each listed or polled site's poll count, longest gap and age relative to the latest row in `raw`."""
    polls = raw.select(
        F.col("_site_id").alias("site_id"), F.col("_ingested_at").alias("poll")
    ).distinct()
    # Compute gaps within each hour, then across hours, to avoid skew from sending all the hub's polls to one task.
    hourly_stats = (
        polls.withColumn("hour", period_index("poll", HOUR))
        .withColumn(
            "before",
            F.lag("poll").over(Window.partitionBy("site_id", "hour").orderBy("poll")),
        )
        .groupBy("site_id", "hour")
        .agg(
            F.count("*").alias("n_polls"),
            F.min("poll").alias("first_poll"),
            F.max("poll").alias("last_poll"),
            F.max(seconds_between("before", "poll")).alias("gap_s"),
        )
    )
    site_stats = (
        hourly_stats.withColumn(
            "before",
            F.lag("last_poll").over(Window.partitionBy("site_id").orderBy("hour")),
        )
        .groupBy("site_id")
        .agg(
            F.sum("n_polls").alias("n_polls"),
            F.max("last_poll").alias("last_poll"),
            F.max(F.greatest("gap_s", seconds_between("before", "first_poll"))).alias(
                "longest_gap_s"
            ),
        )
    )
    return (
        sites.selectExpr("site_id", "true AS listed")
        .join(site_stats, "site_id", "full")
        .withColumn("now", raw.agg(F.max("_ingested_at")).scalar())
        .withColumn("age_s", seconds_between("last_poll", "now"))
        .selectExpr(
            "site_id",
            "listed IS NOT NULL AS listed",
            "coalesce(n_polls, 0) AS n_polls",
            "last_poll",
            "age_s",
            "longest_gap_s",
            f"IF(age_s IS NULL, 'never', IF(age_s > {stale_after_s}, 'stale', 'fresh')) AS freshness",
        )
    )


def load_lateness(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize the lag from each load's last poll to its completion, grouped by the date of that poll.

    The lag indicates how long a period must stay open for late-arriving data.
    """
    last_polls = raw.groupBy(F.col("_load_id").alias("load_id")).agg(
        F.max("_ingested_at").alias("last_poll")
    )
    finished_loads = (
        ledger.where("finished_at IS NOT NULL")
        .groupBy("load_id")
        .agg(F.min("finished_at").alias("finished_at"))
    )
    lags = last_polls.join(finished_loads, "load_id").select(
        F.col("last_poll").cast("date").alias("ingest_date"),
        seconds_between("last_poll", "finished_at").alias("lag_s"),
    )
    percentiles = {
        "median_lag_s": ("lag_s", 50),
        "p99_lag_s": ("lag_s", 99),
        "max_lag_s": ("lag_s", 100),
    }
    return exact_percentiles(lags, ["ingest_date"], percentiles).withColumnRenamed(
        "n", "n_loads"
    )
