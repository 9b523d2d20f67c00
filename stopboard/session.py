"""SparkSession setup, with the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correct results: keep the last value of a duplicate JSON key, as most parsers do. By default Spark
# rejects such documents, and there is no per-call option to override that.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# By default, each task in a date-partitioned write first sorts all its rows in memory. Concurrent writers keep one
# file open per partition instead, and fall back to sorting the remaining rows only once this limit is reached.
WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

DEFAULT_SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming and graph jobs rerun the same plans, and their generated code overflows the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is left to `spark-submit`."""
    builder = SparkSession.builder.appName("stopboard").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply `REQUIRED_SETTINGS` to an externally created session. Jobs call this when reading their input.

    Also applies any `WRITER_SETTINGS` that the session has not already set.
    """
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in WRITER_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
