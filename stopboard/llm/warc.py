"""Read and write web pages as WARC archives, deduplicating identical payloads."""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopboard.llm import warc_format
from stopboard.llm.warc_source import WarcSource
from stopboard.operators.execution import skew_safe_join
from stopboard.storage.files import HadoopFileSystem
from stopboard.storage.scratch import materialize, scratch_space

PAGE_ID_FIELD = "X-Page-Id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def register(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_records(
    spark: SparkSession, path: str, predicate: Column | str = "true", **options: object
) -> DataFrame:
    """Read the records under `path` that match `predicate`. Call `register` first; see `warc_source` for options.

    Filters on WARC and HTTP headers are evaluated before the payload is read. Spark reuses one planned reader for
    all queries on a loaded source, so each call loads a new source and blocks pushdown of downstream filters.
    """
    records_df = spark.read.format("warc").load(
        HadoopFileSystem(spark, path).absolute(path), push_down=True, **options
    )
    return records_df.where(predicate).selectExpr("inline(array(struct(*)))")


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    **options: object,
) -> None:
    """Append one record per row of `pages` (`page_id`, `url`, `html`) to the directory `path`. Call `register` first.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID becomes the
    response record and the rest become revisit records that refer to it. Null IDs sort lowest. Rows with the same ID
    and payload produce identical records. Null `html` is written as an empty payload and a null `url` as
    `about:blank`. Empty input produces an empty directory. Extra columns are ignored.
    """

    @F.arrow_udf("STRING")
    def compute_digest(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [warc_format.payload_digest(payload.as_py()) for payload in payloads],
            pa.string(),
        )

    hashed_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    with scratch_space(pages.sparkSession) as checkpoint:
        originals_df = checkpoint(
            hashed_df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original")
        records_df = hashed_df.join(originals_df, "content", "left").select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            F.lit(
                f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            ).alias("date"),
            F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
            compute_digest("payload").alias("payload_digest"),
            F.when(is_revisit, _record_id("original")).alias("refers_to"),
            F.lit("application/http; msgtype=response").alias("content_type"),
            F.create_map(
                *(F.lit(PAGE_ID_FIELD), F.col("page_id").cast("string")),
                *(F.lit("WARC-Profile"), F.when(is_revisit, _REVISIT_PROFILE)),
            ).alias("headers"),
            F.lit(200).alias("http_status"),
            F.lit("text/html; charset=utf-8").alias("media_type"),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
        records_df.write.format("warc").mode("append").save(
            HadoopFileSystem(pages.sparkSession, path).absolute(path), **options
        )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages written by `write_pages`, restoring revisit payloads and verifying all digests.

    Returns `page_id`, `url`, `payload`, `payload_bytes`, `payload_digest` (base32 SHA-1), `record_type` and
    `refers_to` (the `page_id` of a revisit's response). A revisit whose response is missing has a null payload.
    """
    options = {
        "header_columns": f"page={PAGE_ID_FIELD}",
        "least_partitions": spark.sparkContext.defaultParallelism,
    }
    responses_df = read_records(
        spark, path, "record_type = 'response'", verify_digests=True, **options
    )
    revisits_df = read_records(
        spark, path, "record_type = 'revisit'", payloads=False, **options
    )
    page_exprs = ["CAST(page AS BIGINT) AS page_id", "target_uri AS url", "record_type"]
    digest = "substring_index(payload_digest, ':', -1) AS payload_digest"
    responses_df = responses_df.selectExpr(
        *page_exprs,
        digest,
        "record_id",
        "payload",
        "bigint(length(payload)) AS payload_bytes",
    )
    revisits_df = materialize(
        revisits_df.selectExpr(*page_exprs, digest, "refers_to AS record_id")
    )
    referenced_df = responses_df.join(
        revisits_df.select("record_id").distinct(), "record_id", "left_semi"
    )
    originals_df = referenced_df.groupBy("record_id").agg(
        F.max("page_id").alias("refers_to"),
        *(F.max(name).alias(name) for name in ("payload", "payload_bytes")),
    )
    resolved_df = skew_safe_join(revisits_df, originals_df, ["record_id"], "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and content hash, so a revisit can derive its response's record ID."""
    hex_digest = F.md5(
        F.concat_ws(":", F.col(page_id_col).cast("string"), F.hex("content"))
    )
    return F.regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
