"""Fetch one document per key from an HTTP service, sending the requests from the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stopboard.operators.ordered import SeriesSpec, with_running_sum
from stopboard.storage.scratch import scratch_space
from stopboard.storage.table import Table

PATH_TEMPLATE = "/sites/{key}/departures"
TIMEOUT_SECONDS = 10
CALLS_PER_TASK = 2_000

# Takes a URL and a timeout in seconds, and returns (status, body). Raises OSError if no response is received.
Transport = Callable[[str, float], tuple[int, str]]

# Takes a DataFrame of requests and returns their responses.
Source = Callable[[DataFrame], DataFrame]

_REQUESTS_PER_CHUNK = 65_536


class FetchError(RuntimeError):
    """Raised on an unexpected transport error. The other responses in the batch are already in the landing table."""


def create_load_requests(
    spark: SparkSession, keys: Sequence[int | None], load_id: str | None = None
) -> DataFrame:
    """Create a new load's requests for the site IDs in `keys`, in order. `load_id` defaults to the current time."""
    now_ns = time.time_ns()
    columns = {
        "request_id": pa.array(range(now_ns, now_ns + len(keys)), pa.int64()),
        "load_id": pa.repeat(load_id or f"{now_ns / 1e9:.6f}", len(keys)),
        "site_id": pa.array(keys, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_url(
    requests_df: DataFrame,
    base_url: str,
    template: str = PATH_TEMPLATE,
    key: str = "site_id",
) -> DataFrame:
    """Add a `url` column, dropping requests with a null key. Repeated keys are not deduplicated."""
    prefix, placeholder, suffix = template.partition("{key}")
    if not placeholder:
        raise ValueError(f"the path template {template!r} has no {{key}}")
    url = F.concat(
        F.lit(base_url.rstrip("/") + prefix),
        F.url_encode(F.col(key).cast("string")),
        F.lit(suffix),
    )
    return requests_df.where(F.col(key).isNotNull()).withColumn("url", url)


def build_requests(
    requests_df: DataFrame,
    base_url: str,
    template: str = PATH_TEMPLATE,
    key: str = "site_id",
) -> DataFrame:
    """Apply `with_url` and add `list_pos`, each request's zero-based position within its load."""
    series_spec = SeriesSpec(
        ["load_id"], ["request_id"], F.expr(f"request_id DIV {_REQUESTS_PER_CHUNK}")
    )
    numbered_df = with_running_sum(
        requests_df.where(F.col(key).isNotNull()), series_spec, F.lit(1), "list_pos"
    )
    return with_url(
        numbered_df.withColumn("list_pos", F.expr("CAST(list_pos - 1 AS INT)")),
        base_url,
        template,
        key,
    )


def refused_requests(requests_df: DataFrame, key: str = "site_id") -> DataFrame:
    """Return the requests rejected for having a null key, with a `reason` column."""
    return requests_df.where(F.col(key).isNull()).withColumn(
        "reason", F.lit("null_key")
    )


def http_transport() -> Transport:
    """Create an HTTP GET transport without retries. Each task reuses its connection across requests."""
    import requests

    session = requests.Session()

    def get(url: str, timeout: float) -> tuple[int, str]:
        response = session.get(url, timeout=timeout)
        has_charset = "charset" in response.headers.get("content-type", "").lower()
        return response.status_code, (
            response.text
            if has_charset
            else response.content.decode("utf-8-sig", "replace")
        )

    return get


def fetch_by_key(
    requests_df: DataFrame,
    transport: Transport,
    *,
    timeout: float = TIMEOUT_SECONDS,
    parallelism: int | None = None,
) -> DataFrame:
    """Call `transport` once per row's `url`, and add `status`, `body` and `fetched_at` (UTC).

    `status` and `body` are null if no response was received; any other transport error is recorded in `crash`.
    At most `parallelism` requests run concurrently, one per core by default. Every action on the result resends the
    requests, so write it to storage before reading it.
    """
    response_schema = pa.schema(
        dict(
            status=pa.int32(),
            body=pa.string(),
            fetched_at=pa.timestamp("us"),
            crash=pa.string(),
        )
    )

    def fetch_url(url: str) -> dict[str, object]:
        try:
            response = dict(zip(("status", "body"), transport(url, timeout)))
        except OSError:
            response = {}
        except Exception as error:
            response = {"crash": f"{url}: {error!r}"}
        return response | {"fetched_at": datetime.now(UTC).replace(tzinfo=None)}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Response bodies are far larger than requests, so yield them in small batches.
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(max_chunksize=256)
        ):
            responses = pa.RecordBatch.from_pylist(
                list(map(fetch_url, batch["url"].to_pylist())), response_schema
            )
            yield pa.record_batch(
                [*batch.columns, *responses.columns],
                [*batch.column_names, *response_schema.names],
            )

    n_tasks = parallelism or requests_df.sparkSession.sparkContext.defaultParallelism
    output_schema = f"{requests_df.schema.toNullable().toDDL()}, status INT, body STRING, fetched_at TIMESTAMP_NTZ, crash STRING"
    return requests_df.repartition(n_tasks, "request_id").mapInArrow(
        fetch_partition, output_schema
    )


def live_source(
    landing_table: Table,
    base_url: str,
    transport: Transport | None = None,
    *,
    template: str = PATH_TEMPLATE,
    key: str = "site_id",
    parallelism: int | None = None,
    calls_per_task: int = CALLS_PER_TASK,
) -> Source:
    """Create a source that calls the service and writes the responses to `landing_table` before they are read.

    Requests are sent in batches of about `calls_per_task` per task, and each batch is written before the next starts.
    Requests that already have a stored response are skipped, so a restart resumes where the last run stopped.
    """
    n_tasks = parallelism or landing_table.spark.sparkContext.defaultParallelism

    def fetch_and_append(batch_df: DataFrame) -> None:
        observation = Observation()
        responses_df = fetch_by_key(
            batch_df, transport or http_transport(), parallelism=n_tasks
        )
        landing_table.append(
            responses_df.observe(observation, F.max("crash").alias("crash"))
            .where("crash IS NULL")
            .drop("crash")
        )
        if error_message := observation.get["crash"]:
            raise FetchError(error_message)

    def fetch_responses(requests_df: DataFrame) -> DataFrame:
        # The range predicate is pushed down to Parquet to skip responses from other runs.
        in_range = F.col("request_id").between(
            *requests_df.agg(F.min("request_id"), F.max("request_id")).first()
        )
        if landing_table.exists():
            requests_df = requests_df.join(
                landing_table.read().where(in_range), "request_id", "left_anti"
            )
        urls_df = with_url(requests_df, base_url, template, key)
        n_batches = max(1, -(-urls_df.count() // (n_tasks * calls_per_task)))
        with scratch_space(landing_table.spark) as materialize:
            pending_df = materialize(
                urls_df.withColumn(
                    "_wave", F.pmod(F.xxhash64("request_id"), F.lit(n_batches))
                ),
                "_wave",
            )
            for batch_id in range(n_batches):
                fetch_and_append(
                    pending_df.where(F.col("_wave") == batch_id).drop("_wave")
                )
        return landing_table.read().where(in_range)

    return fetch_responses


def replay_source(responses_df: DataFrame) -> Source:
    """Create a source that replays previously fetched responses."""
    return lambda requests_df: responses_df
