"""Score texts with count-based models, whose size grows with the training corpus.

A model splits a text into keys and sums their log probabilities. A bounded number of the most frequent keys are
broadcast, which resolves nearly all occurrences during the scan. The remaining tail keys are joined to the full model.
Scores are therefore exact at any scale, text is never shuffled, and hot keys never reach a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.llm import arrays, corpus
from stopboard.operators.execution import skew_safe_join
from stopboard.storage.scratch import materialize

# Extracts batches of keys from texts, along with the index of each key's source text.
KeyExtractor = Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]

_BLOCK_BYTES = 3 * 2**20
_MAX_PENDING_COUNTS = 1_000_000


@dataclass(frozen=True)
class CountBasedModel:
    """A count-based language model trained on `n_trained` keys.

    `head` holds `key` and `log10` for the most frequent keys. `look_up` adds `log10` and `known` columns to any
    DataFrame of distinct keys.
    """

    cut: KeyExtractor
    n_trained: int
    head: DataFrame
    look_up: Callable[[DataFrame], DataFrame]


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Count the occurrences (`n`) of each `key` across all texts, pre-aggregating within each task."""

    def merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(counts)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        return pa.table({"key": sums["values"], "n": sums["counts_sum"]}).to_batches(
            2**16
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for block in arrays.rebatch_by_text_size(batches, _BLOCK_BYTES):
            for keys, _ in extract_keys(block["text"]):
                pending.append(pa.RecordBatch.from_struct_array(pc.value_counts(keys)))
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    yield from merge_counts(pending)
                    pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts = corpus.texts(docs).mapInArrow(
        count_partition, f"key {key_type}, n BIGINT"
    )
    return partial_counts.repartition("key").groupBy("key").agg(F.sum("n").alias("n"))


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the largest `n`, using a histogram of at most 505 buckets to find the cutoff."""
    bucket = F.expr("CAST(8 * log2(n) AS INT)")
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= n_rows
        if limit < 0:
            return counts.where(bucket > bucket_id)
    return counts


def score(docs: DataFrame, **models: CountBasedModel) -> DataFrame:
    """Return `doc_id` and one struct column per model name, holding `n_keys`, `n_known` and the `log10` probability.

    Null text is treated as empty. Every row is scored, including rows with null or duplicate ids. Empty input returns
    no rows, and extra columns are ignored.
    """
    extractors = {name: model.cut for name, model in models.items()}
    broadcast_heads = docs.sparkSession.sparkContext.broadcast(
        {
            name: model.head.select("key", "log10").toArrow().combine_chunks()
            for name, model in models.items()
        }
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.rebatch_by_text_size(batches, _BLOCK_BYTES):
            scores = {
                name: _score_frequent_keys(
                    block["text"], extract_keys, broadcast_heads.value[name]
                )
                for name, extract_keys in extractors.items()
            }
            yield pa.record_batch({"doc_id": block["doc_id"], **scores})

    score_type = "STRUCT<n_keys: BIGINT, n_known: BIGINT, log10: DOUBLE, rest: ARRAY<STRUCT<key: {}, n: BIGINT>>>"
    columns = [
        f"{name} {score_type.format(dict(model.head.dtypes)['key'])}"
        for name, model in models.items()
    ]
    head_scores = corpus.texts(docs).mapInArrow(
        score_partition, ", ".join(["doc_id BIGINT", *columns])
    )
    result = head_scores = materialize(
        head_scores.withColumn("row", F.monotonically_increasing_id())
    )
    for name, model in models.items():
        tail_keys = head_scores.selectExpr("row", f"inline({name}.rest)")
        tail_scores = (
            skew_safe_join(
                tail_keys, model.look_up(tail_keys.select("key").distinct()), ["key"]
            )
            .groupBy("row")
            .agg(
                F.expr("sum(IF(known, n, 0)) AS rest_known"),
                F.expr("sum(n * log10) AS rest_log10"),
            )
        )
        total = F.expr(
            f"""struct({name}.n_keys, {name}.n_known + coalesce(rest_known, 0) AS n_known,
                       {name}.log10 + coalesce(rest_log10, 0) AS log10)"""
        )
        result = (
            result.join(tail_scores, "row", "left")
            .withColumn(name, total)
            .drop("rest_known", "rest_log10")
        )
    return result.drop("row")


def _score_frequent_keys(
    texts: pa.Array, extract_keys: KeyExtractor, head: pa.Table
) -> pa.StructArray:
    """Score each text on the keys found in `head`, returning the unmatched keys and their counts in `rest`."""
    n_keys = np.zeros(len(texts), np.int64)
    log10 = np.zeros(len(texts))
    unmatched = []
    log_probs = np.append(head["log10"].to_numpy(), 0.0)
    for keys, text_idx in extract_keys(texts):
        head_idx = pc.index_in(keys, head["key"]).fill_null(-1).to_numpy()
        n_keys += np.bincount(text_idx, minlength=len(texts))
        log10 += np.bincount(text_idx, log_probs[head_idx], len(texts))
        unmatched_idx = np.flatnonzero(head_idx < 0)
        unmatched.append(
            pa.table(
                {"owner": text_idx[unmatched_idx], "key": keys.take(unmatched_idx)}
            )
        )
    tail = (
        pa.concat_tables(unmatched)
        .group_by(["owner", "key"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    text_idx, keys, counts = (
        column.combine_chunks() for column in tail.sort_by("owner").columns
    )
    n_known = n_keys - np.bincount(text_idx, counts, len(texts)).astype(np.int64)
    tail_lists = pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays([keys, counts], ["key", "n"]),
    )
    return pa.StructArray.from_arrays(
        [n_keys, n_known, log10, tail_lists], ["n_keys", "n_known", "log10", "rest"]
    )
