"""Approximate maximum inner product search using an inverted file (IVF) index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. A query first scans its closest lists to get a
lower bound on its k-th best score, then uses that bound to prune candidates in its remaining lists.

The lists are concatenated and split into equal-sized shards. A query is shuffled once to each shard it needs,
regardless of how many lists it probes there. Each shard's queries are hash-partitioned into parts of bounded size, so
neither a large list nor a frequently probed one causes task skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopboard.llm import arrays
from stopboard.llm.dimension_scan import (
    COLUMNS_PER_BLOCK,
    Vectors,
    compute_critical_ratios,
    scan_top_k,
)
from stopboard.storage.scratch import materialize, scratch_space

SAMPLE_ROWS = 20_000
TARGET_RECALL = 0.97
SIGNIFICANCE = 0.002
BLOCK_ROWS = 1024
SHARD_BYTES = 32 * 2**20

_SAMPLE_ROWS_PER_LIST = 32
_CLUSTERING_PASSES = 10
_TUNING_QUERIES = 400
_INITIAL_PROBES_DIVISOR = 8


@dataclass(frozen=True)
class Quantiser:
    """Coarse quantiser: a random `rotation`, list `centroids` in the rotated space, and the `probes` per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def vectors(self, batch: pa.Table | pa.RecordBatch) -> Vectors:
        return _rotate_vectors(batch, self.rotation)

    def rows_in(self, n_bytes: int) -> int:
        """Return the number of double-precision vectors that fit in `n_bytes`, with a minimum of 1."""
        return max(1, n_bytes // self.rotation[0].nbytes)

    def with_lists(self, df: DataFrame, n_lists: int) -> DataFrame:
        """Add a `lists` column with the ids of the `n_lists` centroids nearest to each `vector`, nearest first."""

        def assign_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ROWS):
                    chunk = batch[start : start + BLOCK_ROWS]
                    nearest = np.argsort(
                        -self.vectors(chunk).directions @ self.centroids.T
                    )[:, :n_lists]
                    offsets = np.arange(len(chunk) + 1) * n_lists
                    yield chunk.append_column(
                        "lists", pa.ListArray.from_arrays(offsets, nearest.ravel())
                    )

        return df.mapInArrow(
            assign_lists, "id BIGINT, vector ARRAY<DOUBLE>, lists ARRAY<BIGINT>"
        )


@dataclass(frozen=True)
class VectorIndex:
    """Sharded IVF index. `blocks` has one row per (`shard`, `list`, `block`), with its `Vectors` arrays as bytes.

    List n spans shards `first_shards[n]` to `last_shards[n]`, inclusive.
    """

    quantiser: Quantiser
    blocks: DataFrame
    first_shards: np.ndarray
    last_shards: np.ndarray


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the valid rows, with `vec_id` as `id` and `embedding` as `vector`.

    Drops rows with a null id and vectors that are null, empty, all zero or contain a null or non-finite component.
    Valid rows are deduplicated by id, keeping the maximum vector. Other columns are ignored.
    """
    return (
        df.selectExpr(
            "CAST(vec_id AS BIGINT) AS id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        .where(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
        )
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def build_index(
    df: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
    shard_bytes: int = SHARD_BYTES,
    seed: int = 0,
) -> VectorIndex:
    """Index every row that passes `filter_valid_vectors`. Shorter vectors are zero-padded.

    Only the centroids and probe count are fitted on a sample, of at most `sample_rows`. The probe count is tuned to
    reach `target_recall` at `k` on that sample: a few lists for clustered vectors, most lists for noise.
    Each shard holds about `shard_bytes` of vectors, or less if needed to give every core a shard.
    """
    with scratch_space(spark := df.sparkSession) as checkpoint:
        vectors = checkpoint(filter_valid_vectors(df))
        n_rows, n_dims = vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        sample_key = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(n_rows, 1)))
        sample = (
            vectors.where(sample_key < sample_rows)
            .orderBy(sample_key, "id")
            .limit(sample_rows)
            .toArrow()
        )
        n_lists = max(1, min(isqrt(n_rows) // 2, len(sample) // _SAMPLE_ROWS_PER_LIST))
        quantiser = _fit_quantiser(
            sample, n_dims, n_lists, k, target_recall, np.random.default_rng(seed)
        )

        def encode_block(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            block = quantiser.vectors(group.sort_by("id"))
            fields = {name: [values.tobytes()] for name, values in vars(block).items()}
            return pa.table(
                {"shard": [key[0]], "list": [key[1]], "block": [key[2]], **fields}
            )

        assigned = checkpoint(
            quantiser.with_lists(vectors, 1).selectExpr(
                "id", "vector", "lists[0] AS list"
            )
        )
        counts = dict(assigned.groupBy("list").count().collect())
        sizes = np.array(
            [counts.get(list_id, 0) for list_id in range(len(quantiser.centroids))]
        )
        starts = arrays.lengths_to_offsets(sizes)[:-1]
        rows_per_core = -(-n_rows // spark.sparkContext.defaultParallelism)
        shard_rows = max(block_rows, min(quantiser.rows_in(shard_bytes), rows_per_core))
        position_sql = f"pmod(xxhash64(id), {_array_literal(sizes)}[list])"
        sharded = assigned.selectExpr(
            "*",
            f"({_array_literal(starts)}[list] + {position_sql}) DIV {shard_rows} AS shard",
            f"{position_sql} DIV {block_rows} AS block",
        )
        schema = "shard BIGINT, list BIGINT, block BIGINT, ids BINARY, originals BINARY, norms BINARY, columns BINARY"
        blocks = materialize(
            sharded.groupBy("shard", "list", "block").applyInArrow(encode_block, schema)
        )
    return VectorIndex(
        quantiser,
        blocks,
        starts // shard_rows,
        (starts + np.maximum(sizes - 1, 0)) // shard_rows,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    significance: float = SIGNIFICANCE,
    part_rows: int | None = None,
) -> DataFrame:
    """Return the approximate top `k` neighbours by inner product for each valid query, excluding its own id.

    The columns are `query_id`, `rank` (one-based), `vec_id` and `score`, the exact inner product in double precision.
    Ties are broken by smallest id. A query whose closest lists hold fewer than `k` rows scans all lists. Each pruning
    test drops a true neighbour with probability at most `significance`. An empty index returns no rows, and a query
    with more dimensions than the index supports raises an error. Each task processes about `part_rows` queries at a
    time, by default as many as fit in `SHARD_BYTES`.
    """
    quantiser = index.quantiser
    n_lists = len(index.quantiser.centroids)
    critical_ratios = compute_critical_ratios(
        len(quantiser.rotation) // COLUMNS_PER_BLOCK, significance
    )
    n_initial_probes = -(-quantiser.probes // _INITIAL_PROBES_DIVISOR)
    routed_queries = materialize(
        quantiser.with_lists(filter_valid_vectors(queries), quantiser.probes)
    )

    def probe_lists(
        query_df: DataFrame, lower_bound: Column, lists: Column
    ) -> DataFrame:
        probes = query_df.select(
            "id", "vector", lower_bound.alias("floor"), lists.alias("lists")
        )
        return _scan_shards(
            index,
            probes,
            k,
            critical_ratios,
            part_rows or quantiser.rows_in(SHARD_BYTES),
        )

    unbounded = F.lit(-np.inf)
    initial_lists = F.slice("lists", 1, n_initial_probes)
    initial_top_k = materialize(
        _select_top_k(probe_lists(routed_queries, unbounded, initial_lists), k)
    )
    lower_bounds = initial_top_k.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    remaining_lists = F.array_except(
        F.expr(f"IF(floor IS NULL, sequence(0L, {n_lists - 1}L), lists)"), initial_lists
    )
    candidates = probe_lists(
        routed_queries.join(lower_bounds, "id", "left"),
        F.coalesce("floor", unbounded),
        remaining_lists,
    )
    return _select_top_k(initial_top_k.drop("rank").union(candidates), k)


def exact_search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force `search` that scans every list and never prunes a possible neighbour."""
    exhaustive_quantiser = replace(
        index.quantiser, probes=len(index.quantiser.centroids)
    )
    return search(
        replace(index, quantiser=exhaustive_quantiser), queries, k, significance=0
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """Return the recall at `k` of `search` against `exact_search`, or 1 if there are no true neighbours."""
    approx_results = search(index, queries, k).select(
        "query_id", "vec_id", F.lit(1.0).alias("found")
    )
    joined = exact_search(index, queries, k).join(
        approx_results, ["query_id", "vec_id"], "left"
    )
    return joined.selectExpr("coalesce(avg(coalesce(found, 0)), 1)").first()[0]


def _rotate_vectors(batch: pa.Table | pa.RecordBatch, rotation: np.ndarray) -> Vectors:
    vectors = pa.table(batch)["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > len(rotation):
        raise ValueError(
            f"the index has room for {len(rotation)} dimensions, not {lengths.max()}"
        )
    originals = np.zeros((len(batch), len(rotation)))
    originals.flat[
        arrays.concat_ranges(np.arange(len(batch)) * len(rotation), lengths)
    ] = vectors.flatten().to_numpy()
    return Vectors.rotate(batch["id"].to_numpy(), originals, rotation)


def _fit_quantiser(
    sample: pa.Table,
    n_dims: int,
    n_lists: int,
    k: int,
    target_recall: float,
    rng: np.random.Generator,
) -> Quantiser:
    """Fit spherical k-means on half of the sample and tune the probe count on the held-out half."""
    n_dims = -(-n_dims // COLUMNS_PER_BLOCK) * COLUMNS_PER_BLOCK
    rotation = np.linalg.qr(rng.normal(size=(n_dims, n_dims))).Q
    if n_lists == 1:
        return Quantiser(rotation, np.zeros((1, n_dims), np.float32), 1)
    vectors = _rotate_vectors(sample, rotation)
    directions = vectors[0::2].directions
    holdout = vectors[1::2]
    centroids = rng.permutation(np.unique(directions, axis=0))[:n_lists]
    for _ in range(_CLUSTERING_PASSES):
        np.add.at(centroids, (directions @ centroids.T).argmax(axis=1), directions)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)

    centroid_scores = holdout.directions @ centroids.T
    scores = holdout.directions[:_TUNING_QUERIES] @ holdout.directions.T * holdout.norms
    np.fill_diagonal(scores, -np.inf)
    neighbour_lists = centroid_scores.argmax(axis=1)[np.argsort(-scores)[:, :k]]
    probe_ranks = np.take_along_axis(
        np.argsort(np.argsort(-centroid_scores[:_TUNING_QUERIES])),
        neighbour_lists,
        axis=1,
    )
    return Quantiser(
        rotation,
        centroids,
        int(np.quantile(probe_ranks, target_recall, method="higher")) + 1,
    )


def _array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


def _scan_shards(
    index: VectorIndex,
    probes: DataFrame,
    k: int,
    critical_ratios: np.ndarray,
    part_rows: int,
) -> DataFrame:
    """Cogroup each partition of a shard's queries with that shard's blocks, and scan each query's `lists`."""
    quantiser = index.quantiser
    first_shards = _array_literal(index.first_shards)
    last_shards = _array_literal(index.last_shards)

    def scan_shard(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        probed_blocks = _iter_probed_blocks(
            queries["lists"].combine_chunks(), blocks, k
        )
        results = scan_top_k(
            quantiser.vectors(queries),
            probed_blocks,
            k,
            queries["floor"].to_numpy(),
            critical_ratios,
        )
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    shards = F.expr(
        f"array_distinct(flatten(transform(lists, n -> sequence({first_shards}[n], {last_shards}[n]))))"
    )
    lists_in_shard = F.expr(
        f"filter(lists, n -> {first_shards}[n] <= shard AND shard <= {last_shards}[n])"
    )
    probes_by_shard = probes.withColumn("shard", F.explode(shards)).withColumn(
        "lists", lists_in_shard
    )
    part_counts = materialize(
        probes_by_shard.groupBy("shard").agg(
            F.ceil(F.count("*") / part_rows).alias("n_parts")
        )
    )
    grouped_queries, grouped_blocks = (
        df.join(part_counts, "shard")
        .selectExpr("* EXCEPT (n_parts)", f"{salt_sql} AS part")
        .groupBy("shard", "part")
        for df, salt_sql in (
            (probes_by_shard, "pmod(xxhash64(id), n_parts)"),
            (index.blocks, "explode(sequence(0L, n_parts - 1))"),
        )
    )
    return grouped_queries.cogroup(grouped_blocks).applyInArrow(
        scan_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )


def _iter_probed_blocks(
    lists: pa.ListArray, blocks: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, Vectors]]:
    """Yield `(query_indices, block)` for each probed block, identifying the queries whose `lists` include it."""
    probed_lists = lists.flatten().to_numpy()
    parent_indices = pc.list_parent_indices(lists).to_numpy()
    for row_index in np.lexsort(
        (blocks["block"].to_numpy(), blocks["list"].to_numpy())
    ):
        query_indices = parent_indices[
            probed_lists == blocks["list"][row_index].as_py()
        ]
        if len(query_indices):
            (row,) = blocks.slice(row_index, 1).to_pylist()
            ids = np.frombuffer(row["ids"], np.int64)
            block = Vectors(
                ids,
                np.frombuffer(row["originals"]).reshape(len(ids), -1),
                np.frombuffer(row["norms"]),
                np.frombuffer(row["columns"], np.float32).reshape(
                    -1, len(ids), COLUMNS_PER_BLOCK
                ),
            )
            # Only the first k + 1 duplicates of a vector can reach the top k, allowing for one being the query itself.
            yield query_indices, block.first_copies(k + 1)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
