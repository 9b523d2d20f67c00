"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node the neighbour with the lowest random rank as its representative, then contracts
the graph to those representatives. This removes a constant fraction of the nodes on average, so even a long path
converges in a logarithmic number of iterations over a shrinking graph. Each task first computes the components of
its local edges, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.storage.scratch import materialize, scratch_space

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` of an undirected graph (`src`, `dst`) with a representative node ID as its `component`.

    Nodes with no edge to another node are omitted.
    """
    with scratch_space(edges.sparkSession) as checkpoint:
        remaining_edges = edges.select("src", "dst").where("src <> dst").distinct()
        contractions: list[DataFrame] = []
        while not contractions or not remaining_edges.isEmpty():
            local_roots = checkpoint(
                _find_local_components(
                    remaining_edges, len(contractions), edges_per_block
                )
            )
            representatives = checkpoint(
                local_roots.groupBy("node").agg(
                    F.expr("min(struct(rank, root)).root AS component")
                )
            )
            contractions.append(representatives)
            remaining_edges = checkpoint(
                local_roots.join(representatives.toDF("node", "src"), "node")
                .join(representatives.toDF("root", "dst"), "root")
                .where("src <> dst")
                .select("src", "dst")
                .distinct()
            )
        labels = contractions.pop()
        for representatives in reversed(contractions):
            joined = representatives.join(
                labels.toDF("component", "merged"), "component", "left"
            )
            labels = joined.selectExpr(
                "node", "coalesce(merged, component) AS component"
            )
        return materialize(labels)


def assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes`, joining on `node`. An isolated node is its own component."""
    return nodes.join(connected_components(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_local_components(
    edges: DataFrame, seed: int, edges_per_block: int
) -> DataFrame:
    """Within each block of edges, map every `node` to its component's `root`, the node with the lowest `rank`."""

    def find_block_roots(block: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.concat_arrays(
            block["src"].chunks + block["dst"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[node_indices] = np.concatenate(
            [block["src_rank"].to_numpy(), block["dst_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks, kind="stable")
        src, dst = np.split(np.argsort(rank_order)[node_indices], 2)
        parent = np.arange(len(ranks))
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            roots_differ = parent[src] != parent[dst]
            src = parent[src[roots_differ]]
            dst = parent[dst[roots_differ]]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.table(
            {
                "node": nodes,
                "root": nodes.take(parent),
                "rank": ranks[rank_order][parent],
            }
        ).to_batches(65_536)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, n_edges = [], 0
        for batch in batches:
            block.append(batch)
            n_edges += batch.num_rows
            if n_edges >= edges_per_block:
                yield from find_block_roots(pa.Table.from_batches(block))
                block, n_edges = [], 0
        if n_edges:
            yield from find_block_roots(pa.Table.from_batches(block))

    id_type = edges.schema["src"].dataType.simpleString()
    # Rebalancing co-locates each node's edges while splitting the skewed partitions of high-degree nodes.
    ranked_edges = edges.hint("rebalance", "src").selectExpr(
        "src",
        "dst",
        f"xxhash64({seed}, src) AS src_rank",
        f"xxhash64({seed}, dst) AS dst_rank",
    )
    return ranked_edges.mapInArrow(
        process_partition, f"node {id_type}, root {id_type}, rank BIGINT"
    )
