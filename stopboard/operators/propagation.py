"""Iterative algorithms that propagate values along directed edges until convergence: PageRank and shortest paths.

Each iteration is one join and one aggregation. A self-loop keeps every node in the result, so an iteration reads the
previous result only once and several iterations can run as one Spark job. Lineage is truncated after each job.
The join is null-safe so that Spark can split the skewed partitions of high-degree nodes (see `skew_safe_join`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopboard.operators.execution import skew_safe_join, union_all
from stopboard.storage.scratch import materialize, scratch_space

ITERATIONS_PER_JOB = 8


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.008,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from weighted edges (`src`, `dst`, `weight`) without self-loops.

    Scores sum to 1, and each has a relative error of at most `tolerance`. A dangling node (one with no outgoing
    edges) distributes its score across all nodes. This only scales the solution, so the final normalisation handles
    it and no iteration needs a global sum.

    Each job's score deltas are the previous job's deltas propagated along the edges. The converged scores are built
    the same way from `base`, the scores after one job starting from zero. Once every delta is within a given fraction
    of its base, every score is therefore within that fraction of its converged value, and high-degree nodes need no
    extra iterations.
    """
    out_weights_df = edges_df.groupBy("src").agg(F.sum("weight").alias("total"))
    normalized_edges_df = skew_safe_join(edges_df, out_weights_df, ["src"]).selectExpr(
        "src", "dst", f"{damping}D * weight / total AS share"
    )
    self_loops_df = nodes_df.selectExpr("node AS src", "node AS dst", "0D AS share")
    join_condition = F.expr("src <=> node")
    dst_node = F.expr("dst AS node")
    aggregates = [
        F.expr(f"{1 - damping}D + sum(share * {name}) AS {name}")
        for name in ("score", "base")
    ]

    with scratch_space(nodes_df.sparkSession) as checkpoint:
        transitions_df = checkpoint(normalized_edges_df.unionByName(self_loops_df))

        def run_iterations(scores_df: DataFrame) -> DataFrame:
            for _ in range(ITERATIONS_PER_JOB):
                scores_df = (
                    transitions_df.join(scores_df, join_condition)
                    .groupBy(dst_node)
                    .agg(*aggregates)
                )
            return checkpoint(scores_df)

        scores_df = run_iterations(
            nodes_df.selectExpr("node", "1D AS score", "0D AS base")
        )
        base_scores_df = scores_df.select("node", "base")
        while True:
            previous_df, scores_df = scores_df.selectExpr(
                "node", "score AS before"
            ), run_iterations(scores_df)
            comparison_df = (
                scores_df.drop("base")
                .join(previous_df, "node")
                .join(base_scores_df, "node")
            )
            # Reserve half of the tolerance for error in the total used for normalisation.
            if comparison_df.where(
                f"abs(score - before) > {tolerance / 2}D * base"
            ).isEmpty():
                break
        total = scores_df.agg(F.sum("score")).scalar()
        return materialize(
            scores_df.select("node", (F.col("score") / total).alias("score"))
        )


def shortest_paths(
    sources_df: DataFrame, edges_df: DataFrame, next_label: Column
) -> DataFrame:
    """Compute the minimum `label` of each `node` reachable from `sources_df` (`node`, `label`).

    `next_label` computes the label at `dst` from the `label` at `src` and the edge's columns, or null if the edge
    cannot be traversed. It must never decrease the label. Nodes may be structs, which allows several searches to run
    at once. Each job starts from the frontier of changed labels, so converged parts of the graph are not reprocessed.
    """
    nodes_df = union_all(
        [sources_df.selectExpr("node AS dst"), edges_df.select("dst")]
    ).distinct()
    self_loops_df = nodes_df.selectExpr("*", "dst AS src")
    previous_label = F.when(F.expr("src = dst"), F.col("label"))
    candidate_label = F.coalesce(previous_label, F.when(F.col("changed"), next_label))
    join_condition = F.expr("src <=> node") & candidate_label.isNotNull()
    dst_node = F.expr("dst AS node")
    min_label = F.min(candidate_label)
    aggregates = (
        min_label.alias("label"),
        (~min_label.eqNullSafe(F.min(previous_label))).alias("changed"),
    )

    with scratch_space(sources_df.sparkSession) as checkpoint:
        all_edges_df = checkpoint(
            union_all([edges_df.where("src <> dst"), self_loops_df])
        )
        labels_df = sources_df.withColumn("changed", F.lit(True))
        while not (frontier_df := labels_df.where("changed")).isEmpty():
            for _ in range(ITERATIONS_PER_JOB):
                frontier_df = (
                    all_edges_df.join(frontier_df, join_condition)
                    .groupBy(dst_node)
                    .agg(*aggregates)
                )
            # Nodes whose label did not improve leave the frontier, as their best label has already been propagated.
            by_node = (
                labels_df.withColumn("changed", F.lit(False))
                .unionByName(frontier_df)
                .groupBy("node")
            )
            labels_df = checkpoint(
                by_node.agg(F.min(F.struct("label", "changed")).alias("best")).select(
                    "node", "best.*"
                )
            )
        return materialize(labels_df.drop("changed"))
