"""Mix sources to target weights by allocating token budgets down a hierarchy such as domain, language, source.

A node's supply is its subtree's token count times `max_epochs`. A parent's budget is split among its children by
weight. Each child is capped at its supply and any shortfall is redistributed to its siblings, so a shortfall
propagates to an ancestor only when all siblings are exhausted. Each leaf then samples its documents in epochs, each
with a different seeded order, until its budget is met.

Only the DataFrame API is used. To avoid sorting all documents in a leaf, a histogram of their ranks locates the bucket
containing the budget cutoff. Only that bucket, about the square root of the leaf's size, is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopboard.llm import corpus
from stopboard.llm.draws import sort_by_hash, with_unique_hashes
from stopboard.operators.ordered import with_running_sum
from stopboard.storage.scratch import materialize, scratch_space

WILDCARD = "*"

# Approximate token count: words separated by ASCII whitespace, plus one end-of-document token.
WORD_TOKENS = rf"regexp_count({corpus.TEXT}, '[^\\x20\\x09-\\x0D]+') + 1L"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mixture.

    `levels` are SQL expressions for the node names, top level first. `weights` maps a path such as `("web", "en")` to
    that node's weight relative to its siblings; `WILDCARD` matches any name. The last matching entry takes precedence,
    the default weight is 1, and a weight of 0 excludes the subtree. The budget is `total_tokens` if set, otherwise
    `corpus_share` times the corpus token count. `tokens` is a SQL expression for a document's token count.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    levels: Sequence[str] = ("domain", "lang", "source")
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    tokens: str = WORD_TOKENS
    seed: int = 0

    def __post_init__(self) -> None:
        values = [
            *self.weights.values(),
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if not all(isfinite(value) and value >= 0 for value in values):
            raise ValueError(
                "weights, budgets and epochs must be finite and not negative"
            )
        if not self.levels or not all(
            0 < len(path) <= len(self.levels) for path in self.weights
        ):
            raise ValueError("every weight needs a path within the levels")

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at `depth` on a row's `path`."""
        weight = F.lit(1.0)
        for pattern, value in self.weights.items():
            if len(pattern) == depth:
                matches = F.lit(True)
                for position, name in enumerate(pattern):
                    if name != WILDCARD:
                        matches &= F.col("path")[position].eqNullSafe(F.lit(name))
                weight = F.when(matches, float(value)).otherwise(weight)
        return weight


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled documents with all their columns, once per zero-based `epoch` in which they appear.

    Each leaf takes the shortest prefix of its epochs that meets its budget, so it overshoots by less than one document.
    If the budget exceeds the total supply, the entire supply is returned. The result is independent of partitioning.

    A null name is treated as a regular node, and a null or negative token count as 0. Rows with the same or a null
    `doc_id` are ordered consecutively by content hash, and the budget cutoff may fall among them. Empty input returns
    no rows. An existing `epoch` column is replaced.
    """
    plan = build_mix_plan(docs, config)
    ranked = (
        docs.drop("epoch")
        .select(F.struct("*").alias("document"), *_document_size_columns(config))
        .join(plan.drop("n_docs", "tokens", "budget"), "path")
        .withColumn("rank", _sampling_rank(config))
    )
    flagged = ranked.selectExpr(
        "document", "full_epochs", "rank <= last_rank AS once_more"
    )
    if not plan.where("n_last > 1").isEmpty():
        is_tied = F.expr("rank <=> last_rank AND n_last > 1")
        flagged = flagged.where(~is_tied).union(
            _break_ties(ranked.where(is_tied), config.seed)
        )
    return (
        flagged.withColumn("n_epochs", F.expr("full_epochs + IF(once_more, 1, 0)"))
        .where("n_epochs > 0")
        .selectExpr("document.*", "explode(sequence(0, n_epochs - 1)) AS epoch")
    )


def build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per leaf with its `path`, `n_docs`, `tokens`, `budget` and `full_epochs`.

    For a final partial epoch, `last_rank` is the cutoff, shared by `n_last` rows that must supply `last_tokens` tokens.
    """
    with scratch_space(docs.sparkSession) as checkpoint:
        doc_sizes = checkpoint(docs.select(*_document_size_columns(config)))
        totals = checkpoint(
            doc_sizes.groupBy("path").agg(
                F.count("*").alias("n_docs"), F.sum("tokens").alias("tokens")
            )
        )
        leaves = checkpoint(
            totals.join(_allocate_leaf_budgets(totals, config), "path").withColumn(
                "full_epochs", F.expr("CAST(budget DIV greatest(tokens, 1) AS INT)")
            )
        )
        return materialize(
            leaves.join(_find_cutoff_ranks(doc_sizes, leaves, config), "path", "left")
        )


def _document_size_columns(config: MixConfig) -> list[Column]:
    """Return column expressions for a document's `path`, `doc_id` and `tokens`."""
    return [
        F.array(*(F.expr(level).cast("string") for level in config.levels)).alias(
            "path"
        ),
        F.expr(corpus.DOC_ID).alias("doc_id"),
        F.expr(f"greatest(CAST({config.tokens} AS BIGINT), 0) AS tokens"),
    ]


def _sampling_rank(config: MixConfig) -> Column:
    """Return a hash in [0, 2**63) that orders documents within their leaf's final partial epoch."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "full_epochs", "doc_id"), 1
    )


def _allocate_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    depths = range(1, len(config.levels) + 1)
    is_included = F.array_min(F.array(*map(config.weight, depths))) > 0
    leaves = leaves.withColumn(
        "supply", F.when(is_included, F.col("tokens") * config.max_epochs).otherwise(0)
    )
    target_tokens = F.coalesce(
        F.lit(config.total_tokens), F.floor(F.sum("tokens") * config.corpus_share)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        F.least(target_tokens, F.sum("supply")).alias("budget")
    )
    for depth in depths:
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("supply").alias("supply"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": config.weight(depth),
                }
            )
        )
        budgets = _allocate_sibling_budgets(
            nodes.join(budgets.toDF("parent", "available"), "parent")
        )
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: each node gets `min(supply, level * weight)` at the level that exhausts `available`."""
    siblings = Window.partitionBy("parent")
    saturation_level = F.try_divide("supply", "weight")
    preceding_nodes = siblings.orderBy(
        saturation_level.asc(), F.asc("path")
    ).rowsBetween(Window.unboundedPreceding, -1)
    remaining_nodes = siblings.orderBy(
        saturation_level.desc(), F.desc("path")
    ).rowsBetween(Window.unboundedPreceding, 0)
    # The level assuming only the preceding nodes are saturated. Each candidate is a lower bound; the maximum is exact.
    candidate_level = F.try_divide(
        F.col("available")
        - F.coalesce(F.sum("supply").over(preceding_nodes), F.lit(0)),
        F.sum("weight").over(remaining_nodes),
    )
    # Distribute tokens lost to rounding by the largest remainder method, so that budgets sum exactly.
    remainder_rank = F.row_number().over(
        siblings.orderBy(F.expr("whole = supply"), F.expr("whole - share"), "path")
    )
    return (
        nodes.withColumn("guess", candidate_level)
        .withColumn(
            "share", F.least("supply", F.max("guess").over(siblings) * F.col("weight"))
        )
        .withColumn("whole", F.floor("share"))
        .withColumn(
            "extra",
            remainder_rank <= F.col("available") - F.sum("whole").over(siblings),
        )
        .selectExpr("path", "whole + CAST(extra AS BIGINT) AS budget")
    )


def _find_cutoff_ranks(
    doc_sizes: DataFrame, leaves: DataFrame, config: MixConfig
) -> DataFrame:
    """Return `last_rank`, `n_last` and `last_tokens` for each leaf that ends with a partial epoch."""

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy(order_col)
        ) - F.col("tokens")
        return (
            df.groupBy("path", "missing", order_col)
            .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n_last"))
            .withColumn("missing", F.col("missing") - preceding_tokens)
            .where("missing > 0 AND missing <= tokens")
            .drop("tokens")
        )

    remaining_budgets = leaves.selectExpr(
        "path", "n_docs", "full_epochs", "budget - full_epochs * tokens AS missing"
    )
    ranked = (
        doc_sizes.join(remaining_budgets.where("missing > 0"), "path")
        .withColumn("rank", _sampling_rank(config))
        .withColumn(
            "bucket",
            F.expr("shiftright(rank, 63 - CAST(ceil(log2(n_docs) / 2) AS INT))"),
        )
    )
    cutoff_bucket_docs = ranked.drop("missing").join(
        find_cutoff(ranked, "bucket"), ["path", "bucket"]
    )
    cutoffs = find_cutoff(cutoff_bucket_docs, "rank")
    return cutoffs.selectExpr(
        "path", "rank AS last_rank", "n_last", "missing AS last_tokens"
    )


def _break_ties(tied_docs: DataFrame, seed: int) -> DataFrame:
    """Set `once_more` for rows tied at the cutoff rank. They may be most of the corpus, so the work is distributed."""
    hashed = with_unique_hashes(
        materialize(
            tied_docs.withColumn("draw", F.xxhash64(F.lit(seed), F.to_json("document")))
        ),
        "draw",
    )
    running_totals = with_running_sum(
        hashed, sort_by_hash(["path"], "draw"), F.col("tokens"), "so_far"
    )
    return running_totals.selectExpr(
        "document", "full_epochs", "so_far - tokens < last_tokens AS once_more"
    )
