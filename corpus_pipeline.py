"""Turn raw documents into packed training sequences: quality filtering, exact and near dedup, mixing and packing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stopboard.llm import corpus, exact_dedup, mixing, quality, queries, simhash
from stopboard.operators.execution import ensure_parallelism
from stopboard.storage.scratch import materialize

# Mixing runs after deduplication, so it only downsamples. Upsampling would reintroduce duplicates.
SINGLE_EPOCH_MIX = replace(queries.TARGET_MIX, corpus_share=0.8, max_epochs=1)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Without labels, keep all rows."""
    model = quality.train(
        docs,
        queries.get_training_labels(corpus.read(spark, sf_dir, "labels"), "quality"),
    )
    return quality.filter_by_quality(
        ensure_parallelism(docs), model, queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens, matching the target weights as closely as the data allows. Null is its own group."""
    wrapped_docs = docs.selectExpr(
        "doc_id", "text", "lang", "source", "struct(*) AS document"
    )
    return mixing.mix_documents(wrapped_docs, SINGLE_EPOCH_MIX).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null or empty text counts as a one-token chunk."""
    return queries.build_packing_plan(ensure_parallelism(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next.

    Every stage except the last only filters rows and preserves any extra columns. All stages accept an empty
    DataFrame.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
