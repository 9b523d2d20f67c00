"""Corpus jobs with their production settings. Each job takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopboard.llm import (
    corpus,
    exact_dedup,
    mixing,
    neighbours,
    packing,
    ppm,
    quality,
    scoring,
    simhash,
    toxicity,
    training_order,
    unigram,
    warc,
)
from stopboard.llm.mixing import WILDCARD, MixConfig
from stopboard.llm.tokens import Vocabulary, tokenize
from stopboard.operators.execution import ensure_parallelism
from stopboard.storage.scratch import new_scratch_path, materialize

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
CONTEXT_TOKENS = 4096
SHUFFLE_KEY = 1
NEIGHBOURS, QUERY_ID_STEP = 20, 20
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.5

# Held-out splits excluded from training, as (fold index, number of folds).
CLASSIFIER_HOLD_OUT = (0, 5)
LANGUAGE_MODEL_HOLD_OUT = (2, 7)

# Sources for each curated domain. All other sources default to the web domain.
DOMAIN_SOURCES = {
    "news": ("src8", "src9", "src10", "src11", "src12", "src13"),
    "books": ("src14", "src15", "src16", "src17"),
    "encyclopedia": ("src18", "src19"),
}
_CURATED_DOMAIN_CASES = " ".join(
    f"WHEN source IN {sources} THEN '{name}'"
    for name, sources in DOMAIN_SOURCES.items()
)
DOMAIN = f"CASE {_CURATED_DOMAIN_CASES} ELSE 'web' END"
TARGET_MIX = MixConfig(
    levels=(DOMAIN, "lang", "source"),
    weights={
        ("web",): 45,
        ("news",): 20,
        ("books",): 20,
        ("encyclopedia",): 15,
        (WILDCARD, "en"): 50,
        (WILDCARD, "de"): 18,
        (WILDCARD, "fr"): 18,
        (WILDCARD, "es"): 14,
    },
    max_epochs=2,
)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id in each group as the one to keep."""
    return exact_dedup.find_exact_duplicates(
        corpus.read(spark, sf_dir, "documents")
    ).drop("text_hash")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each id divisible by 20, excluding self-matches."""
    embeddings = corpus.read(spark, sf_dir, "embeddings")
    index = neighbours.build_index(embeddings, NEIGHBOURS)
    return neighbours.search(
        index, embeddings.where(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 4,096 tokens."""
    return build_packing_plan(_read_repartitioned_documents(spark, sf_dir))


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to shards in training order, then read them back and return one row per sequence."""
    shard_dir = new_scratch_path(spark, "shards")
    docs = _read_repartitioned_documents(spark, sf_dir)
    training_order.write_shards(
        docs, Vocabulary.load(TOKENIZER_FILE, END_ID), shard_dir, SHUFFLE_KEY
    )
    sequences = (
        training_order.scan_shards(spark, shard_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return sequences.join(
        training_order.documents_by_sequence(spark, shard_dir), "sequence_no"
    ).select(*sequences.columns, "doc_ids")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 4."""
    return simhash.find_near_duplicates(
        _read_repartitioned_documents(spark, sf_dir)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a PPM model and a unigram baseline."""
    docs = _read_repartitioned_documents(spark, sf_dir)
    held_out = corpus.in_fold(*LANGUAGE_MODEL_HOLD_OUT)
    train_docs = docs.where(~held_out)
    unigram_model = unigram.train(train_docs)
    return scoring.score(docs, words=unigram_model, bytes=ppm.train(train_docs)).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.n_keys").alias("n_tokens"),
        "words.n_known",
        F.lit(unigram_model.n_trained).cast("long").alias("train_tokens"),
        F.col("words.log10").alias("base_score"),
        F.col("bytes.log10").alias("score"),
        F.expr("-bytes.log10 * log2(10) / bytes.n_keys AS bits_per_byte"),
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents and epochs of a corpus-sized data mix with the target domain and language weights."""
    docs = corpus.read(spark, sf_dir, "documents")
    doc_sizes = docs.selectExpr(
        "doc_id",
        f"{DOMAIN} AS domain",
        "lang",
        "source",
        f"{TARGET_MIX.tokens} AS n_tokens",
    )
    return mixing.mix_documents(
        materialize(doc_sizes), replace(TARGET_MIX, tokens="n_tokens")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a byte-level network on the quality labels and return each document's probability of being high quality."""
    docs = corpus.read(spark, sf_dir, "documents")
    model = quality.train(
        docs, get_training_labels(corpus.read(spark, sf_dir, "labels"), "quality")
    )
    return _with_prediction(
        quality.score(ensure_parallelism(docs), model), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, flagged sentence count and highest-scoring flagged sentence."""
    docs = corpus.read(spark, sf_dir, "documents")
    model = toxicity.train(
        docs, get_training_labels(corpus.read(spark, sf_dir, "labels"), "toxic")
    )
    scores = toxicity.score(
        ensure_parallelism(docs), model, TOXICITY_THRESHOLD
    ).selectExpr(
        "doc_id",
        "score",
        "size(offending) AS n_offending",
        "array_max(transform(offending, span -> (span.score, span.sentence))).sentence AS worst_sentence",
    )
    return _with_prediction(scores, TOXICITY_THRESHOLD)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, using revisit records for duplicate payloads, and read back their metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.register(spark)
    warc.write_pages(corpus.read(spark, sf_dir, "pages"), archive_dir)
    return warc.read_pages(spark, archive_dir).drop("url", "payload")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` and pack the chunks into context-length sequences, replacing token ids with a checksum."""
    chunks = tokenize(docs, Vocabulary.load(TOKENIZER_FILE, END_ID), CONTEXT_TOKENS)
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select `label_col` as `label` for the documents outside the held-out fold."""
    return labels.where(~corpus.in_fold(*CLASSIFIER_HOLD_OUT)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _read_repartitioned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(corpus.read(spark, sf_dir, "documents"))


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    held_out = corpus.in_fold(*CLASSIFIER_HOLD_OUT).alias("held_out")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out, "score", predicted, *scores.drop("doc_id", "score").columns
    )
