"""Corpus table access and the conventions shared by all document operators.

A document is a row with an integer `doc_id` and a `text`. Null text is treated as empty. Operators read only the
columns they reference explicitly, so other columns may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOC_ID = "CAST(doc_id AS BIGINT)"
TEXT = "coalesce(CAST(text AS STRING), '')"
TEXT_HASH = f"xxhash64({TEXT})"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`, replacing invalid UTF-8 bytes with U+FFFD."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"make_valid_utf8({TEXT}) AS text")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, is `fold`. A null id is in every fold."""
    return F.expr(
        f"coalesce(crc32(CAST({DOC_ID} AS STRING)) % {n_folds} = {fold}, true)"
    )


def filter_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` that match `selected_keys` on `doc_id` and `text_hash`, one unmodified row per key."""
    # A string join key has the same type on both sides, so the join can reuse the window's shuffle of the documents.
    join_key_expr = "concat_ws(':', {}, {}) AS identity".format
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        docs.selectExpr("struct(*) AS row", join_key_expr(DOC_ID, TEXT_HASH))
        .withColumn(
            "repeat",
            F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker)),
        )
        .where("repeat = 1")
        .join(
            selected_keys.selectExpr(join_key_expr("doc_id", "text_hash")).distinct(),
            "identity",
        )
        .select("row.*")
    )
