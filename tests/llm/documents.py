"""Helpers that generate small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

import tests.rows

SYLLABLES = ["ka", "lo", "mi", "ren", "ta", "vu", "sel", "no", "ä", "pri", "do", "é"]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "path",
    "content",
    "ids",
    "length",
    "kept",
    "identity",
    "fingerprint",
    "label",
    "a.b",
]

# Null, empty, blank, very long and non-ASCII texts; duplicate rows; null, negative, duplicate and very large ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "Åsa  ÅSA åsa 日本語 🙂 \x00 é <|endoftext|> it's"),
    (6, "twice the same row, word for word"),
    (6, "twice the same row, word for word"),
    (7, "one id"),
    (7, "with two texts"),
    (None, "no id at all"),
    (None, "One"),
    (-8, "long " * 70_000 + "x" * 5_000),
    (2**62, "The largest id. It ends without a stop"),
]


def generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def sentence(rng: random.Random) -> str:
    return (
        " ".join(generate_word(rng) for _ in range(rng.randint(3, 12))).capitalize()
        + "."
    )


def generate_text(rng: random.Random, n_sentences: int) -> str:
    return " ".join(sentence(rng) for _ in range(n_sentences))


def generate_corpus_rows(
    n_rows: int, seed: int = 0, first_id: int = 100
) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [
        (first_id + i, generate_text(rng, rng.randint(1, 12))) for i in range(n_rows)
    ]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return tests.rows.frame(spark, schema, list(rows))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and extra columns that test for column name collisions."""
    docs_df = create_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(
        n_partitions
    )
    return docs_df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
