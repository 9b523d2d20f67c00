"""Word-level unigram model with add-one (Laplace) smoothing, used as a baseline for other language models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.llm import arrays, scoring
from stopboard.storage.scratch import materialize

MAX_BROADCAST_WORDS = 500_000

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_MAX_BROADCAST_WORD_LENGTH = 32


def cut_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Lowercase ASCII letters, split on ASCII whitespace and add one end token per text."""
    words, text_indices = arrays.split_words(pc.ascii_lower(texts))
    end_tokens = pa.array([_END_TOKEN] * len(texts), words.type)
    yield pa.concat_arrays([words, end_tokens]), np.concatenate(
        [text_indices, np.arange(len(texts))]
    )


def train(
    docs: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> scoring.CountBasedModel:
    """Train a unigram model on all tokens in `docs`.

    With N total tokens and vocabulary size V, a token with count c has probability (c + 1) / (N + V + 1). Scoring
    broadcasts at most `max_broadcast_words` words of up to 32 bytes each. For empty input, every probability is 1.
    """
    counts_df = materialize(scoring.count_keys(docs, cut_words, "STRING"))
    n_tokens, vocab_size = counts_df.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    log_prob = F.expr(
        f"log10((coalesce(n, 0) + 1) / {n_tokens + vocab_size + 1}D) AS log10"
    )
    top_df = scoring.select_most_frequent(
        counts_df.where(F.octet_length("key") <= _MAX_BROADCAST_WORD_LENGTH),
        max_broadcast_words,
    )

    def lookup_log_probs(words_df: DataFrame) -> DataFrame:
        return words_df.join(counts_df, "key", "left").select(
            "key", log_prob, F.col("n").isNotNull().alias("known")
        )

    return scoring.CountBasedModel(
        cut_words, n_tokens, top_df.select("key", log_prob), lookup_log_probs
    )
