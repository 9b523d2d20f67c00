"""Byte-level prediction by partial matching (PPM) language model (Cleary and Witten, 1984; escapes by Moffat, 1990).

A byte is encoded in the longest context in which it was observed. Each longer context that exists first encodes an
escape, whose count is its number of distinct symbols (method C), and those symbols are excluded from the shorter
contexts. Below the empty context, the model falls back to a uniform distribution over the remaining bytes.

The model is pretrained. Its trie is a table of counts over all training text, in which a context's parent is that
context without its oldest byte. Every symbol in a context also occurs in its parent, so exclusion reduces to one
factor per context, which is folded into its escape probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopboard.llm import arrays, scoring
from stopboard.storage.scratch import materialize, scratch_space

ORDER = 4
MAX_BROADCAST_NGRAMS = 500_000

_ALPHABET_SIZE = 256
_ESCAPE_SYMBOL = -1
_GRAMS_PER_STEP = 1_600_000


def cut_grams(texts: pa.Array, order: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of ASCII-lowercased n-grams: each byte and the `order` bytes before it, as a big-endian integer.

    `PAD_BYTE` pads the context at the start of a text, and is also encoded once as the end-of-text marker.
    """
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    padded = np.insert(
        data, np.concatenate([np.zeros(7, int), offsets[1:]]), arrays.PAD_BYTE
    )
    offsets = offsets + np.arange(len(offsets))
    windows = np.ndarray(offsets[-1], ">i8", padded, strides=1)
    gram_mask = _ALPHABET_SIZE ** (order + 1) - 1
    for start in range(0, len(windows), _GRAMS_PER_STEP):
        grams = windows[start : start + _GRAMS_PER_STEP] & gram_mask
        for position in range(order):
            pad_indices = (offsets[:-1] + position - start)[np.diff(offsets) > position]
            grams[
                pad_indices[(pad_indices >= 0) & (pad_indices < len(grams))]
            ] |= gram_mask - (_ALPHABET_SIZE ** (position + 1) - 1)
        yield pa.array(grams), np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + len(grams)))
        )


def train(
    docs: DataFrame,
    order: int = ORDER,
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> scoring.CountBasedModel:
    """Train a model for `scoring.score` on all of `docs`, with contexts of up to `order` bytes.

    A text's code length in bits is its `log10` times -log2(10). Scoring broadcasts at most `max_broadcast_ngrams`
    16-byte entries. Null texts are treated as empty, duplicate rows each count, and empty input gives a uniform model.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be 0 to 6")
    extract_ngrams = partial(cut_grams, order=order)
    trie = build_trie(scoring.count_keys(docs, extract_ngrams, "BIGINT"), order)
    leaves = _get_leaf_ngrams(trie, order)
    (n_bytes,) = leaves.selectExpr("coalesce(sum(n), 0)").first()
    frequent_ngrams = scoring.select_most_frequent(leaves, max_broadcast_ngrams)
    return scoring.CountBasedModel(
        extract_ngrams, n_bytes, frequent_ngrams, partial(look_up, trie, order)
    )


def build_trie(gram_counts: DataFrame, order: int) -> DataFrame:
    """Build the trie table: one row per (`depth`, `context`, `symbol`), including escapes, with `n` and `log10`."""
    with scratch_space(gram_counts.sparkSession) as checkpoint:
        edges = checkpoint(
            _explode_context_depths(gram_counts, order)
            .groupBy("depth", "context", "symbol")
            .agg(F.sum("n").alias("n"))
        )
        parent = F.expr(_suffix_bytes("context", "greatest(depth - 1, 0)"))
        parent_counts = edges.selectExpr(
            "depth + 1 AS depth", "context AS parent", "symbol", "n AS n_in_parent"
        )
        nodes = checkpoint(
            edges.withColumn("parent", parent)
            .join(parent_counts, ["depth", "parent", "symbol"], "left")
            .groupBy("depth", "context", "parent")
            .agg(
                F.expr("count(*) AS kinds"),
                F.expr("sum(n + 1) AS mass"),
                F.expr("sum(n_in_parent) AS excluded"),
            )
        )
        parents = nodes.selectExpr(
            "depth + 1 AS depth", "context AS parent", "mass AS parent_mass"
        )
        exclusion_factor = f"IF(depth = 0, {_ALPHABET_SIZE} / ({_ALPHABET_SIZE} - kinds), parent_mass / (parent_mass - excluded))"
        escapes = nodes.join(parents, ["depth", "parent"], "left").selectExpr(
            "depth",
            "context",
            f"{_ESCAPE_SYMBOL}L AS symbol",
            "kinds AS n",
            f"log10(kinds / mass * {exclusion_factor}) AS log10",
        )
        symbols = edges.join(nodes, ["depth", "context"]).selectExpr(
            *edges.columns, "log10(n / mass) AS log10"
        )
        return materialize(symbols.union(escapes))


def _get_leaf_ngrams(trie: DataFrame, order: int) -> DataFrame:
    """Return the highest-order n-grams observed in training, as `key`, `n` and `log10`."""
    symbols = trie.where(f"depth = {order} AND symbol <> {_ESCAPE_SYMBOL}")
    return symbols.selectExpr(
        f"{_ALPHABET_SIZE} * context + symbol AS key", "n", "log10"
    )


def look_up(trie: DataFrame, order: int, grams: DataFrame) -> DataFrame:
    """Return the `log10` probability of each distinct `key`'s last byte, and whether the full n-gram was observed."""
    joined = grams.join(_get_leaf_ngrams(trie, order), "key", "left").selectExpr(
        "key", "log10", "log10 IS NOT NULL AS known"
    )
    backoff_scores = _score_unseen_ngrams(
        trie, order, joined.where("NOT known").select("key")
    )
    return joined.where("known").union(backoff_scores.withColumn("known", F.lit(False)))


def _score_unseen_ngrams(trie: DataFrame, order: int, grams: DataFrame) -> DataFrame:
    """Score unseen n-grams by backoff: the byte's `log10` in the longest context containing it, plus the escapes."""
    lookups = _explode_context_depths(grams, order).withColumn(
        "symbol", F.explode(F.array("symbol", F.lit(_ESCAPE_SYMBOL)))
    )
    join_keys = ["depth", "context", "symbol"]
    # Every n-gram joins to the few shortest contexts. Broadcast them (at most 257 * 257 rows) to avoid skew.
    shallow_matches = lookups.where("depth <= 1").join(
        F.broadcast(trie.where("depth <= 1")), join_keys, "left"
    )
    deep_matches = lookups.where("depth > 1").join(trie.where("depth > 1"), join_keys)
    scores_by_depth = (
        shallow_matches.unionByName(deep_matches)
        .groupBy("key")
        .agg(
            *(
                F.expr(
                    f"max(IF(depth = {depth} AND symbol {operator} {_ESCAPE_SYMBOL}, log10, NULL)) AS {name}_{depth}"
                )
                for depth in range(order + 1)
                for name, operator in (("match", "<>"), ("escape", "="))
            )
        )
    )
    log_prob = F.lit(-log10(_ALPHABET_SIZE))
    for depth in range(order + 1):
        log_prob = F.coalesce(
            f"match_{depth}", F.coalesce(f"escape_{depth}", F.lit(0.0)) + log_prob
        )
    return scores_by_depth.select("key", log_prob.alias("log10"))


def _suffix_bytes(value: str, n_bytes: str) -> str:
    return f"{value} & (shiftleft(1L, 8 * {n_bytes}) - 1)"


def _explode_context_depths(grams: DataFrame, order: int) -> DataFrame:
    return grams.selectExpr("*", f"explode(sequence(0, {order})) AS depth").selectExpr(
        "*",
        f"{_suffix_bytes('shiftright(key, 8)', 'depth')} AS context",
        "key & 255 AS symbol",
    )
