"""Near-duplicate detection with SimHash (Charikar, 2002), using deletion variants to generate candidates.

If two 64-bit fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment differs by
at most one bit. Replacing that bit with a wildcard makes the segments equal, so an equi-join on the single-wildcard
variants of all segments finds every matching pair.

A *cell* is a bucket of fingerprints that share a value in one segment. Variants are generated per cell rather than per
document, so at most two cells share a join key regardless of data skew. Large cells are split into posting lists of
bounded length, and list pairs are verified in parallel across the cluster. Each task returns a spanning forest of its
matches instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopboard.llm import arrays, corpus
from stopboard.operators.components import assign_components
from stopboard.operators.execution import skew_safe_join
from stopboard.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
LIST_LENGTH = 8192

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_CANDIDATES_PER_BATCH = 2**20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes, counting duplicates.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than `shingle_words` forms a
    single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's `doc_id`, `text_hash` and `fingerprint` (stored as a signed 64-bit integer)."""

    @F.arrow_udf("BIGINT")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = (fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.uint64).view(np.int64))

    return docs.select(
        F.expr(corpus.DOC_ID).alias("doc_id"),
        F.expr(corpus.TEXT_HASH).alias("text_hash"),
        fingerprint_udf(F.expr(corpus.TEXT).cast("binary")).alias("fingerprint"),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Returns the columns of
    `compute_fingerprints` plus `component_id`, the smallest `doc_id` in the component, and `kept`, which flags the
    component's representative document and any duplicates of that row.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    `component_id` is null only if every id in the component is null. Empty input returns no rows, and extra columns
    are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    nodes = materialize(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.expr(f"min({sort_key}) AS first")
        )
    )
    edges = build_spanning_edges(
        nodes.selectExpr("node AS fingerprint"), max_distance, list_length
    )
    components = assign_components(nodes, edges)
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    representative_lookup = skew_safe_join(
        components.drop("first"), representatives, ["component"]
    ).selectExpr("node AS fingerprint", "first")
    return skew_safe_join(
        fingerprints, representative_lookup, ["fingerprint"]
    ).selectExpr(
        *fingerprints.columns,
        "first.doc_id AS component_id",
        f"{sort_key} = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest `doc_id` per `find_near_duplicates` component, preserving all columns."""
    return corpus.filter_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance).where("kept")
    )


def build_spanning_edges(
    fingerprints: DataFrame, max_distance: int, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Build edges (`src`, `dst`) over distinct `fingerprint` values with the same components as all matching pairs."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be 0 to 63")
    masks = _build_bit_masks(range(64), max_distance // 2 + 1)
    segment_masks = F.array(
        *(F.lit(mask).cast("long") for mask in masks.view(np.int64).tolist())
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(segment_masks).alias("segment", "mask")
    ).selectExpr("fingerprint", "struct(segment, fingerprint & mask AS value) AS cell")
    cells = materialize(
        entries.groupBy("cell").agg(
            F.expr(f"CAST(ceil(count(*) / {list_length}) AS INT) AS n_lists"),
            F.expr("bit_and(fingerprint) AS in_all"),
            F.expr("bit_or(fingerprint) AS in_any"),
        )
    )
    postings = materialize(
        entries.join(cells, "cell")
        .groupBy("cell", F.expr("pmod(hash(fingerprint), n_lists) AS list"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    list_pairs = (
        _find_candidate_cell_pairs(cells, segment_masks, max_distance)
        .selectExpr(
            "a.cell AS a_cell", "b", "explode(sequence(0, a.n_lists - 1)) AS a_list"
        )
        .selectExpr(
            "*",
            "explode(sequence(IF(a_cell = b.cell, a_list, 0), b.n_lists - 1)) AS b_list",
        )
        .selectExpr("a_cell", "a_list", "b.cell AS b_cell", "b_list")
        .join(postings.toDF("a_cell", "a_list", "left"), ["a_cell", "a_list"])
        .join(postings.toDF("b_cell", "b_list", "right"), ["b_cell", "b_list"])
        .selectExpr("a_cell.segment", "left", "right")
    )
    # Matching fingerprints must also agree on at least one of max_distance + 1 bands of the bits outside the segment.
    remaining_bits = [
        [bit for bit in range(64) if not mask >> bit & 1] for mask in masks.tolist()
    ]
    band_masks = np.stack(
        [_build_bit_masks(bits, max_distance + 1) for bits in remaining_bits], axis=1
    )
    edges = list_pairs.mapInArrow(
        lambda batches: _verify(batches, band_masks, max_distance),
        "src BIGINT, dst BIGINT",
    )
    # A retried task may pick a different spanning forest, so materialize to stop a shuffle from mixing two attempts.
    return materialize(edges)


def _build_bit_masks(bits: Iterable[int], n_parts: int) -> np.ndarray:
    """Split the given bit positions evenly into `n_parts` masks."""
    bits = list(bits)
    bounds = (len(bits) * part // n_parts for part in range(n_parts + 1))
    return np.array(
        [sum(1 << bit for bit in bits[start:stop]) for start, stop in pairwise(bounds)],
        np.uint64,
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, segment_masks: Column, max_distance: int
) -> DataFrame:
    """Return the cell pairs (`a`, `b`) that may contain a match: cells one bit apart, and self-pairs."""
    variants = (
        cells.select(
            F.struct("*").alias("whole"),
            F.explode(F.sequence(F.lit(0), F.lit(63))).alias("wildcard"),
        )
        .where(
            F.getbit(segment_masks[F.col("whole.cell.segment")], F.col("wildcard")) == 1
        )
        .selectExpr(
            "wildcard",
            "whole.cell.value & ~shiftleft(1L, wildcard) AS variant",
            "whole",
        )
    )
    zero_variants, one_variants = (
        variants.where(f"getbit(whole.cell.value, wildcard) = {bit}") for bit in (0, 1)
    )
    # Lower bound on Hamming distance: the bits in which every member of one cell differs from every member of the
    # other. Most cells have one member, in which case the bound is exact and verifies the pair within the join.
    min_distance = F.expr("bit_count((a.in_all & ~b.in_any) | (b.in_all & ~a.in_any))")
    neighbour_pairs = (
        zero_variants.withColumnRenamed("whole", "a")
        .join(one_variants.withColumnRenamed("whole", "b"), ["variant", "wildcard"])
        .where(min_distance <= max_distance)
    )
    self_pairs = cells.where("in_all <> in_any").selectExpr(
        "struct(*) AS a", "struct(*) AS b"
    )
    return neighbour_pairs.select("a", "b").union(self_pairs)


def _verify(
    batches: Iterable[pa.RecordBatch], band_masks: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find matches between each row's `left` and `right` lists and emit edges to their union-find roots."""
    for batch in batches:
        sides = [
            batch[side].flatten().to_numpy().view(np.uint64)
            for side in ("left", "right")
        ]
        row_indices = [
            pc.list_parent_indices(batch[side]).to_numpy() for side in ("left", "right")
        ]
        fingerprints, node_ids = np.unique(np.concatenate(sides), return_inverse=True)
        left_nodes, right_nodes = np.split(node_ids, [len(sides[0])])
        salts, roots = arrays.splitmix64_mix(
            np.arange(len(batch), dtype=np.uint64)
        ), np.arange(len(fingerprints))
        for masks in band_masks[:, batch["segment"].to_numpy()]:
            for left, right in _iter_matching_indices(
                *(
                    (side & masks[row]) ^ salts[row]
                    for side, row in zip(sides, row_indices)
                )
            ):
                is_match = (
                    np.bitwise_count(sides[0][left] ^ sides[1][right]) <= max_distance
                )
                roots = _union_components(
                    roots, left_nodes[left[is_match]], right_nodes[right[is_match]]
                )
        is_child = roots != np.arange(len(fingerprints))
        fingerprints = fingerprints.view(np.int64)
        yield pa.record_batch(
            {"src": fingerprints[is_child], "dst": fingerprints[roots[is_child]]}
        )


def _iter_matching_indices(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs (i, j) where `left[i] == right[j]`, in batches of bounded size."""
    order = np.argsort(right)
    starts, stops = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    counts = stops - starts
    for batch_slice in arrays.slice_by_size(counts, _CANDIDATES_PER_BATCH):
        right_idx = order[
            arrays.concat_ranges(starts[batch_slice], counts[batch_slice])
        ]
        yield np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), counts[batch_slice]
        ), right_idx


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a fully path-compressed union-find forest and return each node's new root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
