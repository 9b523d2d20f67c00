"""Top-k vector search that scans a few dimensions at a time (adaptive dimension sampling; Gao and Long, SIGMOD 2023).

A candidate can exceed a query's k-th best inner product only if their unit vectors lie within a certain distance.
After a random rotation, the fraction of a squared distance in the first d of D dimensions follows Beta(d/2, (D-d)/2).
After each block of columns, a hypothesis test prunes candidates whose partial distance is already improbably large.
Exact inner products are computed only for candidates that pass every test.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

COLUMNS_PER_BLOCK = 16

_QUERIES_PER_BATCH = 1024
# While more than this fraction of pairs remains, a dense matrix product is cheaper than indexing individual pairs.
_DENSE_THRESHOLD = 0.05
# Allows for float32 rounding error in the rotated unit vectors.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Vectors:
    """Vectors with their `ids` and `norms`. `columns[b, i]` is block `b` of vector `i`, normalised and rotated."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    columns: np.ndarray

    @classmethod
    def rotate(
        cls, ids: np.ndarray, originals: np.ndarray, rotation: np.ndarray
    ) -> Vectors:
        scale = np.abs(originals).max(axis=1, keepdims=True, initial=0)
        scaled_norms = np.linalg.norm(originals / scale, axis=1, keepdims=True)
        directions = (originals / scale / scaled_norms @ rotation).astype(np.float32)
        blocks = directions.reshape(
            len(ids), len(rotation) // COLUMNS_PER_BLOCK, COLUMNS_PER_BLOCK
        )
        return cls(
            ids,
            originals,
            (scale * scaled_norms).ravel(),
            np.ascontiguousarray(blocks.transpose(1, 0, 2)),
        )

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(
            self.ids[rows],
            self.originals[rows],
            self.norms[rows],
            self.columns[:, rows],
        )

    @property
    def directions(self) -> np.ndarray:
        return np.hstack(self.columns)

    def first_copies(self, n_copies: int) -> Vectors:
        """Keep the `n_copies` vectors with the smallest ids from each group of duplicates."""
        row_bytes = np.ascontiguousarray(self.originals).view(
            f"V{self.originals.itemsize * self.originals.shape[1]}"
        )
        _, group_ids = np.unique(row_bytes.ravel(), return_inverse=True)
        order = np.lexsort((self.ids, group_ids))
        return self[np.sort(order[_rank_within_runs(group_ids[order]) < n_copies])]


def compute_critical_ratios(n_blocks: int, significance: float) -> np.ndarray:
    """Return, per block, the partial-to-total squared distance ratio exceeded with probability `significance`."""
    ratios = np.ones(n_blocks)
    grid = np.linspace(0, 1, 20_001)[1:-1]
    for n_scanned in range(1, n_blocks if significance else 0):
        a = n_scanned * COLUMNS_PER_BLOCK / 2
        b = (n_blocks - n_scanned) * COLUMNS_PER_BLOCK / 2
        log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
        cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
        ratios[n_scanned - 1] = grid[
            np.searchsorted(cumulative_mass, (1 - significance) * cumulative_mass[-1])
        ]
    return ratios


def prune_candidate_pairs(
    queries: Vectors,
    candidates: Vectors,
    thresholds: np.ndarray,
    critical_ratios: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune pairs unlikely to reach the query's score threshold, and return the rest as query and candidate indices."""
    with np.errstate(all="ignore"):
        sq_radii = np.nan_to_num(
            2 - 2 * (thresholds / queries.norms)[:, None] / candidates.norms, nan=np.inf
        )
    sq_dists = np.zeros(sq_radii.shape, np.float32)
    active = sq_radii >= -_TOLERANCE
    blocks = zip(queries.columns, candidates.columns, critical_ratios)
    for left, right, ratio in blocks:
        sq_dists += (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        )
        active &= sq_dists <= ratio * sq_radii + _TOLERANCE
        if active.mean() < _DENSE_THRESHOLD:
            break
    (query_idx, candidate_idx), sq_dists, sq_radii = (
        np.nonzero(active),
        sq_dists[active],
        sq_radii[active],
    )
    for left, right, ratio in blocks:
        sq_dists += ((left[query_idx] - right[candidate_idx]) ** 2).sum(axis=1)
        active = sq_dists <= ratio * sq_radii + _TOLERANCE
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        sq_dists = sq_dists[active]
        sq_radii = sq_radii[active]
    return query_idx, candidate_idx


def scan_top_k(
    queries: Vectors,
    probes: Iterable[tuple[np.ndarray, Vectors]],
    k: int,
    thresholds: np.ndarray,
    critical_ratios: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, candidate ids and scores for each query's top `k` candidates at or above its threshold.

    Self-matches are excluded. Each probe pairs query indices with a block of candidates to scan. Results from one
    block raise the thresholds for the next. Queries without a threshold scan a block in chunks of increasing size.
    """
    top_k = _TopK(thresholds, k)
    for query_idx, block in probes:
        for batch_start in range(0, len(query_idx), _QUERIES_PER_BATCH):
            batch_idx = query_idx[batch_start : batch_start + _QUERIES_PER_BATCH]
            min_rows = (
                2 * k if np.isneginf(top_k.floors[batch_idx]).any() else len(block.ids)
            )
            query_batch, start = queries[batch_idx], 0
            while start < len(block.ids):
                chunk = block[start : (start := 4 * start + min_rows)]
                left, right = prune_candidate_pairs(
                    query_batch, chunk, top_k.floors[batch_idx], critical_ratios
                )
                # Sum one dimension at a time so identical vectors get identical scores wherever they are stored.
                scores = sum(
                    x[left] * y[right]
                    for x, y in zip(query_batch.originals.T, chunk.originals.T)
                )
                is_match = (scores >= top_k.floors[batch_idx[left]]) & (
                    query_batch.ids[left] != chunk.ids[right]
                )
                top_k.add(
                    batch_idx[left[is_match]],
                    chunk.ids[right[is_match]],
                    scores[is_match],
                )
    return (
        queries.ids[np.nonzero(top_k.filled)[0]],
        top_k.ids[top_k.filled],
        top_k.scores[top_k.filled],
    )


class _TopK:
    """Running top-k `ids` and `scores` per query. `floors` holds the score thresholds for new candidates."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.floors, self._k = thresholds.copy(), k
        self.ids, self.scores, self.filled = (
            np.zeros((len(thresholds), k), dtype) for dtype in (np.int64, float, bool)
        )

    def add(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(query_idx)
        row, rank = np.nonzero(self.filled[affected])
        existing = (
            affected[row],
            self.ids[affected[row], rank],
            self.scores[affected[row], rank],
        )
        query_idx, ids, scores = map(
            np.concatenate, zip(existing, (query_idx, ids, scores))
        )
        order = np.lexsort((ids, -scores, query_idx))
        rank = _rank_within_runs(query_idx[order])
        top = order[rank < self._k]
        kth = order[rank == self._k - 1]
        cells = query_idx[top], rank[rank < self._k]
        self.ids[cells], self.scores[cells], self.filled[cells] = (
            ids[top],
            scores[top],
            True,
        )
        self.floors[query_idx[kth]] = scores[kth]


def _rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. The input must be ascending."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
