"""Adaptive dimension scan (Gao and Long, 2023), which prunes candidates using partial distances.

After a random rotation, the fraction of the squared distance in the first m of D dimensions follows a
Beta(m/2, (D-m)/2) distribution for any pair of vectors. A candidate whose partial distance is too large for a
plausible top-k result is pruned before its remaining column blocks are read.
"""

from functools import cache

import numpy as np

from tabmill.llm.vectors import directions_and_norms

# Partial distances are single precision, so the pruning test allows for rounding error.
_ROUNDING_TOLERANCE = 1e-4
_GRID_POINTS = 20_000
_MAX_SCORE_CELLS = 1 << 20


@cache
def distance_ratio_bound(read: int, dimension: int, significance: float) -> float:
    """Return the fraction of squared distance that ``read`` dimensions exceed with probability ``significance``."""
    if read >= dimension:
        return 1.0
    # Write the fraction as sin(angle)**2 and integrate over the angle, whose density, unlike the fraction's, is bounded.
    upper_edges = np.arange(1, _GRID_POINTS + 1) * np.pi / 2 / _GRID_POINTS
    angles = upper_edges - upper_edges[0] / 2
    log_density = (read - 1) * np.log(np.sin(angles)) + (dimension - read - 1) * np.log(
        np.cos(angles)
    )
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(
            upper_edges[
                np.searchsorted(
                    cumulative_mass, (1 - significance) * cumulative_mass[-1]
                )
            ]
        )
        ** 2
    )


class ColumnBlocks:
    """Vectors with their ids and norms, plus their rotated unit vectors split into column blocks."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotation: np.ndarray,
        columns_per_block: int,
    ):
        directions, self.norms = directions_and_norms(vectors)
        rotated = (directions @ rotation).astype(np.float32)
        self.ids = ids
        self.originals = vectors
        self.directions = directions
        starts = range(0, rotated.shape[1], columns_per_block)
        self.blocks = [
            np.ascontiguousarray(rotated[:, start : start + columns_per_block])
            for start in starts
        ]


class AdaptiveTopKScan:
    """Track the running top ``k`` inner products for each query, breaking ties by the smaller id."""

    def __init__(self, queries: ColumnBlocks, k: int, significance: float):
        self._queries = queries
        self._significance = significance
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.blocks_read = 0

    def scan(
        self,
        query_rows: np.ndarray,
        candidates: ColumnBlocks,
        candidate_rows: np.ndarray,
    ) -> None:
        """Score the selected queries against the selected candidates and update their top-k results."""
        query_rows, candidate_rows = self._survivors(
            query_rows, candidates, candidate_rows
        )
        not_self_match = self._queries.ids[query_rows] != candidates.ids[candidate_rows]
        query_rows = query_rows[not_self_match]
        candidate_rows = candidate_rows[not_self_match]
        batch_size = max(_MAX_SCORE_CELLS // candidates.originals.shape[1], 1)
        for start in range(0, len(candidate_rows), batch_size):
            query_batch = query_rows[start : start + batch_size]
            candidate_batch = candidate_rows[start : start + batch_size]
            # Sum in column order so identical vectors get identical scores, which a matrix product does not guarantee.
            scores = np.cumsum(
                self._queries.originals[query_batch]
                * candidates.originals[candidate_batch],
                axis=1,
            )[:, -1]
            self._offer(query_batch, candidates.ids[candidate_batch], scores)

    def _survivors(
        self,
        query_rows: np.ndarray,
        candidates: ColumnBlocks,
        candidate_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query-candidate pairs that pass the pruning test after every block.

        To beat a score s, the squared distance between the unit vectors of q and x must not exceed ``2 - 2 s / (|q| |x|)``.
        """
        queries = self._queries
        dimension = candidates.originals.shape[1]
        min_cosines = np.outer(
            self.scores[query_rows, -1] / queries.norms[query_rows],
            1 / candidates.norms[candidate_rows],
        )
        max_sq_dists = (2 + _ROUNDING_TOLERANCE - 2 * min_cosines).ravel()
        left = queries.blocks[0][query_rows]
        right = candidates.blocks[0][candidate_rows]
        partial_sq_dists = (
            (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
        ).ravel()
        query_rows, candidate_rows = np.repeat(
            query_rows, len(candidate_rows)
        ), np.tile(candidate_rows, len(query_rows))
        dims_read = 0
        for left, right in zip(queries.blocks, candidates.blocks):
            if dims_read:
                diffs = left.take(query_rows, axis=0) - right.take(
                    candidate_rows, axis=0
                )
                partial_sq_dists = partial_sq_dists + np.einsum(
                    "ij,ij->i", diffs, diffs
                )
            dims_read += left.shape[1]
            self.blocks_read += len(candidate_rows)
            unpruned = np.flatnonzero(
                partial_sq_dists
                <= max_sq_dists
                * distance_ratio_bound(dims_read, dimension, self._significance)
            )
            query_rows, candidate_rows, partial_sq_dists, max_sq_dists = (
                values.take(unpruned)
                for values in (
                    query_rows,
                    candidate_rows,
                    partial_sq_dists,
                    max_sq_dists,
                )
            )
        return query_rows, candidate_rows

    def _offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_query_rows = np.unique(query_rows)
        k = self.scores.shape[1]
        all_query_rows = np.concatenate([np.repeat(unique_query_rows, k), query_rows])
        ids = np.concatenate([self.ids[unique_query_rows].ravel(), ids])
        scores = np.concatenate([self.scores[unique_query_rows].ravel(), scores])
        order = np.lexsort((ids, -scores, all_query_rows))
        top_k_indices = order[
            np.searchsorted(all_query_rows[order], unique_query_rows)[:, None]
            + np.arange(k)
        ]
        self.ids[unique_query_rows], self.scores[unique_query_rows] = (
            ids[top_k_indices],
            scores[top_k_indices],
        )
