"""An inverted multi-index (Babenko and Lempitsky, 2012): the Cartesian product of two codebooks, one per vector half."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tabmill.llm import vectors as V

_SAMPLE_PAIRS = 4096


@dataclass(frozen=True)
class MultiIndex:
    """An index that assigns a unit vector to cell ``i * side + j`` when its halves are nearest to centroids i and j.

    Vectors are randomly rotated first to balance the variance between the two halves.
    """

    rotation: np.ndarray
    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_centroids: int, rng: np.random.RandomState
    ) -> "MultiIndex":
        """Fit ``n_centroids`` centroids independently to each half of the normalised, rotated sample vectors."""
        unfitted = cls(V.random_rotation(sample.shape[1], rng), ())
        return cls(
            unfitted.rotation,
            tuple(
                V.fit_codebook(half, n_centroids, rng)
                for half in unfitted.halves(sample)
            ),
        )

    @property
    def side(self) -> int:
        """The number of centroids per codebook."""
        return len(self.codebooks[0])

    def halves(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Normalise and rotate each vector, then split it into two halves."""
        return np.array_split(
            V.directions_and_norms(matrix)[0] @ self.rotation, 2, axis=1
        )

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        first_codes, second_codes = map(
            V.nearest_centroids, self.halves(matrix), self.codebooks
        )
        return first_codes * self.side + second_codes

    def distances(self, halves: list[np.ndarray], cell: int) -> np.ndarray:
        """Return each vector's distance to ``cell``, on the same scale as :meth:`traverse`."""
        subspaces = zip(halves, self.codebooks, divmod(cell, self.side))
        return sum(
            V.centroid_distances(half, codebook[[code]])[:, 0]
            for half, codebook, code in subspaces
        )

    def traverse(self, matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each vector's next cell and its distance, in order of increasing distance.

        This is a vectorised multi-sequence algorithm. With both codebooks sorted by distance, the frontier tracks
        the next cell in each grid row, and only rows up to the current step can contain the minimum.
        """
        distances = list(map(V.centroid_distances, self.halves(matrix), self.codebooks))
        first_codes, second_codes = (
            np.argsort(half_dists, kind="stable") for half_dists in distances
        )
        first_dists = np.sort(distances[0])
        second_dists = np.column_stack(
            [np.sort(distances[1]), np.full(len(matrix), np.inf)]
        )
        vector_idx = np.arange(len(matrix))
        next_columns = np.zeros(first_dists.shape, int)
        frontier = first_dists + second_dists[:, :1]
        for step in range(self.side**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_columns[vector_idx, row]
            yield first_codes[vector_idx, row] * self.side + second_codes[
                vector_idx, column
            ], frontier[vector_idx, row]
            next_columns[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                first_dists[vector_idx, row] + second_dists[vector_idx, column + 1]
            )

    def visits_needed(
        self,
        sample: np.ndarray,
        cosine: float,
        target_recall: float,
        rng: np.random.RandomState,
    ) -> int:
        """Estimate how many cells to probe to reach ``target_recall`` for neighbours at exactly ``cosine`` similarity.

        These neighbours are the hardest to find. They are simulated by rotating sample vectors towards other
        sample vectors, so that pairs differ along the directions in which the data varies.
        """
        unit_vectors = V.directions_and_norms(sample)[0]
        queries, targets = unit_vectors[
            rng.randint(len(sample), size=(2, _SAMPLE_PAIRS))
        ]
        targets = targets + 1e-6 * rng.standard_normal(queries.shape)
        orthogonal = targets - (targets * queries).sum(axis=1, keepdims=True) * queries
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        neighbour_cells = self.cells(
            cosine * queries + np.sqrt(1 - cosine**2) * orthogonal
        )

        found = np.zeros(_SAMPLE_PAIRS, bool)
        for n_probes, (cells, _) in enumerate(self.traverse(queries), start=1):
            found |= cells == neighbour_cells
            if found.mean() >= target_recall:
                return n_probes
        return self.side**2
