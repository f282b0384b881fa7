"""Shared helpers for embedding operators: validation, matrix conversion, bounded sampling and codebook training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.numbers import is_finite

_KMEANS_ITERATIONS = 10
_ASSIGNMENT_BATCH_SIZE = 2048
_SAMPLE_HASH_RANGE = 1 << 40


def dedup_by_id(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` deduplicated by id (including null), keeping the maximum embedding.

    The duplicate check reads only the ids, so embeddings are shuffled only if duplicates exist.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    if vectors.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return vectors
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def is_valid_vector() -> Column:
    """Return whether a row has a non-null id and a non-zero vector with only finite components. Never null."""
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    has_no_nulls = ~F.exists("embedding", lambda component: component.isNull())
    is_finite_nonzero = (
        is_finite(min_value)
        & is_finite(max_value)
        & ((min_value != 0) | (max_value != 0))
    )
    return F.coalesce(
        F.col("vec_id").isNotNull() & is_finite_nonzero & has_no_nulls, F.lit(False)
    )


def count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum embedding dimension."""
    row_count, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return row_count, dimension or 0


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten()
    )
    return matrix


def rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divide each row by a power of two and return the scaled rows and the exponents.

    The scaling is exact and keeps the squared values within float64 range.
    """
    exponents = np.frexp(np.abs(matrix).max(axis=1))[1]
    return np.ldexp(matrix, -exponents[:, None]), exponents


def directions_and_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vector and L2 norm of each row. Rows must be non-zero."""
    scaled, exponents = rescale_rows(matrix)
    norms = np.linalg.norm(scaled, axis=1)
    return scaled / norms[:, None], np.ldexp(norms, exponents)


def draw_sample(vectors: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Collect up to ``sample_size`` of the ``row_count`` input rows, selected and ordered by a hash of their ids."""
    sample_hash = F.pmod(F.xxhash64("vec_id", F.lit("sample")), _SAMPLE_HASH_RANGE)
    candidates_df = vectors.filter(
        sample_hash <= _SAMPLE_HASH_RANGE * (2 * sample_size + 100) / row_count
    )
    return candidates_df.orderBy(sample_hash, "vec_id").limit(sample_size).toArrow()


def random_rotation(dimension: int, rng: np.random.RandomState) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(rng.standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each centroid, minus the point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    batches = np.array_split(points, len(points) // _ASSIGNMENT_BATCH_SIZE + 1)
    return np.concatenate(
        [centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def fit_codebook(
    points: np.ndarray, num_centroids: int, rng: np.random.RandomState
) -> np.ndarray:
    """Fit centroids with k-means (Lloyd's algorithm). An empty cluster keeps its previous centroid."""
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = nearest_centroids(
            points.astype(np.float32), centroids.astype(np.float32)
        )
        counts = np.bincount(labels, minlength=num_centroids)
        for dim, component in enumerate(points.T):
            np.divide(
                np.bincount(labels, component, num_centroids),
                counts,
                out=centroids[:, dim],
                where=counts > 0,
            )
    return centroids
