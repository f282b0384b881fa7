"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020), and exact overlaps for verifying matches.

Each shingle is assigned to a bucket by its hash. Each bucket stores its minimum hash in a floating-point-style
encoding: the leading zero count and the ten bits after the first set bit. This takes a quarter of the 64 bits
used by standard MinHash.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabmill.llm.arrays import offsets_to_segment_ids
from tabmill.llm.words import (
    count_distinct,
    hash_shingles,
    hash_words,
    assign_shingle_ids,
    split_words,
)

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_MOST_ZEROS = 30
NUM_BUCKETS = 1 << _BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")
"""Register layout, high bits first: a densified flag, five bits for the leading zero count plus one, and the mantissa."""

_DENSIFIED_FLAG = 1 << 15
_EMPTY = np.iinfo(np.uint64).max
_DOUBLE_BITS = 53
_MATRIX_CELLS = 1 << 22


def compute_sketches(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketch registers (one row per text) and each text's distinct shingle count."""
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes, offsets = hash_shingles(hash_words(words), offsets, shingle_size)
    min_hashes = np.full(len(texts) * NUM_BUCKETS, _EMPTY, np.uint64)
    buckets = offsets_to_segment_ids(offsets) * NUM_BUCKETS + (
        hashes >> (64 - _BUCKET_BITS)
    ).view(np.int64)
    np.minimum.at(min_hashes, buckets, hashes << _BUCKET_BITS)

    fraction, exponent = np.frexp(
        (min_hashes >> (64 - _DOUBLE_BITS) | 1).view(np.int64)
    )
    leading_zeros = np.minimum(_DOUBLE_BITS - exponent, _MOST_ZEROS)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.where(
        min_hashes == _EMPTY, 0, (leading_zeros + 1) << _MANTISSA_BITS | mantissa
    ).astype(REGISTER_DTYPE)
    return _densify(registers.reshape(-1, NUM_BUCKETS)), count_distinct(hashes, offsets)


@cache
def _densification_probes() -> np.ndarray:
    """Return the source bucket to probe, indexed by attempt and target bucket."""
    rng = np.random.RandomState(0)
    return np.column_stack([rng.permutation(NUM_BUCKETS) for _ in range(NUM_BUCKETS)])


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones (Shrivastava, 2017) so short texts don't collide on empty LSH bands."""
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _densification_probes():
        if not len(rows):
            break
        source_values = registers[rows, source_buckets[buckets]]
        dense[rows, buckets] = source_values | _DENSIFIED_FLAG
        rows = rows[source_values == 0]
        buckets = buckets[source_values == 0]
    return dense


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return Jaccard estimates between one non-empty set and several others, and the bucket count used for each."""
    is_filled = registers < _DENSIFIED_FLAG
    n_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    n_used_buckets = np.count_nonzero(
        (other_registers < _DENSIFIED_FLAG) | is_filled, axis=1
    )
    return (
        n_matches - expected_collisions(size, other_sizes)
    ) / n_used_buckets, n_used_buckets


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets due to hash truncation.

    A bucket's minimum hash is approximately exponentially distributed. The sum is over the leading zero counts,
    each of which covers the hashes between two consecutive powers of two in equal steps.
    """
    load = size / NUM_BUCKETS
    other_loads = other_sizes / NUM_BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _MOST_ZEROS + 2)
    survival_probs = np.exp(-np.outer(load + other_loads, lower_bounds))
    expected_step = (
        (survival_probs - survival_probs**2) @ lower_bounds / (1 << _MANTISSA_BITS)
    )
    return NUM_BUCKETS * expected_step * load * other_loads / (load + other_loads)


def exact_overlaps(
    texts: pa.Array, n_left: int, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise shingle intersection and union sizes between the first ``n_left`` texts and the rest.

    Shingles are compared by their words rather than by hash.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    shingles, offsets = assign_shingle_ids(words, offsets, shingle_size)
    pairs = np.sort(shingles * len(texts) + offsets_to_segment_ids(offsets))
    shingles, text_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(texts))
    sizes = np.bincount(text_ids, minlength=len(texts))

    present_by_side = np.zeros((2, shingles.max(initial=0) + 1), bool)
    present_by_side[(text_ids >= n_left).astype(int), shingles] = True
    is_shared = present_by_side.all(axis=0)
    text_ids = text_ids[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

    intersection_sizes = np.zeros((n_left, len(texts) - n_left), np.int64)
    batch_size = max(min(_MATRIX_CELLS // len(texts), is_shared.sum()), 1)
    for start in range(0, is_shared.sum(), batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros((len(texts), batch_size), np.float32)
        incidence[text_ids[batch], columns[batch] - start] = 1
        intersection_sizes += (incidence[:n_left] @ incidence[n_left:].T).astype(
            np.int64
        )
    return (
        intersection_sizes,
        sizes[:n_left, None] + sizes[n_left:] - intersection_sizes,
    )
