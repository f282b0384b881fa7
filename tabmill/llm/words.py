"""Vectorized tokenization, hashing and shingling for text batches, without per-word Python objects."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    string_bytes,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_words(
    texts: pa.Array, unicode_spaces: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII (or optionally Unicode) whitespace and return non-empty words with per-text offsets."""
    tokens = (
        pc.utf8_split_whitespace(texts)
        if unicode_spaces
        else pc.ascii_split_whitespace(texts)
    )
    words = tokens.flatten()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each non-empty string to 64 bits by summing position-dependent hashes of its 8-byte chunks."""
    data, offsets = string_bytes(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (np.diff(offsets) + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    starts = np.arange(0, 8 * chunk_offsets[-1], 8) + np.repeat(
        offsets[:-1] - 8 * chunk_offsets[:-1], chunk_counts
    )
    remaining = np.repeat(offsets[1:], chunk_counts) - starts
    hashes = mix64(
        mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.view(np.uint64) * GOLDEN_GAMMA
    )
    return np.diff(np.cumsum(hashes)[chunk_offsets[1:] - 1], prepend=np.uint64(0))


def shingle_words(
    codes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Build shingles and return one array of word codes per shingle position, plus per-text shingle offsets.

    A text with fewer than ``width`` words yields one zero-padded shingle. A text with no words yields none.
    """
    lengths = np.diff(offsets)
    text_starts = offsets[:-1] + np.arange(len(lengths)) * width
    padded = np.zeros(len(codes) + len(lengths) * width, codes.dtype)
    padded[concat_ranges(text_starts, lengths)] = codes
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingle_starts = concat_ranges(text_starts, shingle_counts)
    return [
        padded[position:].take(shingle_starts) for position in range(width)
    ], lengths_to_offsets(shingle_counts)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word hashes into shingle hashes and return them with per-text shingle offsets."""
    (combined, *remaining_hashes), shingle_offsets = shingle_words(
        word_hashes, offsets, width
    )
    for next_hashes in remaining_hashes:
        combined = combined * GOLDEN_GAMMA + next_hashes
    return mix64(combined), shingle_offsets


def assign_shingle_ids(
    words: pa.Array, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based shingle IDs and per-text shingle offsets. IDs match if and only if the shingles do.

    Word codes are bit-packed, and the packed values are re-encoded only when the next code would overflow.
    """
    codes = _dictionary_encode(words) + 1
    bits_per_code = int(codes.max(initial=0)).bit_length()
    (packed, *remaining_codes), shingle_offsets = shingle_words(codes, offsets, width)
    for next_codes in remaining_codes:
        if packed.max(initial=0) >> (63 - bits_per_code):
            packed = _dictionary_encode(pa.array(packed))
        packed = packed << bits_per_code | next_codes
    return _dictionary_encode(pa.array(packed)), shingle_offsets


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def count_distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct values in each segment defined by ``offsets``."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        sorted_values[start:end].sort()
    is_new = np.ones(len(sorted_values) + 1, bool)
    is_new[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_new[offsets] = True
    return segment_sums(is_new[:-1], offsets)
