"""Language-agnostic document statistics for distinguishing prose from noise, lists and repetitive text."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tabmill.llm.arrays import to_list_array, segment_sums, string_bytes
from tabmill.llm.tasks import map_texts
from tabmill.llm.words import count_distinct, hash_shingles, hash_words, split_words

# Character classes, each measured as a fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
_SHORT_WORD_BYTES = 3

_WORD_RATIOS = (
    "short_words",
    "lone_signs",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)
STATISTICS = (*_CHARACTER_CLASSES, *_WORD_RATIOS, "words", "word_length", "entropy")
"""Statistic names in output order. Ratios are square-root transformed and sizes are log-transformed."""


def text_statistics(text: Column | str = "text") -> Column:
    """Return the :data:`STATISTICS` of each text as an array. All values are 0 for null or empty text."""
    return map_texts(compute_batch_statistics, "array<double>", text)


def compute_batch_statistics(texts: pa.Array) -> pa.ListArray:
    """Compute the :func:`text_statistics` values for each text in an Arrow array."""
    data, byte_offsets = string_bytes(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(byte_offsets.tolist())
        ]
    )
    byte_freqs = byte_counts / np.maximum(np.diff(byte_offsets), 1)[:, None]

    words, offsets = split_words(texts)
    lengths = pc.binary_length(words).to_numpy()
    hashes = hash_words(words)
    trigrams, trigram_offsets = hash_shingles(hashes, offsets, 3)
    word_counts = np.maximum(np.diff(offsets), 1)
    is_short = (lengths <= _SHORT_WORD_BYTES) & pc.ascii_is_alpha(words).to_numpy(
        zero_copy_only=False
    )
    is_punctuation = (
        pc.binary_length(pc.ascii_ltrim(words, string.punctuation)).to_numpy() == 0
    )
    repeats_previous = np.append(hashes == np.roll(hashes, 1), False)
    repeats_previous[offsets] = False

    ratios = [
        *(
            byte_freqs[:, list(characters.encode())].sum(axis=1)
            for characters in _CHARACTER_CLASSES.values()
        ),
        *(
            segment_sums(flags, offsets) / word_counts
            for flags in (is_short, is_punctuation, repeats_previous)
        ),
        (np.diff(offsets) - count_distinct(hashes, offsets)) / word_counts,
        (np.diff(trigram_offsets) - count_distinct(trigrams, trigram_offsets))
        / word_counts,
    ]
    sizes = [np.diff(offsets), segment_sums(lengths, offsets) / word_counts]
    entropy = -(byte_freqs * np.log2(np.where(byte_counts > 0, byte_freqs, 1))).sum(
        axis=1
    )
    features = np.column_stack([*np.sqrt(ratios), *np.log1p(sizes), entropy])
    return to_list_array(features.ravel(), np.arange(len(texts) + 1) * len(STATISTICS))
