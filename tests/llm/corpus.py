"""Small corpora and brute-force helpers for testing the corpus operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "It's 12:30 — they'LL pay 3½ €, won't they?!\n\n  Indented\tline. ",
    "Déjà vu, déjà vu, İSTANBUL, ΟΔΟΣ, straße, µ × ÿ",
    "日本語のテキスト、　한국어 текст   👩‍👩‍👧 \x1c\x85\x00",
    "before<|endoftext|>after  <|startoftext|> <|ENDOFTEXT|> <|endof",
    "ab" * 3000 + " " + "!" * 500,
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "lines",
    "pool",
    "slice",
    "score",
    "node",
    "component",
    "count",
    "cell",
    "left",
    "_salt",
)


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudowords mixed with stop words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "in", "is", "it"])
        return "".join(
            rng.choice("bcdfghlmnprstw") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    sentence_lengths = [min(12, num_words - start) for start in range(0, num_words, 12)]
    return " ".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must tolerate and leave unchanged."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of IDs and texts, plus columns with conflicting names."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string", list(rows))
    ).coalesce(2)


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, Sequence | None]]
) -> DataFrame:
    """Create a DataFrame of IDs and embeddings, plus columns with conflicting names."""
    data = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<float>", data)
    ).coalesce(2)


def make_invalid_vectors(
    first_id: int, dimension: int
) -> list[tuple[int, list | None]]:
    """Create vectors that are null, empty, all zeros, or contain a null, NaN or infinite component."""
    non_finite = [
        [1.0] * (dimension - 1) + [value] for value in (None, np.nan, np.inf, -np.inf)
    ]
    return list(
        enumerate(
            [None, [], [0.0] * dimension, [0.0] * dimension, *non_finite, *non_finite],
            first_id,
        )
    )


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Compute the distinct word shingles of a text by brute force."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def min_reachable_nodes(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
