import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabmill.llm.components import connected_components
from tabmill.llm.hyperminhash import (
    NUM_BUCKETS,
    estimate_jaccard,
    exact_overlaps,
    expected_collisions,
    compute_sketches,
)
from tabmill.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    min_reachable_nodes,
    generate_prose,
    shingle_set,
)
from tests.support import table


def make_numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


@settings(max_examples=150)
@given(
    st.lists(st.text("aAbÉé \n", max_size=30), min_size=2, max_size=6),
    st.integers(1, 4),
)
def test_set_sizes_and_overlaps_are_exact(texts, width):
    first, *others = shingle_sets = [shingle_set(text, width) for text in texts]
    assert compute_sketches(pa.array(texts), width)[1].tolist() == list(
        map(len, shingle_sets)
    )
    intersection_sizes, union_sizes = exact_overlaps(pa.array(texts), 1, width)
    assert intersection_sizes.tolist() == [[len(first & other) for other in others]]
    assert union_sizes.tolist() == [[len(first | other) for other in others]]


@pytest.mark.parametrize("width", [5, 13])
def test_overlaps_are_exact_when_shingles_are_too_wide_to_pack_into_an_integer(width):
    original = make_numbered_words(0, 20_000)
    texts = [
        original,
        original.replace("7 ", "8 "),
        make_numbered_words(15_000, 20_000),
    ]
    first, *others = [shingle_set(text, width) for text in texts]
    intersection_sizes, union_sizes = exact_overlaps(pa.array(texts), 1, width)
    assert intersection_sizes.tolist() == [[len(first & other) for other in others]]
    assert union_sizes.tolist() == [[len(first | other) for other in others]]


@pytest.mark.parametrize("size", [18, 180, 1800])
def test_jaccard_estimate_and_register_match_rate_are_unbiased(size):
    texts = [
        make_numbered_words(pair * 10**4 + shift, size)
        for pair in range(100)
        for shift in (0, size // 9)
    ]
    registers, sizes = compute_sketches(pa.array(texts), 1)
    estimates = [
        estimate_jaccard(registers[i], size, registers[[i + 1]], sizes[:1])[0]
        for i in range(0, 200, 2)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.mean(registers[::2] == registers[1::2]) == pytest.approx(0.8, abs=0.015)


def test_disjoint_sets_have_expected_collision_rate():
    registers, sizes = compute_sketches(
        pa.array([make_numbered_words(i * 10**4, 3000) for i in range(150)]), 1
    )
    collisions = [np.count_nonzero(a == b) for a, b in combinations(registers, 2)]
    assert np.mean(collisions) == pytest.approx(
        expected_collisions(3000, sizes[:1])[0], rel=0.15
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    band_size, n_bands = SimilaritySettings(threshold=threshold).banding()
    assert (
        band_size * n_bands <= NUM_BUCKETS
        and (1 - threshold**band_size) ** n_bands <= 1e-4
    )


def test_connected_components_handles_chains_stars_and_duplicate_edges(spark):
    chain = random.Random(8).sample(range(-5, 20), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (40, 41),
        (41, 40),
    ]
    components_df = connected_components(
        table(spark, "a bigint, b bigint", [*edges, (50, 50)])
    ).table
    assert dict(components_df.collect()) == min_reachable_nodes(
        np.ravel(edges).tolist(), edges
    )


def test_near_duplicate_groups_match_brute_force(spark):
    """Edited copies fall on both sides of the similarity threshold; a small block size spreads them over many tiles."""
    rng = random.Random(9)
    original = generate_prose(rng, 150)
    template = generate_prose(rng, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "two words",
        "Two\tWORDS ",
        "É",
        "é",
        *[original] * 30,
    ]
    texts += [
        make_numbered_words(0, 19),
        make_numbered_words(0, 22),
        make_numbered_words(100, 18),
        make_numbered_words(100, 21),
    ]
    texts += [
        replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(120)
    ]
    texts += [replace_random_words(rng, text, 2) for text in texts[-40:]]
    texts += [
        f"{template} {generate_prose(rng, rng.randint(5, 25))}" for _ in range(60)
    ]
    texts += [make_numbered_words(1000 + 6 * step, 100) for step in range(8)] + [
        generate_prose(rng, 60) for _ in range(50)
    ]
    rng.shuffle(texts)

    shingles = [shingle_set(text, 3) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    expected = min_reachable_nodes(range(len(texts)), edges)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)),
        SimilaritySettings(3, 0.85, block_shingles=10_000),
    )
    assert sorted(groups_df.collect()) == [
        (i, len(shingles[i]), root, i == root) for i, root in expected.items()
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    text = make_numbered_words(0, 100)
    rows = [
        (5, text),
        (5, text),
        (6, text + " more"),
        (7, None),
        (7, None),
        (8, ""),
        (9, ""),
        (None, text),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(5, text), (7, None), (8, ""), (9, ""), (None, text)]
    )
