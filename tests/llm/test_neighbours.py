from collections import defaultdict

import numpy as np
import pytest

from tabmill.llm.dimension_scan import (
    AdaptiveTopKScan,
    ColumnBlocks,
    distance_ratio_bound,
)
from tabmill.llm.neighbours import SearchSettings, nearest_neighbours
from tabmill.llm.segments import Layout
from tabmill.llm.vectors import random_rotation
from tests.llm.corpus import make_embeddings_df, make_invalid_vectors


def brute_force_neighbours(matrix, query_id, k):
    scores = (matrix * matrix[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


@pytest.mark.parametrize(("read", "dimension"), [(1, 2), (16, 64), (48, 64), (16, 17)])
def test_distance_ratio_bound_exceedance_rate_matches_significance(read, dimension):
    squares = np.random.default_rng(0).normal(size=(40_000, dimension)) ** 2
    exceeded = squares[:, :read].sum(axis=1) / squares.sum(
        axis=1
    ) > distance_ratio_bound(read, dimension, 0.02)
    assert exceeded.mean() == pytest.approx(0.02, abs=0.003)


def test_adaptive_scan_prunes_most_candidates_early_with_high_recall():
    rng = np.random.RandomState(1)
    matrix = rng.standard_normal((4000, 6)) @ rng.standard_normal((6, 64))
    rotation = random_rotation(64, rng)
    candidates, queries = (
        ColumnBlocks(np.arange(count), matrix[:count], rotation, 8)
        for count in (4000, 50)
    )
    scan = AdaptiveTopKScan(queries, 10, significance=0.001)
    for batch_indices in np.array_split(np.arange(4000), 40):
        scan.scan(np.arange(50), candidates, batch_indices)
    assert scan.blocks_read < 0.25 * 8 * 50 * 4000
    assert (
        sum(
            len({*scan.ids[query]} & {*brute_force_neighbours(matrix, query, 10)})
            for query in range(50)
        )
        >= 495
    )


def test_oversized_cell_is_split_into_segments_that_are_all_probed():
    layout = Layout(np.array([0, 10, 10, 3010, 3020]), segment_rows=1000)
    assert np.bincount(layout.home(np.full(3000, 2), np.arange(3000))).max() < 1100
    probed_segments = layout.covering(
        np.array([0, 0, 1, 2]), np.array([0, 2, 1, 2]), lowest=np.array([0, 0, 2])
    )
    assert probed_segments.tolist() == [[0, 1, 2, 3], [], [2, 3]]


def test_recall_against_brute_force_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(2)
    matrix = (
        (rng.normal(size=(3000, 40)) * rng.uniform(0.5, 2, size=(3000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    matrix[2000:] = 3 * matrix[1999].round()
    vectors = make_embeddings_df(spark, enumerate(matrix))
    settings = SearchSettings(pilot_queries=100, segment_rows=700, block_queries=60)
    actual = defaultdict(list)
    for row in sorted(
        nearest_neighbours(
            vectors, vectors.filter("vec_id % 20 = 0"), 20, settings
        ).collect()
    ):
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], rel=1e-13
        )
        actual[row.query_id].append((-row.score, row.vec_id))
    assert list(actual) == list(range(0, 3000, 20))
    assert all(
        len(neighbours) == 20 and neighbours == sorted(set(neighbours))
        for neighbours in actual.values()
    )
    hits = [
        len(
            {i for _, i in actual[query]} & {*brute_force_neighbours(matrix, query, 20)}
        )
        for query in range(0, 2000, 20)
    ]
    assert np.mean(hits) / 20 >= 0.9
    assert [vec_id for _, vec_id in actual[2000]] == list(range(2001, 2021))


def test_returns_all_candidates_when_fewer_than_k_and_skips_invalid_rows(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-2, 1]),
        (2, [3, 5]),
        (3, [3]),
        (None, [9, 9]),
        *make_invalid_vectors(10, 2),
    ]
    vectors = make_embeddings_df(spark, rows)
    neighbours_df = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 1, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    neighbours_df = nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
    )
    assert (
        neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
        and neighbours_df.collect() == []
    )
