import math
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabmill.operators import sampling, splitting
from tabmill.operators.classes import Classes
from tabmill.settings import MAX_CLASSES
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    table,
)

SAMPLERS = {
    "fraction": lambda df, seed: sampling.sample_fraction(df, "id", 0.3, seed),
    "n": lambda df, seed: sampling.sample_n(df, "id", 50, seed=seed),
    "random": lambda df, seed: splitting.split_random(df, "id", 0.2, seed),
    "folds": lambda df, seed: splitting.assign_random_folds(df, "id", 3, seed),
    "exact": lambda df, seed: splitting.split_exact(df, "id", 0.2, seed),
    "stratified": lambda df, seed: splitting.split_stratified(
        df, "id", "label", seed=seed
    ),
}


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sampling_depends_on_seed_but_not_on_partitioning(spark, draw):
    df = spark.range(500, numPartitions=1).withColumn("label", F.col("id") % 2)
    baseline = draw(df, 1).toArrow()
    assert_tables_equal(
        draw(df.repartition(5).sortWithinPartitions(F.desc("id")), 1), baseline
    )
    assert collect_sorted_rows(draw(df, 2)) != collect_sorted_rows(baseline)


def test_splitting_sample_with_same_seed_is_unbiased(spark):
    sample = sampling.sample_fraction(spark.range(50_000), "id", 0.1, seed=7)
    split_sizes = dict(
        splitting.split_random(sample, "id", 0.2, seed=7)
        .groupBy("split")
        .count()
        .collect()
    )
    assert split_sizes == pytest.approx({"train": 4000, "test": 1000}, abs=200)


def test_sample_n_returns_n_rows_per_group_capped_at_group_size(spark, both_plans):
    df = spark.range(5003).withColumn("g", F.when(F.col("id") >= 3, "large"))
    sample = sampling.sample_n(df, "id", 400, by="g").toArrow()
    expected = [(g, i + 1) for g, n in [(None, 3), ("large", 400)] for i in range(n)]
    assert collect_sorted_rows(sample, "g", "draw_no") == expected
    assert_tables_equal(
        sampling.sample_n(df, "id", 400, by="g", has_copies=False), sample
    )
    ids = sample["id"].to_pylist()
    assert len(set(ids)) == 403
    assert sum(ids) / 400 == pytest.approx(2500, abs=250)


def test_duplicates_are_sampled_proportionally(spark):
    df = spark.range(9000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    )
    id_counts = Counter(row.id for row in sampling.sample_n(df, "id", 900).collect())
    assert id_counts.total() == 900
    assert id_counts.pop(0) == pytest.approx(300, abs=45)
    assert set(id_counts.values()) == {1}


@pytest.mark.parametrize(
    ("rows", "test_size", "held_out"),
    [(30, 0.1, 3), (100, 0.07, 7), (2001, 0.2, 401), (1, 0.2, 1), (0, 0.2, 0)],
)
def test_exact_split_rounds_up_and_avoids_shuffle(spark, rows, test_size, held_out):
    split = splitting.split_exact(
        spark.range(rows).select(F.col("id").cast("string")), "id", test_size
    )
    assert Counter(row["split"] for row in split.collect()) == Counter(
        test=held_out, train=rows - held_out
    )
    assert "Exchange" not in get_physical_plan(split)


@settings(max_examples=4)
@given(st.lists(st.integers(1, 700), min_size=1, max_size=4))
@example([1, 1, 1])
@example([15, 15])
def test_stratified_split_has_exact_sizes_and_balanced_folds(spark, sizes):
    labels = [label for label, size in enumerate(sizes) for _ in range(size)]
    df = table(spark, "id int, label int", list(enumerate([*labels, None])))
    counts = Counter(
        collect_sorted_rows(
            splitting.split_stratified(df, "id", "label"), "label", "split", "fold"
        )
    )
    assert counts.total() == len(labels)

    num_test_rows = math.ceil(len(labels) / 10)
    quotas = [num_test_rows * size // len(labels) for size in sizes]
    by_remainder = sorted(
        range(len(sizes)),
        key=lambda label: -(num_test_rows * sizes[label] % len(labels)),
    )
    for label in by_remainder[: num_test_rows - sum(quotas)]:
        quotas[label] += 1
    assert [counts[label, "test", None] for label in range(len(sizes))] == quotas

    class_fold_sizes = [
        [counts[label, "train", fold] for fold in range(1, 6)]
        for label in range(len(sizes))
    ]
    for fold_sizes in [
        *class_fold_sizes,
        [sum(fold) for fold in zip(*class_fold_sizes, strict=True)],
    ]:
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_rejects_label_column_with_too_many_classes(spark):
    with session_settings(spark, {MAX_CLASSES: "100"}), pytest.raises(
        ValueError, match=MAX_CLASSES
    ):
        Classes.count(spark.range(101), "id")


def test_rebalance_output_no_matches_partition_id(spark):
    rebalanced = sampling.rebalance(spark.range(6000, numPartitions=1), "id", 6)
    partition_sizes = (
        rebalanced.groupBy("output_no", F.spark_partition_id()).count().collect()
    )
    assert sorted(tuple(row[:2]) for row in partition_sizes) == [
        (i, i) for i in range(6)
    ]
    assert [row["count"] for row in partition_sizes] == pytest.approx(
        [1000] * 6, abs=150
    )


def test_stratified_split_is_exact_with_over_100_classes(spark):
    df = spark.range(1010).withColumn("label", F.col("id") % 101)
    split = splitting.split_stratified(df, "id", "label", test_size=0.2, folds=2)
    expected = {
        (label, fold): 4 if fold else 2 for label in range(101) for fold in (None, 1, 2)
    }
    assert Counter((row.label, row.fold) for row in split.collect()) == expected


def test_sample_fraction_samples_duplicates_independently(spark):
    df = spark.range(60_000).select(F.least("id", F.lit(30_000)).alias("id"))
    id_counts = Counter(
        row.id for row in sampling.sample_fraction(df, "id", 0.01).collect()
    )
    assert id_counts == Counter(
        row.id
        for row in sampling.sample_fraction(df.repartition(3), "id", 0.01).collect()
    )
    for num_sampled in (id_counts.pop(30_000), id_counts.total()):
        assert num_sampled == pytest.approx(300, abs=math.sqrt(30_000) / 2)
