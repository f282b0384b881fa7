"""Train/test splits and fold assignment, deterministic given a seed and the row keys, which must be unique."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.draws import random_choice, uniform
from tabmill.functions.expressions import Names, col, cols
from tabmill.operators.classes import Classes
from tabmill.operators.random_order import RandomOrder

TRAIN, TEST = "train", "test"


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)


def split_random(
    df: DataFrame, key: Names, test_size: float, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column that is ``test`` with probability ``test_size`` and ``train`` otherwise."""
    return df.withColumn(
        "split", _split_label(uniform(cols(key), seed, "split") < test_size)
    )


def assign_random_folds(
    df: DataFrame, key: Names, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Add a 1-based ``fold`` column, drawn uniformly at random."""
    return df.withColumn("fold", random_choice(cols(key), seed, "fold", folds) + 1)


def split_exact(
    df: DataFrame, key: Names, test_size: float, seed: int = 42, name: str = "split"
) -> DataFrame:
    """Like :func:`split_random`, but hold out exactly ``test_size`` of the rows, rounded up.

    Splits with different column names are independent of each other.
    """
    order = RandomOrder(df, key, seed, name)
    bucket = order.deal([[_ceil_fraction(size, test_size)] for size in order.sizes])
    return df.withColumn(name, _split_label(bucket == 0))


def split_stratified(
    df: DataFrame,
    key: Names,
    label: str,
    test_size: float = 0.1,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Hold out exactly ``test_size`` of the labelled rows, stratified by class, and split the rest into folds.

    Adds ``split`` and, for training rows, a 1-based ``fold``. Fold sizes differ by at most one, both overall
    and within each class.
    """
    labelled_df = df.filter(col(label).isNotNull())
    classes, sizes = Classes.count(labelled_df, label)
    test_counts = _allocate_proportionally(_ceil_fraction(sum(sizes), test_size), sizes)
    fold_sizes = _fold_sizes(
        [size - test for size, test in zip(sizes, test_counts, strict=True)], folds
    )

    order = RandomOrder(
        labelled_df, key, seed, "stratified", classes.number_of(col(label)), len(sizes)
    )
    bucket_expr = order.deal(
        [
            [test, *train[:-1]]
            for test, train in zip(test_counts, fold_sizes, strict=True)
        ]
    )
    bucket = F.col("_part")
    split_columns = {
        "split": _split_label(bucket == 0),
        "fold": F.when(bucket > 0, bucket),
    }
    return (
        labelled_df.withColumn("_part", bucket_expr)
        .withColumns(split_columns)
        .drop("_part")
    )


def _ceil_fraction(row_count: int, fraction: float) -> int:
    """Return ``ceil(fraction * row_count)`` exactly. In floating point, 7% of 100 would round up to 8."""
    return math.ceil(Fraction(fraction).limit_denominator(10**9) * row_count)


def _allocate_proportionally(total: int, sizes: Sequence[int]) -> list[int]:
    """Allocate ``total`` in proportion to ``sizes`` by the largest remainder method. Ties go to the lower index."""
    quotas = [divmod(total * size, sum(sizes)) for size in sizes]
    unallocated = total - sum(quotient for quotient, _ in quotas)
    round_up_indices = sorted(range(len(sizes)), key=lambda i: -quotas[i][1])[
        :unallocated
    ]
    return [
        quotient + (i in round_up_indices) for i, (quotient, _) in enumerate(quotas)
    ]


def _fold_sizes(class_sizes: Sequence[int], folds: int) -> list[list[int]]:
    """Return fold sizes per class, assigned round-robin with each class resuming where the previous one ended."""
    offset, by_class = 0, []
    for size in class_sizes:
        by_class.append(
            [
                size // folds + ((fold - offset) % folds < size % folds)
                for fold in range(folds)
            ]
        )
        offset += size
    return by_class
