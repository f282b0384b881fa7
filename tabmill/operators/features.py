"""Derived numeric features. Each operator is a single projection."""

from collections.abc import Mapping
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.draws import normal
from tabmill.functions.expressions import Names, as_list, col, cols
from tabmill.functions.numbers import to_double_or_null, clip_lower
from tabmill.operators.columns import columns_of_type


def log1p_columns(df: DataFrame, columns: Names) -> DataFrame:
    """Clip negative values to 0 and add ``log_<name>``, the ``log1p`` of the clipped value."""
    clipped = {
        name: clip_lower(to_double_or_null(col(name))) for name in as_list(columns)
    }
    return df.withColumns(
        clipped | {f"log_{name}": F.log1p(value) for name, value in clipped.items()}
    )


def multiply_columns(
    df: DataFrame, products: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add named products of column pairs, first casting integers to bigint and other numbers to double."""
    integer_cols = columns_of_type(df, "integer")
    input_cols = {name for pair in products.values() for name in pair}
    widened = {
        name: col(name).cast("bigint" if name in integer_cols else "double")
        for name in input_cols
    }
    return df.withColumns(
        {
            name: widened[left] * widened[right]
            for name, (left, right) in products.items()
        }
    )


def square_columns(df: DataFrame, columns: Names) -> DataFrame:
    """Add ``<name>_squared`` for each column."""
    return multiply_columns(
        df, {f"{name}_squared": (name, name) for name in as_list(columns)}
    )


def product_pairs(
    columns: Names, include_self: bool = False
) -> dict[str, tuple[str, str]]:
    """Return all column pairs in input order, keyed by ``<a>_x_<b>``, optionally including self-pairs."""
    make_pairs = combinations_with_replacement if include_self else combinations
    return {
        f"{left}_x_{right}": (left, right)
        for left, right in make_pairs(as_list(columns), 2)
    }


def pairwise_products(
    df: DataFrame, columns: Names, include_self: bool = False
) -> DataFrame:
    """Add a product column for each pair from :func:`product_pairs`."""
    return multiply_columns(df, product_pairs(columns, include_self))


def pairwise_max(df: DataFrame, columns: Names) -> DataFrame:
    """Add ``max_<a>_<b>`` for each column pair. The result is null only if both values are missing."""
    values = {name: to_double_or_null(col(name)) for name in as_list(columns)}
    pairs = combinations(values, 2)
    return df.withColumns(
        {f"max_{a}_{b}": F.greatest(values[a], values[b]) for a, b in pairs}
    )


def add_gaussian_noise(
    df: DataFrame, key: Names, columns: Names, std: float | Column = 1.2, seed: int = 0
) -> DataFrame:
    """Add independent zero-mean Gaussian noise to ``columns``. The noise is deterministic per key and column."""
    columns = as_list(columns)
    # Use transform: one expression per column would generate a method too large for the JIT compiler.
    noise = F.transform(
        F.lit(columns), lambda name: normal([*cols(key), name], seed, "noise") * std
    )
    noisy_cols = {
        name: to_double_or_null(col(name)) + F.col("_noise")[i]
        for i, name in enumerate(columns)
    }
    return df.withColumn("_noise", noise).withColumns(noisy_cols).drop("_noise")
