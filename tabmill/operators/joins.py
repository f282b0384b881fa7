"""Joins and unions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from tabmill.functions.expressions import Names, as_list, col, cols
from tabmill.operators.columns import rename_columns
from tabmill.operators.lookup import Lookup
from tabmill.operators.ranking import add_row_id

SUFFIXES = ("_x", "_y")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_inner(
    left: DataFrame, right: DataFrame, on: Names, suffixes: tuple[str, str] = SUFFIXES
) -> DataFrame:
    """Perform a null-safe inner join, adding ``suffixes`` to overlapping non-key columns."""
    on = as_list(on)
    overlapping = [
        name for name in left.columns if name in right.columns and name not in on
    ]
    right_keys = {name: f"_right_key_{i}" for i, name in enumerate(on)}
    left = rename_columns(left, {name: name + suffixes[0] for name in overlapping})
    right = rename_columns(
        right, {name: name + suffixes[1] for name in overlapping} | right_keys
    )
    condition = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in right_keys.items()
    ]
    return left.join(right, condition).drop(*right_keys.values())


def join_many(dfs: Sequence[DataFrame], on: Names) -> DataFrame:
    """Inner join DataFrames from left to right. Given three with the same columns, the last gets no suffix."""
    return reduce(lambda left, right: join_inner(left, right, on), dfs)


def join_outer_dimension(
    df: DataFrame, dimension: DataFrame, key: str, dimension_key: str
) -> DataFrame:
    """Full outer join ``df`` to a dimension table, keeping both key columns.

    Spark's full outer join always shuffles on the join key, which causes skew for low-cardinality keys.
    Instead, use a left join that avoids shuffling ``df``, then union the unmatched dimension rows, found by
    an anti join against the distinct keys of ``df``.
    """
    lookup = Lookup.of(dimension.withColumn("_key", col(dimension_key)))
    distinct_keys = df.select(col(key).alias("_key")).distinct()
    unmatched = lookup.table.join(distinct_keys, "_key", "left_anti").select(
        *cols(dimension.columns)
    )
    return union_all([lookup.attach(df, {"_key": col(key)}), unmatched])


def join_positional(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[Column | str],
    right_order: Sequence[Column | str],
) -> DataFrame:
    """Join two DataFrames by 0-based row position (``row_id``), padding the shorter one with nulls."""
    return add_row_id(left, left_order).join(
        add_row_id(right, right_order), "row_id", "full_outer"
    )
