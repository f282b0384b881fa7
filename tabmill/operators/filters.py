"""Row filtering and deduplication. Filters use plain comparisons to allow predicate pushdown."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list, col, cols
from tabmill.operators.columns import columns_of_type

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def filter_equals(df: DataFrame, /, **values: object) -> DataFrame:
    """Keep rows where every named column equals the given value, or is in the given list or tuple."""
    for name, value in values.items():
        df = df.filter(
            col(name).isin(*value)
            if isinstance(value, list | tuple)
            else col(name) == value
        )
    return df


def filter_threshold(
    df: DataFrame, column: str, comparison: str, threshold: float
) -> DataFrame:
    """Keep rows that satisfy the comparison with ``threshold``. Null and NaN never match."""
    if comparison not in _COMPARISONS:
        raise ValueError(
            f"Unknown comparison {comparison!r}; choose from {list(_COMPARISONS)}."
        )
    filtered = df.filter(_COMPARISONS[comparison](col(column), threshold))
    return (
        filtered.filter(~F.isnan(col(column)))
        if column in columns_of_type(df, "floating")
        else filtered
    )


def filter_between(df: DataFrame, column: str, lower: float, upper: float) -> DataFrame:
    """Keep rows where ``column`` is between ``lower`` and ``upper``, inclusive."""
    return df.filter(col(column).between(lower, upper))


def drop_missing(df: DataFrame, subset: Names | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any ``subset`` column (all columns by default)."""
    return df.dropna(subset=cols(df.columns if subset is None else subset))


def get_first_rows(
    df: DataFrame, order: Sequence[Column | str], n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows in the given order."""
    return df.orderBy(*order).limit(n)


def get_first_rows_per_group(
    df: DataFrame, by: Names, order: Sequence[Column | str], n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``row_no``.

    Spark applies the limit within each input partition before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*cols(by)).orderBy(*order))
    return df.withColumn("row_no", row_number).filter(F.col("row_no") <= n)


def dedup_keep_first(
    df: DataFrame,
    keys: Names,
    order: Sequence[Column | str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in ascending ``order``. Null keys compare equal.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per input partition before
    the shuffle. ``extra_aggs`` are additional aggregates computed over all rows of each key.
    """
    non_key_cols = [name for name in df.columns if name not in as_list(keys)]
    first_row = F.min_by(F.struct(*cols(non_key_cols)), F.struct(*order)).alias(
        "_first"
    )
    grouped = df.groupBy(*cols(keys)).agg(first_row, *extra_aggs)
    agg_names = grouped.columns[len(as_list(keys)) + 1 :]
    return grouped.select("*", "_first.*").select(*cols(df.columns), *cols(agg_names))
