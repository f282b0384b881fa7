"""Row numbers and running totals that never sort a whole table, or a large group, in one task.

Rows are range-partitioned by the sort order. Each partition is numbered independently and then offset by the
total of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list, cols, alias_columns, struct_of
from tabmill.operators.lookup import Lookup
from tabmill.settings import shuffle_partitions, task_rows
from tabmill.workspace import materialize

Order = Sequence[Column | str]
Weights = Mapping[str, Column]

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition ``df``. The bounds come from a sample, so the result must be materialized."""
    # Break ties by source partition ID, so that many rows with the same sort key can span several partitions.
    tagged = df.withColumn("_source", F.spark_partition_id())
    return tagged.repartitionByRange(
        shuffle_partitions(df.sparkSession), *order, "_source"
    ).drop("_source")


def add_row_id(df: DataFrame, order: Order, output_col: str = "row_id") -> DataFrame:
    """Add consecutive 0-based row IDs in the given order, using one shuffle."""
    local_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    indexed = materialize(
        _range_partition(df, order)
        .sortWithinPartitions(*order)
        .withColumns({"_slice": F.spark_partition_id(), output_col: local_index})
    )
    partition_sizes = dict(indexed.groupBy("_slice").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return indexed.withColumn(
        output_col, F.col(output_col) + F.lit(list(offsets))[F.col("_slice")]
    ).drop("_slice")


def max_group_size(df: DataFrame, by: Names) -> int:
    """Return the row count of the largest group."""
    return (
        df.groupBy(*cols(by))
        .agg(F.count("*").alias("_rows"))
        .agg(F.max("_rows"))
        .first()[0]
        or 0
    )


def running_totals(
    df: DataFrame,
    by: Names,
    order: Order,
    weights: Weights,
    group_rows: int | None = None,
) -> DataFrame:
    """For each weight ``w``, add its sum over the group's preceding rows and over the whole group.

    The new columns are ``w_before`` and ``w_total``. ``group_rows`` is an upper bound on the group size,
    computed from the data if omitted. Groups too large for one task are summed per range partition.
    """
    if group_rows is None:
        df = materialize(df)
        group_rows = max_group_size(df, by)
    if group_rows <= task_rows(df.sparkSession):
        return df.withColumns(
            _preceding_sums(by, order, weights) | _group_sums(by, order, weights)
        )
    return _running_totals_by_partition(df, as_list(by), order, weights)


def _running_totals_by_partition(
    df: DataFrame, by: list[str], order: Order, weights: Weights
) -> DataFrame:
    partitioned = materialize(
        _range_partition(df, [*cols(by), *order]).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_slice"]
    partition_totals = partitioned.groupBy(*cols(partition_keys)).agg(
        struct_of(**{name: F.sum(weight) for name, weight in weights.items()}).alias(
            "_sums"
        )
    )
    sum_cols = {name: F.col("_sums")[name] for name in weights}
    offsets = partition_totals.select(
        *cols(partition_keys),
        struct_of(**_preceding_sums(by, ["_slice"], sum_cols)).alias("_carried"),
        *alias_columns(_group_sums(by, ["_slice"], sum_cols)),
    )
    local_sums = _preceding_sums(partition_keys, order, weights)
    return (
        Lookup.of(offsets)
        .attach_to_groups(partitioned, partition_keys)
        .withColumns(
            {
                name: F.col("_carried")[name] + value
                for name, value in local_sums.items()
            }
        )
        .drop("_slice", "_carried")
    )


def _preceding_sums(by: Names, order: Order, weights: Weights) -> dict[str, Column]:
    window = (
        Window.partitionBy(*cols(by))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {name: F.sum(weight).over(window) for name, weight in weights.items()}
    return {
        f"{name}_before": F.coalesce(total, F.lit(0)) for name, total in sums.items()
    }


def _group_sums(by: Names, order: Order, weights: Weights) -> dict[str, Column]:
    """Sum each weight per group. ``order`` is only used to share a window with :func:`_preceding_sums`."""
    ordered_window = Window.partitionBy(*cols(by)).orderBy(*order)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        f"{name}_total": F.sum(weight).over(group_window)
        for name, weight in weights.items()
    }
