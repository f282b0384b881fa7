"""Data profiling. Results are in long format: one row per column, identified by ``column_name``.

Null and NaN both count as missing. Rank-based statistics take a :class:`Distribution`, so that several
reports can share one scan.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import (
    Names,
    as_list,
    col,
    cols,
    literal_at,
    struct_of,
)
from tabmill.functions.numbers import to_double_or_null
from tabmill.operators.columns import columns_of_type, literal_table, nan_to_null
from tabmill.operators.distribution import QUARTILES, Distribution
from tabmill.operators.joins import union_all
from tabmill.operators.lookup import Lookup
from tabmill.settings import shuffle_partitions

SUMMARY_STATS = ("n", "mean", "std", "min_value", "q1", "median", "q3", "max_value")
MIN_CONTINUOUS_CARDINALITY = 100
"""Minimum number of distinct values for a column to be classified as continuous rather than categorical."""

_RANK_SKETCH_SIZE = 8192
_DISTINCT_SKETCH_BITS = 14
_COLUMN_COUNT_SCHEMA = {"column_name": "string", "n": "bigint"}


def aggregate_columns(
    df: DataFrame,
    columns: Names,
    build_aggs: Callable[[Column], Mapping[str, Column]],
    by: Names = (),
) -> DataFrame:
    """Compute the same aggregates for several columns in one pass, returning one row per group and column."""
    structs = [
        struct_of(column_name=name, **build_aggs(col(name)))
        for name in as_list(columns)
    ]
    return (
        df.groupBy(*cols(by))
        .agg(F.array(*structs).alias("_rows"))
        .select(*cols(by), F.inline("_rows"))
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``total_rows`` and ``total_columns``."""
    return df.agg(
        F.count("*").alias("total_rows"), F.lit(len(df.columns)).alias("total_columns")
    )


def value_counts(df: DataFrame, columns: Names) -> DataFrame:
    """Return the row count ``n`` for each combination of values, including nulls."""
    return df.groupBy(*cols(columns)).agg(F.count("*").alias("n"))


def group_mean(df: DataFrame, by: Names, column: str) -> DataFrame:
    """Return the count ``n`` and ``mean`` of the non-missing values in each group."""
    value = to_double_or_null(col(column))
    return df.groupBy(*cols(by)).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean")
    )


def group_skewness(df: DataFrame, by: Names, column: str) -> DataFrame:
    """Return :func:`group_mean` plus the bias-corrected ``skewness``: null if ``n`` < 3, else 0 if constant."""
    value = to_double_or_null(col(column))
    n = F.count(value).cast("double")
    skewness = (
        F.when(n < 3, None)
        .when(F.min(value) == F.max(value), 0.0)
        .otherwise(F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2))
    )
    return df.groupBy(*cols(by)).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        skewness.alias("skewness"),
    )


def missing_counts(
    df: DataFrame, columns: Names | None = None, by: Names = ()
) -> DataFrame:
    """Return ``missing_rows`` per column, along with the group's ``total_rows`` and ``complete_rows``."""
    columns = as_list(df.columns if columns is None else columns)
    is_complete = F.expr(" and ".join(f"{name} is not null" for name in cols(columns)))
    row_count = F.count("*")
    totals = {"total_rows": row_count, "complete_rows": F.count_if("_complete")}
    return aggregate_columns(
        nan_to_null(df).withColumn("_complete", is_complete),
        columns,
        lambda value: {"missing_rows": row_count - F.count(value), **totals},
        by,
    )


def missing_fractions(
    df: DataFrame, columns: Names | None = None, by: Names = ()
) -> DataFrame:
    """Return the columns whose ``missing_share`` is above 0 after half-even rounding to a whole percent."""
    percent = F.rint(F.try_divide(F.col("missing_rows") * 100.0, "total_rows"))
    return (
        missing_counts(df, columns, by)
        .select(
            *cols(by),
            "column_name",
            "missing_rows",
            (percent / 100).alias("missing_share"),
        )
        .filter(F.col("missing_share") > 0)
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact number of ``distinct_values`` in each column, along with the table's shape.

    Multiple ``count_distinct`` calls would copy each full-width row once per column. Instead, the columns
    of each data type are scanned separately and unpivoted into narrow rows.
    """
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)
    cleaned = nan_to_null(df)
    count_dfs = [
        cleaned.select(F.posexplode(F.array(*cols(names))).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .select(
            literal_at(names, "place").alias("column_name"),
            F.isnotnull("value").alias("is_value"),
            "count",
        )
        for names in columns_by_type.values()
    ]
    zero_counts = [(name, False, 0) for name in df.columns]
    return (
        union_all(
            [
                *count_dfs,
                literal_table(df.sparkSession, zero_counts, dict(count_dfs[0].dtypes)),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.count_if("is_value").alias("distinct_values"),
            F.sum("count").alias("total_rows"),
        )
        .withColumn("total_columns", F.lit(len(df.columns)))
    )


def describe(df: DataFrame, columns: Names | None = None, by: Names = ()) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles.

    Defaults to all numeric columns.
    """
    columns = columns_of_type(df, "numeric", exclude=by) if columns is None else columns
    return describe_distribution(Distribution.of(df, columns, by))


def describe_distribution(distribution: Distribution) -> DataFrame:
    """Compute the :func:`describe` statistics from precomputed value counts."""
    return distribution.summary().select(*cols(distribution.keys), *SUMMARY_STATS)


def column_stats(distribution: Distribution) -> DataFrame:
    """Return each column's missing and non-missing counts and the four statistics available for imputation."""
    stat_names = [
        "missing_rows",
        "n",
        "max_value",
        "mode_value",
        "median",
        "lower_median",
    ]
    return distribution.summary().select(*cols(distribution.keys), *stat_names)


def profile(
    distribution: Distribution, continuous_from: int = MIN_CONTINUOUS_CARDINALITY
) -> DataFrame:
    """Return the :func:`describe` statistics plus the missing fraction, distinct count and variable type."""
    missing_count = F.col("missing_rows")
    is_continuous = F.col("distinct_values") >= continuous_from
    return distribution.summary().select(
        *cols(distribution.keys),
        *SUMMARY_STATS,
        F.try_divide(missing_count, missing_count + F.col("n")).alias("missing_share"),
        "distinct_values",
        F.when(is_continuous, "Continuous").otherwise("Categorical").alias("var_type"),
    )


def category_counts(
    distribution: Distribution, continuous_from: int = MIN_CONTINUOUS_CARDINALITY
) -> DataFrame:
    """Return the row count ``n`` per ``column_value`` for columns :func:`profile` classifies as categorical."""
    non_null = distribution.counts.filter(F.col("value").isNotNull())
    categorical = (
        non_null.groupBy(*cols(distribution.keys))
        .count()
        .filter(F.col("count") < continuous_from)
    )
    return (
        Lookup.of(categorical.drop("count"))
        .attach_to_groups(non_null, distribution.keys)
        .withColumnRenamed("value", "column_value")
    )


def profile_approx(df: DataFrame) -> DataFrame:
    """Profile the numeric columns in one pass using fixed-size sketches, without shuffling raw values.

    ``n``, min and max are exact. Each quartile is an actual column value with a rank error well under
    0.1% of ``n``, and ``distinct_estimate`` has a standard error below 1%.
    """

    def build_aggs(value: Column) -> dict[str, Column]:
        double_value = value.cast("double")
        return {
            "n": F.count(value),
            "low": F.min(double_value),
            "high": F.max(double_value),
            "ranks": F.kll_sketch_agg_double(double_value, _RANK_SKETCH_SIZE),
            "values": F.hll_sketch_agg(
                F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_SKETCH_BITS
            ),
        }

    # Merge in two stages, because a single task cannot merge the sketches from every input partition.
    bucket = F.spark_partition_id() % shuffle_partitions(df.sparkSession)
    columns = columns_of_type(df, "numeric")
    partial_aggs = aggregate_columns(
        nan_to_null(df).withColumn("_share", bucket), columns, build_aggs, "_share"
    )
    zero_counts = literal_table(
        df.sparkSession, [(name, 0) for name in columns], _COLUMN_COUNT_SCHEMA
    )
    kll_sketch = F.kll_merge_agg_double("ranks", _RANK_SKETCH_SIZE)
    quartiles = [
        F.when(
            F.sum("n") > 0,
            F.kll_sketch_get_quantile_double(kll_sketch, F.lit(probability)),
        ).alias(name)
        for name, probability in QUARTILES.items()
    ]
    return (
        union_all([partial_aggs, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            F.min("low").alias("min_value"),
            *quartiles,
            F.max("high").alias("max_value"),
            F.hll_sketch_estimate(F.hll_union_agg("values", True)).alias(
                "distinct_estimate"
            ),
        )
    )


def correlation_matrix(df: DataFrame, columns: Names) -> DataFrame:
    """Compute the Pearson ``correlation`` of every ordered column pair over its ``n`` pairwise-complete rows.

    The result is null if either column is constant on those rows. Each pair is computed once, in one pass.
    """
    columns = as_list(columns)
    x, y, i, j = map(F.col, "xyij")
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    clipped = (
        F.when(i == j, 1.0)
        .when(F.abs(coefficient) > 1, F.signum(coefficient))
        .otherwise(coefficient)
    )
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    upper_triangle = (
        df.select(
            F.array(*[to_double_or_null(col(name)) for name in columns]).alias("cells")
        )
        .select("cells", F.posexplode("cells").alias("i", "x"))
        .filter(x.isNotNull())
        .select(i, x, F.posexplode("cells").alias("j", "y"))
        .filter(y.isNotNull() & (i <= j))
        .groupBy(i, j)
        .agg(
            F.count("*").alias("n"), F.when(has_variance, clipped).alias("correlation")
        )
    )
    pairs = literal_table(
        df.sparkSession,
        [
            (a, b, *sorted((columns.index(a), columns.index(b))))
            for a in columns
            for b in columns
        ],
        {"column_a": "string", "column_b": "string", "i": "int", "j": "int"},
    )
    return pairs.join(upper_triangle, ["i", "j"], "left").drop("i", "j").fillna(0, "n")
