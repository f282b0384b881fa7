"""Scaling and imputation, with parameters fitted on training data and applied to any DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list, col
from tabmill.functions.numbers import to_double_or_null
from tabmill.operators.profiling import aggregate_columns


def minmax_parameters(train: DataFrame, columns: Names) -> DataFrame:
    """Return one row of ``name``, ``min``, ``max`` and ``scale`` per column. Constant columns have scale 1."""

    def build_aggs(column: Column) -> dict[str, Column]:
        value = to_double_or_null(column)
        low, high = F.min(value), F.max(value)
        return {
            "min": low,
            "max": high,
            "scale": F.when(low == high, 1.0).otherwise(1 / (high - low)),
        }

    return aggregate_columns(train, columns, build_aggs).withColumnRenamed(
        "column_name", "name"
    )


def minmax_scale(df: DataFrame, parameters: DataFrame) -> DataFrame:
    """Scale each column so its training range from :func:`minmax_parameters` maps to [0, 1], without clipping."""
    return df.withColumns(
        {
            name: (to_double_or_null(col(name)) - F.lit(low)) * F.lit(scale)
            for name, low, scale in parameters.select("name", "min", "scale").collect()
        }
    )


def column_means(train: DataFrame, columns: Names) -> dict[str, float | None]:
    """Return the mean of each column's non-missing values, or None for a column that has none."""
    means = [
        F.avg(to_double_or_null(col(name))).alias(name) for name in as_list(columns)
    ]
    return train.agg(*means).first().asDict() if means else {}


def impute_mean(
    df: DataFrame, means: Mapping[str, float | None], prefix: str = "imputed_"
) -> DataFrame:
    """Add a prefixed copy of each column as a double, imputing missing values from :func:`column_means`."""
    return df.withColumns(
        {
            prefix + name: F.coalesce(to_double_or_null(col(name)), F.lit(mean))
            for name, mean in means.items()
        }
    )
