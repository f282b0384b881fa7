"""Data cleaning for missing values, invalid values and outliers."""

import math
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabmill.functions.expressions import (
    Names,
    as_list,
    col,
    cols,
    lookup_literal,
    literal_at,
)
from tabmill.functions.numbers import ROUNDING_TOLERANCE_FACTOR, to_double_or_null
from tabmill.operators.columns import coerce_numeric, nan_to_null
from tabmill.operators.distribution import Distribution

Statistic = Callable[[str], Column]
"""Callable that looks up a statistic of the current column by its name in :meth:`Distribution.summary`."""

Rule = Callable[[Column, Statistic], Column]
"""Callable that maps an input value to its cleaned value."""


def null_invalid(df: DataFrame, column: str, is_invalid: Column) -> DataFrame:
    """Set ``column`` to null where ``is_invalid`` is true."""
    return df.withColumn(column, F.when(is_invalid, None).otherwise(col(column)))


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values with a constant per column.

    Unlike ``fillna``, this widens an integer column to fit a fractional fill value such as 2.5.
    """
    fill_exprs = {
        name: F.coalesce(col(name), F.lit(value)) for name, value in values.items()
    }
    return nan_to_null(df, values).withColumns(fill_exprs)


def _replace_outside(
    value: Column, low: float | None, high: float | None, replacement: Column | float
) -> Column:
    in_range = value.between(
        -math.inf if low is None else low, math.inf if high is None else high
    )
    return F.when(~in_range, replacement).otherwise(value)


def replace_range_constant(
    df: DataFrame,
    columns: Names,
    value: float,
    low: float | None = None,
    high: float | None = None,
) -> DataFrame:
    """Replace values strictly outside the bounds with a constant. Missing values are not filled."""
    replace_exprs = {
        name: _replace_outside(col(name), low, high, value) for name in as_list(columns)
    }
    return nan_to_null(df, columns).withColumns(replace_exprs)


def clean_flags(df: DataFrame, columns: Names) -> DataFrame:
    """Set binary flags to 0 if they are missing or greater than 1. Negative codes are preserved."""
    return fill_constant(
        replace_range_constant(df, columns, 0, high=1),
        dict.fromkeys(as_list(columns), 0),
    )


def drop_outliers(
    df: DataFrame, columns: Names, z: float = 3.0, tolerance: float = 0.01
) -> DataFrame:
    """Keep rows within ``z + tolerance`` sample standard deviations of the mean, filtering one column at a time.

    Each column's statistics are computed after filtering on the previous columns, so order matters and each
    column requires one pass. Missing values and constant columns never cause a row to be dropped.
    """
    values_df = df.select(*cols(columns)).persist()
    is_inlier = F.lit(True)
    try:
        for name in as_list(columns):
            value = to_double_or_null(col(name))
            agg_exprs = [
                F.avg(value),
                F.stddev_samp(value),
                F.min(value) < F.max(value),
            ]
            mean, std, has_variance = (
                values_df.filter(is_inlier).agg(*agg_exprs).first()
            )
            if has_variance:
                is_inlier &= F.coalesce(
                    F.abs(value - mean) < (z + tolerance) * std, F.lit(True)
                )
    finally:
        values_df.unpersist()
    return df.filter(is_inlier)


def _is_outlier(value: Column, get_stat: Statistic, z: float) -> Column:
    return F.abs(value - get_stat("mean")) > get_stat("population_std") * (
        z * ROUNDING_TOLERANCE_FACTOR
    )


class Cleaner:
    """Chainable cleaning steps whose column statistics all come from a single scan of the input.

    Each step uses statistics that reflect the previous steps. A step maps equal inputs to equal outputs, so
    it is applied to the value counts as well as the rows, and later statistics are computed from the updated
    counts. The cleaned ``rows`` DataFrame is a single projection of the input::

        Cleaner.of(df, ["age", "sex"]).impute_median("age").impute_mode("sex").standard_scale("age").rows
    """

    def __init__(
        self,
        rows: DataFrame,
        counts: Distribution,
        statistics: Mapping[str, Row | None],
        merged: bool,
    ):
        self.rows = rows
        self._counts = counts
        self._counts_are_merged = merged
        self._statistics = dict(statistics)

    @classmethod
    def of(cls, df: DataFrame, columns: Names) -> "Cleaner":
        """Convert ``columns`` to double and compute their value counts. Only these columns can be cleaned."""
        coerced_df = coerce_numeric(df, columns)
        return cls(
            coerced_df,
            Distribution.of(coerced_df, columns),
            dict.fromkeys(as_list(columns)),
            merged=True,
        )

    @property
    def distribution(self) -> Distribution:
        """Value counts after the cleaning steps applied so far."""
        if not self._counts_are_merged:
            self._counts, self._counts_are_merged = self._counts.merged(), True
        return self._counts

    def impute_median(self, columns: Names) -> "Cleaner":
        """Fill missing values with the median, averaging the two middle values if the count is even."""
        return self._fill(columns, "median")

    def impute_median_discrete(self, columns: Names) -> "Cleaner":
        """Fill missing values with the lower median, which is always an observed value."""
        return self._fill(columns, "lower_median")

    def impute_mode(self, columns: Names) -> "Cleaner":
        """Fill missing values with the mode, choosing the smallest value on ties."""
        return self._fill(columns, "mode_value")

    def impute_max(self, columns: Names) -> "Cleaner":
        """Fill missing values with the column maximum."""
        return self._fill(columns, "max_value")

    def replace_range_median(
        self, bounds: Mapping[str, tuple[float | None, float | None]]
    ) -> "Cleaner":
        """Replace values strictly outside the bounds with the median, then fill nulls with the updated median."""

        def make_rule(low: float | None, high: float | None) -> Rule:
            return lambda value, get_stat: _replace_outside(
                value, low, high, get_stat("median")
            )

        cleaner = self
        for name, (low, high) in bounds.items():
            cleaner = cleaner._rewrite(name, make_rule(low, high))
        return cleaner.impute_median(bounds)

    def outliers_to_median(self, columns: Names, z: float = 3.0) -> "Cleaner":
        """Replace values more than ``z`` population standard deviations from the mean with the median."""

        def replace_outlier(value: Column, get_stat: Statistic) -> Column:
            return F.when(
                _is_outlier(value, get_stat, z), get_stat("median")
            ).otherwise(value)

        return self._rewrite(columns, replace_outlier)

    def standard_scale(self, columns: Names) -> "Cleaner":
        """Standardize columns using their mean and population standard deviation. Constant columns become 0."""

        def standardize(value: Column, get_stat: Statistic) -> Column:
            std = get_stat("population_std")
            return (value - get_stat("mean")) / F.when(std > 0, std).otherwise(1.0)

        return self._rewrite(columns, standardize)

    def outliers(self, key: Names, columns: Names, z: float = 3.0) -> DataFrame:
        """Return each value that :meth:`outliers_to_median` would replace, with its z-score and replacement."""
        columns = as_list(columns)
        statistics = self._current(columns)
        value = F.col("old_value")

        def get_stat(stat_name: str) -> Column:
            return literal_at(
                [statistics[column][stat_name] for column in columns], "_column"
            ).cast("double")

        return (
            self.rows.select(
                *cols(key),
                F.posexplode(F.array(*cols(columns))).alias("_column", "old_value"),
            )
            .filter(_is_outlier(value, get_stat, z))
            .select(
                *cols(key),
                literal_at(columns, "_column").alias("column_name"),
                value,
                F.try_divide(
                    value - get_stat("mean"), get_stat("population_std")
                ).alias("z_score"),
                get_stat("median").alias("new_value"),
            )
        )

    def _fill(self, columns: Names, stat_name: str) -> "Cleaner":
        return self._rewrite(
            columns, lambda value, get_stat: F.coalesce(value, get_stat(stat_name))
        )

    def _current(self, columns: list[str]) -> dict[str, Row]:
        """Return statistics for ``columns``. If any are stale, refresh all stale columns at once."""
        untracked_cols = [name for name in columns if name not in self._statistics]
        if untracked_cols:
            raise ValueError(
                f"The columns {untracked_cols} were not named when the cleaner was made."
            )
        stale_cols = [name for name, row in self._statistics.items() if row is None]
        if set(stale_cols) & set(columns):
            summary_df = self.distribution.only(stale_cols).summary()
            self._statistics.update(
                {row.column_name: row for row in summary_df.collect()}
            )
        return {name: self._statistics[name] for name in columns}

    def _rewrite(self, columns: Names, rule: Rule) -> "Cleaner":
        columns = as_list(columns)
        statistics = self._current(columns)
        value = F.col("value")
        column_name = F.col("column_name")

        def apply_rule(column: str) -> Column:
            return rule(
                col(column), lambda stat_name: F.lit(statistics[column][stat_name])
            )

        def get_stat(stat_name: str) -> Column:
            stat_by_column = {
                column: row[stat_name] for column, row in statistics.items()
            }
            return lookup_literal(column_name, stat_by_column).cast("double")

        cleaned_value = F.when(
            column_name.isin(columns), rule(value, get_stat)
        ).otherwise(value)
        return Cleaner(
            self.rows.withColumns({column: apply_rule(column) for column in columns}),
            replace(
                self._counts,
                counts=self._counts.counts.withColumn("value", cleaned_value),
            ),
            self._statistics | dict.fromkeys(columns),
            merged=False,
        )
