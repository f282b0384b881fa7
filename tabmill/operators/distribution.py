"""Exact order statistics for multiple columns in a single scan.

Spark's ``percentile``, ``median`` and ``mode`` hold all distinct values of a group in one buffer. This module
instead computes value counts with a regular aggregation, which combines duplicates before the shuffle, and
derives ranks from the cumulative counts.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list, cols, literal_at
from tabmill.functions.numbers import to_double_or_null
from tabmill.operators.columns import literal_table
from tabmill.operators.ranking import max_group_size, running_totals
from tabmill.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """Per-group value counts for a set of numeric columns.

    ``counts`` contains the ``by`` columns, ``column_name``, ``value`` and ``n``. Missing values are counted
    under a null ``value``. ``most_values`` is an upper bound on the rows in ``counts`` per group and column.
    """

    counts: DataFrame
    by: tuple[str, ...]
    most_values: int

    @classmethod
    def of(cls, df: DataFrame, columns: Names, by: Names = ()) -> "Distribution":
        """Compute and materialize value counts in a single scan of ``df``."""
        columns, by = as_list(columns), tuple(as_list(by))
        if not columns:
            raise ValueError("There is no numeric column to describe.")
        value_array = F.expr(
            f"array({', '.join(f'double({name})' for name in cols(columns))})"
        )
        # Group by column index, which is much cheaper to hash than the column name.
        counts_df = materialize(
            df.select(*cols(by), F.posexplode(value_array).alias("_column", "_cell"))
            .groupBy(
                *cols(by), "_column", to_double_or_null(F.col("_cell")).alias("value")
            )
            .agg(F.count("*").alias("n"))
            .select(
                *cols(by),
                literal_at(columns, "_column").alias("column_name"),
                "value",
                "n",
            )
        )
        max_cardinality = max_group_size(counts_df, [*by, "column_name"])
        if max_cardinality == 0 and not by:
            placeholder_rows = [(name, None, 0) for name in columns]
            counts_df = literal_table(
                df.sparkSession, placeholder_rows, dict(counts_df.dtypes)
            )
        return cls(counts_df, by, max_cardinality)

    @property
    def keys(self) -> list[str]:
        """Grouping keys: the ``by`` columns and ``column_name``."""
        return [*self.by, "column_name"]

    def only(self, columns: Names) -> "Distribution":
        """Filter the distribution to the given columns."""
        return replace(
            self, counts=self.counts.filter(F.col("column_name").isin(as_list(columns)))
        )

    def merged(self) -> "Distribution":
        """Sum the counts of duplicate values per group and column, and materialize the result."""
        counts_df = self.counts.groupBy(*cols(self.keys), "value").agg(
            F.sum("n").alias("n")
        )
        return replace(self, counts=materialize(counts_df))

    def quartiles(self) -> DataFrame:
        """Compute ``n``, ``q1``, ``median`` and ``q3`` per group and column, using linear interpolation."""
        return self._aggregate(_value_count(), *_quartiles())

    def summary(self) -> DataFrame:
        """Compute summary statistics per group and column.

        Returns the :meth:`quartiles` columns plus ``missing_rows``, ``distinct_values``, ``mean``, ``std``
        (sample), ``population_std``, ``min_value``, ``max_value``, ``lower_median`` (always an observed value)
        and ``mode_value`` (the smallest on ties).
        """
        value, n = F.col("value"), F.col("n")
        non_null_count = F.max("present_total")
        mean = F.col("amount_total") / F.col("present_total")
        is_constant = F.min(value) == F.max(value)
        sum_of_squares = F.when(is_constant, 0.0).otherwise(
            F.sum(n * F.pow(value - mean, 2))
        )
        return self._aggregate(
            _value_count(),
            F.sum(F.when(value.isNull(), n).otherwise(0)).alias("missing_rows"),
            F.count(value).alias("distinct_values"),
            F.when(is_constant, F.min(value)).otherwise(F.max(mean)).alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, non_null_count - 1)).alias("std"),
            F.sqrt(F.try_divide(sum_of_squares, non_null_count)).alias(
                "population_std"
            ),
            F.min(value).alias("min_value"),
            *_quartiles(),
            F.max(value).alias("max_value"),
            _value_at_rank(F.floor((F.col("present_total") - 1) / 2)).alias(
                "lower_median"
            ),
            F.min_by(value, F.when(value.isNotNull(), F.struct(-n, value))).alias(
                "mode_value"
            ),
        )

    def _aggregate(self, *agg_exprs: Column) -> DataFrame:
        value, n = F.col("value"), F.col("n")
        weights = {"present": F.when(value.isNotNull(), n), "amount": value * n}
        ranked_df = running_totals(
            self.counts, self.keys, ["value"], weights, self.most_values
        )
        return ranked_df.groupBy(*cols(self.keys)).agg(*agg_exprs)


def _value_count() -> Column:
    return F.coalesce(F.max("present_total"), F.lit(0)).alias("n")


def _value_at_rank(rank: Column) -> Column:
    """Return the value at a zero-based rank: the largest value with at most ``rank`` observations below it."""
    return F.max(F.when(F.col("present_before") <= rank, F.col("value")))


def _quantile(probability: float) -> Column:
    position = (F.col("present_total") - 1) * probability
    lower = _value_at_rank(F.floor(position))
    upper = _value_at_rank(F.ceil(position))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def _quartiles() -> list[Column]:
    return [
        _quantile(probability).alias(name) for name, probability in QUARTILES.items()
    ]
