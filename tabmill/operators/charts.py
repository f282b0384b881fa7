"""Aggregations for histograms, box plots and scatter plots. Results stay small regardless of input size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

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
from tabmill.functions.numbers import (
    ROUNDING_TOLERANCE_FACTOR,
    equal_width_bin,
    is_finite,
)
from tabmill.operators.distribution import QUARTILES, Distribution
from tabmill.operators.lookup import Lookup
from tabmill.workspace import materialize

BINS = 25


def histogram(
    df: DataFrame, columns: Names, by: Names = (), bins: int = BINS
) -> DataFrame:
    """Count each column's finite values in equal-width bins between their minimum and maximum.

    Empty bins are included. A constant column uses a range of width 1 centered on its value.
    """
    value_array = F.array(*[col(name).cast("double") for name in as_list(columns)])
    values_df = df.select(
        *cols(by),
        F.posexplode(value_array).alias("_column", "_value"),
        F.lit(1).alias("_rows"),
    )
    return _histogram(values_df, literal_at(as_list(columns), "_column"), by, bins)


def histogram_from_counts(distribution: Distribution, bins: int = BINS) -> DataFrame:
    """Compute a :func:`histogram` from existing value counts without rescanning the source data."""
    values_df = distribution.counts.withColumnsRenamed(
        {"column_name": "_column", "value": "_value", "n": "_rows"}
    )
    return _histogram(values_df, F.col("_column"), distribution.by, bins)


def _histogram(
    values_df: DataFrame, column_name: Column, by: Names, bins: int
) -> DataFrame:
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    bin_no = F.col("bin_no")
    values_df = values_df.filter(is_finite(value))
    keys = [*as_list(by), "_column"]
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds_df = values_df.groupBy(*cols(keys)).agg(
        (F.min(value) - padding).alias("_low"), (F.max(value) + padding).alias("_high")
    )
    bin_counts_df = (
        Lookup.of(bounds_df)
        .attach_to_groups(values_df, keys)
        .groupBy(
            *cols(keys),
            low,
            high,
            equal_width_bin(value, low, high, bins).alias("bin_no"),
        )
        .agg(F.sum("_rows").alias("n"))
        .groupBy(*cols(keys), low, high)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "n"))).alias("_counts")
        )
    )
    return bin_counts_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *cols(by),
        column_name.alias("column_name"),
        bin_no,
        (low + bin_no * (high - low) / bins).alias("bin_low"),
        (low + (bin_no + 1) * (high - low) / bins).alias("bin_high"),
        F.coalesce(F.try_element_at("_counts", bin_no), F.lit(0)).alias("n"),
    )


def box_stats(distribution: Distribution, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute exact quartiles, whiskers and the ``outliers`` count for each column with non-null values.

    Whiskers extend to the most extreme values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_distance = (q3 - q1) * (iqr_multiplier * ROUNDING_TOLERANCE_FACTOR)
    is_inlier = value.between(q1 - fence_distance, q3 + fence_distance)
    return (
        Lookup.of(distribution.quartiles().drop("n"))
        .attach_to_groups(
            distribution.counts.filter(value.isNotNull()), distribution.keys
        )
        .groupBy(*cols(distribution.keys))
        .agg(
            F.sum("n").alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("outliers"),
        )
    )


def scatter_grid(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Names = (),
    classes: Names = (),
    bins: int = BINS,
) -> DataFrame:
    """Compute a 2D histogram for each ``(x, y)`` column pair, omitting empty bins.

    Only rows where both values are finite are counted. Axis bounds are computed per ``by`` group and shared
    across its ``classes``. ``above_diagonal`` counts the rows in each bin where y > x.
    """
    return Points.of(df, pairs, by, classes).grid(bins)


@dataclass(frozen=True)
class Points:
    """Scatter plot points for column ``pairs``, stored as ``_pair``, ``_x``, ``_y`` and a ``_rows`` count."""

    table: DataFrame
    pairs: Sequence[tuple[str, str]]
    by: Names
    classes: Names

    @classmethod
    def of(
        cls,
        df: DataFrame,
        pairs: Sequence[tuple[str, str]],
        by: Names = (),
        classes: Names = (),
    ) -> "Points":
        """Lazily create one point per input row and column pair."""
        coordinates = [
            struct_of(
                _pair=pair_index,
                _x=col(x_col).cast("double"),
                _y=col(y_col).cast("double"),
                _rows=1,
            )
            for pair_index, (x_col, y_col) in enumerate(pairs)
        ]
        return cls(
            df.select(*cols(by), *cols(classes), F.inline(F.array(*coordinates))),
            pairs,
            by,
            classes,
        )

    def counted(self) -> "Points":
        """Materialize the row count per distinct point in one scan. Useful when there are many duplicates."""
        grouped = self.table.groupBy(*cols(self.table.drop("_rows").columns))
        return replace(
            self, table=materialize(grouped.agg(F.sum("_rows").alias("_rows")))
        )

    def of_pair(self, x_col: str, y_col: str) -> DataFrame:
        """Return one pair's points under their original column names, with the row count as ``n``."""
        pair_df = self.table.filter(
            F.col("_pair") == list(self.pairs).index((x_col, y_col))
        ).drop("_pair")
        return pair_df.withColumnsRenamed({"_x": x_col, "_y": y_col, "_rows": "n"})

    def grid(self, bins: int = BINS) -> DataFrame:
        """Bin the points into the 2D histogram described in :func:`scatter_grid`."""
        x = F.col("_x")
        y = F.col("_y")
        row_count = F.col("_rows")
        keys = [*as_list(self.by), "_pair"]
        points_df = self.table.filter(is_finite(x) & is_finite(y))
        bounds_df = points_df.groupBy(*cols(keys)).agg(
            F.min(x).alias("_x_low"),
            F.max(x).alias("_x_high"),
            F.min(y).alias("_y_low"),
            F.max(y).alias("_y_high"),
        )
        x_bin = equal_width_bin(x, F.col("_x_low"), F.col("_x_high"), bins).alias(
            "x_bin"
        )
        y_bin = equal_width_bin(y, F.col("_y_low"), F.col("_y_high"), bins).alias(
            "y_bin"
        )
        return (
            Lookup.of(bounds_df)
            .attach_to_groups(points_df, keys)
            .groupBy(*cols(keys), x_bin, y_bin, *cols(self.classes))
            .agg(
                F.sum(row_count).alias("n"),
                F.sum(F.when(y > x, row_count).otherwise(0)).alias("above_diagonal"),
            )
            .select(
                *cols(self.by),
                literal_at([x_col for x_col, _ in self.pairs], "_pair").alias(
                    "x_column"
                ),
                literal_at([y_col for _, y_col in self.pairs], "_pair").alias(
                    "y_column"
                ),
                "x_bin",
                "y_bin",
                *cols(self.classes),
                "n",
                "above_diagonal",
            )
        )
