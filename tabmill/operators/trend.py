"""Robust locally weighted regression (LOWESS; Cleveland, 1979), computed exactly over all rows.

A weighted linear fit only needs the sums per distinct x. Spark therefore does all the row-level work
(residuals, their exact median and the weighted sums), and the local regressions run on one row per distinct x,
one block of points per task. Fitting is quadratic in the cardinality of x, which is fine for a time of day or
an age; rounding a continuous x first avoids most of the cost.
"""

import math
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list, col, cols
from tabmill.functions.numbers import is_finite, ratio_or_zero
from tabmill.operators import local_lines
from tabmill.operators.distribution import Distribution
from tabmill.operators.lookup import Lookup
from tabmill.settings import shuffle_partitions
from tabmill.workspace import materialize

_BLOCK_POINTS = 512
_RESIDUAL_CUTOFF = 6.0

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(local_lines)


def lowess_trend(
    df: DataFrame,
    x: str,
    y: str,
    by: Names = (),
    frac: Fraction = Fraction(2, 3),
    robust_iters: int = 3,
    rows: str | None = None,
) -> DataFrame:
    """Compute the LOWESS ``trend`` of y at each distinct x per group. Rows without finite x and y are skipped.

    Each local regression uses the nearest ``frac`` of the group's rows with tricube weights. It is then refitted
    ``robust_iters`` times with bisquare weights on the previous residuals, cut off at six times the median
    absolute residual. A group where that median is 0 keeps its current fit. For pre-aggregated input, ``rows``
    names the column that holds each row's frequency.
    """
    by = tuple(as_list(by))
    keys = [*by, "column_name"]
    xy_counts = materialize(
        df.filter(is_finite(col(x)) & is_finite(col(y)))
        .groupBy(
            *cols(by),
            col(x).cast("double").alias("_x"),
            col(y).cast("double").alias("_y")
        )
        .agg(
            F.sum(col(rows) if rows else F.lit(1)).alias("n"),
            F.lit(y).alias("column_name"),
        )
    )
    max_pairs, max_distinct_x = _max_group_cardinalities(xy_counts, keys)
    num_blocks = max(math.ceil(max_distinct_x / _BLOCK_POINTS), 1)

    points = _aggregate_points(xy_counts, keys, weight=F.lit(1.0), settled=F.lit(None))
    fit = Lookup.of(_fit_lines(points, keys, frac, num_blocks))
    residual = F.abs(F.col("_y") - F.col("trend"))
    cutoff = F.col("median") * _RESIDUAL_CUTOFF
    weight = F.when(
        residual < cutoff, F.pow(1 - F.pow(residual / cutoff, 2), 2)
    ).otherwise(0.0)
    for _ in range(robust_iters):
        fitted = fit.attach_to_groups(xy_counts, [*keys, "_x"])
        medians = Distribution(
            fitted.withColumn("value", residual), by, max_pairs
        ).quartiles()
        # Reuse the first fit's measured size: neither later fits nor the per-group medians can exceed it.
        scales = replace(fit, table=materialize(medians.select(*cols(keys), "median")))
        if scales.table.filter(cutoff > 0).isEmpty():
            break
        converged_trend = F.when(cutoff == 0, F.col("trend"))
        points = _aggregate_points(
            scales.attach_to_groups(fitted, keys), keys, weight, converged_trend
        )
        fit = replace(
            fit, table=materialize(_fit_lines(points, keys, frac, num_blocks))
        )
    return fit.table.select(*cols(by), F.col("_x").alias(x), "trend")


def _max_group_cardinalities(xy_counts: DataFrame, keys: list[str]) -> tuple[int, int]:
    """Return the maximum number of distinct ``(x, y)`` pairs and of distinct x values in any group."""
    sizes = xy_counts.groupBy(*cols(keys)).agg(
        F.count("*").alias("_cells"), F.count_distinct("_x").alias("_xs")
    )
    max_pairs, max_distinct_x = sizes.agg(F.max("_cells"), F.max("_xs")).first()
    return max_pairs or 0, max_distinct_x or 0


def _aggregate_points(
    xy_counts: DataFrame, keys: list[str], weight: Column, settled: Column
) -> DataFrame:
    """Aggregate the regression inputs per distinct x. A non-null ``settled`` is the converged trend at that x."""
    n, y = F.col("n"), F.col("_y")
    return xy_counts.groupBy(*cols(keys), "_x").agg(
        F.sum(n).alias("_rows"),
        F.sum(n * weight).alias("_mass"),
        ratio_or_zero(F.sum(n * weight * y), F.sum(n * weight)).alias("_level"),
        F.when(F.min(y) == F.max(y), F.min(y))
        .otherwise(F.sum(n * y) / F.sum(n))
        .alias("_mean"),
        F.max(settled.cast("double")).alias("_settled"),
    )


def _fit_lines(
    points: DataFrame, keys: list[str], frac: Fraction, num_blocks: int
) -> DataFrame:
    """Fit the local regressions in blocks. Each block receives all of its group's points and fits a subset."""

    def fit_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("_x")
        x, counts, *aggregates = (
            group[name].to_numpy()
            for name in ("_x", "_rows", "_mass", "_level", "_mean")
        )
        indices = np.arange(group["_block"][0].as_py(), len(x), num_blocks)
        fitted_values = local_lines.fit(
            x, indices, local_lines.reach(x, counts, frac), *aggregates
        )
        return group.take(indices).append_column("_line", [fitted_values])

    points = points.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    # An explicit partition count stops AQE from coalescing these few but expensive rows into one task.
    return (
        points.repartition(
            shuffle_partitions(points.sparkSession), *cols(keys), "_block"
        )
        .groupBy(*cols(keys), "_block")
        .applyInArrow(fit_block, points.withColumn("_line", F.col("_settled")).schema)
        .select(*cols(keys), "_x", F.coalesce("_settled", "_line").alias("trend"))
    )
