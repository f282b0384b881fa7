"""Aggregations for the monthly flight study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, alias_columns
from tabmill.functions.numbers import to_double_or_null, clip_lower, hhmm_to_minutes
from tabmill.operators.charts import Points, histogram, scatter_grid
from tabmill.operators.columns import columns_of_type
from tabmill.operators.distribution import Distribution
from tabmill.operators.features import log1p_columns
from tabmill.operators.filters import drop_missing, filter_equals
from tabmill.operators.joins import join_inner
from tabmill.operators.trend import lowess_trend
from tabmill.plans.flights import reports
from tabmill.plans.flights.reports import CAUSES, DELAYS, KEY, MONTH

HISTOGRAM_COLUMNS = ("crs_dep_time", *DELAYS)
BOX_COLUMNS = (*DELAYS, "air_time", "distance", "taxi_in", "taxi_out", *CAUSES, "speed")
TREND_PAIR = ("crs_dep_time", "arr_delay")
SCATTER_PAIRS = (("dep_delay", "arr_delay"), TREND_PAIR, ("distance", "air_time"))

# The two routes covered by the route-level analysis.
HUB, DESTINATIONS = "ORD", ("SFO", "LGA")
_ROUTE_KEYS = (*MONTH, "dest")
_DAY_COLUMNS = ("day_of_month", "day_of_week")


def numeric_columns(flights: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding the report ID."""
    return columns_of_type(flights, "numeric", exclude=KEY)


def monthly_value_counts(flights: DataFrame, columns: Names) -> Distribution:
    """Compute monthly value counts for ``columns``, which may include the derived ``speed``."""
    return Distribution.of(reports.with_speed(flights), columns, MONTH)


def monthly_pair_counts(
    flights: DataFrame, column_pairs: Sequence[tuple[str, str]] = SCATTER_PAIRS
) -> Points:
    """Compute monthly joint value counts for each column pair."""
    return Points.of(flights, column_pairs, MONTH).counted()


def histograms(flights: DataFrame) -> DataFrame:
    """Compute monthly histograms of scheduled departure time, departure delay and arrival delay."""
    return histogram(flights, HISTOGRAM_COLUMNS, MONTH)


def scatter_grids(flights: DataFrame) -> DataFrame:
    """Compute monthly 2D histograms for the column pairs in ``SCATTER_PAIRS``."""
    return scatter_grid(flights, SCATTER_PAIRS, MONTH)


def delay_trend(pair_counts: Points) -> DataFrame:
    """Fit robust monthly LOWESS trends of clipped and log arrival delay against scheduled departure time."""
    keys = [*MONTH, "y_column"]
    points = (
        log1p_columns(
            drop_missing(pair_counts.of_pair(*TREND_PAIR), TREND_PAIR), "arr_delay"
        ).unpivot(
            [*MONTH, "crs_dep_time", "n"],
            ["arr_delay", "log_arr_delay"],
            "y_column",
            "y",
        )
        # Use whole minutes so equal distances compare equal in floating point; the unit does not affect the trend.
        .withColumn("minutes", hhmm_to_minutes(F.col("crs_dep_time")).cast("double"))
    )
    departure_times = points.select(
        *keys, "minutes", F.col("crs_dep_time").cast("int")
    ).distinct()
    trend = lowess_trend(points, "minutes", "y", keys, rows="n")
    return join_inner(departure_times, trend, [*keys, "minutes"]).select(
        *keys, "crs_dep_time", "trend"
    )


def route_flights(flights: DataFrame) -> DataFrame:
    """Select the day and delay columns for flights on the study routes, clipping negative delays to zero."""
    clipped_delays = {
        name: clip_lower(to_double_or_null(F.col(name))) for name in DELAYS
    }
    return filter_equals(flights, origin=HUB, dest=DESTINATIONS).select(
        *_ROUTE_KEYS, *_DAY_COLUMNS, *alias_columns(clipped_delays)
    )


def route_daily_stats(routes: DataFrame) -> DataFrame:
    """Aggregate :func:`route_flights` into flight counts and mean delays, by day of month and by weekday."""
    return (
        routes.unpivot(
            [*_ROUTE_KEYS, *DELAYS], _DAY_COLUMNS, "column_name", "day_value"
        )
        .filter(F.col("day_value").isNotNull())
        .groupBy(*_ROUTE_KEYS, "column_name", "day_value")
        .agg(
            F.count("*").alias("n"),
            *[F.avg(delay).alias(f"mean_{delay}") for delay in DELAYS],
            F.count_if(F.col("arr_delay") > F.col("dep_delay")).alias("lost_time_rows"),
        )
    )


def route_histograms(routes: DataFrame) -> DataFrame:
    """Compute departure and arrival delay histograms from :func:`route_flights`, per month and route."""
    return histogram(routes, DELAYS, _ROUTE_KEYS)


def route_scatter(routes: DataFrame) -> DataFrame:
    """Bin arrival against departure delay from :func:`route_flights`, per month and route."""
    return scatter_grid(routes, [DELAYS], _ROUTE_KEYS).drop("x_column", "y_column")


def monthly_summary(flights: DataFrame, distribution: Distribution) -> DataFrame:
    """Return one row of summary metrics per month.

    ``distribution`` is the output of :func:`monthly_value_counts` and must include ``speed``.
    """
    arr_delay = to_double_or_null(F.col("arr_delay"))
    is_from_hub = F.col("origin") == HUB
    count_aggs = {
        "n_rows": F.count("*"),
        "long_flights": F.count_if(
            to_double_or_null(F.col("air_time")) > reports.LONG_FLIGHT_MINUTES
        ),
        "plausible_speed_rows": F.count_if(F.col("speed") <= reports.TOP_SPEED_MPH),
    }
    delay_aggs = {
        "mean_arr_delay": F.avg(arr_delay),
        "mean_floored_arr_delay": F.avg(clip_lower(arr_delay)),
        "mean_log_arr_delay": F.avg(F.log1p(clip_lower(arr_delay))),
    }
    route_aggs = {
        f"{HUB}_{dest}_rows".lower(): F.count_if(is_from_hub & (F.col("dest") == dest))
        for dest in DESTINATIONS
    }
    monthly_df = (
        reports.with_speed(flights)
        .groupBy(*MONTH)
        .agg(*alias_columns(count_aggs | delay_aggs | route_aggs))
    )
    median_speeds = (
        distribution.only("speed")
        .quartiles()
        .select(*MONTH, F.col("median").alias("median_speed"))
    )
    return join_inner(monthly_df, median_speeds, MONTH).select(
        *MONTH, *count_aggs, "median_speed", *delay_aggs, *route_aggs
    )
