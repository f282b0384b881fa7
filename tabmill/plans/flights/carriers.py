"""Delays by airline and by cause."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.functions.numbers import to_double_or_null
from tabmill.operators.columns import rename_columns
from tabmill.operators.distribution import Distribution
from tabmill.operators.filters import drop_missing
from tabmill.operators.joins import union_all
from tabmill.operators.profiling import describe, describe_distribution, group_skewness
from tabmill.plans.flights.reports import AIRLINE, DAY, KEY, REPORT_SCHEMA
from tabmill.streaming.copies import deduplicate_stream

DAILY_KEYS = (*DAY, AIRLINE)
DAILY_DELAYS_SCHEMA = {name: REPORT_SCHEMA[name] for name in DAILY_KEYS} | {
    "reports": "bigint",
    "cancelled_reports": "bigint",
    "mean_dep_delay": "double",
}


def airline_delays(flights: DataFrame) -> DataFrame:
    """Compute the mean and skewness of departure delay per airline."""
    moments = group_skewness(drop_missing(flights, AIRLINE), AIRLINE, "dep_delay")
    return rename_columns(
        moments, {"mean": "dep_delay_mean", "skewness": "dep_delay_skew"}
    )


def delay_summary(airline_stats: DataFrame, causes: Distribution) -> DataFrame:
    """Summarize the delay causes and the means from :func:`airline_delays`, weighting airlines equally."""
    means = airline_stats.select(
        F.col("dep_delay_mean").alias("airline_mean_dep_delay")
    )
    return union_all([describe_distribution(causes), describe(means)])


def daily_delays(reports: DataFrame) -> DataFrame:
    """Aggregate report counts, cancellations and mean departure delay per day and airline, in batch or streaming.

    There is no watermark, because duplicates can arrive arbitrarily late and late reports must not be dropped.
    """
    return (
        deduplicate_stream(
            reports.select(KEY, *DAILY_KEYS, "cancelled", "dep_delay"), KEY
        )
        .groupBy(*DAILY_KEYS)
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled_reports"),
            F.avg(to_double_or_null(F.col("dep_delay"))).alias("mean_dep_delay"),
        )
    )
