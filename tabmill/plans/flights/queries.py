"""Queries on the ``flights`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.operators import profiling
from tabmill.operators.charts import box_stats
from tabmill.operators.columns import nan_to_null
from tabmill.operators.distribution import Distribution
from tabmill.operators.encoding import label_encode
from tabmill.operators.features import log1p_columns
from tabmill.operators.filters import get_first_rows_per_group
from tabmill.operators.ranking import add_row_id
from tabmill.operators.sampling import sample_n
from tabmill.plans.flights import carriers, jobs, reports, study
from tabmill.plans.flights.reports import (
    AIRLINE,
    ARRIVAL_ORDER,
    CAUSES,
    DAY,
    DELAYS,
    KEY,
    MONTH,
    STUDY_SCHEMA,
)
from tabmill.plans.samples import export_sample
from tabmill.sources.inputs import read_table
from tabmill.streaming.folders import replay_as_stream
from tabmill.workspace import scratch_folder

SAMPLE_SIZES = (100_000, 1_000)
ENCODED_COLUMNS = (AIRLINE, "tail_number", "origin", "dest")
_OVERVIEW_COLUMNS = (KEY, "day_of_month", AIRLINE, "origin", "dest")


def _read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def _monthly_numeric_distribution(spark: SparkSession, data_dir: str) -> Distribution:
    flights = _read_flights(spark, data_dir)
    return study.monthly_value_counts(flights, study.numeric_columns(flights))


def flights_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study columns partitioned by month and read them back."""
    return jobs.write_monthly_partitions(
        spark, _read_flights(spark, data_dir), scratch_folder(spark, "flights")
    )


def flights_first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reports, keeping the earliest one for each flight."""
    return reports.deduplicate_reports(_read_flights(spark, data_dir))


def flights_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five reports of each month, ordered by report ID."""
    preview_df = get_first_rows_per_group(_read_flights(spark, data_dir), MONTH, [KEY])
    return nan_to_null(
        preview_df.select(*MONTH, "row_no", *_OVERVIEW_COLUMNS, "crs_dep_time", *DELAYS)
    )


def flights_long_airtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with more than 500 minutes of air time."""
    output_columns = [
        KEY,
        *DAY,
        AIRLINE,
        "tail_number",
        "origin",
        "dest",
        "distance",
        "air_time",
    ]
    return reports.filter_long_flights(
        _read_flights(spark, data_dir).select(*output_columns)
    )


def flights_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic row IDs to the reports in order of receipt."""
    numbered_df = add_row_id(
        _read_flights(spark, data_dir).select(*ARRIVAL_ORDER, "origin", "dest"),
        ARRIVAL_ORDER,
    )
    return numbered_df.select("row_id", KEY, "origin", "dest")


def flights_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's weekday name, clipped and log delays, decimal departure time and speed."""
    delay_columns = ["arr_delay", "dep_delay", "log_arr_delay", "log_dep_delay"]
    features_df = reports.derive_features(_read_flights(spark, data_dir))
    return features_df.select(
        KEY, "weekday", *delay_columns, "decimal_dep_time", "speed", "plausible_speed"
    )


def flights_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the airline, tail number and airports, assigning codes in sorted order."""
    categorical_df = _read_flights(spark, data_dir).select(KEY, *ENCODED_COLUMNS)
    return label_encode(categorical_df, ENCODED_COLUMNS).drop(*ENCODED_COLUMNS)


def flights_sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of exactly 100,000 reports per month, plus its first 1,000 as a preview."""
    output_columns = [*_OVERVIEW_COLUMNS, "dep_delay"]
    return (
        sample_n(
            _read_flights(spark, data_dir).select(*MONTH, *output_columns),
            KEY,
            max(SAMPLE_SIZES),
            MONTH,
        )
        .select(
            *MONTH,
            F.explode(F.lit(list(SAMPLE_SIZES))).alias("sample_size"),
            "draw_no",
            *output_columns,
        )
        .filter(F.col("draw_no") <= F.col("sample_size"))
    )


def csv_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a 1% sample of the reports as CSV and return the sample."""
    output_dir = scratch_folder(spark, "flights")
    return export_sample(
        spark,
        _read_flights(spark, data_dir),
        f"{output_dir}/sample",
        f"{output_dir}/sample.csv",
        [KEY],
    )


def flights_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns by month: summary statistics, missing fraction, distinct count and variable type."""
    return profiling.profile(_monthly_numeric_distribution(spark, data_dir))


def flights_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the whole table, approximating quartiles and distinct counts for speed."""
    return profiling.profile_approx(_read_flights(spark, data_dir))


def flights_missing_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing fraction per month and study column, omitting those that round to zero."""
    return profiling.missing_fractions(
        _read_flights(spark, data_dir), STUDY_SCHEMA, MONTH
    )


def flights_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly value counts for each categorical numeric column, such as the weekday."""
    return profiling.category_counts(_monthly_numeric_distribution(spark, data_dir))


def flights_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and the exact distinct count of each column."""
    return profiling.distinct_counts(_read_flights(spark, data_dir))


def flights_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly histograms of scheduled departure time, departure delay and arrival delay."""
    return study.histograms(_read_flights(spark, data_dir))


def flights_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly box plot statistics for delays, delay causes, durations, distance and speed."""
    return box_stats(
        study.monthly_value_counts(_read_flights(spark, data_dir), study.BOX_COLUMNS)
    )


def flights_scatter_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly 2D histograms for the column pairs in ``study.SCATTER_PAIRS``."""
    return study.scatter_grids(_read_flights(spark, data_dir))


def flights_log_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly summary statistics for clipped delays and their log1p transforms, which reduce skew."""
    columns = [*DELAYS, *(f"log_{delay}" for delay in DELAYS)]
    return profiling.describe(
        log1p_columns(_read_flights(spark, data_dir), DELAYS), columns, MONTH
    )


def flights_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust monthly LOWESS trend of arrival delay against scheduled departure time."""
    return study.delay_trend(
        study.monthly_pair_counts(_read_flights(spark, data_dir), [study.TREND_PAIR])
    )


def flights_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly flight counts and delays on the two study routes, by day of month and by weekday."""
    return jobs.write_route_report(
        spark, _read_flights(spark, data_dir), scratch_folder(spark, "flights")
    )


def flights_route_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly histograms of departure and arrival delay on the two study routes."""
    return study.route_histograms(study.route_flights(_read_flights(spark, data_dir)))


def flights_route_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin arrival against departure delay on the two study routes to show whether flights recover time."""
    return study.route_scatter(study.route_flights(_read_flights(spark, data_dir)))


def flights_monthly_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly study and return its summary metrics."""
    return jobs.write_monthly_study(
        spark, _read_flights(spark, data_dir), scratch_folder(spark, "flights")
    )


def flights_carrier_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and skewness of departure delay per airline."""
    return jobs.write_delay_report(
        spark, _read_flights(spark, data_dir), scratch_folder(spark, "flights")
    )


def flights_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the five delay causes and the airlines' mean departure delays."""
    flights = _read_flights(spark, data_dir)
    return carriers.delay_summary(
        carriers.airline_delays(flights), Distribution.of(flights, CAUSES)
    )


def flights_cause_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the five delay causes across all months."""
    return box_stats(Distribution.of(_read_flights(spark, data_dir), CAUSES))


def flights_cause_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the delay causes."""
    return profiling.correlation_matrix(_read_flights(spark, data_dir), CAUSES)


def flights_stream_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reports as a stream and return the final daily counts and mean departure delay per airline."""
    output_dir = scratch_folder(spark, "flights")
    return jobs.stream_daily_delays(
        spark,
        replay_as_stream(_read_flights(spark, data_dir), f"{output_dir}/landing"),
        output_dir,
    )
