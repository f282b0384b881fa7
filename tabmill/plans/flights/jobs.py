"""Job entry points for the flight reports dataset."""

from pyspark.sql import DataFrame, SparkSession

from tabmill.concurrency import run_concurrently
from tabmill.operators.charts import box_stats, histogram_from_counts
from tabmill.operators.distribution import Distribution
from tabmill.operators.filters import filter_equals
from tabmill.operators.profiling import (
    category_counts,
    correlation_matrix,
    missing_fractions,
    profile,
    value_counts,
)
from tabmill.operators.sampling import sample_n
from tabmill.plans.flights import carriers, reports, study
from tabmill.plans.flights.reports import (
    AIRLINE,
    CAUSES,
    KEY,
    MONTH,
    PUBLISHED_INPUT,
    REPORT_SCHEMA,
)
from tabmill.sources.inputs import Source, is_csv
from tabmill.sources.sinks import overwrite_partitions
from tabmill.sources.tables import FolderTables, replace_tables, write_report
from tabmill.streaming.folders import run_stream, read_folder_stream
from tabmill.streaming.tables import UpsertTable
from tabmill.workspace import materialize, materialize_to_parquet


def _drop_none_values(**options: object) -> dict[str, object]:
    return {name: value for name, value in options.items() if value is not None}


def write_monthly_partitions(
    spark: SparkSession,
    flights: Source,
    output: str,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Write the study columns partitioned by year and month, overwriting only the loaded partitions.

    ``year`` and ``month`` filter the input. Returns the full extract.
    """
    partition_filters = _drop_none_values(flight_year=year, flight_month=month)
    df = filter_equals(
        reports.select_study_columns(PUBLISHED_INPUT.open(spark, flights)),
        **partition_filters,
    )
    return overwrite_partitions(df, FolderTables(spark, output).path("extract"), MONTH)


def load_monthly_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load CSV files that have no IDs, using each file's own header, and assign 1-based IDs within each month.

    Records are ordered by file name and position in the file, so a month's IDs are stable across reloads.
    Overwrites only the loaded partitions, writes a report of record counts per month and returns the full table.
    """
    tables = FolderTables(spark, output)
    stored_df = overwrite_partitions(
        reports.MONTHLY_FILES_INPUT.open(spark, folder), tables.path("flights"), MONTH
    )
    write_report(tables, "records_per_month", value_counts(stored_df, MONTH))
    return stored_df


def write_monthly_study(
    spark: SparkSession, flights: Source, output: str, sample_size: int | None = None
) -> DataFrame:
    """Write all tables for the monthly study and return its summary metrics.

    Uses all reports unless a per-month ``sample_size`` is given. The data is scanned six times, since most
    tables are derived from value counts and the joint counts of three column pairs. CSV is parsed only once.
    """
    df = reports.select_study_columns(PUBLISHED_INPUT.open(spark, flights))
    if is_csv(spark, flights):
        df = materialize_to_parquet(df, "flights")
    if sample_size is not None:
        df = materialize_to_parquet(
            sample_n(df, KEY, sample_size, MONTH).drop("draw_no"), "sample"
        )
    routes = materialize(study.route_flights(df))
    numeric_cols = study.numeric_columns(df)
    distribution = study.monthly_value_counts(df, [*numeric_cols, "speed"])
    pair_counts = study.monthly_pair_counts(df)
    table_builders = {
        "delay_trend": lambda: study.delay_trend(pair_counts),
        "headline": lambda: study.monthly_summary(df, distribution),
        "profile": lambda: profile(distribution.only(numeric_cols)),
        "missing_shares": lambda: missing_fractions(df, df.drop(KEY).columns, MONTH),
        "value_counts": lambda: category_counts(distribution.only(numeric_cols)),
        "histograms": lambda: histogram_from_counts(
            distribution.only(study.HISTOGRAM_COLUMNS)
        ),
        "box_stats": lambda: box_stats(distribution),
        "scatter_grids": pair_counts.grid,
        "derived_flights": lambda: reports.derive_features(df),
        "route_days": lambda: study.route_daily_stats(routes),
        "route_histograms": lambda: study.route_histograms(routes),
        "route_scatter": lambda: study.route_scatter(routes),
    }
    return replace_tables(FolderTables(spark, output), table_builders)["headline"]


def write_route_report(spark: SparkSession, flights: Source, output: str) -> DataFrame:
    """Write daily traffic and delay histograms for the studied routes, and return the daily traffic."""
    routes = materialize(study.route_flights(PUBLISHED_INPUT.open(spark, flights)))
    table_builders = {
        "route_days": lambda: study.route_daily_stats(routes),
        "route_histograms": lambda: study.route_histograms(routes),
    }
    return replace_tables(FolderTables(spark, output), table_builders)["route_days"]


def write_delay_report(
    spark: SparkSession,
    flights: Source,
    output: str,
    origin: str | None = None,
    dest: str | None = None,
) -> DataFrame:
    """Write reports on the mean and skewness of departure delay per airline, and on the causes of delay.

    ``origin`` and ``dest`` filter the input to an airport or a route.
    """
    tables = FolderTables(spark, output)
    route_filters = _drop_none_values(origin=origin, dest=dest)
    projected_input = PUBLISHED_INPUT.only(
        [AIRLINE, "dep_delay", *CAUSES, *route_filters]
    )
    df = filter_equals(projected_input.open(spark, flights), **route_filters)
    airline_stats, causes, _ = run_concurrently(
        spark,
        [
            lambda: write_report(tables, "airline_delays", carriers.airline_delays(df)),
            lambda: Distribution.of(df, CAUSES),
            lambda: write_report(
                tables, "cause_correlations", correlation_matrix(df, CAUSES)
            ),
        ],
    )
    run_concurrently(
        spark,
        [
            lambda: write_report(
                tables, "delay_summary", carriers.delay_summary(airline_stats, causes)
            ),
            lambda: write_report(tables, "cause_boxes", box_stats(causes)),
        ],
    )
    return airline_stats


def stream_daily_delays(
    spark: SparkSession, flights: Source, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain daily counts and mean departure delay per airline, handling late and duplicate reports.

    ``flights`` is a stream of reports or a landing folder of Parquet files.
    """
    stream = (
        read_folder_stream(spark, flights, REPORT_SCHEMA)
        if isinstance(flights, str)
        else flights
    )
    table = UpsertTable(
        spark,
        f"{output}/daily_delays",
        carriers.DAILY_DELAYS_SCHEMA,
        carriers.DAILY_KEYS,
    )
    run_stream(carriers.daily_delays(stream), table.upsert, output, "update", interval)
    return table.read()
