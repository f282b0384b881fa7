"""Queries over the ``census_lines`` and ``marital_stats`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tabmill.operators.profiling import missing_counts
from tabmill.plans.census import jobs, records
from tabmill.sources.inputs import read_table
from tabmill.workspace import scratch_folder


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_lines")


def census_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines into typed, trimmed records."""
    return records.parse_records(_read_lines(spark, data_dir))


def census_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values per field and the records that would remain after dropping incomplete ones."""
    return missing_counts(census_typed_load(spark, data_dir), records.FIELDS)


def census_gain_by_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean capital gain per marital status."""
    return records.gain_by_status(census_typed_load(spark, data_dir))


def census_divorced_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five complete records of divorced people."""
    return records.status_preview(census_typed_load(spark, data_dir))


def census_age_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of all numeric features for people aged 30 to 50."""
    typed_df = census_typed_load(spark, data_dir)
    marital_stats = read_table(spark, data_dir, "marital_stats")
    return records.age_band_summary(records.build_features(typed_df, marital_stats))


def census_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the CSV export: complete records, their pairwise products and the marital statistics."""
    lines = _read_lines(spark, data_dir)
    marital_stats = read_table(spark, data_dir, "marital_stats")
    return jobs.export_features(
        spark, lines, marital_stats, scratch_folder(spark, "census")
    )


def census_even_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the lines across eight files and return each line with its output file number."""
    return jobs.rebalance_files(
        spark, _read_lines(spark, data_dir), scratch_folder(spark, "census")
    )
