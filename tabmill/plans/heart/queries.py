"""Queries on the ``heart_exams`` and ``rate_pages`` tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from tabmill.operators.cleaning import Cleaner
from tabmill.operators.profiling import (
    column_stats,
    describe_distribution,
    value_counts,
)
from tabmill.operators.splitting import split_stratified
from tabmill.plans.heart import preparation
from tabmill.plans.heart.exams import CLINICAL, KEY, LABEL, typed_exams
from tabmill.sources.inputs import read_table
from tabmill.sources.tables import FolderTables, write_report
from tabmill.workspace import scratch_folder, unique_name


def _read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heart_exams")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_exams(spark, data_dir), read_table(spark, data_dir, "rate_pages")


def _clinical_cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    return Cleaner.of(typed_exams(_read_exams(spark, data_dir)), CLINICAL)


def heart_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count and candidate imputation values for each clinical column."""
    return column_stats(_clinical_cleaner(spark, data_dir).distribution)


def heart_impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute continuous columns with the median and categorical columns with the mode."""
    return preparation.impute_missing(_clinical_cleaner(spark, data_dir)).rows


def heart_outlier_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in the imputed exams that the three-sigma rule replaces."""
    return preparation.impute_missing(_clinical_cleaner(spark, data_dir)).outliers(
        KEY, CLINICAL
    )


def heart_clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each clinical column after imputation and outlier replacement."""
    return describe_distribution(
        preparation.impute_and_replace_outliers(
            _clinical_cleaner(spark, data_dir)
        ).distribution
    )


def heart_scaled_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the five main continuous features after cleaning and standardisation."""
    cleaner = preparation.impute_and_replace_outliers(
        _clinical_cleaner(spark, data_dir)
    )
    return preparation.main_measure_box_stats(
        cleaner.standard_scale(preparation.MAIN_MEASURES)
    )


def heart_scatter_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin maximum heart rate against age and against resting blood pressure per diagnosis, after cleaning."""
    return preparation.pulse_scatter(
        preparation.impute_and_replace_outliers(_clinical_cleaner(spark, data_dir)).rows
    )
