"""Queries over the ``rate_pages`` table."""

from pyspark.sql import DataFrame, SparkSession

from tabmill.plans.rates import extraction
from tabmill.sources.inputs import read_table, repartition_small_scan


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "rate_pages"), "page_id")


def rate_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract age labels and rates from the second table of each ``table`` page."""
    return extraction.extract_table_rows(_read_pages(spark, data_dir))


def rate_card_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the list items from the by-sex and by-age cards of each ``cards`` page."""
    return extraction.extract_card_items(_read_pages(spark, data_dir))


def rates_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract smoking rates by sex from each ``cards`` page."""
    return extraction.extract_rates_by_sex(_read_pages(spark, data_dir))


def rate_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract numeric age bands and their rates from both page layouts."""
    return extraction.extract_age_bands(_read_pages(spark, data_dir))


def rates_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rate per page and year of age."""
    return extraction.extract_rates_by_age(_read_pages(spark, data_dir)).select(
        "page_id", "age", "item_no", "rate"
    )


def smoking_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest national smoking rates by age, which the heart jobs use to enrich exams."""
    return extraction.smoking_rates(read_table(spark, data_dir, "rate_pages"))
