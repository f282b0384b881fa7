"""Queries over the ``car_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from tabmill.plans.cars import jobs, offers
from tabmill.sources import landing
from tabmill.sources.inputs import read_table, repartition_small_scan
from tabmill.streaming.folders import replay_as_stream
from tabmill.workspace import scratch_folder


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "car_files"), "file_name")


def cars_extract_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every offer in the CSV, JSON Lines and XML files as a typed record."""
    return offers.extract_offers(_read_files(spark, data_dir))


def cars_unreadable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrupt records with their file name and record number, to be sent back to the sellers."""
    return landing.get_corrupt_records(offers.parse_files(_read_files(spark, data_dir)))


def cars_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed, corrupt and incomplete records in each landed file."""
    return offers.audit_files(_read_files(spark, data_dir))


def cars_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one offer per model, read back from the staging table."""
    return jobs.consolidate_folder(
        spark, _read_files(spark, data_dir), scratch_folder(spark, "cars")
    )


def cars_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all files in incremental batches and return the resulting catalog."""
    return jobs.backfill_catalog(
        spark, _read_files(spark, data_dir), scratch_folder(spark, "cars")
    )


def cars_stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all files as a stream and return each model's earliest offer by landing time."""
    output = scratch_folder(spark, "cars")
    return jobs.stream_catalog(
        spark,
        replay_as_stream(_read_files(spark, data_dir), f"{output}/landing"),
        output,
    )
