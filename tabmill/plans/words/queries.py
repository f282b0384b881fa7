"""Queries over the ``prose_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tabmill.plans.words import jobs
from tabmill.sources.inputs import read_table
from tabmill.streaming.folders import replay_as_stream
from tabmill.workspace import scratch_folder


def _read_prose_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prose_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for words that occur at least three times."""
    return jobs.save_word_counts(
        spark, _read_prose_lines(spark, data_dir), scratch_folder(spark, "words")
    )


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same counts as :func:`word_count` by replaying all lines as a stream."""
    output = scratch_folder(spark, "words")
    return jobs.stream_word_counts(
        spark,
        replay_as_stream(_read_prose_lines(spark, data_dir), f"{output}/landing"),
        output,
    )
