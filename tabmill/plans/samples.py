"""Export a small sample of a large table as CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabmill.operators.sampling import sample_fraction
from tabmill.sources.filesystem import require_absent
from tabmill.sources.inputs import Source, TableInput
from tabmill.sources.sinks import write_csv, write_single_csv
from tabmill.workspace import materialize


def export_sample(
    spark: SparkSession,
    table: Source,
    folder: str,
    file: str,
    key: Sequence[str] = (),
    fraction: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible sample as both a CSV folder and a single CSV file. Neither path may already exist.

    Rows are sampled by their ``key`` columns, or by all columns if no key is given. Duplicate rows
    are sampled independently.
    """
    require_absent(spark, folder, file)
    df = TableInput().open(spark, table)
    sample_df = materialize(sample_fraction(df, key or df.columns, fraction, seed))
    write_csv(sample_df, folder)
    write_single_csv(sample_df, file)
    return sample_df
