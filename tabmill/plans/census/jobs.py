"""Job entry points for the census dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.concurrency import run_concurrently
from tabmill.operators.profiling import missing_counts, value_counts
from tabmill.operators.sampling import rebalance
from tabmill.plans.census import records
from tabmill.sources.inputs import Source, TableInput, read_lines
from tabmill.sources.sinks import write_csv
from tabmill.sources.tables import FolderTables, write_report


def load_records(
    spark: SparkSession, lines: Source, output: str, quoted: bool = False
) -> DataFrame:
    """Parse census lines and overwrite the typed table. If ``quoted``, fields may contain commas and quotes."""
    return FolderTables(spark, output).replace(
        "records", records.parse_records(read_lines(spark, lines), quoted)
    )


def export_features(
    spark: SparkSession,
    lines: Source,
    marital_stats: Source,
    output: str,
    quoted: bool = False,
) -> DataFrame:
    """Overwrite the CSV export of census features, and report on missing values and bias by marital status."""
    tables = FolderTables(spark, output)
    typed_df = load_records(spark, lines, output, quoted)
    features = records.build_features(
        typed_df, TableInput(records.MARITAL_STATS_SCHEMA).open(spark, marital_stats)
    )
    run_concurrently(
        spark,
        [
            lambda: write_csv(features, tables.path("features_csv"), mode="overwrite"),
            lambda: write_report(
                tables, "missing_values", missing_counts(typed_df, records.FIELDS)
            ),
            lambda: write_report(
                tables, "gain_by_status", records.gain_by_status(typed_df)
            ),
            lambda: write_report(
                tables, "divorced_preview", records.status_preview(typed_df)
            ),
        ],
    )
    return features


def rebalance_files(
    spark: SparkSession, lines: Source, output: str, files: int = 8
) -> DataFrame:
    """Rewrite skewed input files as files with near-equal line counts, leaving the lines unchanged."""
    tables = FolderTables(spark, output)
    balanced_df = tables.replace(
        "even_lines", rebalance(read_lines(spark, lines), records.KEY, files)
    )
    with_file_name_df = balanced_df.withColumn(
        "output_file", F.col("_metadata.file_name")
    )
    line_counts = value_counts(with_file_name_df, ["output_no", "output_file"])
    write_report(
        tables,
        "file_sizes",
        line_counts.withColumn("files", F.lit(len(balanced_df.inputFiles()))),
    )
    return balanced_df
