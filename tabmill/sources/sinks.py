"""File writers. Each fails if the path already exists, unless another save mode is used."""

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list, cols
from tabmill.sources import filesystem

# By default, Spark's writer trims whitespace and escapes quotes with a backslash, which other readers reject.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(
    df: DataFrame,
    folder: str,
    header: bool = True,
    mode: str = "errorifexists",
    by: Names = (),
) -> None:
    """Write CSV files to a folder in parallel, partitioned by the ``by`` columns."""
    df.write.save(
        folder, "csv", mode, as_list(by) or None, header=header, **_CSV_OPTIONS
    )


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header, for a sample or report. Only the write stage runs as a single task."""
    spark = df.sparkSession
    with filesystem.temporary_folder(
        spark, posixpath.dirname(path) or ".", "csv"
    ) as folder:
        write_csv(df.repartition(1), folder)
        filesystem.move_file(
            spark, next(filesystem.glob_paths(spark, f"{folder}/part-*")), path
        )


def write_parquet(
    df: DataFrame, folder: str, mode: str = "errorifexists", **options: object
) -> DataFrame:
    """Write Parquet files to a folder and return a DataFrame that reads the folder back."""
    df.write.mode(mode).options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def overwrite_partitions(df: DataFrame, folder: str, by: Names) -> DataFrame:
    """Dynamically overwrite only the Parquet partitions present in ``df``, and return the full table."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        folder, "overwrite", as_list(by)
    )
    return (
        df.sparkSession.read.schema(df.schema).parquet(folder).select(*cols(df.columns))
    )


def write_text(
    df: DataFrame, folder: str, template: str, *values: Column | str
) -> None:
    """Write one line per row, formatting ``values`` with a ``printf`` template."""
    df.select(F.format_string(template, *values)).write.text(folder)
