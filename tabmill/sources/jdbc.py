"""JDBC readers and writers. The caller supplies the URL and all options, including credentials."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabmill.operators.columns import Schema, to_ddl, nan_to_null

MAX_CONNECTIONS = 16
"""Maximum number of tasks connected to the database concurrently."""


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str | None = None,
    **options: object,
) -> DataFrame:
    """Read a table, or a parenthesized subquery with an alias.

    Set ``split_by`` to a numeric, date or timestamp partition column to read equal-width ranges in parallel.
    """
    jdbc_options = {
        "url": url,
        "dbtable": table,
        "fetchsize": 10_000,
        "numPartitions": MAX_CONNECTIONS,
        **options,
    }
    unpartitioned_df = spark.read.load(format="jdbc", **jdbc_options)
    if split_by is None:
        return unpartitioned_df
    # Push the bounds query down to the database to avoid reading the whole column over a single connection.
    quoted_col = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        url
    ).quoteIdentifier(split_by)
    bounds_query = f"(SELECT MIN({quoted_col}) AS low_key, MAX({quoted_col}) AS high_key FROM {table}) key_range"
    lower_bound, upper_bound = spark.read.load(
        format="jdbc", **jdbc_options | {"dbtable": bounds_query}
    ).first()
    if lower_bound is None:
        return unpartitioned_df
    partition_options = {
        "partitionColumn": split_by,
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
    }
    return spark.read.load(format="jdbc", **jdbc_options | partition_options)


def _write(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    column_types: Schema | None,
    options: Mapping[str, object],
) -> None:
    jdbc_options = {
        "url": url,
        "dbtable": table,
        "batchsize": 10_000,
        "numPartitions": MAX_CONNECTIONS,
        **options,
    }
    if column_types:
        jdbc_options["createTableColumnTypes"] = to_ddl(column_types)
    nan_to_null(df).write.save(format="jdbc", mode=mode, **jdbc_options)


def overwrite_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    column_types: Schema | None = None,
    **options: object,
) -> None:
    """Drop, recreate and load a table. NaN is stored as NULL."""
    _write(df, url, table, "overwrite", column_types, options)


def append_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    column_types: Schema | None = None,
    **options: object,
) -> None:
    """Append to a table, creating it if needed. Not idempotent: repeating the call duplicates the rows."""
    _write(df, url, table, "append", column_types, options)


class JdbcTables:
    """JDBC implementation of :class:`~tabmill.sources.tables.Tables` for a single database.

    ``split_by`` maps each large table to the partition column used for parallel reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        split_by: Mapping[str, str] | None = None,
        **options: object,
    ):
        self.spark = spark
        self._url = url
        self._split_by = dict(split_by or {})
        self._options = options

    def read(self, name: str) -> DataFrame:
        return scan_jdbc(
            self.spark, self._url, name, self._split_by.get(name), **self._options
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        overwrite_jdbc_table(df, self._url, name, **self._options)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        append_jdbc_table(df, self._url, name, **self._options)
        return self.read(name)
