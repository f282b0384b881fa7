"""Named table storage for job staging tables, reports and results."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tabmill.concurrency import run_concurrently
from tabmill.functions.expressions import Names, as_list, quote_identifier
from tabmill.operators.columns import select_columns
from tabmill.sources.filesystem import is_complete, qualify_path, temporary_folder
from tabmill.sources.sinks import write_parquet

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 60


class Tables(Protocol):
    """A store of named tables, backed by a folder, a Spark catalog database or a JDBC database."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read the full table."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, then read it back."""

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to the table, creating it if needed, then read it back."""


class FolderTables:
    """A table store with one Parquet folder per table under a root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's location, validating the name to prevent path traversal."""
        if not name.isidentifier():
            raise ValueError(
                f"A table name may hold only letters, digits and underscores, not {name!r}."
            )
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, self.path(name), "overwrite")

    def append(self, name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, self.path(name), "append")

    def recover(self, name: str) -> DataFrame | None:
        """Return the table if any process finished writing it, otherwise None."""
        return self.read(name) if is_complete(self.spark, self.path(name)) else None

    @contextmanager
    def temporary(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Stage a table in a new temporary folder that is deleted on exit."""
        with temporary_folder(self.spark, self.folder, name) as folder:
            yield write_parquet(df, folder)


class CatalogTables(FolderTables):
    """Folder tables registered as external tables in a Spark catalog database for SQL access.

    Dropping a table removes its catalog entry but keeps its data files.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str):
        super().__init__(spark, folder)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {{folder}}",
            folder=self.folder,
        )

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        df.write.saveAsTable(
            self.sql_name(name), "parquet", "overwrite", path=self.path(name)
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        if not self.spark.catalog.tableExists(self.sql_name(name)):
            self.spark.catalog.createTable(
                self.sql_name(name), self.path(name), "parquet", df.schema
            )
        table_columns = self.read(name).columns
        if set(df.columns) - set(table_columns):
            raise ValueError(
                f"Table {name} has the columns {table_columns}, but the rows have {df.columns}."
            )
        select_columns(df, table_columns).write.insertInto(self.sql_name(name))
        return self.read(name)

    def drop(self, name: str) -> None:
        """Drop the table from the catalog if it exists."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(name)}")

    def recover(self, name: str) -> DataFrame | None:
        if not is_complete(self.spark, self.path(name)):
            return None
        self.drop(name)
        return self.spark.catalog.createTable(
            self.sql_name(name), self.path(name), "parquet"
        )


def replace_tables(
    tables: Tables, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and overwrite independent tables concurrently, then read them back."""

    def write(name: str) -> DataFrame:
        return tables.replace(name, builders[name]())

    written_dfs = run_concurrently(
        tables.spark, [partial(write, name) for name in builders]
    )
    return dict(zip(builders, written_dfs, strict=True))


def write_report(tables: Tables, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a small report table and log its first rows."""
    report_df = tables.replace(name, df)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s\n%s",
            name,
            report_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False),
        )
    return report_df


def stage_tables(
    tables: Tables,
    transform: Callable[..., Mapping[str, DataFrame]],
    inputs: Names,
    drop: Names = (),
) -> dict[str, DataFrame]:
    """Run ``transform`` on the input tables and overwrite the tables it returns.

    Reads are lazy, so the catalog tables in ``drop`` are dropped only after the outputs are written.
    """
    if as_list(drop) and not isinstance(tables, CatalogTables):
        raise TypeError("Only catalog tables can be dropped.")
    outputs = transform(*[tables.read(name) for name in as_list(inputs)])
    written_dfs = run_concurrently(
        tables.spark, [partial(tables.replace, *output) for output in outputs.items()]
    )
    for name in as_list(drop):
        tables.drop(name)
    return dict(zip(outputs, written_dfs, strict=True))
