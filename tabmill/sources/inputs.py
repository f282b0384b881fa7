"""Readers for job inputs, which can be DataFrames or file paths."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list, cols
from tabmill.operators.columns import (
    Schema,
    conform_to_schema,
    literal_table,
    select_columns,
)
from tabmill.operators.joins import union_all
from tabmill.operators.lookup import Lookup
from tabmill.operators.ranking import add_row_id, running_totals
from tabmill.sources import files, landing
from tabmill.sources.filesystem import list_hidden_files, glob_paths
from tabmill.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

Source = DataFrame | str
"""A DataFrame or a path to input files."""


def add_row_index(rows: DataFrame, key: str) -> DataFrame:
    """Add a 0-based row index ordered by ``file_position``. Suitable for jobs that always do a full load."""
    return add_row_id(rows, ["file_position"], key)


def add_group_row_number(rows: DataFrame, key: str, group_cols: Names) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``file_position`` and independent of other loaded groups.

    Rows are materialized once and counted per group and file block. If a group's rows are contiguous within a
    block, their numbers are derived from those counts and their positions without a shuffle. Only non-contiguous
    rows are sorted.
    """
    # A second scan might split the files into different blocks, so materialize to keep positions stable.
    materialized_df = materialize_to_parquet(rows, "records").withColumn(
        "_block", F.col("file_position").dropFields("place")
    )
    block_keys = [*as_list(group_cols), "_block"]
    position = F.col("file_position.place")
    row_count = F.col("_records")
    block_stats = materialized_df.groupBy(*cols(block_keys)).agg(
        F.count("*").alias("_records"),
        F.min(position).alias("_first"),
        F.max(position).alias("_last"),
    )
    offsets = Lookup.of(
        running_totals(block_stats, group_cols, ["_block"], {"_records": row_count})
    )
    has_gaps = F.col("_last") - F.col("_first") >= row_count

    def join_offsets(condition: Column) -> DataFrame:
        return replace(offsets, table=offsets.table.filter(condition)).attach_to_groups(
            materialized_df, block_keys
        )

    def add_row_number(df: DataFrame, index_in_block: Column) -> DataFrame:
        return df.select(
            *cols(rows.columns),
            (F.col("_records_before") + index_in_block + 1).alias(key),
        )

    contiguous_df = add_row_number(join_offsets(~has_gaps), position - F.col("_first"))
    max_group_size = offsets.table.filter(has_gaps).agg(F.max(row_count)).first()[0]
    if max_group_size is None:
        return contiguous_df
    non_contiguous_df = running_totals(
        join_offsets(has_gaps),
        block_keys,
        [position],
        {"_rows": F.lit(1)},
        max_group_size,
    )
    return contiguous_df.union(add_row_number(non_contiguous_df, F.col("_rows_before")))


def add_hashed_row_id(rows: DataFrame, key: str) -> DataFrame:
    """Add an ID hashed from file name, row number and content, so separate loads of different files share no IDs."""
    numbered_df = add_group_row_number(
        rows.withColumn("_file", F.col("file_position.name")), key, "_file"
    )
    return numbered_df.withColumn(
        key, F.xxhash64(*cols(numbered_df.drop("file_position").columns))
    ).drop("_file")


@dataclass(frozen=True)
class TableInput:
    """Specification of a job's input table, supplied as a DataFrame, Parquet, or CSV with a header.

    With a ``schema``, exactly those columns are returned, and a missing column is an error. Without one, all
    columns are returned, and CSV columns are read as strings unless ``infer`` is set.

    CSV files are read as published, each using its own header. Header matching ignores case and underscores,
    ``aliases`` maps alternative headers to column names, and ``numbering`` generates the ``key`` for files that
    lack it.
    """

    schema: Schema | None = None
    key: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)
    infer: bool = False
    multiline: bool = False
    numbering: Callable[[DataFrame, str], DataFrame] = add_row_index

    def open(self, spark: SparkSession, source: Source) -> DataFrame:
        """Read the table. The read is lazy unless row keys have to be generated."""
        if isinstance(source, str):
            source = (
                self._open_csv(spark, source)
                if is_csv(spark, source)
                else spark.read.parquet(source)
            )
        return source if self.schema is None else conform_to_schema(source, self.schema)

    def only(self, columns: Names) -> "TableInput":
        """Return a copy of this input restricted to ``columns``."""
        schema = {name: self.schema[name] for name in as_list(columns)}
        return replace(
            self, schema=schema, key=self.key if self.key in schema else None
        )

    def _open_csv(self, spark: SparkSession, path: str) -> DataFrame:
        scans = [
            self._scan_layout(spark, paths)
            for paths in files.group_csv_files_by_header(spark, path)
        ]
        scans_with_key = [
            scan for scan in scans if self.key is None or self.key in scan.columns
        ]
        scans_without_key = [
            scan
            for scan in scans
            if self.key is not None and self.key not in scan.columns
        ]
        if scans_without_key:
            scans_with_key.append(
                self.numbering(union_all(scans_without_key), self.key)
            )
        return union_all([scan.drop("file_position") for scan in scans_with_key])

    def _scan_layout(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read files that share a header, rename columns to their canonical names and add ``file_position``."""
        scan = files.with_file_position(
            files.scan_csv(spark, paths, self.infer, multiline=self.multiline)
        )
        column_mapping = {**self.aliases, **{name: name for name in self.schema or ()}}
        renames = {
            _normalize_header(header): name
            for header, name in column_mapping.items()
            if name not in scan.columns
        }
        names = [
            renames.get(_normalize_header(header), header) for header in scan.columns
        ]
        if missing_cols := [
            name for name in self.schema or () if name not in (*names, self.key)
        ]:
            raise ValueError(
                f"The header of {paths[0]} lacks the columns {missing_cols}."
            )
        selected_cols = [
            name
            for name in names
            if self.schema is None or name in (*self.schema, "file_position")
        ]
        return select_columns(scan.toDF(*names), selected_cols)


def is_csv(spark: SparkSession, source: Source) -> bool:
    """Return whether ``source`` is a CSV file, a CSV glob pattern, or a folder containing a CSV file."""
    if not isinstance(source, str):
        return False
    return source.rstrip("/").endswith((".csv", ".csv.gz")) or any(
        glob_paths(spark, f"{source}/*.{{csv,csv.gz}}")
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read text files, or a table of ``line_id``, ``file_name`` and ``raw_line`` from a ``.parquet`` path."""
    if not isinstance(source, str):
        return source
    return (
        spark.read.parquet(source)
        if _is_parquet_path(source)
        else files.scan_text(spark, source)
    )


def read_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read a landing folder, or a table of ``file_name``, ``landed_at`` and ``body`` from a ``.parquet`` path.

    Spark cannot read files whose names start with ``_`` or a dot. These are logged and returned with a null body.
    """
    if not isinstance(source, str):
        return source
    if _is_parquet_path(source):
        return spark.read.parquet(source)
    files_df = files.decode_binary_files(spark.read.load(source, "binaryFile"))
    if hidden_files := list_hidden_files(spark, source, files.RECORD_FORMATS):
        log.warning(
            "%d files in %s must be renamed to be read, such as %s.",
            len(hidden_files),
            source,
            hidden_files[0][0],
        )
        hidden_df = literal_table(
            spark, hidden_files, {"file_name": "string", "landed_at": "bigint"}
        )
        landed_at = F.timestamp_millis("landed_at").cast("timestamp_ntz")
        return union_all([files_df, hidden_df.withColumn("landed_at", landed_at)])
    return files_df


def read_records(
    spark: SparkSession,
    source: Source,
    schema: Schema,
    file_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Parse the files listed by :func:`read_files`, returning both valid and corrupt records.

    CSV and JSON files in a folder are read line by line, so they can be any size. ``file_filter`` filters rows
    by ``file_name`` and ``landed_at``.
    """
    file_name = F.col("file_name")
    files_df = file_filter(read_files(spark, source)).select("file_name", "body")
    if not isinstance(source, str) or _is_parquet_path(source):
        return landing.parse_files(files_df, schema)
    is_read_by_line = landing.file_format(file_name).isin(
        *files.LINE_FORMATS
    ) & ~file_name.rlike("^[_.]")
    lines = add_group_row_number(
        file_filter(files.scan_landing_lines(spark, source)), "line_no", "file_path"
    )
    return landing.parse_files(files_df.filter(~is_read_by_line), schema).unionByName(
        landing.parse_lines(lines, schema)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with far fewer partitions than cores, to parallelize expensive parsing.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, key)
        if scan.rdd.getNumPartitions() * 2 <= parallelism
        else scan
    )


def _normalize_header(header: str) -> str:
    return header.replace("_", "").lower()


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
