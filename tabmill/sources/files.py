"""Readers for CSV, JSON, XML, Parquet and text files."""

import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tabmill.functions.expressions import Names, as_list, col
from tabmill.operators.columns import (
    Schema,
    conform_to_schema,
    to_ddl,
    require_columns,
    select_columns,
)
from tabmill.operators.filters import get_first_rows
from tabmill.sources.filesystem import glob_paths
from tabmill.workspace import materialize

RECORD_FORMATS = ("csv", "json", "xml")
"""Supported landing folder formats. Records from formats listed first are treated as earlier."""

LINE_FORMATS = ("csv", "json")
"""Formats with one record per line."""


def _reader(spark: SparkSession, schema: Schema | None) -> DataFrameReader:
    return spark.read if schema is None else spark.read.schema(to_ddl(schema))


def _file_name() -> Column:
    """Decode the URI-encoded file name that Spark reports, without turning plus signs into spaces."""
    return F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def _file_modification_time() -> Column:
    return (
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at")
    )


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    infer: bool = True,
    types: Schema | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, either inferring types from all values or reading them as strings.

    ``types`` overrides column types before parsing, e.g. to preserve the leading zeros in ``007``. Set
    ``multiline`` if quoted fields may contain line breaks; each file is then read by a single task.
    """
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "enforceSchema": False,
    }
    df = spark.read.csv(path, inferSchema=infer, **options)
    if not types:
        return df
    require_columns(df, types)
    return _reader(spark, dict(df.dtypes) | dict(types)).csv(path, **options)


def group_csv_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the CSV files at ``path`` by header. Executors read the header from each file's first block."""
    lines = spark.read.text(path)
    if len(lines.inputFiles()) < 2:
        return [[path]]
    header_hashes = (
        lines.filter(
            (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")
        )
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_path")
        .agg(F.xxhash64(F.min_by("value", "place")))
    )
    paths_by_header = defaultdict(list)
    for uri, header_hash in sorted(header_hashes.collect()):
        paths_by_header[header_hash].append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
        )
    return list(paths_by_header.values()) if len(paths_by_header) > 1 else [[path]]


def scan_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: Schema,
    multiline: bool = False,
    line_sep: str = "\n",
) -> DataFrame:
    """Read headerless CSV files with an explicit schema. Values that cannot be cast become null.

    ``multiline`` files must use ``line_sep`` as their line separator. It cannot be detected without a header,
    because the first line break may be inside a quoted field.
    """
    multiline_options = {"multiLine": True, "lineSep": line_sep} if multiline else {}
    raw_df = _reader(spark, dict.fromkeys(schema, "string")).csv(
        path, escape='"', **multiline_options
    )
    return conform_to_schema(raw_df, schema)


def scan_csv_subset(
    spark: SparkSession,
    path: str,
    columns: Names | None = None,
    nrows: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read selected columns or the first ``nrows`` rows of CSV files, resolving columns by each file's header.

    Rows are ordered by file name. A selected column is cast to a numeric type if all its retained values are numeric.
    """
    scans = [
        scan_csv(spark, paths, infer=False, multiline=multiline)
        for paths in group_csv_files_by_header(spark, path)
    ]
    selected_cols = scans[0].columns if columns is None else as_list(columns)
    projected_dfs = [
        select_columns(with_file_position(scan), [*selected_cols, "file_position"])
        for scan in scans
    ]
    df = reduce(DataFrame.unionByName, projected_dfs)
    if nrows is not None:
        df = materialize(get_first_rows(df, ["file_position"], nrows))
    return _infer_numeric_types(df.drop("file_position"))


def _infer_numeric_types(df: DataFrame) -> DataFrame:
    """Cast each column to the narrowest of int, bigint and double that fits all its values, if any does."""

    def infer_type(name: str) -> Column:
        non_null_count = F.nullif(F.count(col(name)), F.lit(0))
        candidates = [
            F.when(F.count(col(name).try_cast(dtype)) == non_null_count, dtype)
            for dtype in ("int", "bigint", "double")
        ]
        return F.coalesce(*candidates, F.lit("string"))

    types = df.agg(*map(infer_type, df.columns)).first()
    return df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in zip(df.columns, types)}
    )


def with_file_position(scan: DataFrame) -> DataFrame:
    """Add a ``file_position`` sort key that orders a scan by file name, then by position within the file."""
    # Spark part numbers have five or more digits, so zero-pad the five-digit ones to sort them correctly.
    sortable_name = F.regexp_replace(
        _file_name(), r"^part-(\d{5})-", "part-0$1-"
    ).alias("name")
    position = F.monotonically_increasing_id().alias("place")
    return scan.withColumn(
        "file_position",
        F.struct(
            sortable_name, "_metadata.file_path", "_metadata.file_block_start", position
        ),
    )


def scan_jsonl(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read JSON Lines files."""
    return _reader(spark, schema).json(path)


def scan_xml(
    spark: SparkSession, path: str, schema: Schema | None = None, row_tag: str = "row"
) -> DataFrame:
    """Read XML files with one ``row_tag`` element per row and one child element per column."""
    return _reader(spark, schema).xml(
        path, rowTag=row_tag, ignoreSurroundingSpaces=False
    )


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files in a folder with schema merging. Columns missing from a file are null."""
    return spark.read.parquet(path, mergeSchema=True)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, including empty lines, with a unique ``line_id``, ``file_name`` and ``raw_line``."""
    line_id = F.monotonically_increasing_id().alias("line_id")
    return spark.read.text(path).select(
        line_id, _file_name(), F.col("value").alias("raw_line")
    )


def scan_folder(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Union the CSV, JSON Lines and XML files in a folder, adding each row's ``file_name``.

    Each CSV file is read using its own header, and fields missing from a file are null. This uses Spark's native
    readers, so files can be any size, but records are not numbered. For that, see :mod:`tabmill.sources.landing`.
    """
    string_schema = dict.fromkeys(schema, "string")
    readers = {
        "csv": lambda path: [
            scan_csv(spark, paths, infer=False)
            for paths in group_csv_files_by_header(spark, path)
        ],
        "json": lambda path: [scan_jsonl(spark, path, string_schema)],
        "xml": lambda path: [scan_xml(spark, path, string_schema)],
    }

    def apply_schema(scan: DataFrame) -> DataFrame:
        fields = [
            (
                col(name)
                if name in scan.columns
                else F.lit(None).cast("string").alias(name)
            )
            for name in schema
        ]
        return conform_to_schema(
            scan.select(_file_name(), *fields), {"file_name": "string", **schema}
        )

    patterns = {extension: f"{folder}/*.{extension}" for extension in RECORD_FORMATS}
    dfs = [
        apply_schema(scan)
        for extension, pattern in patterns.items()
        if any(glob_paths(spark, pattern))
        for scan in readers[extension](pattern)
    ]
    if not dfs:
        raise FileNotFoundError(f"{folder} holds no CSV, JSON or XML file.")
    return reduce(DataFrame.unionByName, dfs).replace("", None)


def decode_binary_files(binary_files: DataFrame) -> DataFrame:
    """Decode a batch or streaming ``binaryFile`` source into ``file_name``, ``landed_at`` and ``body``.

    The name and timestamp come from the file listing, so filters on them prune files without opening them.
    """
    body = F.make_valid_utf8(F.col("content").cast("string"))
    return binary_files.select(
        _file_name(), _file_modification_time(), body.alias("body")
    )


def scan_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty lines of a folder's CSV and JSON files. Line endings must be LF or CRLF.

    Each ``raw_line`` is returned with its ``file_name``, ``landed_at``, ``file_path`` and ``file_position``.
    """
    scan = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=f"*.{{{','.join(LINE_FORMATS)}}}"
    )
    line = F.regexp_replace(F.make_valid_utf8("value"), r"\r\z", "").alias("raw_line")
    lines = with_file_position(scan).select(
        _file_name(),
        _file_modification_time(),
        "_metadata.file_path",
        "file_position",
        line,
    )
    return lines.filter(F.col("raw_line") != "")
