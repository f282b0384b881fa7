"""Record parsing for landing folders, where files may differ in format and header or be malformed.

The input has one row per file or one row per numbered line. Both support per-file record numbers and per-file
CSV headers, which Spark's native readers do not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions import records
from tabmill.functions.expressions import cols, struct_of
from tabmill.operators.columns import Schema, conform_to_schema
from tabmill.operators.lookup import Lookup
from tabmill.settings import shuffle_partitions
from tabmill.sources.files import RECORD_FORMATS

IGNORED = "ignored"
HIDDEN_FILE_MESSAGE = (
    "The file was not read. Its name must not start with an underscore or a dot."
)
LARGE_FILE_BYTES = 1 << 20
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def file_format(file_name: Column) -> Column:
    """Return ``csv``, ``json`` or ``xml`` on an exact file extension match, otherwise ``ignored``."""
    extension_matches = [
        F.when(file_name.endswith(f".{fmt}"), fmt) for fmt in RECORD_FORMATS
    ]
    return F.coalesce(*extension_matches, F.lit(IGNORED))


def format_rank(file_name: Column) -> Column:
    """Return the rank of a file's format in the order CSV, JSON, XML."""
    return F.array_position(F.lit(list(RECORD_FORMATS)), file_format(file_name))


def parse_files(
    files_df: DataFrame, schema: Schema, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse files into records with the file's columns except ``body``, a 1-based ``record_no`` and typed fields.

    Missing, empty and uncastable fields are null. A JSON line that is not a single object, or a malformed XML
    document, produces a corrupt record with its raw text in ``unreadable``, which is null for valid records.
    A file with a null ``body`` also produces one corrupt record.

    Files are split into records without a shuffle. Records from large files are then repartitioned, which
    parallelizes the remaining work without changing the result.
    """
    fmt, is_large = F.col("_format"), F.col("_large")
    size_bytes = F.coalesce(F.octet_length("body"), F.lit(0))
    tagged_df = files_df.withColumns(
        {
            "_format": file_format(F.col("file_name")),
            "_large": size_bytes > large_file_bytes,
        }
    )
    raw_records = _split_into_records(tagged_df.filter(fmt != IGNORED), list(schema))
    # Spark pushes both filters down below the split, so no file is split twice.
    small_df = raw_records.filter(~is_large)
    large_df = raw_records.filter(is_large)
    repartitioned_df = large_df.repartition(
        shuffle_partitions(files_df.sparkSession), "file_name", "record_no"
    )
    return _parse_raw_records(
        small_df.unionByName(repartitioned_df),
        dict(files_df.drop("body").dtypes),
        schema,
    )


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse CSV and JSON files of any size like :func:`parse_files`, without loading a whole file in one task.

    ``lines`` contains each non-empty ``raw_line`` with its ``file_path``, ``file_name`` and 1-based ``line_no``.
    """
    fmt = file_format(F.col("file_name"))
    line = F.col("raw_line")
    line_no = F.col("line_no")
    record_no = (line_no - (fmt == "csv").cast("int")).cast("int")
    positions = records.csv_field_positions(line, list(schema)).alias("_positions")
    headers = Lookup.of(lines.filter(record_no == 0).select("file_path", positions))
    raw_records = headers.attach(
        lines.filter(record_no > 0), {"file_path": F.col("file_path")}
    ).withColumns(
        {
            "record_no": record_no,
            "_format": fmt,
            "_piece": struct_of(text=line, record=None),
        }
    )
    return _parse_raw_records(raw_records, {"file_name": "string"}, schema)


def _parse_raw_records(
    raw_records: DataFrame, file_columns: Schema, schema: Schema
) -> DataFrame:
    fields = list(schema)
    fmt = F.col("_format")
    text = F.col("_piece.text")
    record = (
        F.when(text.isNull(), F.col("_piece.record"))
        .when(fmt == "csv", records.parse_csv_record(text, F.col("_positions"), fields))
        .when(fmt == "json", records.parse_json_record(text, fields))
    )
    metadata_schema = {**file_columns, "record_no": "int"}
    # Exploding the record blocks predicate pushdown, which would otherwise parse the line a second time.
    parsed_df = raw_records.withColumn("_record", F.explode(F.array(record))).select(
        *cols(metadata_schema),
        *[F.nullif(F.col("_record")[name], F.lit("")).alias(name) for name in fields],
        F.when(
            F.col("_record").isNull(), F.coalesce(text, F.lit(HIDDEN_FILE_MESSAGE))
        ).alias("unreadable"),
    )
    return conform_to_schema(
        parsed_df, {**metadata_schema, **schema, "unreadable": "string"}
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that :func:`parse_files` parsed successfully."""
    return parsed_df.filter(F.col("unreadable").isNull()).drop("unreadable")


def get_corrupt_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text that :func:`parse_files` could not parse, with its file name and record number."""
    return parsed_df.filter(F.col("unreadable").isNotNull()).select(
        "file_name", "record_no", F.col("unreadable").alias("raw_text")
    )


def _split_into_records(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode files into one row per record, holding unparsed text or, for XML, the parsed fields."""
    fmt, lines = F.col("_format"), F.col("_lines")
    body = F.ltrim("body", F.lit(_BYTE_ORDER_MARK))

    def to_raw_record(text: Column) -> Column:
        return struct_of(text=text, record=None)

    xml_records = F.transform("_rows", lambda row: struct_of(text=None, record=row))
    raw_records = (
        F.when(body.isNull(), F.array(to_raw_record(F.lit(None).cast("string"))))
        .when(
            fmt == "csv", F.transform(F.slice(lines, 2, F.size(lines)), to_raw_record)
        )
        .when(fmt == "json", F.transform(lines, to_raw_record))
        .when(body.rlike(r"\S"), F.coalesce(xml_records, F.array(to_raw_record(body))))
    )
    return (
        files_df.withColumn(
            "_lines", F.when(fmt != "xml", records.non_empty_lines(body))
        )
        .withColumn(
            "_positions",
            F.when(fmt == "csv", records.csv_field_positions(F.get(lines, 0), fields)),
        )
        .withColumn(
            "_rows", records.parse_xml_records(F.when(fmt == "xml", body), fields)
        )
        .select("*", F.posexplode(raw_records).alias("record_no", "_piece"))
        .withColumn("record_no", F.col("record_no") + 1)
        .drop("body", "_lines", "_rows")
    )
