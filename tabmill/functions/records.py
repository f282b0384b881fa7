"""Parse CSV, JSON and XML into structs of string fields, so one malformed value cannot invalidate a record."""

from collections.abc import Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabmill.functions.expressions import let, quote_identifier, struct_of

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_ESCAPED_TEXT = r'(?:[^"\\]++|\\.)*+'
_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Captures the JSON preceding the next number with a fraction or exponent, and then that number.
_JSON_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])"
)


def _string_struct_ddl(fields: Sequence[str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{quote_identifier(name)}: string" for name in fields)
        + ">"
    )


def non_empty_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_csv_line(line: Column, backslashes: bool = False) -> Column:
    """Split a CSV line with any number of fields into an array of values.

    Quotes inside a quoted value are doubled. With ``backslashes``, quotes and backslashes are backslash-escaped instead.
    """
    content_pattern, escape_pattern = (
        (_ESCAPED_TEXT, r'\\(["\\])') if backslashes else (_QUOTED_TEXT, '"(")')
    )

    def unquote(value: Column) -> Column:
        content, suffix = (
            F.regexp_extract(value, rf'(?s)"({content_pattern})"?(.*)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.regexp_replace(content, escape_pattern, "$1"), suffix)
        return F.when(value.startswith('"'), unquoted).otherwise(value)

    raw_values = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf'(?s),((?:"{content_pattern}"?)?[^,]*)'), 1
    )
    return F.when(line.contains('"'), F.transform(raw_values, unquote)).otherwise(
        F.split(line, ",")
    )


def csv_field_positions(header: Column, fields: Sequence[str]) -> Column:
    """Return the 0-based position of each field in a CSV header, or -1 for missing fields."""
    return let(
        split_csv_line(header),
        lambda names: F.array(
            *[(F.array_position(names, name) - 1).cast("int") for name in fields]
        ),
    )


def parse_csv_record(line: Column, positions: Column, fields: Sequence[str]) -> Column:
    """Parse a CSV line into a struct, using the positions from :func:`csv_field_positions`."""
    return let(
        split_csv_line(line),
        lambda values: struct_of(
            **{name: F.get(values, positions[i]) for i, name in enumerate(fields)}
        ),
    )


def parse_json_record(line: Column, fields: Sequence[str]) -> Column:
    """Parse a line into a struct, returning null unless the line is exactly one JSON object."""
    # Quote floating-point numbers first, or the parser would normalise 1.50 to 1.5.
    with_quoted_numbers = F.regexp_replace(line, _JSON_FRACTION, '$1"$2"')
    # Wrap the line in an array, or the parser would ignore any content after the first object.
    json_array = F.concat(F.lit("["), with_quoted_numbers, F.lit("]"))
    objects = F.from_json(
        json_array, f"array<{_string_struct_ddl(fields)}>", _JSON_OPTIONS
    )
    ends_with_brace = F.rtrim(line, F.lit(" \t\r")).endswith("}")
    return F.when(
        ends_with_brace,
        let(objects, lambda parsed: F.when(F.size(parsed) == 1, parsed[0])),
    )


def parse_xml_records(
    document: Column, fields: Sequence[str], row_tag: str = "row"
) -> Column:
    """Parse each ``row_tag`` child of the root into a struct. Return null for a malformed document.

    Names are matched exactly, ignoring namespaces, and a duplicate field uses its first occurrence. This uses the
    standard library parser because Spark's ``from_xml`` is case-insensitive and quadratic in the row count.
    """
    result_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    def get_local_name(element: ElementTree.Element) -> str:
        return element.tag.rpartition("}")[2]

    def parse_document(text: str) -> list[dict[str, str | None]] | None:
        try:
            rows = [
                row
                for row in ElementTree.fromstring(text)
                if get_local_name(row) == row_tag
            ]
        except ElementTree.ParseError:
            return None
        return [
            {get_local_name(field): field.text for field in reversed(row)}
            for row in rows
        ]

    @F.arrow_udf(f"array<{_string_struct_ddl(fields)}>")
    def parse(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(text) if text else None for text in documents.to_pylist()],
            result_type,
        )

    return parse(F.make_valid_utf8(document))
