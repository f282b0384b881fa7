"""Parse numbers and tokens from text. Invalid input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape sequences used in string literals.
_ESCAPES = {
    "\\": "\\\\",
    "\0": "\\x00",
    "\t": "\\t",
    "\n": "\\n",
    "\r": "\\r",
    "\xa0": "\\xa0",
}


def _extract_and_cast(text: Column, pattern: str, data_type: str) -> Column:
    """Cast the pattern's capture group. Validating first is faster than a failed cast and stricter than Spark."""
    digits = F.regexp_extract(text, rf"\A *{pattern} *\z", 1)
    return F.nullif(digits, F.lit("")).try_cast(data_type)


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a double, ignoring surrounding spaces."""
    return _extract_and_cast(text, r"([+-]?[0-9]+(?:\.[0-9]+)?)", "double")


def parse_finite_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    number = _extract_and_cast(
        text,
        r"\s*([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*",
        "double",
    )
    return F.when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with no decimal point."""
    return _extract_and_cast(text, r"([+-]?[0-9]+)", "int")


def parse_whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse an integer, allowing the zero fraction found in spreadsheet exports, e.g. ``63.0`` becomes 63."""
    return _extract_and_cast(text, r"\s*([+-]?[0-9]+)(?:\.0+)?\s*", data_type)


def parse_truncated_decimal(text: Column) -> Column:
    """Truncate a plain decimal toward zero to a 32-bit integer, without converting to floating point."""
    return _extract_and_cast(text, r"([+-]?[0-9]+)(?:\.[0-9]+)?", "int")


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on whitespace, including line breaks and non-breaking spaces."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def to_string_literal(text: Column) -> Column:
    """Format ``text`` as a single-line Python string literal, using double quotes if that avoids escaping."""
    escaped = text
    for character, escape in _ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    double_quoted = F.concat(F.lit('"'), escaped, F.lit('"'))
    single_quoted = F.concat(
        F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'")
    )
    return F.when(text.contains("'") & ~text.contains('"'), double_quoted).otherwise(
        single_quoted
    )
