"""Decode HTML character references in the JVM, using HTML5 rules and entity names."""

import html
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabmill.functions.expressions import let

_LAST_CODE_POINT = 0x10FFFF
_SURROGATES = (0xD800, 0xDFFF)
# Control codes and noncharacters, whose numeric references may be remapped or dropped.
_SPECIAL_CODE_POINTS = [
    *range(0x20),
    *range(0x7F, 0xA0),
    *range(0xFDD0, 0xFDF0),
    *(
        plane + offset
        for plane in range(0, _LAST_CODE_POINT, 1 << 16)
        for offset in (0xFFFE, 0xFFFF)
    ),
]
_NUMERIC_ENTITY_PATTERN = r"\A&#(?:([0-9]+)|[xX]0*([0-9a-fA-F]+));?"
_NAMED_ENTITY_PATTERN = r"\A&([A-Za-z0-9]+;)"
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)


def decode_entities(text: Column) -> Column:
    """Decode HTML entities like :func:`html.unescape`. Text without an ampersand is returned unchanged."""
    return F.when(
        text.contains("&"),
        F.array_join(F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""),
    ).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    """Decode the entity at the start of ``piece``, if any, and leave the rest unchanged."""

    def replace_prefix(pattern: str, replacement: Column) -> Column:
        return F.concat(replacement, F.regexp_replace(piece, pattern, ""))

    def decode_named_entity(pattern: str, names: list[str]) -> Column:
        entity_map = _literal_map({name: html5[name] for name in names})
        return replace_prefix(
            pattern, F.try_element_at(entity_map, F.regexp_extract(piece, pattern, 1))
        )

    decimal, hexadecimal = (
        F.regexp_extract(piece, _NUMERIC_ENTITY_PATTERN, group) for group in (1, 2)
    )
    digits = F.when(decimal != "", decimal).when(
        F.length(hexadecimal) < 8, F.conv(hexadecimal, 16, 10)
    )
    # Lookup in a map literal is a linear scan, so put the most common characters first.
    sorted_names = sorted(html5, key=html5.get)
    return F.when(
        piece.rlike(_NUMERIC_ENTITY_PATTERN),
        replace_prefix(
            _NUMERIC_ENTITY_PATTERN, let(digits.try_cast("int"), _decode_code_point)
        ),
    ).otherwise(
        F.coalesce(
            F.when(~piece.startswith("&"), piece),
            decode_named_entity(_NAMED_ENTITY_PATTERN, sorted_names),
            decode_named_entity(
                rf"\A&({'|'.join(_LEGACY_ENTITY_NAMES)})", _LEGACY_ENTITY_NAMES
            ),
            piece,
        )
    )


def _decode_code_point(number: Column) -> Column:
    overrides = _literal_map(
        {str(code): html.unescape(f"&#{code};") for code in _SPECIAL_CODE_POINTS}
    )
    is_valid = (number <= _LAST_CODE_POINT) & ~number.between(*_SURROGATES)
    # The decoder strips a leading byte order mark, so prepend one to preserve an actual U+FEFF.
    decoded = F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(number), 8, "0"))), "UTF-32"
    )
    return F.coalesce(
        F.try_element_at(overrides, number.cast("string")),
        F.when(is_valid, decoded),
        F.lit("\N{REPLACEMENT CHARACTER}"),
    )


def _literal_map(entries: dict[str, str]) -> Column:
    """Build a map from a single string literal, which stays fast even with many entries."""
    text = "\x01".join(f"{key}\x02{value}" for key, value in entries.items())
    return F.str_to_map(F.lit(text), F.lit("\x01"), F.lit("\x02"))
