"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Names = str | Iterable[str]


def as_list(names: Names) -> list[str]:
    """Convert a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.expr(quote_identifier(name))


def cols(names: Names) -> list[str]:
    """Quote column names for methods that accept multiple columns."""
    return [quote_identifier(name) for name in as_list(names)]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [value.alias(name) for name, value in columns.items()]


def struct_of(**fields: object) -> Column:
    """Build a struct from named expressions and literal values."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once however often ``body`` uses it, even inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def literal_at(values: Sequence[object], index_col: str) -> Column:
    """Return the element of ``values`` at the 0-based index in column ``index_col``."""
    return F.get(F.lit(list(values)), index_col)


def lookup_literal(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair]), key
    )
