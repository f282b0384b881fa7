"""Extract elements from stored HTML using string and array expressions.

:func:`simplify_html` rewrites each tag as its name and class list between two sentinel markers that cannot occur
in a page, so the markers alone distinguish tags from text. The other functions in this module expect this
simplified markup as input.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabmill.functions.entities import decode_entities
from tabmill.functions.expressions import let, struct_of

_START, _END = "\0<", "\0>"
_TAG_PATTERN = r"\x00<[^\x00]*\x00>"
_LOOKAHEAD_FRAGMENTS = 8
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(1 << 16))))

# Matches what follows a tag name: the class attribute, another attribute's value, a separator, or an attribute name.
_ATTRIBUTE_PART = "|".join(
    [
        r"""class\s*=\s*(?:"(?<double>[^"]*)"|'(?<single>[^']*)'|(?<bare>[^\s>]+))""",
        r"""=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*)""",
        r"[\s/]++",
        r"[^\s/>=]++",
    ]
)
# Matches what follows "<": a comment, a declaration, an entire script or style element, or a tag.
_MARKUP_PATTERN = "|".join(
    [
        r"!--.*?(?:-->|\z)",
        r"[!?][^>]*+>",
        r"(?<raw>script|style)(?=[\s/>]).*?(?:</\k<raw>\s*>|\z)",
        rf"(?<name>/?[a-z][^\s/>]*+)(?:{_ATTRIBUTE_PART})*+>",
    ]
)


def simplify_html(page: Column) -> Column:
    """Reduce tags to their name and classes. Comments, declarations, scripts and styles become nameless tags."""
    tag = _START + "${name} ${double}${single}${bare} " + _END
    return F.regexp_replace(
        F.replace(page, F.lit("\0")), f"(?is)<(?:{_MARKUP_PATTERN})", tag
    )


def _opening_tag_pattern(tag: str, css_class: str | None = None) -> str:
    class_lookahead = rf"(?=[^\x00]*\s{re.escape(css_class)}\s)" if css_class else ""
    return rf"\x00<(?i:{tag}){class_lookahead} [^\x00]*\x00>"


def _tag_boundary_pattern(tag: str) -> str:
    return rf"(?=\x00</?(?i:{tag}) )"


def _strip_tags(markup: Column) -> Column:
    return F.regexp_replace(markup, _TAG_PATTERN, "")


def _find_opening_tags(fragments: Column, pattern: str) -> Column:
    return F.array_compact(
        F.transform(
            fragments, lambda fragment, i: F.when(fragment.rlike(rf"\A{pattern}"), i)
        )
    )


def _update_depth(depth: Column, fragment: Column) -> Column:
    return depth + F.when(fragment.startswith(_START + "/"), -1).otherwise(1)


def _extract_element(fragments: Column, start: Column) -> Column:
    """Concatenate fragments from an opening tag up to its matching closing tag, or to the end if it is unclosed."""

    def step(state: Column, fragment: Column) -> Column:
        next_state = struct_of(
            depth=_update_depth(state.depth, fragment), length=state.length + 1
        )
        return F.when(state.depth == 0, state).otherwise(next_state)

    def find_length(lookahead: Column | int) -> Column:
        next_fragments = F.slice(fragments, start + 2, lookahead)
        initial_state = struct_of(depth=1, length=0)
        return F.aggregate(
            next_fragments,
            initial_state,
            step,
            lambda state: F.when(state.depth == 0, state.length),
        )

    # F.aggregate cannot short-circuit, so try a short lookahead first. Most elements close within it.
    length = F.coalesce(
        find_length(_LOOKAHEAD_FRAGMENTS),
        find_length(F.size(fragments)),
        F.size(fragments),
    )
    return F.array_join(F.slice(fragments, start + 1, length), "")


def nth_element(
    markup: Column, tag: str, index: int, css_class: str | None = None
) -> Column:
    """Return the markup of the matching element at the 0-based ``index`` in document order, or null."""
    return let(
        F.split(markup, _tag_boundary_pattern(tag)),
        lambda fragments: let(
            F.get(
                _find_opening_tags(fragments, _opening_tag_pattern(tag, css_class)),
                index,
            ),
            lambda start: _extract_element(fragments, start),
        ),
    )


def find_elements(markup: Column, tag: str, css_class: str | None = None) -> Column:
    """Return the markup of all matching elements in document order, including nested ones."""
    return let(
        F.split(markup, _tag_boundary_pattern(tag)),
        lambda fragments: F.transform(
            _find_opening_tags(fragments, _opening_tag_pattern(tag, css_class)),
            lambda start: _extract_element(fragments, start),
        ),
    )


def flatten_nested(element: Column, tag: str) -> Column:
    """Replace nested elements of the same ``tag`` with their text content."""

    def step(state: Column, fragment: Column) -> Column:
        depth = _update_depth(state.depth, fragment)
        flattened = F.when(depth > 1, _strip_tags(fragment)).otherwise(fragment)
        return struct_of(depth=depth, markup=F.concat(state.markup, flattened))

    return F.aggregate(
        F.split(element, _tag_boundary_pattern(tag)),
        struct_of(depth=0, markup=""),
        step,
    ).markup


def table_rows(table: Column, skip: int = 0) -> Column:
    """Return a table's rows, skipping the first ``skip`` in each section. Nested tables are not supported."""

    def extract_section_rows(section: Column) -> Column:
        return F.filter(
            F.split(section, _opening_tag_pattern("tr")), lambda _, index: index > skip
        )

    return F.flatten(
        F.transform(
            F.split(table, _tag_boundary_pattern("thead|tbody|tfoot")),
            extract_section_rows,
        )
    )


def row_cells(row: Column, tag: str) -> Column:
    """Return the markup of a table row's ``th`` or ``td`` cells. Closing tags are optional."""
    pattern = rf"(?s){_opening_tag_pattern(tag)}(.*?)(?:{_tag_boundary_pattern('td|th|tr')}|\z)"
    return F.regexp_extract_all(row, F.lit(pattern), 1)


def extract_text(markup: Column) -> Column:
    """Extract the text content, decoding entities and trimming surrounding whitespace."""
    return F.btrim(let(_strip_tags(markup), decode_entities), F.lit(_WHITESPACE))
