"""Row extraction from stored HTML pages. Each page is parsed within its partition, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmill.functions import markup
from tabmill.functions.expressions import col, cols, struct_of


def _explode_items(df: DataFrame, source_col: str, items: Column) -> DataFrame:
    """Explode ``items`` into rows with a 1-based ``item_no``, keeping all columns except ``source_col``."""
    other_cols = cols(name for name in df.columns if name != source_col)
    exploded = df.select(*other_cols, F.posexplode(items).alias("item_no", "_item"))
    return exploded.withColumn("item_no", F.col("item_no") + 1)


def _add_text_columns(df: DataFrame, **text_cols: Column) -> DataFrame:
    """Add text columns via ``inline`` to block filter pushdown, which would decode each text again."""
    return (
        df.drop(*text_cols)
        .select("*", F.inline(F.array(struct_of(**text_cols))))
        .drop("_item")
    )


def html_table_rows(
    df: DataFrame, html_col: str, table: int = 1, cell: int = 9, skip_rows: int = 1
) -> DataFrame:
    """Extract the text of the first ``th`` (``label``) and one ``td`` (``cell_text``) from each row of a table.

    ``table`` and ``cell`` are 0-based indices. Skips the first ``skip_rows`` rows of each section and any
    row missing either cell.
    """

    def select_cells(row: Column) -> Column:
        headers = markup.row_cells(row, "th")
        cells = markup.row_cells(row, "td")
        return struct_of(label=F.get(headers, 0), cell=F.get(cells, cell))

    table_html = markup.nth_element(markup.simplify_html(col(html_col)), "table", table)
    rows = F.transform(
        markup.table_rows(markup.flatten_nested(table_html, "table"), skip_rows),
        select_cells,
    )
    complete_rows = F.filter(
        rows, lambda row: row.label.isNotNull() & row.cell.isNotNull()
    )
    text_cols = {
        "label": markup.extract_text(F.col("_item.label")),
        "cell_text": markup.extract_text(F.col("_item.cell")),
    }
    return _add_text_columns(_explode_items(df, html_col, complete_rows), **text_cols)


def html_list_items(
    df: DataFrame,
    html_col: str,
    selectors: dict[str, tuple[int, str | None]],
    tag: str = "div",
    css_class: str | None = "card-body",
) -> DataFrame:
    """Extract ``item_text`` from the ``li`` elements of several containers, in one pass over each page.

    ``selectors`` maps each ``topic`` to a pair: the 0-based index of its container among those matching
    ``tag`` and ``css_class``, and the CSS class its items must have (None for all items).
    """

    def extract_items(topic: str, index: int, item_class: str | None) -> Column:
        container = markup.nth_element(col(html_col), tag, index, css_class)
        return struct_of(
            topic=topic, _items=markup.find_elements(container, "li", item_class)
        )

    other_cols = cols(name for name in df.columns if name != html_col)
    topics = F.array(
        *[extract_items(topic, *selector) for topic, selector in selectors.items()]
    )
    by_topic = df.withColumn(html_col, markup.simplify_html(col(html_col))).select(
        *other_cols, F.inline(topics)
    )
    items = _explode_items(by_topic, "_items", F.col("_items"))
    return _add_text_columns(items, item_text=markup.extract_text(F.col("_item")))
